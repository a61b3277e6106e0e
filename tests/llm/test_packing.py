"""Test sequence packing against a best-fit-decreasing reference and round-trip the token ids."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bounceback.llm import queries
from bounceback.llm.packing import assemble_sequences, pack_pieces, plan_slots
from bounceback.llm.tokens import ID, TextEncoder, tokenize_into_pieces
from tests import support
from tests.llm.samples import BLANK_TEXTS, documents, table

# Synthetic text fragments that exercise tokenizer edge cases.
FRAGMENTS = [*" \n\t\x1c\x85\xa0'sΣİe\u0301é語😀1!<", "'ll", "<|endoftext|>", "word"]


def reference_best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_contiguous_bin_loads(slots):
    loads = Counter()
    for sequence, offset, length in sorted(slots):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_matches_best_fit_decreasing(lengths):
    slots = [
        (
            sequence + index // per_sequence,
            offset + index % per_sequence * length,
            length,
        )
        for length, start, end, sequence, per_sequence, offset in plan_slots(
            Counter(lengths), 24
        )
        for index in range(end - start)
    ]
    assert sorted(length for *_, length in slots) == sorted(lengths)
    assert get_contiguous_bin_loads(slots) == reference_best_fit_loads(lengths, 24)


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.random.default_rng(0).integers(1, 10**10, 4096).tolist()
    assert len(plan_slots(dict(enumerate(counts, 1)), 4096)) < 4 * 4096


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_ids_match_tokenizer(tokenizer_dir, name, by_word):
    tokenizer_json = (tokenizer_dir / f"{name}.json").read_text()
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.works_by_word == by_word

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_manifest_assigns_every_sample_piece_to_a_sequence(
    spark, corpus_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    expected = []
    for doc_id, text in support.read_pandas_table(corpus_dir, "documents")[
        ["doc_id", "text"]
    ].to_numpy():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, piece_ids in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (doc_id, piece, 4096 * piece, len(piece_ids), zlib.crc32(piece_ids))
            )
    manifest = queries.packed_pieces(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in manifest) == sorted(expected)
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in manifest
    )
    assert loads == reference_best_fit_loads([row.length for row in manifest], 4096)


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    texts = [
        *BLANK_TEXTS,
        "a " * 15,
        "a " * 16,
        "x y " * 20_000,
        "twice",
        "twice",
        "no id",
    ]
    ids = [0, 1, 2, 3, 4, 5, 6, 6, None]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, texts, ids), path, 16, end_id=9), 16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = []
    for row in packed_df.orderBy(F.asc_nulls_last("doc_id"), "piece").collect():
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(
            sequence.doc_ids, sequence.offsets, strict=True
        )
        restored += [[]] if row.piece == 0 else []
        assert (
            row.start == len(restored[-1]) == 16 * row.piece and sequence.length <= 16
        )
        restored[-1] += np.frombuffer(sequence.ids, ID)[row.offset :][
            : row.length
        ].tolist()
    encode = Tokenizer.from_file(path).encode
    assert restored == [[*encode(text or "").ids, 9] for text in texts]


def test_skewed_length_is_spread_across_tasks_and_packing_ignores_partitioning(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 3 = 0, 7, id % 500 + 1) AS length"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.enabled": "false",
    }
    with support.settings(spark, shuffle_conf):
        packed = (
            pack_pieces(pieces_df, 512)
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert max(Counter(packed["task"].to_pylist()).values()) < 5000
    support.assert_same_rows(
        pack_pieces(pieces_df.repartition(5), 512), packed.drop("task")
    )


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    def make_pieces_df(*lengths):
        return table(
            spark,
            [(1, 0, piece_length) for piece_length in lengths],
            doc_id="int",
            piece="int",
            length="int",
        )

    (row,) = pack_pieces(make_pieces_df(3), 4).collect()
    assert (row["rank"], row["a.b"], row.sequence_id, row.offset) == (
        "extra",
        "extra",
        0,
        0,
    )
    assert pack_pieces(make_pieces_df(), 4).collect() == []
    for length in (None, 0, 5):
        with pytest.raises(ValueError, match="length from 1 to 4"):
            pack_pieces(make_pieces_df(length), 4)
