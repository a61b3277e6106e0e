"""Test suffix-array search against a brute-force comparison of all position pairs."""

import random
import re
from itertools import takewhile

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm import queries, queries_sql
from bounceback.llm.decontamination import decontaminate, find_overlaps
from bounceback.llm.suffix_array import STOP, SuffixArray
from tests.llm.samples import BLANK_TEXTS, documents, to_sorted_tuples, table
from tests.support import assert_same_rows, run_sql


def benchmark(spark, items):
    return table(spark, items, item_id="bigint", text="string")


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def overlap(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matches = []
    for item_id, item in items:
        item, candidates = tokenize_words(item), []
        for start, item_start in np.ndindex(len(words), len(item)):
            pairs = zip(words[start:], item[item_start:])
            length = len(list(takewhile(lambda pair: pair[0] == pair[1], pairs)))
            if length >= min(window, len(item)):
                hit_positions.update(range(start, start + length))
                candidates.append((-length, start, item_start))
        matches += [
            (item_id, item_start, start, -neg_length)
            for neg_length, start, item_start in sorted(candidates)[:1]
        ]
    return len(words), len(hit_positions), matches


@settings(deadline=None)
@given(st.lists(st.sampled_from([STOP, 1, 1, 1, 2]), max_size=60))
def test_suffixes_are_sorted(words):
    index = SuffixArray.of(np.array([*words, STOP]), depth=64)
    assert sorted(index.suffixes) == np.flatnonzero(words).tolist()
    suffixes = [list(takewhile(bool, words[start:])) for start in index.suffixes]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 120], ids=["one-block", "several-blocks"]
)
def test_hits_and_longest_matches_equal_brute_force(spark, block_bytes):
    rng = random.Random(4)

    def random_text(max_words):
        words = rng.choices(
            ["a ", "A, ", "b\n", "é-", "É ", "7_"], [5, 2, 5, 1, 1, 1], k=max_words
        )
        return "".join(words[: rng.randint(3, max_words)])

    texts = [*BLANK_TEXTS, "?!", *[random_text(40) for _ in range(40)]]
    items = list(
        enumerate([*BLANK_TEXTS, "7 É", *[random_text(14) for _ in range(10)]])
    )
    actual_df = find_overlaps(
        documents(spark, texts), benchmark(spark, items * 2), 5, block_bytes
    )
    expected = [(doc_id, *overlap(text, items, 5)) for doc_id, text in enumerate(texts)]
    assert sorted(actual_df.collect()) == expected
    assert 10 < sum(n_hit > 0 for _, _, n_hit, _ in expected) < 40


def test_sample_matches_reference_sql(spark, corpus_dir):
    actual_df = queries.benchmark_overlap(spark, corpus_dir)
    assert_same_rows(actual_df, run_sql(corpus_dir, queries_sql.BENCHMARK_OVERLAP))


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    item = " ".join(f"w{i}" for i in range(12))
    halves = [item[: item.index("w6")], item[item.index("w6") :]]
    clean = [*BLANK_TEXTS, *halves, item[: item.index("w9")], "same", "same"]
    contaminated = ["w0 " * 3_000_000 + item.upper(), item, item]
    docs_df = documents(
        spark, clean + contaminated, [0, 1, 2, 3, 4, None, 6, 6, 7, 6, None]
    )
    actual_df = decontaminate(docs_df, benchmark(spark, [(None, item)]))
    assert actual_df.columns == docs_df.columns
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        documents(spark, clean, [0, 1, 2, 3, 4, None, 6, 6])
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, ["a b"])
    benchmark_df = benchmark(spark, [(1, "a b")])
    assert find_overlaps(docs_df, benchmark(spark, [])).collect() == [(0, 2, 0, [])]
    assert find_overlaps(documents(spark, []), benchmark_df).collect() == []
