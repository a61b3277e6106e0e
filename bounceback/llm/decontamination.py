"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array for each shard and
binary-searches it for every suffix of every benchmark item. The documents are never shuffled.
Words are compared exactly, not by hash, after ASCII lowercasing.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import quoted
from bounceback.llm.arrays import (
    to_list_array,
    to_struct_array,
    bounded_slices,
    is_run_start,
    counts_to_row_indices,
    concat_ranges,
)
from bounceback.llm.broadcasts import broadcast_object
from bounceback.llm.suffix_array import STOP, SuffixArray
from bounceback.llm.texts import (
    CHUNK_BYTES,
    Words,
    byte_class,
    map_texts,
    sanitize_text,
)
from bounceback.sources.scratch import materialize

WINDOW_WORDS = 10

# Bytes of benchmark text to broadcast at a time. Larger benchmarks require additional passes.
BLOCK_BYTES = 32 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD_BYTES = byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)]
)

_OVERLAP_SCHEMA = """struct<
    n_words: bigint,
    spans: array<struct<start: bigint, end: bigint>>,
    matches: array<struct<item_id: {id_type}, item_start: bigint, start: bigint, length: bigint>>
>"""


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find where each document shares ``window`` consecutive words with a benchmark item.

    The benchmark must have ``item_id`` and ``text`` columns. Items shorter than the window must
    match in full, and items with no words never match. Positions are zero-based word offsets.
    Returns one row per document, with these columns:

    - ``doc_id`` and ``n_words``;
    - ``n_hit``, the number of words covered by any match;
    - ``matches``, the longest exact match for each matching item (the earliest on a tie), as
      ``item_id``, ``item_start``, ``start`` and ``length``. Duplicate items count once, and items
      with a null ID are reported like any other.
    """
    overlaps_df = _search_benchmark_blocks(
        documents, F.col("doc_id"), benchmark, window, block_bytes
    )
    return overlaps_df.select(
        F.col("carried").alias("doc_id"),
        "overlap.n_words",
        _count_covered_words(F.col("overlap.spans")).alias("n_hit"),
        F.array_sort("overlap.matches").alias("matches"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents for which ``find_overlaps`` finds no match, preserving all columns."""
    row_struct = F.struct(*map(quoted, documents.columns))
    overlaps_df = _search_benchmark_blocks(
        documents, row_struct, benchmark, window, block_bytes
    )
    return overlaps_df.where(F.size("overlap.matches") == 0).select("carried.*")


class _Items(NamedTuple):
    """A benchmark block encoded as word IDs, along with the suffixes to search for."""

    ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    longest: int
    suffix_item: np.ndarray
    suffix_offset: np.ndarray
    suffix_start: np.ndarray
    suffix_least: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Items":
        texts = block["text"].combine_chunks().cast(pa.string())
        words = Words.of(pc.ascii_lower(texts), _WORD_BYTES)
        vocabulary = words.strings().unique()
        word_ids, text_offsets = _encode_words(words, vocabulary)
        min_lengths = np.clip(words.counts, 1, window)
        suffix_counts = words.counts - min_lengths + 1
        item_idx = counts_to_row_indices(suffix_counts)
        offset = concat_ranges(0, suffix_counts)
        ids = block["item_id"].combine_chunks()
        max_length = words.counts.max(initial=0)
        starts = text_offsets[item_idx] + offset
        return cls(
            ids,
            vocabulary,
            word_ids,
            max_length,
            item_idx,
            offset,
            starts,
            min_lengths[item_idx],
        )


def _search_benchmark_blocks(
    documents: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Compute each document's ``overlap`` across all blocks, returning ``passthrough_col`` as ``carried``."""
    return_type = _OVERLAP_SCHEMA.format(id_type=dict(benchmark.dtypes)["item_id"])

    def build_overlap_column(block: pa.Table) -> Column:
        items = broadcast_object(documents.sparkSession, _Items.of(block, window))
        # Every shard is searched for the whole block, so size shards to keep the search cost from
        # dominating the indexing cost.
        shard_bytes = max(CHUNK_BYTES, block.nbytes // 2)
        return map_texts(
            lambda shard: _compute_overlaps(shard, items.value),
            "text",
            return_type,
            shard_bytes,
        )

    blocks = _blocks(benchmark, block_bytes)
    overlap = build_overlap_column(next(blocks))
    result_df = documents.select(
        passthrough_col.alias("carried"), "text", overlap.alias("overlap")
    )
    for block in blocks:
        accumulated, block_overlap = F.col("overlap"), build_overlap_column(block)
        merged_cols = [
            F.concat(accumulated[name], block_overlap[name]).alias(name)
            for name in ("spans", "matches")
        ]
        result_df = materialize(result_df).withColumn(
            "overlap", F.struct("overlap.n_words", *merged_cols)
        )
    return result_df


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more blocks of up to about ``block_bytes``."""
    items_df = benchmark.select(
        "item_id", sanitize_text("text").alias("text")
    ).distinct()
    (total_bytes,) = items_df.select(F.sum(F.octet_length("text") + 8)).first()
    num_blocks = (total_bytes or 0) // block_bytes + 1
    for block_idx in range(num_blocks):
        yield items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word IDs, with a ``STOP`` after each text, and the start offset of each text."""
    text_offsets = words.offsets + np.arange(len(words.offsets))
    word_ids = np.full(text_offsets[-1], STOP, np.int32)
    vocab_indices = (
        pc.index_in(words.strings(), vocabulary).fill_null(STOP - 1).to_numpy()
    )
    word_ids[concat_ranges(text_offsets[:-1], words.counts)] = vocab_indices + 1
    return word_ids, text_offsets


def _compute_overlaps(shard: pa.Array, items: _Items) -> pa.Array:
    words = Words.of(pc.ascii_lower(shard), _WORD_BYTES)
    word_ids, doc_offsets = _encode_words(words, items.vocabulary)
    index = SuffixArray.of(word_ids, items.longest)
    hits = index.search(items.words, items.suffix_start, items.suffix_least)

    def find_doc_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_offsets, positions, "right") - 1

    def group_by_document(
        doc_idx: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Array:
        return to_list_array(
            to_struct_array(**fields), np.bincount(doc_idx, minlength=len(shard))
        )

    match_ends = np.zeros(len(word_ids), np.int64)
    longest_matches = np.zeros((3, 0), np.int64)
    for batch in bounded_slices(hits.high - hits.low, _OCCURRENCE_BATCH_SIZE):
        counts = hits.high[batch] - hits.low[batch]
        position = index.suffixes[concat_ranges(hits.low[batch], counts)]
        suffix, length = np.repeat(
            [hits.pattern[batch], hits.length[batch]], counts, axis=1
        )
        np.maximum.at(match_ends, position, position + length)
        position, suffix, length = longest_matches = np.hstack(
            [longest_matches, [position, suffix, length]]
        )
        doc_idx, item_idx = find_doc_indices(position), items.suffix_item[suffix]
        order = np.lexsort((suffix, position, -length, item_idx, doc_idx))
        longest_matches = longest_matches[
            :, order[is_run_start(doc_idx[order], item_idx[order])]
        ]

    position, suffix, length = longest_matches
    doc_idx = find_doc_indices(position)
    matches = group_by_document(
        doc_idx,
        item_id=items.ids.take(items.suffix_item[suffix]),
        item_start=items.suffix_offset[suffix],
        start=position - doc_offsets[doc_idx],
        length=length,
    )
    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    doc_idx = find_doc_indices(starts)
    spans = group_by_document(
        doc_idx, start=starts - doc_offsets[doc_idx], end=ends - doc_offsets[doc_idx]
    )
    return to_struct_array(n_words=words.counts, spans=spans, matches=matches)


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the spans, since spans from different blocks may overlap."""

    def make_accumulator(word_count: Column, end: Column) -> Column:
        return F.struct(
            word_count.cast("bigint").alias("words"), end.cast("bigint").alias("end")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        return make_accumulator(acc.words + end - F.greatest(acc.end, span.start), end)

    return F.aggregate(
        F.array_sort(spans), make_accumulator(F.lit(0), F.lit(0)), merge_span
    ).words
