"""Inverted index and candidate generation for a Jaccard similarity join.

Each set is sorted by a global shingle order, rarest first, and only its prefix is indexed. Any
order produces the same matches; this one keeps boilerplate out of the index.

Sets with the same minimum hash form a *family*. Exact duplicates and most near-duplicates share a
family, and the index stores families rather than sets, so a million near-duplicates produce only a
few entries.
"""

from collections.abc import Iterator
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bounceback.llm.arrays import (
    to_list_array,
    to_struct_array,
    bounded_slices,
    mix64,
    counts_to_offsets,
    is_run_start,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)
from bounceback.llm.broadcasts import broadcast_object
from bounceback.llm.shingles import ShingleSimilarity, lookup_sorted
from bounceback.llm.texts import map_texts, map_text_partitions
from bounceback.sources.scratch import cached, materialize

# Two 64-bit digests that together identify a shingle set.
FINGERPRINT_COLUMNS = ["digest", "second_digest"]

# Maximum number of frequent shingles moved to the end of the order. Bounds the broadcast size.
MAX_COMMON_SHINGLES = 1 << 20
_MIN_REPEATS = 4
_LEVELS_PER_DOUBLING = 8
_CHUNKS_PER_COUNT_BATCH = 12

# Longer posting lists are split into segments, so each segment pair (tile) can run in its own task.
SEGMENT_ENTRIES = 512
_PAIR_BATCH_SIZE = 1 << 20

_SUMMARY_SCHEMA = """struct<
    size: bigint, digest: bigint, second_digest: bigint, family: bigint,
    rare_prefix: array<bigint>, n_rare: bigint, common_prefix: array<bigint>
>"""
_MATCHES_SCHEMA = "family bigint, other_family bigint, matches bigint, needed bigint"


class _FrequentShingles(NamedTuple):
    """Frequent shingles in ascending order, with their observed repeat counts."""

    shingles: np.ndarray
    counts: np.ndarray


def summarize_shingle_sets(
    documents: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, and set size, fingerprint, family and prefix."""
    frequent = broadcast_object(
        documents.sparkSession, _count_frequent_shingles(documents, similarity)
    )
    summary = map_texts(
        lambda texts: _compute_summaries(texts, similarity, frequent.value),
        "text",
        _SUMMARY_SCHEMA,
    )
    summaries = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), summary.alias("set")
    )
    return materialize(summaries.select("doc_id", "text_hash", "set.*"))


def find_candidate_family_pairs(
    summaries: DataFrame,
    similarity: ShingleSimilarity,
    segment_entries: int = SEGMENT_ENTRIES,
) -> DataFrame:
    """Return the pairs ``family`` < ``other_family`` that may contain similar sets."""
    entries = materialize(_build_prefix_index(summaries))
    shared_shingles = (
        entries.groupBy("shingle")
        .agg(
            F.ceil(F.count("*") / segment_entries).alias("segments"),
            (F.min("family") < F.max("family")).alias("is_shared"),
        )
        .where("is_shared")
    )
    segment = F.pmod(F.xxhash64("family", "size"), F.col("segments"))
    tile = F.least(segment, "partner") * F.col("segments") + F.greatest(
        segment, "partner"
    )
    return (
        entries.join(shared_shingles, "shingle")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
        .select("shingle", tile.alias("tile"), "size", "position", "family")
        .repartition("shingle", "tile")
        .sortWithinPartitions("shingle", "tile", "size", "position")
        .mapInArrow(lambda batches: _probe_index(batches, similarity), _MATCHES_SCHEMA)
        .groupBy("family", "other_family")
        .agg((F.sum("matches") >= F.min("needed")).alias("may_link"))
        .where("may_link")
        .drop("may_link")
    )


def find_dissimilar_sets(
    summaries: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Return the fingerprints of sets that share most shingles but cannot match each other.

    Pages generated from one template are a typical case. All their rare shingles are in their
    prefixes, and each has too many unique shingles to be the smaller set of a similar pair.
    """
    templated = summaries.where("size(common_prefix) > 0")
    rare_shingles = templated.select(
        *FINGERPRINT_COLUMNS, "size", F.explode("rare_prefix").alias("shingle")
    )
    set_aggs = [F.min(name).alias(name) for name in (*FINGERPRINT_COLUMNS, "size")]
    unique_shingles = (
        rare_shingles.groupBy("shingle")
        .agg(*set_aggs, F.max("digest").alias("last"))
        .where("digest = last")
    )
    percent = similarity.percent
    is_dissimilar = F.col("count") * (100 + percent) > F.col("size") * (100 - percent)
    return (
        unique_shingles.groupBy(*FINGERPRINT_COLUMNS, "size")
        .count()
        .where(is_dissimilar)
        .select(*FINGERPRINT_COLUMNS)
    )


def _count_frequent_shingles(
    documents: DataFrame, similarity: ShingleSimilarity
) -> _FrequentShingles:
    """Count shingles that repeat within a batch of chunks, and sum the counts over all batches."""

    def count_repeats(partition: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
        shingle_chunks = (similarity.sets(texts)[0] for texts in partition)
        for first_chunk in shingle_chunks:
            shingles = np.concatenate(
                [first_chunk, *islice(shingle_chunks, _CHUNKS_PER_COUNT_BATCH - 1)]
            )
            shingles.sort()
            repeated, counts = np.unique(
                shingles[~is_run_start(shingles)], return_counts=True
            )
            yield pa.record_batch({"shingle": repeated, "count": counts + 1})

    repeat_counts = (
        map_text_partitions(count_repeats, documents, "shingle bigint, count bigint")
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= _MIN_REPEATS)
    )
    level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
    with cached(repeat_counts) as cached_counts:
        histogram = sorted(
            cached_counts.groupBy(level.alias("level")).count().collect(), reverse=True
        )
        within_limit = (
            np.cumsum([n_shingles for _, n_shingles in histogram])
            <= MAX_COMMON_SHINGLES
        )
        most_frequent = cached_counts.where(
            level.isin([row.level for row in compress(histogram, within_limit)])
        )
        table = most_frequent.toArrow().sort_by("shingle")
    return _FrequentShingles(table["shingle"].to_numpy(), table["count"].to_numpy())


def _compute_summaries(
    texts: pa.Array, similarity: ShingleSimilarity, frequent: _FrequentShingles
) -> pa.Array:
    shingles, sizes = similarity.sets(texts)
    offsets = counts_to_offsets(sizes)
    indices, is_common = lookup_sorted(shingles, frequent.shingles)
    n_common = row_sums(is_common, offsets)
    n_rare = sizes - n_common
    frequency_order = np.lexsort(
        (frequent.counts[indices[is_common]], counts_to_row_indices(n_common))
    )
    rare = shingles[~is_common]
    common = shingles[is_common][frequency_order]
    rare_starts = counts_to_offsets(n_rare)[:-1]
    common_starts = counts_to_offsets(n_common)[:-1]
    rare_length = np.minimum(similarity.prefix_length(sizes), n_rare)
    common_length = similarity.prefix_length(sizes) - rare_length

    # A set of mostly common shingles is one of many near-duplicates, and its few rare shingles are
    # its own edits. Derive its family from the rarer half of the common ones to exclude boilerplate.
    family = np.full(len(sizes), np.iinfo(np.int64).max)
    is_rare_prefix = (common_length == 0) & (sizes > 0)
    family[is_rare_prefix] = rare[rare_starts[is_rare_prefix]]
    half_length = np.where(common_length > 0, (n_common + 1) // 2, 0)
    np.minimum.at(
        family,
        counts_to_row_indices(half_length),
        common[concat_ranges(common_starts, half_length)],
    )
    return to_struct_array(
        size=sizes,
        digest=row_sums(shingles, offsets),
        second_digest=row_sums(mix64(shingles.view(np.uint64)), offsets).view(np.int64),
        family=family,
        rare_prefix=to_list_array(
            rare[concat_ranges(rare_starts, rare_length)], rare_length
        ),
        n_rare=n_rare,
        common_prefix=to_list_array(
            common[concat_ranges(common_starts, common_length)], common_length
        ),
    )


def _build_prefix_index(summaries: DataFrame) -> DataFrame:
    """Return the minimum position of each prefix shingle per family and set size.

    Posting lists of rare shingles are short, and nearly all are dropped immediately because they
    contain a single family. Those of common shingles are pre-aggregated instead, so that duplicates
    are never shuffled to the same task.
    """
    shingle_window = Window.partitionBy("shingle")
    rare_entries = (
        summaries.select(
            "family", "size", F.posexplode("rare_prefix").alias("position", "shingle")
        )
        .withColumn(
            "is_shared",
            F.min("family").over(shingle_window) < F.max("family").over(shingle_window),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    common_entries = summaries.select(
        "family",
        "size",
        "n_rare",
        F.posexplode("common_prefix").alias("position", "shingle"),
    ).selectExpr("family", "size", "n_rare + position as position", "shingle")
    grouped = rare_entries.unionByName(common_entries).groupBy(
        "shingle", "family", "size"
    )
    return grouped.agg(F.min("position").alias("position"))


def _probe_index(
    batches: Iterator[pa.RecordBatch], similarity: ShingleSimilarity
) -> Iterator[pa.RecordBatch]:
    """Yield, per family pair, the number of matching posting lists and the minimum required."""
    for shingle, tile, size, position, family in _rebatch_by_tile(batches):
        list_id = np.cumsum(is_run_start(shingle, tile))
        probe_idx, match_idx = similarity.probe_lists(list_id, size, position)
        matches = {
            "family": np.minimum(family[probe_idx], family[match_idx]),
            "other_family": np.maximum(family[probe_idx], family[match_idx]),
            "matches": list_id[probe_idx],
            "needed": similarity.least_matches(size[probe_idx], size[match_idx]),
        }
        yield from (
            pa.table(matches)
            .filter(family[probe_idx] != family[match_idx])
            .group_by(["family", "other_family"], use_threads=False)
            .aggregate([("matches", "count_distinct"), ("needed", "min")])
            .rename_columns(list(matches))
            .to_batches()
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted entries into columnar batches of whole tiles with a bounded pair count."""
    entries = np.zeros((5, 0), np.int64)
    for batch in batches:
        entries = np.hstack([entries, [values.to_numpy() for values in batch.columns]])
        tile_starts = np.flatnonzero(is_run_start(*entries[:2]))
        for tile_slice in bounded_slices(np.diff(tile_starts) ** 2, _PAIR_BATCH_SIZE):
            yield entries[
                :, tile_starts[tile_slice.start] : tile_starts[tile_slice.stop]
            ]
        entries = entries[:, tile_starts.max(initial=0) :]
    yield entries
