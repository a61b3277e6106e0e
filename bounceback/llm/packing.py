"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

Pieces of equal length are interchangeable, so the plan is computed from counts alone. It maps each
rank within a length to a slot, and the pieces are joined to the plan on length and rank.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.columns import quoted
from bounceback.sources.scratch import materialize
from bounceback.sources.tables import collect_bounded, create_small_df

# Each length is salted into slices before ranking, so a common length does not skew a single task.
_MIN_SLICE_ROWS = 256
_MAX_SLICES = 65_536


class SlotRange(NamedTuple):
    """Slots for the pieces of a given ``length`` whose rank is in ``[first_rank, end_rank)``.

    Consecutive sequences each hold ``per_sequence`` pieces, contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit-decreasing packing, processing each run of equally full sequences at once.

    Each length adds at most two new runs, and a run's free space at least halves whenever it takes
    as many pieces as fit. The plan therefore has ``O(capacity * log(capacity))`` rows, regardless
    of the number of pieces.
    """
    plan: list[SlotRange] = []
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_seq, n_seqs = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_space // length, count - rank)
            n_used = min(n_seqs, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += n_used * per_seq
            insort(runs, (free_space - per_seq * length, first_seq, n_used))
            if n_used < n_seqs:
                insort(runs, (free_space, first_seq + n_used, n_seqs - n_used))
    return plan


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` in it.

    Sequences are numbered from 0 and filled without gaps. The input requires ``doc_id``, ``piece``
    and a ``length`` from 1 to ``capacity``; any other length raises an error. Other columns are
    passed through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate
    rows and null ids get their own slots. The slots assigned to a piece id do not depend on the
    partitioning.
    """
    spark = pieces_df.sparkSession
    payload = F.struct(*map(quoted, pieces_df.drop("sequence_id", "offset").columns))
    staged_df = materialize(pieces_df.select("length", payload.alias("carried")))
    staged_df = staged_df.withColumn(
        "draw", F.xxhash64("carried.doc_id", "carried.piece")
    )
    histogram = _compute_length_histogram(staged_df, capacity)
    plan_schema = dict.fromkeys(SlotRange._fields, "bigint")
    plan_df = create_small_df(spark, plan_slots(histogram, capacity), plan_schema)
    return (
        _rank_within_length(staged_df, histogram)
        .join(F.broadcast(plan_df), "length")
        .where("rank >= first_rank and rank < end_rank")
        .selectExpr(
            "carried.*",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length as offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate ``pack_pieces`` output into one row per sequence.

    Each row holds the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces. Group
    size is bounded because a sequence cannot have more pieces than tokens.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(pieces_df: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).alias(
        "length"
    )
    counts = collect_bounded(
        pieces_df.groupBy(valid_length).count(), capacity + 1, "lengths"
    ).to_pydict()
    if None in counts["length"]:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    return dict(zip(counts["length"], counts["count"], strict=True))


def _rank_within_length(
    pieces_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` within each length.

    Both broadcast tables hold at most one row per slice.
    """
    rows_per_slice = max(_MIN_SLICE_ROWS, sum(histogram.values()) // _MAX_SLICES)
    num_slices_df = create_small_df(
        pieces_df.sparkSession,
        [(length, -(-count // rows_per_slice)) for length, count in histogram.items()],
        {"length": "bigint", "slices": "bigint"},
    )
    salted_df = pieces_df.join(F.broadcast(num_slices_df), "length")
    salted_df = salted_df.withColumn("slice", F.pmod("draw", "slices"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    counts_df = salted_df.groupBy("length", "slice").count()
    offsets_df = counts_df.select(
        "length", "slice", (running_total - F.col("count")).alias("earlier")
    )
    slice_window = Window.partitionBy("length", "slice").orderBy("draw")
    return (
        salted_df.withColumn("place", F.row_number().over(slice_window) - 1)
        .join(F.broadcast(offsets_df), ["length", "slice"])
        .select("length", "carried", (F.col("earlier") + F.col("place")).alias("rank"))
    )
