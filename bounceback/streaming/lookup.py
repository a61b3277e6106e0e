"""Bucketed lookup table that prunes partitions based on the keys in each micro-batch."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.numbers import floor_div
from bounceback.operators.reshape import union_all
from bounceback.operators.skew import salted_join
from bounceback.sources import folders, schemas
from bounceback.sources.batches import append_batch
from bounceback.sources.scratch import materialize_if_large, new_temp_path
from bounceback.sources.sizing import BUCKET_ROWS, fits_broadcast, is_small
from bounceback.sources.tables import create_small_df

# Number of equal-length runs that are compacted into one longer run.
FAN_IN = 8

# Approximate limit on partition directories per run, which bounds listing and collect costs.
MAX_PARTITION_DIRS = 65_536

# Consecutive periods per bitmap word. Each set bit marks a requested period.
_WORD_BITS = 64


class _Segment(NamedTuple):
    """A compacted run and its partition names, or an uncompacted batch if ``buckets`` is None."""

    path: str
    buckets: int | None = None
    cells: frozenset[str] = frozenset()


@dataclass(frozen=True)
class LookupTable:
    """Append-only table of numbered batches, queried by ``key`` and an optional integer ``period``.

    As in an LSM tree, batches are compacted into *runs* of 1, 8, 64, ... batches, each partitioned
    by period and key hash bucket. Both the rewrites per row and the runs read per lookup are
    therefore logarithmic in the number of batches. The active runs are derived from the batch
    number, and an interrupted write is safe to retry. Superseded batches and runs are no longer
    read; deleting them is left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    columns: schemas.Columns
    key: str
    period: str | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "LookupTable":
        """Create a static lookup table, stored as batch 1 until the application exits."""
        table = cls(
            df.sparkSession, new_temp_path(df.sparkSession), dict(df.dtypes), key
        )
        table.append(df, 1)
        return table

    def append(self, df: DataFrame, number: int) -> DataFrame:
        """Write batch ``number``, which must follow ``number - 1``, and return the stored rows."""
        observation = Observation()
        batch_df = df.select(*self.columns).observe(observation, *self._extent())
        stored_df = append_batch(batch_df, self.path, number)
        run_length = _compaction_run_length(number)
        if (run_length > 1 or not is_small(stored_df)) and self._buckets(
            number
        ) is None:
            prior_segments = self._parts(after=number - run_length, through=number - 1)
            run_df = union_all([stored_df, *self._runs(prior_segments)])
            stats = (
                run_df.select(*self._extent()).first().asDict()
                if prior_segments
                else observation.get
            )
            self._write_run(run_df, number, **stats)
        return stored_df

    def matching(self, lookup_df: DataFrame, through: int = 1) -> DataFrame:
        """Return rows from batches 1 to ``through`` that match ``lookup_df`` on key and period."""
        if not through:
            return create_small_df(self.spark, [], self.columns)
        if self.period:
            return self._in_periods(lookup_df, through)
        keys = lookup_df.select(self.key)
        candidates = union_all(self._runs(self._parts(0, through), keys))
        return self._join(
            candidates,
            keys if is_small(candidates) else keys.distinct(),
            [self.key],
            "semi",
        )

    def _in_periods(self, lookup_df: DataFrame, through: int) -> DataFrame:
        """Look up rows by key and period.

        A key is requested in many adjacent periods, so these are packed into bitmaps before any
        shuffle.
        """
        segments = self._parts(0, through)
        if all(segment.buckets for segment in segments):
            lookup_df = lookup_df.where(
                F.col(self.period).isin(_parse_partition_periods(segments))
            )
        word_index = floor_div(self.period, _WORD_BITS).alias("_word")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), self._place())
        bitmaps = materialize_if_large(
            lookup_df.groupBy(self.key, word_index).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )
        candidates = union_all(self._runs(segments, bitmaps)).withColumn(
            "_word", word_index
        )
        joined_df = self._join(candidates, bitmaps, [self.key, "_word"], "inner")
        return joined_df.where(self._is_wanted()).select(*self.columns)

    def _join(
        self, candidates: DataFrame, lookup_df: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        if is_small(candidates):
            return candidates.join(lookup_df, on, how)
        if fits_broadcast(lookup_df):
            return candidates.join(F.broadcast(lookup_df), on, how)
        return salted_join(
            candidates, lookup_df, on, spread=list(self.columns), how=how
        )

    def _place(self) -> Column:
        return F.pmod(self.period, F.lit(_WORD_BITS)).cast("int")

    def _is_wanted(self) -> Column:
        return F.bit_get("_bits", self._place()) == 1

    def _wanted_cells(self, lookup_df: DataFrame, n_buckets: int) -> DataFrame:
        """Map lookup keys and any period bitmaps to partition directories, in column ``name``."""
        partitions_df = lookup_df.withColumn("_bucket", self._bucket(n_buckets))
        if self.period:
            first_period = F.col("_word") * _WORD_BITS
            partitions_df = (
                partitions_df.groupBy("_bucket", "_word")
                .agg(F.bit_or("_bits").alias("_bits"))
                .withColumn(
                    self.period,
                    F.explode(F.sequence(first_period, first_period + _WORD_BITS - 1)),
                )
                .where(self._is_wanted())
            )
        return partitions_df.select(
            F.concat(F.lit("cell="), self._cell(F.col("_bucket"))).alias("name")
        )

    def _parts(self, after: int, through: int) -> list[_Segment]:
        """List the runs and uncompacted batches covering batch numbers in ``(after, through]``."""
        segments = []
        while through > after:
            n_buckets = self._buckets(through)
            if n_buckets is None:
                segments.append(_Segment(f"{self.path}/batch={through}"))
                through -= 1
                continue
            run_path = f"{self._run_folder(through)}/buckets-{n_buckets}"
            partitions = [
                name
                for name in folders.list_directory(self.spark, run_path)
                if name.startswith("cell=")
            ]
            segments.append(_Segment(run_path, n_buckets, frozenset(partitions)))
            through -= _compaction_run_length(through)
        return segments

    def _runs(
        self, segments: list[_Segment], lookup_df: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """Yield an empty DataFrame, then each segment, using ``lookup_df`` to prune partitions."""
        reader = self.spark.read.schema(schemas.to_ddl(self.columns))
        yield create_small_df(self.spark, [], self.columns)
        yield from (
            reader.parquet(segment.path) for segment in segments if not segment.buckets
        )
        # Runs with the same bucket count share partition names, so prune them in a single pass.
        for n_buckets in sorted(
            {segment.buckets for segment in segments if segment.buckets}
        ):
            runs = [segment for segment in segments if segment.buckets == n_buckets]
            partitions = {name for run in runs for name in run.cells}
            if lookup_df is not None and len(partitions) > 1:
                matched_df = self._wanted_cells(lookup_df, n_buckets).where(
                    F.col("name").isin(partitions)
                )
                partitions = {row.name for row in matched_df.distinct().collect()}
            for run in runs:
                if names := sorted(partitions & run.cells):
                    yield reader.parquet(*[f"{run.path}/{name}" for name in names])

    def _extent(self) -> list[Column]:
        """Return the row and period count aggregates that determine a run's bucket count."""
        period = F.col(self.period) if self.period else F.lit(0)
        return [
            F.count("*").alias("size"),
            F.approx_count_distinct(period).alias("periods"),
        ]

    def _write_run(self, df: DataFrame, number: int, size: int, periods: int) -> None:
        target_partitions = min(size / BUCKET_ROWS.of(self.spark), MAX_PARTITION_DIRS)
        n_buckets = max(math.ceil(target_partitions / max(periods, 1)), 1)
        run_path = f"{self._run_folder(number)}/buckets-{n_buckets}"
        rebalanced_df = df.withColumn("cell", self._cell(self._bucket(n_buckets))).hint(
            "rebalance", "cell"
        )
        rebalanced_df.write.mode("overwrite").partitionBy("cell").parquet(run_path)

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(n_buckets))

    def _cell(self, bucket: Column) -> Column:
        return F.concat_ws("_", self.period or F.lit(0), bucket)

    def _buckets(self, number: int) -> int | None:
        """Return the bucket count of the committed run ending at batch ``number``, or None."""
        run_dir = self._run_folder(number)
        for name in folders.list_directory(self.spark, run_dir):
            if folders.is_committed(self.spark, f"{run_dir}/{name}"):
                return int(name.removeprefix("buckets-"))
        return None

    def _run_folder(self, number: int) -> str:
        return f"{self.path}/_runs/through-{number}"


def _parse_partition_periods(runs: list[_Segment]) -> set[int]:
    """Parse periods from ``cell=<period>_<bucket>`` directory names, which omit null periods."""
    names = {name.removeprefix("cell=") for run in runs for name in run.cells}
    return {int(name.split("_")[0]) for name in names if "_" in name}


def _compaction_run_length(number: int) -> int:
    """Return the largest power of ``FAN_IN`` that divides the batch number."""
    return 1 if number % FAN_IN else FAN_IN * _compaction_run_length(number // FAN_IN)
