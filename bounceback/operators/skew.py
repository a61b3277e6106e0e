"""Hot key detection and salted joins for skewed data.

The rows of a hot key are split into *slices*, each a small fraction of one task's target size.
Hot keys are detected by sampling, which affects only task balance, never results. The sample is
sized for at most ``MAX_SLICES`` slices regardless of table size, which bounds the data collected
or broadcast here and in ``ordered``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bounceback.functions.columns import backticked
from bounceback.operators.reshape import join_null_safe
from bounceback.sources.scratch import materialize
from bounceback.sources.sizing import (
    SKEWED_GROUP_ROWS,
    is_small,
    get_shuffle_partitions,
)
from bounceback.sources.tables import collect_bounded

MAX_SLICES = 65_536
_SLICES_PER_TASK = 16
_SAMPLES_PER_SLICE = 16

# A key that spans fewer slices than this is too small to overload a task.
_MIN_SLICES = 4

# Expected rows retained for the smallest hot key when downsampling before the row count is known.
_DOWNSAMPLED_HOT_ROWS = 128 * _SAMPLES_PER_SLICE

_MAX_LITERAL_KEYS = 8


class SkewSample(NamedTuple):
    """A sample with ``per_slice`` rows per slice. Keys with over ``per_hot_key`` rows are hot."""

    rows: DataFrame
    per_slice: int
    per_hot_key: float


def sample_for_skew(rows: DataFrame, one_pass: Sequence[str] = ()) -> SkewSample | None:
    """Sample the input for skew detection, or return None if it is too small to have a hot key.

    Counting and sampling scan the input twice, unless ``one_pass`` lists the columns the sample
    needs. In that case a downsampled projection of those columns is materialized, and is counted
    and sampled instead.
    """
    if is_small(rows):
        return None
    spark = rows.sparkSession
    skew_threshold = SKEWED_GROUP_ROWS.of(spark)
    per_slice = min(_SAMPLES_PER_SLICE, skew_threshold)
    if one_pass:
        downsample_rate = min(_DOWNSAMPLED_HOT_ROWS / skew_threshold, 1.0)
        observation = Observation()
        downsampled = rows.select(*one_pass).sample(downsample_rate, seed=1)
        rows = materialize(downsampled.observe(observation, F.count("*").alias("rows")))
        n_rows = observation.get["rows"]
        skew_threshold = skew_threshold * downsample_rate
    else:
        n_rows = rows.count()
    if n_rows <= skew_threshold:
        return None
    n_slices = min(get_shuffle_partitions(spark) * _SLICES_PER_TASK, MAX_SLICES)
    sample_rate = min(n_slices * per_slice / n_rows, 1.0)
    per_hot_key = max(skew_threshold * sample_rate, _MIN_SLICES * per_slice)
    return SkewSample(rows.sample(sample_rate, seed=0), per_slice, per_hot_key)


def collect_hot_keys(hot_keys: DataFrame) -> pa.Table | None:
    """Collect a sample's hot keys to the driver, one row per key; return None if there are none."""
    collected = collect_bounded(hot_keys, MAX_SLICES, "hot keys")
    return collected if collected.num_rows else None


def mark_hot_rows(rows: DataFrame, hot_keys: pa.Table, on: Sequence[str]) -> DataFrame:
    """Left join the non-key columns from ``collect_hot_keys``; they are null for non-hot keys."""
    hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys))
    return join_null_safe(rows, hot_keys_df, on, "left")


class HotKeys(NamedTuple):
    """A table of hot keys: the key columns, then the ``_salts`` count. None if no key is hot."""

    table: pa.Table | None

    @classmethod
    def of(
        cls, rows: DataFrame, on: Sequence[str], one_pass: bool = False
    ) -> "HotKeys":
        """Detect hot keys by sampling. Large inputs are scanned twice, or once with ``one_pass``."""
        sample = sample_for_skew(rows, on if one_pass else ())
        if sample is None:
            return cls(None)
        hot_keys = (
            sample.rows.groupBy(*on).count().where(F.col("count") > sample.per_hot_key)
        )
        salt_count = F.ceil(F.col("count") / sample.per_slice).alias("_salts")
        return cls(collect_hot_keys(hot_keys.select(*on, salt_count)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Inner, left or semi join to a lookup table, salting the hot join keys.

    ``lookup`` may have any number of keys but should have few rows per key. The rows of a hot key
    are distributed across tasks by a hash of the ``spread`` columns, which should have high
    cardinality within the key. Only the lookup rows of hot keys are replicated. If ``rows`` is
    expensive to sample, pass ``hot_keys`` from a scan with the same keys. Spark decides whether to
    broadcast.
    """
    (hot_key_table,) = hot_keys or HotKeys.of(rows, on)
    if hot_key_table is None:
        return rows.join(lookup, list(on), how)
    hot_key_table = hot_key_table.rename_columns([*on, "_salts"])
    salt_count = F.coalesce("_salts", F.lit(1))
    salted_rows = _add_salt_counts(rows, hot_key_table, on).select(
        *map(backticked, rows.columns),
        F.pmod(F.xxhash64(*spread), salt_count).alias("_salt"),
    )
    replicated_lookup = _add_salt_counts(lookup, hot_key_table, on).select(
        *map(backticked, lookup.columns),
        F.explode(F.sequence(F.lit(0), salt_count - 1)).alias("_salt"),
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _add_salt_counts(
    rows: DataFrame, hot_keys: pa.Table, on: Sequence[str]
) -> DataFrame:
    """Add ``_salts``. A few hot ids, e.g. the placeholder patient, are inlined to avoid a broadcast."""
    if (
        len(on) > 1
        or hot_keys.num_rows > _MAX_LITERAL_KEYS
        or hot_keys[0].type != pa.string()
    ):
        return mark_hot_rows(rows, hot_keys, on)
    key_salt_counts = zip(*hot_keys.to_pydict().values(), strict=True)
    branches = [
        F.when(F.col(on[0]).eqNullSafe(key), salt_count)
        for key, salt_count in key_salt_counts
    ]
    return rows.withColumn("_salts", F.coalesce(*branches))
