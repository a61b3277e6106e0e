"""Size heuristics for choosing between execution plans. The choice never affects results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SizeThreshold(NamedTuple):
    """A size threshold that can be overridden with the Spark config key ``setting``."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Spark reads tables below this size in a single task. Results derived from them need no
# repartitioning either, and are faster to recompute than to materialize.
SMALL_INPUT_BYTES = SizeThreshold("spark.bounceback.smallInputBytes", 4 << 20)

# Maximum number of rows in an ordered group to process in a single task.
SKEWED_GROUP_ROWS = SizeThreshold("spark.bounceback.hotGroupRows", 250_000)

# Maximum measured size of a table to broadcast.
BROADCAST_BYTES = SizeThreshold("spark.bounceback.broadcastBytes", 32 << 20)

# Maximum size of a CSV file to read in a single task.
LONG_CSV_BYTES = SizeThreshold("spark.bounceback.longCsvBytes", 512 << 20)

# Target rows per partition directory in tables used for micro-batch key lookups.
BUCKET_ROWS = SizeThreshold("spark.bounceback.bucketRows", 1_000_000)

_ROW_GROUP_BYTES = 128 << 20
_MODEL_TASK_BYTES = 256 << 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
    )


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the largest source table from plan statistics, without running a job.

    Sources without size statistics are treated as very large.
    """
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether every source table is smaller than ``SMALL_INPUT_BYTES``."""
    return estimate_input_bytes(rows) < SMALL_INPUT_BYTES.of(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a filtered or aggregated DataFrame is small enough to broadcast.

    Spark only learns the size after shuffling both sides of a join, so it is measured up front.
    """
    (size_bytes,) = rows.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) < BROADCAST_BYTES.of(rows.sparkSession)


def broadcast_if_fits(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes ``fits_broadcast``."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Increase the parallelism of a table scan ahead of compute-heavy work.

    The table is repartitioned only if it has too few files or row groups to keep half the cores
    busy. Otherwise it is returned without a shuffle.
    """
    size_bytes = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(cores, size_bytes // _MODEL_TASK_BYTES)
    if target_partitions < 2 or size_bytes >= cores * _ROW_GROUP_BYTES:
        return df
    n_nonempty = (
        1 if is_small(df) else df.select(F.spark_partition_id()).distinct().count()
    )
    return (
        df if 2 * n_nonempty > target_partitions else df.repartition(target_partitions)
    )
