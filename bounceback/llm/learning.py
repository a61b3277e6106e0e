"""Shared training utilities: a holdout split, bounded sampling and logistic regression."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName, column
from bounceback.functions.numbers import deterministic_uniform

_OVERSAMPLING_FACTOR = 2
_MAX_SAMPLE_TASKS = 64
_MAX_NEWTON_STEPS = 25
_NEWTON_TOLERANCE = 1e-3


def is_held_out(key: ColumnOrName) -> Column:
    """Flag the third of keys whose string form has CRC-32 mod 3 equal to 1. Nulls are false."""
    return (F.crc32(column(key).cast("string").cast("binary")) % 3).eqNullSafe(1)


def draw(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows by hash, pre-filtering to keep the shuffle small."""
    sample_key = deterministic_uniform(*df.columns)
    candidates = df.where(sample_key * df.count() < _OVERSAMPLING_FACTOR * size)
    return candidates.distinct().orderBy(sample_key, *df.columns).limit(size)


def join_sampled_rows(df: DataFrame, sampled_df: DataFrame, key: str) -> DataFrame:
    """Broadcast-join the result of ``draw`` to wide rows, then drop the join key.

    Only the minimum row per key (including null) is kept, so the sample size limit still holds.
    """
    sampled_keys = F.broadcast(sampled_df.withColumnRenamed(key, "_drawn"))
    joined = df.join(sampled_keys, F.col(key).eqNullSafe(F.col("_drawn"))).drop(
        "_drawn"
    )
    min_row = F.min(F.struct(*joined.drop(key).columns))
    return joined.groupBy(key).agg(min_row.alias("row")).select("row.*")


def deduplicate_and_repartition(sample: DataFrame) -> DataFrame:
    """Deduplicate a bounded sample and coalesce it to at most one partition per core."""
    num_partitions = min(
        sample.sparkSession.sparkContext.defaultParallelism, _MAX_SAMPLE_TASKS
    )
    return sample.distinct().coalesce(num_partitions)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-regularised logistic regression on a bounded sample. Targets may be soft labels."""
    weights = np.zeros(features.shape[1], features.dtype)
    targets = targets.astype(features.dtype)
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        scaled_features = features * np.sqrt(predicted * (1 - predicted))[:, None]
        hessian = scaled_features.T @ scaled_features + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predicted - targets) + penalty * weights
        )
        weights -= step
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            break
    return weights
