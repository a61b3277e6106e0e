"""Probability calibration metrics and recalibration by isotonic regression."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import LABEL
from bounceback.operators.asof import asof_join


def calibration_table(scores_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean score, observed rate and Brier score per model and score bin."""
    proba = F.col("proba")
    score_bin = F.least(F.floor(proba * n_bins), F.lit(n_bins - 1)).cast("int")
    return scores_df.groupBy("model", score_bin.alias("bin")).agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("positives"),
        F.avg(proba).alias("mean_proba"),
        F.avg(LABEL).alias("observed_rate"),
        F.avg((proba - F.col(LABEL)) ** 2).alias("brier"),
    )


def count_outcomes_by_score(scores_df: DataFrame) -> DataFrame:
    """Count the rows (``n``) and ``positives`` per model and distinct score."""
    return scores_df.groupBy("model", "proba").agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("positives")
    )


def fit_calibration(outcomes_df: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model to the output of ``count_outcomes_by_score``.

    Returns a step function in which each row gives the ``calibrated`` probability for scores from
    ``from_proba`` up to the next step. Adjacent violators can be pooled in any order, so each range
    partition is pooled independently and a second pass pools across partitions. Only the pooled
    steps reach that pass, and their number grows roughly with the cube root of a partition's
    sample count.
    """
    sort_keys = ("model", "proba")
    steps_df = outcomes_df.select(*sort_keys, "n", "positives").repartitionByRange(
        *sort_keys
    )
    steps_df = steps_df.sortWithinPartitions(*sort_keys).mapInArrow(
        _pool_adjacent_violators, steps_df.schema
    )
    steps_df = steps_df.repartition("model")
    steps_df = steps_df.sortWithinPartitions(*sort_keys).mapInArrow(
        _pool_adjacent_violators, steps_df.schema
    )
    rate = F.col("positives") / F.col("n")
    return steps_df.select(
        "model", F.col("proba").alias("from_proba"), rate.alias("calibrated")
    )


def apply_calibration(scores_df: DataFrame, steps_df: DataFrame) -> DataFrame:
    """Add ``calibrated`` by ``model`` and ``proba``. Scores below the first step use its value."""
    lower_bounds_df = steps_df.groupBy("model").agg(
        F.lit(float("-inf")).alias("from_proba"),
        F.min("calibrated").alias("calibrated"),
    )
    return asof_join(
        scores_df,
        steps_df.unionByName(lower_bounds_df),
        by=["model"],
        row_at=F.col("proba"),
        event_at=F.col("from_proba"),
        take={"calibrated": "calibrated"},
        spread=scores_df.columns,
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pool each sorted batch with the steps accumulated from the previous batches."""
    steps = []
    for batch in batches:
        steps = [_merge_violating_steps(pa.concat_batches([*steps, batch]))]
    yield from steps


def _merge_violating_steps(steps: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent steps until each model's rates are strictly increasing."""
    model_ids = (
        steps["model"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    counts = np.array([steps["n"].to_numpy(), steps["positives"].to_numpy()])
    start_indices = np.arange(steps.num_rows)
    while True:
        is_boundary = (np.diff(counts[1] / counts[0]) > 0) | (
            np.diff(model_ids[start_indices]) != 0
        )
        if is_boundary.all():
            return pa.record_batch(
                [*steps.take(start_indices).columns[:2], *counts], schema=steps.schema
            )
        run_starts = np.flatnonzero(np.append(True, is_boundary))
        start_indices = start_indices[run_starts]
        counts = np.add.reduceat(counts, run_starts, axis=1)
