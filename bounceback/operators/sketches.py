"""Approximate aggregates from mergeable sketches, for tables too large to sort or deduplicate often."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.functions.numbers import ratio_or_null, ratio_or_zero
from bounceback.functions.times import utc_year
from bounceback.operators.ranking import (
    area_under_roc,
    class_counts,
    precision_at_threshold,
    ranking_metrics,
)
from bounceback.operators.reshape import join_null_safe
from bounceback.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Scores are binned by log-odds to preserve resolution near 0 and 1. For log-odds with standard
# deviation s, bin width w gives a ROC-AUC error bound of about w / (7s). A width of three times
# the error tolerance is therefore sufficient down to s = 0.45. It is capped at _MAX_BIN_WIDTH.
_MAX_BIN_WIDTH = 1 / 512
_BIN_WIDTH_PER_ERROR = 3
_MAX_LOG_ODDS = 30.0


def estimate_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Count encounters and estimate distinct patients per hospital and UTC year.

    One HyperLogLog sketch is built per hospital and year. Subtotals and the grand total merge
    those sketches and have null grouping keys.
    """
    yearly_sketches = (
        encounters.dropna(subset=["organization", "start_time"])
        .groupBy("organization", utc_year("start_time").alias("visit_year"))
        .agg(
            F.count("*").alias("encounters"),
            F.hll_sketch_agg("patient", _HLL_PRECISION).alias("sketch"),
        )
    )
    return yearly_sketches.cube("organization", "visit_year").agg(
        F.sum("encounters").alias("encounters"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
    )


def estimate_feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate the percentiles of each feature to within ``rank_error * n`` ranks."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            F.percentile_approx(F.col(name).cast("double"), fractions, accuracy).alias(
                "values"
            ),
        )
        for name in features
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
        .select("*", F.posexplode("values").alias("position", "quantile_value"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "position"))
        .select(*by, "feature", "pct", "n", "quantile_value")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find non-null values with a relative frequency of at least ``min_support``, in one pass.

    Each column uses a Misra-Gries sketch with an error below ``0.1 * min_support``, so there are
    no false negatives and no value below ``0.8 * min_support`` is reported.
    """
    report_threshold = 0.9 * min_support
    k = F.lit(math.ceil(2 / min_support))
    max_items_tracked = F.lit(math.ceil(40 / min_support))

    def build_sketch(name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k", F.col(name).cast("string"), k, max_items_tracked
        )
        return F.struct(F.lit(name).alias("column_name"), top_k.alias("top"))

    return (
        df.agg(
            F.count("*").alias("n_rows"),
            F.array(*map(build_sketch, columns)).alias("sketches"),
        )
        .select("n_rows", F.inline("sketches"))
        .select("n_rows", "column_name", F.inline("top"))
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= report_threshold * F.col("n_rows"))
        )
        .select("column_name", "item", F.col("count").alias("estimated_count"))
    )


def binned_ranking_metrics(
    cases: DataFrame,
    by: Sequence[str],
    roc_error: float = 0.002,
    pr_error: float = 0.01,
) -> DataFrame:
    """Estimate ROC-AUC and average precision per group, within the given absolute errors.

    Scores are binned into a histogram. The order within a bin is unknown, so the best and worst
    orderings bound each metric. Bin width scales with ``roc_error``, so one pass is enough at any
    tolerance. A group falls back to exact ranking only if its scores are so tightly clustered that
    the bounds still exceed the tolerance.
    """
    columns = [*by, "n", "positives", "roc_auc", "pr_auc"]
    bin_width = min(_BIN_WIDTH_PER_ERROR * roc_error, _MAX_BIN_WIDTH) or _MAX_BIN_WIDTH
    estimates = materialize(_estimate_metrics_with_bounds(cases, by, bin_width))
    within_tolerance = (F.col("roc_error") <= roc_error) & (
        F.col("pr_error") <= pr_error
    )
    fallback_groups = estimates.where(~within_tolerance).select(*by)
    if fallback_groups.isEmpty():
        return estimates.select(*columns)
    exact_metrics = ranking_metrics(join_null_safe(cases, fallback_groups, by), by)
    return (
        estimates.where(within_tolerance)
        .select(*columns)
        .unionByName(exact_metrics.select(*columns))
    )


def _estimate_metrics_with_bounds(
    cases: DataFrame, by: Sequence[str], bin_width: float
) -> DataFrame:
    epsilon = 1 / (1 + math.exp(_MAX_LOG_ODDS))
    clipped_proba = F.least(F.greatest("proba", F.lit(epsilon)), F.lit(1 - epsilon))
    score_bin = F.floor(F.log(clipped_proba / (1 - clipped_proba)) / bin_width)
    window = Window.partitionBy(*by).orderBy(F.desc("bin"))
    bins = (
        cases.groupBy(*by, score_bin.alias("bin"))
        .agg(*class_counts(), (F.min("proba") < F.max("proba")).alias("is_mixed"))
        .withColumns({"tp": F.sum("pos").over(window), "fp": F.sum("neg").over(window)})
    )
    pos, neg, tp, fp, is_mixed = map(F.col, ("pos", "neg", "tp", "fp", "is_mixed"))
    max_precision = F.when(is_mixed, ratio_or_zero(tp, tp + fp - neg)).otherwise(
        precision_at_threshold()
    )
    min_precision = F.when(is_mixed, (tp - pos + 1) / (tp - pos + 1 + fp)).otherwise(
        precision_at_threshold()
    )
    unordered_pairs = F.sum(F.when(is_mixed, pos.cast("double") * neg))
    return bins.groupBy(*by).agg(
        F.sum(pos + neg).alias("n"),
        F.sum(pos).alias("positives"),
        area_under_roc().alias("roc_auc"),
        ratio_or_null(
            F.sum(pos * (max_precision + min_precision) / 2), F.sum(pos)
        ).alias("pr_auc"),
        ratio_or_zero(unordered_pairs, 2.0 * F.sum(pos) * F.sum(neg)).alias(
            "roc_error"
        ),
        ratio_or_zero(
            F.sum(pos * (max_precision - min_precision) / 2), F.sum(pos)
        ).alias("pr_error"),
    )
