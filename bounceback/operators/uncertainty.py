"""Confidence intervals for ROC-AUC and significance tests for differences between models."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, MIN_GROUP_SIZE, SEED
from bounceback.functions.numbers import floor_div, ratio_or_null, zero_if_null
from bounceback.operators.ordered import exclusive, add_running_aggregates
from bounceback.operators.ranking import cumulative_counts_by_score
from bounceback.operators.skew import HotKeys, salted_join
from bounceback.sources.scratch import materialize_if_large

# Maximum number of distinct scores held in memory by one call of the resampling UDF.
_SEGMENT_SIZE = 50_000


def auc_differences(scored: DataFrame) -> DataFrame:
    """Run DeLong's paired test for each pair of models on their shared ``scored_admissions``.

    A case's *placement* is the fraction of the opposite class it is correctly ranked against, with
    ties counting as half. It is derived from cumulative counts, which avoids a cross join of cases.
    Placements are stored as doubled counts so that zero variance is exact. Model pairs that share
    fewer than two cases of either class are omitted.
    """
    pair_cols = ["model_a", "model_b"]
    with_placements = paired_scores = materialize_if_large(
        scored.withColumn("hash", F.hash(KEY))
        .select("hash", LABEL, "scores", F.inline("scores").alias("model_a", "a"))
        .select("hash", LABEL, "model_a", "a", F.inline("scores").alias("model_b", "b"))
        .where("model_a < model_b")
    )
    unpivoted = paired_scores.unpivot([*pair_cols, LABEL], ["a", "b"], "side", "proba")
    score_counts = cumulative_counts_by_score(unpivoted, [*pair_cols, "side"])
    placement_by_label = F.array(
        2 * F.col("tp") - F.col("pos"),
        2 * (F.col("negatives") - F.col("fp")) + F.col("neg"),
    )
    for side in ("a", "b"):
        placements = score_counts.where(F.col("side") == side).select(
            *pair_cols,
            F.col("proba").alias(side),
            placement_by_label.alias(f"placement_{side}"),
        )
        hot_scores = HotKeys.of(paired_scores, [*pair_cols, side])
        with_placements = salted_join(
            with_placements,
            placements,
            [*pair_cols, side],
            ["hash"],
            hot_keys=hot_scores,
        )

    placement_diff = F.get("placement_a", LABEL) - F.get("placement_b", LABEL)
    negatives, positives = (F.count_if(F.col(LABEL) == label) for label in (0, 1))

    def variance_of_mean(
        label: int, class_size: Column, other_class_size: Column
    ) -> Column:
        sample_variance = F.var_samp(F.when(F.col(LABEL) == label, placement_diff))
        return ratio_or_null(sample_variance, (2 * other_class_size) ** 2 * class_size)

    mean_diff = F.avg(F.when(F.col(LABEL) == 1, placement_diff))
    variance = variance_of_mean(1, positives, negatives) + variance_of_mean(
        0, negatives, positives
    )
    return (
        with_placements.groupBy(*pair_cols)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            ratio_or_null(mean_diff, 2 * negatives).alias("auc_difference"),
            F.sqrt(variance).alias("std_error"),
        )
        .where("positives >= 2 AND negatives >= 2")
        .withColumn("z", ratio_or_null("auc_difference", "std_error"))
    )


def bootstrap_auc(
    cases: DataFrame,
    by: Sequence[str],
    n_resamples: int = 200,
    min_cases: int = MIN_GROUP_SIZE,
    seed: int = SEED,
    stretch: int = _SEGMENT_SIZE,
) -> DataFrame:
    """Compute ROC-AUC, its bootstrap standard error and a 95% CI for each group with both classes.

    Uses the Poisson bootstrap: each case gets a Poisson(1) weight, so segments of the ranking
    (about ``stretch`` cases each) are resampled independently without replicating rows. Draws are
    seeded per group and segment, so they are reproducible across task retries and reruns.
    Single-class resamples are skipped.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts = (
        cumulative_counts_by_score(cases, by)
        .where((positives > 0) & (negatives > 0) & (positives + negatives >= min_cases))
        .withColumn("stretch", floor_div(F.col("tp") + F.col("fp") - 1, stretch))
        .withColumn("seed", F.xxhash64(*by, "stretch", F.lit(seed)))
        .select(*by, "stretch", "seed", "proba", "pos", "neg")
    )
    output_schema = score_counts.select(*by, "stretch").schema
    for name in ("resample", "pos", "neg", "wins"):
        output_schema.add(name, "double")

    def resample(segment: pa.Table) -> pa.Table:
        stats = _resample_segment(
            segment.sort_by([("proba", "descending")]), n_resamples
        )
        keys = segment.select([*by, "stretch"]).take(np.zeros(len(stats), np.int64))
        return pa.table([*keys.columns, *stats.T], names=output_schema.names)

    segment_stats = materialize_if_large(
        score_counts.groupBy(*by, "stretch").applyInArrow(resample, output_schema)
    )
    with_offsets = add_running_aggregates(
        segment_stats, [*by, "resample"], ["stretch"], above=exclusive(F.sum, "pos")
    )
    concordant_pairs = F.sum(F.col("wins") + zero_if_null("above") * F.col("neg"))
    auc_by_resample = with_offsets.groupBy(*by, "resample").agg(
        F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"),
        ratio_or_null(concordant_pairs, F.sum("pos") * F.sum("neg")).alias("roc_auc"),
    )
    is_original = F.col("resample") == 0
    resampled_auc = F.when(~is_original, F.col("roc_auc"))
    return auc_by_resample.groupBy(*by).agg(
        *[
            F.max(F.when(is_original, F.col(name))).alias(name)
            for name in ("n", "roc_auc")
        ],
        F.stddev_samp(resampled_auc).alias("std_error"),
        F.percentile(resampled_auc, 0.025).alias("ci_low"),
        F.percentile(resampled_auc, 0.975).alias("ci_high"),
    )


def _resample_segment(score_counts: pa.Table, n_resamples: int) -> np.ndarray:
    """Return rows of (resample, positives, negatives, concordant pairs); row 0 is the original."""
    counts = np.stack([score_counts["pos"].to_numpy(), score_counts["neg"].to_numpy()])
    # Adjacent scores that contain only the same class rank equivalently, so merge them into one draw.
    class_sign = np.sign(counts[0]) - np.sign(counts[1])
    run_starts = np.flatnonzero(
        (class_sign == 0) | (np.diff(class_sign, prepend=0) != 0)
    )
    counts = np.add.reduceat(counts, run_starts, axis=1)
    rng = np.random.default_rng(score_counts["seed"][0].as_py() % 2**64)
    stats = np.empty((n_resamples + 1, 4))
    for i in range(n_resamples + 1):
        pos, neg = rng.poisson(counts) if i else counts
        stats[i] = i, pos.sum(), neg.sum(), (neg * (pos.cumsum() - pos / 2)).sum()
    return stats
