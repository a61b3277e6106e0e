"""Exact ranking metrics for readmission scores.

Cases are first aggregated to one row per group and distinct score, so ties add no cost and are
never broken. Every metric is then derived from cumulative counts over those rows. MLlib's evaluator
is unsuitable: it bins scores, does not support groups, and interpolates the precision-recall curve.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, THRESHOLD
from bounceback.functions.numbers import floor_div, ratio_or_null
from bounceback.operators.ordered import add_running_aggregates, inclusive, whole
from bounceback.sources.scratch import materialize_if_large


def class_counts() -> list[Column]:
    """Return aggregate expressions that count the positive and negative cases."""
    return [
        F.count_if(F.col(LABEL) == 1).alias("pos"),
        F.count_if(F.col(LABEL) == 0).alias("neg"),
    ]


def count_by_score(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``pos`` and ``neg`` cases per group and distinct score."""
    return materialize_if_large(cases.groupBy(*by, "proba").agg(*class_counts()))


def cumulative_counts_by_score(cases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``tp`` and ``fp`` per threshold, with the group's ``positives`` and ``negatives``."""
    return add_running_aggregates(
        count_by_score(cases, by).withColumn("_falling", -F.col("proba")),
        by,
        order=["_falling"],
        tp=inclusive(F.sum, "pos"),
        fp=inclusive(F.sum, "neg"),
        positives=whole(F.sum, "pos"),
        negatives=whole(F.sum, "neg"),
    ).drop("_falling")


def area_under_roc() -> Column:
    """Aggregate cumulative counts into ROC-AUC, the chance that a positive outscores a negative.

    Ties count as half, and the result is null unless both classes are present. Pairs are counted
    as doubles, since their number can overflow a bigint.
    """
    concordant_pairs = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    return ratio_or_null(concordant_pairs, F.sum("pos").cast("double") * F.sum("neg"))


def precision_at_threshold() -> Column:
    """Return the fraction of positives among the cases scoring at or above the row's threshold."""
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def ranking_metrics(
    cases: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute each group's size, ROC-AUC, average precision and error counts at a threshold.

    The columns are ``n``, ``positives``, ``negatives``, ``positive_rate``, ``mean_proba``,
    ``roc_auc``, ``pr_auc`` (null without positives), ``missed`` (false negatives),
    ``false_alarms`` (false positives) and ``accuracy``.
    """
    pos = F.col("pos")
    neg = F.col("neg")
    is_predicted_positive = F.col("proba") >= threshold
    n = F.sum(pos + neg)
    false_negatives = F.sum(F.when(is_predicted_positive, 0).otherwise(pos))
    false_positives = F.sum(F.when(is_predicted_positive, neg).otherwise(0))
    return (
        cumulative_counts_by_score(cases, by)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            F.sum(pos).alias("positives"),
            F.sum(neg).alias("negatives"),
            (F.sum(pos) / n).alias("positive_rate"),
            (F.sum((pos + neg) * F.col("proba")) / n).alias("mean_proba"),
            area_under_roc().alias("roc_auc"),
            ratio_or_null(F.sum(pos * precision_at_threshold()), F.sum(pos)).alias(
                "pr_auc"
            ),
            false_negatives.alias("missed"),
            false_positives.alias("false_alarms"),
            ((n - false_negatives - false_positives) / n).alias("accuracy"),
        )
    )


def ranking_curves(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    return cumulative_counts_by_score(cases, by).select(
        *by,
        F.col("proba").alias("threshold"),
        "tp",
        "fp",
        ratio_or_null("tp", "positives").alias("tpr"),
        ratio_or_null("fp", "negatives").alias("fpr"),
        precision_at_threshold().alias("precision"),
    )


def decile_lift(cases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute lift and cumulative gain per decile, highest risk first, breaking ties by key."""
    ranked_df = add_running_aggregates(
        materialize_if_large(cases.select(*by, KEY, LABEL, "proba")).withColumn(
            "_falling", -F.col("proba")
        ),
        by,
        order=["_falling", KEY],
        rank=inclusive(F.sum, F.lit(1)),
        size=whole(F.sum, F.lit(1)),
    )
    decile = floor_div((F.col("rank") - 1) * 10, F.col("size")) + 1
    deciles_df = ranked_df.groupBy(*by, decile.cast("int").alias("decile")).agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("positives"),
        F.min("proba").alias("min_proba"),
    )
    group_window = Window.partitionBy(*by)
    total_positives = F.sum("positives").over(group_window)
    cumulative_positives = F.sum("positives").over(group_window.orderBy("decile"))
    base_rate = total_positives / F.sum("n").over(group_window)
    return deciles_df.withColumns(
        {
            "lift": ratio_or_null(F.col("positives") / F.col("n"), base_rate),
            "captured": ratio_or_null(cumulative_positives, total_positives),
        }
    )


def compare_with_baseline(
    scored_df: DataFrame, baseline: str = "logistic"
) -> DataFrame:
    """Compute each model's metrics and signed gains over a baseline, on admissions both scored.

    ``scored_df`` is the output of ``scored_admissions``.
    """
    baseline_position = F.array_position("scores.model", baseline).cast("int")
    paired_scores = F.when(F.col("model") == baseline, F.array("proba")).otherwise(
        F.array("proba", "baseline_proba")
    )
    paired_df = (
        scored_df.where(baseline_position > 0)
        .select(
            LABEL,
            F.get("scores.proba", baseline_position - 1).alias("baseline_proba"),
            F.inline("scores"),
        )
        .select("model", LABEL, F.posexplode(paired_scores).alias("side", "proba"))
    )

    def pivot_metric(side: int, metric: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(metric)))

    def compute_gain(metric: str) -> Column:
        return pivot_metric(0, metric) - F.coalesce(
            pivot_metric(1, metric), pivot_metric(0, metric)
        )

    return (
        ranking_metrics(paired_df, ["model", "side"])
        .groupBy("model")
        .agg(
            *[
                pivot_metric(0, metric).alias(metric)
                for metric in ("n", "roc_auc", "pr_auc")
            ],
            *[
                compute_gain(metric).alias(f"{metric}_gain")
                for metric in ("roc_auc", "pr_auc")
            ],
        )
    )


def best_model(metrics_df: DataFrame) -> DataFrame:
    """Return one row with the highest ROC-AUC and its model, ties by name; nulls if none exists."""
    top_model = F.min(F.struct(-F.col("roc_auc"), "model"))["model"]
    valid_df = metrics_df.where(F.col("roc_auc").isNotNull())
    return valid_df.agg(
        top_model.alias("best_model"), F.max("roc_auc").alias("best_roc_auc")
    )
