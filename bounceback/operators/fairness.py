"""Fairness metrics that compare model errors across patient subgroups.

The two audits are intentionally separate. ``bias_audit`` evaluates logged probabilities and
suppresses metrics for small groups. ``fairness_metrics`` evaluates a model's binary predictions
without suppression.
"""

from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import LABEL, MIN_GROUP_SIZE, THRESHOLD
from bounceback.functions.columns import ColumnOrName
from bounceback.functions.demographics import age_band
from bounceback.functions.numbers import (
    predict_at,
    ratio_or_null,
    ratio_or_zero,
    round3,
)
from bounceback.functions.times import utc_month
from bounceback.operators.classification import confusion_counts, confusion_metrics
from bounceback.operators.ranking import cumulative_counts_by_score, ranking_metrics
from bounceback.operators.reshape import SUBGROUP_COLUMNS, explode_subgroups

GENDER_AND_RACE = {"gender": "gender", "race": "race"}


def _explode_demographics(scored_df: DataFrame) -> DataFrame:
    return explode_subgroups(
        scored_df, {**GENDER_AND_RACE, "age_band": age_band("age_at_admit")}
    )


def _audit_metrics(
    min_group_size: int, ratio_fn: Callable[[str, str], Column]
) -> dict[str, Column]:
    """Build the audit metrics from ``ranking_metrics`` columns; null below ``min_group_size``."""
    metrics = {
        "positive_rate": F.col("positive_rate"),
        "roc_auc": F.col("roc_auc"),
        "false_negative_rate": ratio_fn("missed", "positives"),
        "false_positive_rate": ratio_fn("false_alarms", "negatives"),
    }
    return {
        name: F.when(F.col("n") >= min_group_size, value)
        for name, value in metrics.items()
    }


def bias_audit(
    scored_df: DataFrame,
    threshold: float = THRESHOLD,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Audit one model's scores by race, gender and age band, rounded to three decimal places.

    Groups smaller than ``min_group_size`` get null metrics and a note. An error rate with a zero
    denominator is 0.
    """
    note = f"sample too small (<{min_group_size}) for a reliable estimate"
    return ranking_metrics(
        _explode_demographics(scored_df), SUBGROUP_COLUMNS, threshold
    ).select(
        *SUBGROUP_COLUMNS,
        "n",
        *[
            round3(value).alias(name)
            for name, value in _audit_metrics(min_group_size, ratio_or_zero).items()
        ],
        F.when(F.col("n") < min_group_size, note).alias("note"),
    )


def intersectional_audit(
    scored_df: DataFrame,
    threshold: float = THRESHOLD,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Audit every model on each combination of gender, race and age band, without rounding."""
    group_keys = ["model", "gender", "race", "age_band"]
    valid_df = scored_df.withColumn("age_band", age_band("age_at_admit")).dropna(
        subset=group_keys
    )
    return ranking_metrics(valid_df, group_keys, threshold).select(
        *group_keys,
        "n",
        *[
            value.alias(name)
            for name, value in _audit_metrics(min_group_size, ratio_or_null).items()
        ],
    )


def fairness_metrics(
    predictions: DataFrame, dimensions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute counts and rates per subgroup from labelled rows with a 0/1 ``predicted`` column."""
    counts = confusion_counts(
        explode_subgroups(predictions, dimensions), "predicted", SUBGROUP_COLUMNS
    )
    count_metrics = ("n", "actual_readmissions", "predicted_readmissions")
    rate_metrics = (
        "readmission_rate",
        "accuracy",
        "precision",
        "tpr",
        "fnr",
        "fpr",
        "tnr",
    )
    return counts.select(
        *SUBGROUP_COLUMNS, *confusion_metrics(*count_metrics, *rate_metrics)
    )


def fairness_gaps(
    scored_df: DataFrame,
    threshold: float = THRESHOLD,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the selection rate, TPR and FPR gaps between groups, per model and dimension.

    Groups smaller than ``min_group_size`` are excluded.
    """
    prediction = predict_at("proba", threshold)
    group_metrics = (
        confusion_counts(
            _explode_demographics(scored_df), prediction, ["model", *SUBGROUP_COLUMNS]
        )
        .select(
            "model",
            "dimension",
            *confusion_metrics("n", "selection_rate", "tpr", "fpr"),
        )
        .where(F.col("n") >= min_group_size)
    )

    def gap(rate: str) -> Column:
        return F.max(rate) - F.min(rate)

    return group_metrics.groupBy("model", "dimension").agg(
        F.count("*").alias("n_groups"),
        gap("selection_rate").alias("selection_gap"),
        ratio_or_null(F.min("selection_rate"), F.max("selection_rate")).alias(
            "selection_ratio"
        ),
        gap("tpr").alias("tpr_gap"),
        gap("fpr").alias("fpr_gap"),
    )


def subgroup_calibration(
    scored_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compare observed and expected readmissions per model and subgroup, excluding small groups.

    If the ``ratio`` differs between groups, the same score does not mean the same risk for them.
    """
    return (
        _explode_demographics(scored_df)
        .groupBy("model", *SUBGROUP_COLUMNS)
        .agg(
            F.count("*").alias("n"),
            F.sum(LABEL).alias("observed"),
            F.sum("proba").alias("expected"),
            F.avg((F.col("proba") - F.col(LABEL)) ** 2).alias("brier"),
        )
        .where(F.col("n") >= min_group_size)
        .withColumn("ratio", ratio_or_null("observed", "expected"))
    )


def equal_opportunity_thresholds(
    scored_df: DataFrame, target_recall: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find the highest threshold reaching ``target_recall`` per model and gender or race group."""
    group_keys = ["model", *SUBGROUP_COLUMNS]

    def meets_target_recall(true_positives: Column) -> Column:
        return (
            true_positives * target_recall.denominator
            >= F.col("positives") * target_recall.numerator
        )

    return (
        cumulative_counts_by_score(
            explode_subgroups(scored_df, GENDER_AND_RACE), group_keys
        )
        .where(
            meets_target_recall(F.col("tp"))
            & ~meets_target_recall(F.col("tp") - F.col("pos"))
        )
        .select(
            *group_keys,
            (F.col("positives") + F.col("negatives")).alias("n"),
            F.col("proba").alias("threshold"),
            (F.col("tp") + F.col("fp")).alias("flagged"),
            ratio_or_null("tp", "positives").alias("tpr"),
            ratio_or_null("fp", "negatives").alias("fpr"),
        )
    )


def monthly_error_rates(
    scored_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute FNR and FPR per model, UTC scoring month and gender or race group. Works on streams."""
    subgroups_df = explode_subgroups(
        scored_df.withColumn("score_month", utc_month("scored_at")), GENDER_AND_RACE
    )
    group_keys = ["model", "score_month", *SUBGROUP_COLUMNS]
    counts = confusion_counts(subgroups_df, predict_at("proba", threshold), group_keys)
    return counts.select("*", *confusion_metrics("fnr", "fpr"))
