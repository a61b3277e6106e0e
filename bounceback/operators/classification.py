"""Binary classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import LABEL, THRESHOLD
from bounceback.functions.columns import ColumnOrName, column
from bounceback.functions.numbers import (
    as_flag,
    predict_at,
    ratio_or_null,
    ratio_or_zero,
)
from bounceback.operators.ranking import class_counts

# Maps each confusion matrix cell to its (label, prediction) pair.
_CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def confusion_counts(
    df: DataFrame, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group for 0/1 predictions. Supports streaming."""
    count_exprs = [
        F.count_if((F.col(LABEL) == label) & (column(predicted) == prediction)).alias(
            name
        )
        for name, (label, prediction) in _CONFUSION_CELLS.items()
    ]
    return df.groupBy(*by).agg(*count_exprs)


def confusion_metrics(*names: str) -> list[Column]:
    """Return the named metrics over ``confusion_counts``. Rates with a zero denominator are null."""
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    n = tp + fp + fn + tn
    counts = {"n": n, "actual_readmissions": tp + fn, "predicted_readmissions": tp + fp}
    rates = {
        "readmission_rate": (tp + fn, n),
        "selection_rate": (tp + fp, n),
        "accuracy": (tp + tn, n),
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "tpr": (tp, tp + fn),
        "fnr": (fn, tp + fn),
        "fpr": (fp, fp + tn),
        "tnr": (tn, fp + tn),
    }
    return [
        (counts[name] if name in counts else ratio_or_null(*rates[name])).alias(name)
        for name in names
    ]


def class_report(
    scores_df: DataFrame, by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and macro and weighted averages.

    Returns five rows per group, identified by ``entry``. Undefined ratios are 0, and accuracy is
    reported in the ``f1`` column.
    """
    tp, fp, fn, tn = map(F.col, _CONFUSION_CELLS)
    negatives, positives = tn + fp, tp + fn
    n = negatives + positives

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> list[Column]:
        return [
            ratio_or_zero(true_pos, true_pos + false_pos),
            ratio_or_zero(true_pos, true_pos + false_neg),
            ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        ]

    def build_entry(name: str, metrics: Sequence[Column], support: Column) -> Column:
        aliased_metrics = map(Column.alias, metrics, ("precision", "recall", "f1"))
        return F.struct(
            F.lit(name).alias("entry"), *aliased_metrics, support.alias("support")
        )

    neg_metrics = compute_class_metrics(tn, fn, fp)
    pos_metrics = compute_class_metrics(tp, fp, fn)
    metric_pairs = list(zip(neg_metrics, pos_metrics, strict=True))
    null_metric = F.lit(None).cast("double")
    entries = F.array(
        build_entry("0", neg_metrics, negatives),
        build_entry("1", pos_metrics, positives),
        build_entry(
            "accuracy", [null_metric, null_metric, ratio_or_zero(tp + tn, n)], n
        ),
        build_entry("macro avg", [(neg + pos) / 2 for neg, pos in metric_pairs], n),
        build_entry(
            "weighted avg",
            [
                ratio_or_zero(neg * negatives + pos * positives, n)
                for neg, pos in metric_pairs
            ],
            n,
        ),
    )
    counts_df = confusion_counts(scores_df, predict_at("proba", threshold), by)
    return counts_df.select(*by, F.inline(entries))


def threshold_sweep(scores_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, rates and net benefit at every threshold from 1% to 99%.

    Rows are first binned by the highest threshold they meet, so only the histogram (at most 101
    bins per group) is exploded across the thresholds.
    """
    proba = F.col("proba")
    rounded_pct = F.rint(proba * 100)
    max_threshold_pct = rounded_pct - as_flag(proba < rounded_pct / 100)
    histogram_df = scores_df.groupBy(*by, max_threshold_pct.alias("reached")).agg(
        *class_counts()
    )
    is_flagged = F.col("reached") >= F.col("threshold_pct")
    counts_df = (
        histogram_df.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99)))
        )
        .groupBy(*by, "threshold_pct")
        .agg(
            F.sum(F.col("pos") * as_flag(is_flagged)).alias("tp"),
            F.sum(F.col("neg") * as_flag(is_flagged)).alias("fp"),
            F.sum(F.col("pos") * as_flag(~is_flagged)).alias("fn"),
            F.sum(F.col("neg") * as_flag(~is_flagged)).alias("tn"),
        )
    )
    threshold = F.col("threshold_pct") / 100
    (n,) = confusion_metrics("n")
    net_benefit = (F.col("tp") - F.col("fp") * threshold / (1 - threshold)) / n
    return counts_df.select(
        "*",
        *confusion_metrics("precision", "recall", "f1"),
        net_benefit.alias("net_benefit")
    )
