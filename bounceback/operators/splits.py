"""Train/test splits, cross-validation folds and class weights for labelled admissions.

All randomness comes from ``deterministic_uniform``, so the same input always gives the same split.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bounceback.definitions import (
    KEY,
    LABEL,
    MISSING_CATEGORIES,
    NUMERIC_FEATURES,
    SEED,
)
from bounceback.functions.columns import any_of
from bounceback.functions.numbers import ratio_or_null, deterministic_uniform
from bounceback.operators.ordered import add_running_aggregates, inclusive
from bounceback.sources.scratch import materialize_if_large

TEST_FRACTION = Fraction(1, 4)

_HISTOGRAM_BINS = 1024


def filter_labelled_rows(admissions: DataFrame) -> DataFrame:
    """Return the admissions with a non-null label."""
    return admissions.where(F.col(LABEL).isNotNull())


def prepare_training_rows(admissions: DataFrame) -> DataFrame:
    """Drop admissions with a missing label or numeric feature, and fill missing categories."""
    return (
        filter_labelled_rows(admissions)
        .dropna(subset=NUMERIC_FEATURES)
        .fillna(MISSING_CATEGORIES)
    )


def allocate_test_counts(
    sizes: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(test_fraction * n)`` test rows to classes by the largest remainder method.

    Ties go to the larger class, then the lower label.
    """
    n = sum(sizes.values())
    n_test = math.ceil(test_fraction * n)
    test_counts = {label: n_test * size // n for label, size in sizes.items()}
    ranked_labels = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % n), -sizes[label], label)
    )
    for label in ranked_labels[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return test_counts


def stratified_split(
    admissions: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` to the labelled rows, with exact test sizes from ``allocate_test_counts``.

    The rows with the lowest random draws in each class form the test set. Once each class's cutoff
    is known, rows are assigned by comparing against it, without a shuffle.
    """
    labelled_df = filter_labelled_rows(admissions)
    draw = deterministic_uniform(KEY, seed=seed)
    is_test = any_of(
        (F.col(LABEL) == cutoff[LABEL])
        & ((draw < cutoff.draw) | ((draw == cutoff.draw) & (F.col(KEY) <= cutoff[KEY])))
        for cutoff in _find_test_cutoffs(
            labelled_df.select(LABEL, KEY, draw.alias("draw")), test_fraction
        )
    )
    return labelled_df.withColumn("split", _split_name(is_test))


def _find_test_cutoffs(draws: DataFrame, test_fraction: Fraction) -> list[Row]:
    """Return the last test row of each class, ranking only the histogram bin that contains it."""
    binned = draws.withColumn("bin", F.floor(F.col("draw") * _HISTOGRAM_BINS))
    histogram = (
        binned.groupBy(LABEL, "bin").count().toArrow().to_pandas().sort_values("bin")
    )
    counts_by_class = histogram.groupby(LABEL)["count"]
    test_counts = allocate_test_counts(counts_by_class.sum().to_dict(), test_fraction)
    histogram["places_left"] = (
        histogram[LABEL].map(test_counts)
        - counts_by_class.cumsum()
        + histogram["count"]
    )
    cutoff_bins = histogram.query("0 < places_left <= count").to_dict("records")

    def matches_cutoff(column: str, field: str) -> Column:
        return any_of(
            (F.col(LABEL) == cutoff[LABEL]) & (F.col(column) == cutoff[field])
            for cutoff in cutoff_bins
        )

    candidates = materialize_if_large(binned.where(matches_cutoff("bin", "bin")))
    ranked = add_running_aggregates(
        candidates, [LABEL], ["draw", KEY], rank=inclusive(F.sum, F.lit(1))
    )
    return ranked.where(matches_cutoff("rank", "places_left")).collect()


def patient_split(
    admissions: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` to the labelled rows by patient, so no patient is in both train and test."""
    is_test = deterministic_uniform("patient_id", seed=seed) < float(test_fraction)
    return filter_labelled_rows(admissions).withColumn("split", _split_name(is_test))


def assign_patient_folds(
    admissions: DataFrame, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column, assigning all rows of a patient to the same fold."""
    fold = F.floor(deterministic_uniform("patient_id", seed=seed) * n_folds)
    return admissions.withColumn("fold", fold.cast("int"))


def split_summary(df: DataFrame) -> DataFrame:
    """Return the row count, positive count and positive rate of each split."""
    return df.groupBy("split").agg(
        F.count("*").alias("n"),
        F.sum(LABEL).alias("positives"),
        F.avg(LABEL).alias("positive_rate"),
    )


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the negative and positive row counts."""
    return tuple(
        df.agg(*[F.count_if(F.col(LABEL) == label) for label in (0, 1)]).first()
    )


def class_weights(negatives: int, positives: int) -> dict[str, Column]:
    """Return two weight columns, each of which gives both classes the same total weight.

    ``balanced_weight`` sums to the row count. ``positive_weight`` scales only the positives,
    leaving negatives at 1.
    """
    class_size = F.when(F.col(LABEL) == 1, positives).otherwise(negatives)
    return {
        "balanced_weight": ratio_or_null(
            F.lit((negatives + positives) / 2), class_size
        ),
        "positive_weight": ratio_or_null(F.lit(negatives), class_size),
    }


def _split_name(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")
