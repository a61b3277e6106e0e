"""Feature drift relative to a model's training period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.concurrency import run_concurrently
from bounceback.definitions import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from bounceback.functions.numbers import ratio_or_null
from bounceback.functions.times import utc_year
from bounceback.operators.quantiles import compute_deciles

# Lower bound on bin shares, which avoids log(0) for empty bins.
MIN_SHARE = 0.0001


def population_stability(admissions: DataFrame, first_year: int) -> DataFrame:
    """Compute the population stability index (PSI) per feature and UTC year from ``first_year`` on.

    The baseline is all earlier admissions. Numeric features are binned at its exact deciles,
    categorical features get one bin per value, and nulls always get a separate bin. The result is
    empty if there is no baseline.
    """
    # Group all baseline rows under the last baseline year.
    baseline_year = first_year - 1
    year = F.col("admit_year")
    dated_df = admissions.where(F.col("admit_time").isNotNull()).withColumn(
        "admit_year", F.greatest(utc_year("admit_time"), F.lit(baseline_year))
    )
    year_counts, bin_edges = run_concurrently(
        admissions.sparkSession,
        lambda: dict(dated_df.groupBy(year).count().collect()),
        lambda: compute_deciles(
            dated_df.where(year == baseline_year), NUMERIC_FEATURES
        ),
    )
    n_baseline = year_counts.pop(baseline_year, 0)
    comparison_years = F.arrays_zip(
        F.lit(list(year_counts)).cast("array<int>").alias("admit_year"),
        F.lit(list(year_counts.values())).cast("array<bigint>").alias("n"),
    )

    def bin_share(target_year: Column | int, total: Column | int) -> Column:
        return F.greatest(
            ratio_or_null(F.col("by_year")[target_year], F.lit(total)), F.lit(MIN_SHARE)
        )

    actual = bin_share(year, F.col("n"))
    expected = bin_share(baseline_year, n_baseline)
    bins = [
        _assign_bin(feature, bin_edges[feature]).alias(feature)
        for feature in NUMERIC_FEATURES
    ]
    return (
        dated_df.where(F.lit(n_baseline > 0))
        .select(year, *bins, *CATEGORICAL_FEATURES)
        .unpivot("admit_year", None, "feature", "bin")
        .groupBy("feature", "bin", year)
        .count()
        .groupBy("feature", "bin")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(year, "count"))).alias("by_year")
        )
        .select("feature", "by_year", F.inline(comparison_years))
        .groupBy("feature", year, "n")
        .agg(F.sum((actual - expected) * F.log(actual / expected)).alias("psi"))
    )


def _assign_bin(feature: str, bin_edges: Sequence[float]) -> Column:
    """Return the bin index (number of edges strictly below the value) as a string; null if null."""
    value = F.col(feature)
    bin_index = F.when(value.isNull(), None)
    for index, edge in enumerate(bin_edges):
        bin_index = bin_index.when(value <= edge, str(index))
    return bin_index.otherwise(str(len(bin_edges)))
