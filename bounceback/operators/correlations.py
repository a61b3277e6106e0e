"""Pairwise correlations between numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY
from bounceback.operators.ordered import add_running_aggregates, inclusive
from bounceback.operators.reshape import unpivot_numeric_features
from bounceback.operators.skew import salted_join
from bounceback.sources.scratch import materialize_if_large


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str], key: str = KEY
) -> DataFrame:
    """Compute Pearson and Spearman correlations per column pair; null if either is constant.

    ``key`` must be unique and ``columns`` must have no nulls. Ranks are exact, with ties averaged.
    They are derived from cumulative counts of the distinct values to avoid sorting the input rows.
    """
    long_df = unpivot_numeric_features(df, columns, keep=[key])
    value_counts = materialize_if_large(long_df.groupBy("feature", "value").count())
    ranks = add_running_aggregates(
        value_counts, ["feature"], ["value"], so_far=inclusive(F.sum, "count")
    ).selectExpr("feature", "value", "so_far - (count - 1) / 2 AS rank")
    ranked_df = salted_join(long_df, ranks, ["feature", "value"], spread=[key])
    wide_df = ranked_df.groupBy(key).pivot("feature", list(columns))
    wide_df = wide_df.agg(F.max("value").alias("value"), F.max("rank").alias("rank"))

    def correlation(col_a: str, col_b: str, suffix: str) -> Column:
        has_variance = [
            F.min(f"{name}_rank") < F.max(f"{name}_rank") for name in (col_a, col_b)
        ]
        x, y = f"{col_a}_{suffix}", f"{col_b}_{suffix}"
        return F.when(
            has_variance[0] & has_variance[1],
            F.covar_pop(x, y) / F.stddev_pop(x) / F.stddev_pop(y),
        )

    pairs = [
        F.struct(
            F.lit(col_a).alias("column_a"),
            F.lit(col_b).alias("column_b"),
            F.count("*").alias("n"),
            correlation(col_a, col_b, "value").alias("pearson"),
            correlation(col_a, col_b, "rank").alias("spearman"),
        )
        for col_a, col_b in combinations(sorted(columns), 2)
    ]
    return wide_df.agg(F.inline(F.array(*pairs)))
