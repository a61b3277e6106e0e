"""Exact quantiles without ``percentile``, which holds each group's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.numbers import floor_div
from bounceback.operators.ordered import add_running_aggregates, inclusive, whole
from bounceback.operators.reshape import unpivot_numeric_features
from bounceback.sources.scratch import materialize_if_large


def _rank_distinct_values(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with ``copies``, ``last_rank`` and group size ``n``."""
    counts_df = (
        df.dropna(subset=value_col)
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("copies"))
    )
    return add_running_aggregates(
        materialize_if_large(counts_df),
        by,
        order=[value_col],
        last_rank=inclusive(F.sum, "copies"),
        n=whole(F.sum, "copies"),
    )


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.col("last_rank") - F.col("copies") + 1, F.col("last_rank"))


def compute_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` (mean of the middle one or two values) of each group with values."""
    is_middle = _contains_rank(floor_div(F.col("n") + 1, 2)) | _contains_rank(
        floor_div("n", 2) + 1
    )
    middle_df = _rank_distinct_values(df, by, value_col).where(is_middle)
    return middle_df.groupBy(*by).agg(F.avg(value_col).alias("median"))


def compute_deciles(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Return each feature's distinct values at ranks ``ceil(k * n / 10)``, for k from 1 to 9."""
    ranked_df = _rank_distinct_values(
        unpivot_numeric_features(df, features), ["feature"], "value"
    )

    def count_deciles_up_to(rank: Column) -> Column:
        return F.least(floor_div(rank * 10, F.col("n")), F.lit(9))

    last_rank = F.col("last_rank")
    deciles_df = ranked_df.where(
        count_deciles_up_to(last_rank)
        > count_deciles_up_to(last_rank - F.col("copies"))
    )
    rows = sorted(deciles_df.select("feature", "value").collect())
    return {
        name: [value for feature, value in rows if feature == name] for name in features
    }
