"""DataFrame reshaping helpers: unpivots, unions and null-safe joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName, all_of, column

SUBGROUP_COLUMNS = ("dimension", "group")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null join keys match each other."""
    right_keys = {key: f"_their_{key}" for key in keys}
    join_cond = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_cond, how).drop(
        *right_keys.values()
    )


def explode_subgroups(
    df: DataFrame, dimensions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Emit each row once per ``dimension`` with a non-null ``group``, using a single scan."""
    subgroups = [
        F.struct(
            F.lit(name).alias("dimension"), column(value).cast("string").alias("group")
        )
        for name, value in dimensions.items()
    ]
    return df.select("*", F.inline(F.array(*subgroups))).where(
        F.col("group").isNotNull()
    )


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` rows, dropping null values."""
    numeric_df = df.select(*keep, *[F.col(name).cast("double") for name in features])
    return numeric_df.unpivot(list(keep), list(features), "feature", "value").dropna(
        subset="value"
    )
