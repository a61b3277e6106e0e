"""Frequent itemset mining over clinical codes, with the readmission rate of each pattern."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.definitions import KEY, LABEL, MIN_GROUP_SIZE
from bounceback.functions.numbers import ratio_or_null
from bounceback.operators.reshape import union_all
from bounceback.operators.skew import salted_join
from bounceback.sources.scratch import materialize


def mine_code_patterns(
    labelled_df: DataFrame,
    clinical_tables: Mapping[str, DataFrame],
    min_admissions: int = MIN_GROUP_SIZE,
    support_divisor: int = 1000,
) -> DataFrame:
    """Find all sets of ``<table>:<code>`` items that meet the minimum support.

    A pattern must occur in at least ``min_admissions`` admissions and in at least
    ``1 / support_divisor`` of all admissions. ``lift`` is its readmission rate divided by the
    overall rate. Patterns grow by one item per pass, in code point order. Each row holds a frequent
    prefix, the later items that can extend it and its admission counts, which avoids generating
    every combination of items.
    """
    prefixes_df = materialize(_build_baskets(labelled_df, clinical_tables))
    n_admissions, n_readmissions = (
        total or 0 for total in prefixes_df.select(*_count_aggregates()).first()
    )
    is_frequent = F.col("admissions") >= max(
        min_admissions, -(-n_admissions // support_divisor)
    )
    extended_items = F.array_append("items", F.col("item")).alias("items")
    level_dfs = []
    while not level_dfs or not prefixes_df.isEmpty():
        candidates_df = prefixes_df.withColumn("item", F.explode("later"))
        frequent_df = materialize(
            candidates_df.groupBy("items", "item")
            .agg(*_count_aggregates())
            .where(is_frequent)
        )
        level_dfs.append(
            frequent_df.select(extended_items, "admissions", "readmissions")
        )
        prefixes_df = materialize(
            _extend_patterns(prefixes_df, frequent_df, extended_items)
        )
    rate = F.col("readmissions") / F.col("admissions")
    return union_all(level_dfs).select(
        F.array_join("items", "|").alias("pattern"),
        F.size("items").alias("n_items"),
        "admissions",
        "readmissions",
        rate.alias("readmission_rate"),
        ratio_or_null(rate, F.lit(n_readmissions / max(n_admissions, 1))).alias("lift"),
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("admissions", "readmissions")]


def _build_baskets(
    labelled_df: DataFrame, clinical_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per distinct basket of items, with an empty prefix and admission counts."""
    items_df = union_all(
        df.select("encounter", F.concat(F.lit(f"{name}:"), "code")).toDF(KEY, "item")
        for name, df in clinical_tables.items()
    )
    baskets_df = items_df.groupBy(KEY).agg(
        F.sort_array(F.collect_set("item")).alias("later")
    )
    return (
        labelled_df.select(
            KEY, F.lit(1).alias("admissions"), F.col(LABEL).alias("readmissions")
        )
        .join(baskets_df, KEY, "left")
        .groupBy(F.array().cast("array<string>").alias("items"), "later")
        .agg(*_count_aggregates())
    )


def _extend_patterns(
    prefixes_df: DataFrame, frequent_df: DataFrame, extended_items: Column
) -> DataFrame:
    """Extend each prefix by its frequent items; prune the rest, as support can only decrease."""
    extensions_df = frequent_df.groupBy("items").agg(
        F.collect_list("item").alias("viable")
    )
    return (
        salted_join(prefixes_df, extensions_df, ["items"], spread=["later"])
        .withColumn("later", F.array_intersect("later", "viable"))
        .select("*", F.posexplode("later").alias("place", "item"))
        .where("place + 1 < size(later)")
        .groupBy(
            extended_items,
            F.expr("slice(later, place + 2, size(later))").alias("later"),
        )
        .agg(*_count_aggregates())
    )
