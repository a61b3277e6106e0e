"""Encoding of the 13 features as a feature vector with named slots."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.definitions import (
    CATEGORICAL_FEATURES,
    FEATURES,
    MISSING_CATEGORIES,
    NUMERIC_FEATURES,
)
from bounceback.functions.numbers import as_flag
from bounceback.sources import schemas
from bounceback.sources.tables import (
    collect_bounded,
    read_table,
    overwrite_table,
    create_small_df,
    table_path,
)

# Slots are model parameters that every task holds in memory. Exceeding this limit indicates that
# a categorical feature contains IDs or free text.
MAX_SLOTS = 4096


class FeatureSlot(NamedTuple):
    """One element of the feature vector: a standardised numeric value or a one-hot indicator."""

    slot_id: int
    source_column: str
    is_numeric: bool
    category: str
    center: float | None
    spread: float | None
    n_rows: int | None = None

    @property
    def name(self) -> str:
        """The slot name, either ``num__<column>`` or ``cat__<column>_<category>``."""
        if self.is_numeric:
            return f"num__{self.source_column}"
        return f"cat__{self.source_column}_{self.category}"

    def unscaled(self, value: Column | None = None) -> Column:
        """Return the raw numeric value, or whether the value matches this slot's category.

        ``value`` defaults to the slot's source column.
        """
        value = F.col(self.source_column) if value is None else value
        if self.is_numeric:
            return value
        return _fill_missing_category(self.source_column, value).eqNullSafe(
            self.category
        )

    def encode(self, value: Column) -> Column:
        """Encode a feature value for this slot. Null numeric values stay null."""
        if self.is_numeric:
            return (value - self.center) / self.spread
        return self.unscaled(value).cast("double")


def _fill_missing_category(feature: str, value: Column) -> Column:
    fill_value = MISSING_CATEGORIES.get(feature)
    return value if fill_value is None else F.coalesce(value, F.lit(fill_value))


def _compute_slot_statistics(df: DataFrame, group_col: str) -> DataFrame:
    """Compute ``center``, ``spread`` and ``n_rows`` per group, ``position`` and ``category``."""
    stat_exprs = [
        f"""struct({position} AS position, '' AS category, avg({name}) AS center,
            if(min({name}) = max({name}), 1, stddev_pop({name})) AS spread,
            count({name}) AS n_rows)"""
        for position, name in enumerate(NUMERIC_FEATURES)
    ]
    numeric_stats = df.groupBy(group_col).agg(
        F.inline(F.array(*map(F.expr, stat_exprs)))
    )
    categories = F.array(
        *[_fill_missing_category(name, F.col(name)) for name in CATEGORICAL_FEATURES]
    )
    category_counts = (
        df.groupBy(group_col, *CATEGORICAL_FEATURES)
        .count()
        .select(group_col, "count", F.posexplode(categories).alias("index", "category"))
        .dropna(subset="category")
        .groupBy(
            group_col,
            (F.col("index") + len(NUMERIC_FEATURES)).alias("position"),
            "category",
        )
        .agg(F.sum("count").alias("n_rows"))
    )
    return numeric_stats.unionByName(category_counts, allowMissingColumns=True)


def read_slots(spark: SparkSession, model_dir: str) -> list[dict]:
    """Read the rows of a model directory's ``feature_slots`` table, ordered by ``slot_id``."""
    slots = collect_bounded(
        read_table(spark, model_dir, "feature_slots"), MAX_SLOTS, "feature slots"
    )
    return slots.sort_by("slot_id").to_pylist()


@dataclass(frozen=True)
class Encoder:
    """Standardises numeric features and one-hot encodes categorical ones.

    Unseen categories are encoded as all zeros.
    """

    slots: tuple[FeatureSlot, ...]

    @classmethod
    def fit(cls, df: DataFrame) -> "Encoder":
        """Fit an encoder with numeric slots first, then each feature's categories by code point.

        Numeric features are scaled by the population standard deviation, or by 1 if constant.
        MLlib's ``StandardScaler`` would use the sample standard deviation instead.
        """
        return cls.fit_each(df.withColumn("_group", F.lit(0)), "_group", [0])[0]

    @classmethod
    def fit_each(
        cls, df: DataFrame, group_col: str, groups: Sequence[int]
    ) -> dict[int, "Encoder"]:
        """Fit one encoder per value of ``group_col``; ``groups`` lists those values."""
        default_stats = {
            (position, ""): (None, None, 0) for position in range(len(NUMERIC_FEATURES))
        }
        stats_by_group = {group: dict(default_stats) for group in groups}
        limit = MAX_SLOTS * len(groups)
        for row in collect_bounded(
            _compute_slot_statistics(df, group_col), limit, "feature slots"
        ).to_pylist():
            stats = row["center"], row["spread"], row["n_rows"]
            stats_by_group[row[group_col]][row["position"], row["category"]] = stats

        def build_slots(group_stats: dict) -> tuple[FeatureSlot, ...]:
            return tuple(
                FeatureSlot(
                    index,
                    FEATURES[position],
                    position < len(NUMERIC_FEATURES),
                    category,
                    *stats,
                )
                for index, ((position, category), stats) in enumerate(
                    sorted(group_stats.items())
                )
            )

        return {
            group: cls(build_slots(group_stats))
            for group, group_stats in stats_by_group.items()
        }

    @classmethod
    def from_slots(cls, rows: list[dict]) -> "Encoder":
        """Build an encoder from the rows returned by ``read_slots``."""
        return cls(
            tuple(
                FeatureSlot(*[row[field] for field in FeatureSlot._fields])
                for row in rows
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Encoder":
        """Load the encoder from a model directory."""
        return cls.from_slots(read_slots(spark, model_dir))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the ``feature_slots`` table to a model directory."""
        overwrite_table(self.table(spark), table_path(model_dir, "feature_slots"))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per slot, with its vector ``position`` and its name as ``feature``."""
        slot_schema = {
            field: schemas.FEATURE_SLOTS[field] for field in FeatureSlot._fields
        }
        rows = [
            (position, slot.name, *slot) for position, slot in enumerate(self.slots)
        ]
        return create_small_df(
            spark, rows, {"position": "int", "feature": "string", **slot_schema}
        )

    def positions(self, feature: str) -> list[int]:
        """Return the vector indices of a feature's slots."""
        return [
            index
            for index, slot in enumerate(self.slots)
            if slot.source_column == feature
        ]

    def encode(self, feature: str, value: Column) -> list[Column]:
        """Encode a feature value as one column per slot of that feature."""
        return [
            self.slots[position].encode(value) for position in self.positions(feature)
        ]

    def vector(self, features: Mapping[str, Column] | None = None) -> Column:
        """Build the feature vector as an array from ``features``, or from the source columns."""
        features = features or {name: F.col(name) for name in FEATURES}
        values = [slot.encode(features[slot.source_column]) for slot in self.slots]
        return F.array(*values).cast("array<double>")

    def unmatched(self) -> Column:
        """Count the categorical features in each row whose value matches no slot."""
        n_unmatched = F.lit(0)
        for feature in CATEGORICAL_FEATURES:
            known_categories = [
                self.slots[position].category for position in self.positions(feature)
            ]
            n_unmatched += 1 - as_flag(
                _fill_missing_category(feature, F.col(feature)).isin(known_categories)
            )
        return n_unmatched
