"""Skew-resistant running sums, minima and maxima over ordered groups.

A plain window processes each group in a single task. That does not scale to the placeholder
patient shared by all unidentified people, or to ranking all of a model's scores. Such *hot* groups
are range-partitioned into *slices*. The window runs per slice, and each row's result is merged
with the totals of the other slices in its frame. Other groups are not split, so all rows are still
shuffled only once.

Slice boundaries come from ``sample_for_skew``, which bounds the number of slices and therefore the
size of both broadcasts.

Unless it is small, the input is read up to four times: to count, sample, compute slice totals and
apply the window. It must be deterministic, and should be a scan or the result of
``materialize_if_large`` rather than the output of a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bounceback.functions.columns import ColumnOrName, backticked
from bounceback.functions.numbers import deterministic_uniform
from bounceback.operators.skew import (
    HotKeys,
    collect_hot_keys,
    mark_hot_rows,
    sample_for_skew,
)
from bounceback.sources import schemas

Aggregate = Callable[[ColumnOrName], Column]

# Functions that merge two partial aggregates; null represents an empty set of rows.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


class _Frame(Enum):
    THROUGH = auto()
    BEFORE = auto()
    AFTER = auto()
    WHOLE = auto()

    def window(self, by: Sequence[str], order: Sequence[str]) -> WindowSpec:
        base_window = Window.partitionBy(*by)
        if self is _Frame.WHOLE:
            unbounded = Window.unboundedPreceding, Window.unboundedFollowing
            # Specifying the order lets Spark compute this in the same pass as the other frames.
            return base_window.orderBy(*order).rowsBetween(*unbounded)
        # Spark recomputes a shrinking frame for every row, so reverse the sort to make it grow.
        sort_keys = [F.desc(name) for name in order] if self is _Frame.AFTER else order
        frame_end = Window.currentRow if self is _Frame.THROUGH else -1
        return base_window.orderBy(*sort_keys).rowsBetween(
            Window.unboundedPreceding, frame_end
        )

    @property
    def of_other_slices(self) -> "_Frame":
        return _Frame.BEFORE if self is _Frame.THROUGH else self


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame."""

    aggregate: Aggregate
    value: ColumnOrName
    frame: _Frame


def inclusive(aggregate: Aggregate, value: ColumnOrName) -> Running:
    """Aggregate over the current row and all preceding rows."""
    return Running(aggregate, value, _Frame.THROUGH)


def exclusive(aggregate: Aggregate, value: ColumnOrName) -> Running:
    """Aggregate over all preceding rows; null for the first row."""
    return Running(aggregate, value, _Frame.BEFORE)


def after(aggregate: Aggregate, value: ColumnOrName) -> Running:
    """Aggregate over all following rows; null for the last row."""
    return Running(aggregate, value, _Frame.AFTER)


def whole(aggregate: Aggregate, value: ColumnOrName) -> Running:
    """Aggregate over all rows in the group."""
    return Running(aggregate, value, _Frame.WHOLE)


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame that is grouped, ordered and sliced once for any number of running aggregates."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _hot_groups: pa.Table | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        spread: Sequence[str] = (),
        one_pass: bool = False,
    ) -> "OrderedGroups":
        """Group ``df`` on the ``by`` columns, in ascending ``order``. Null is a valid group key.

        The order of tied rows is nondeterministic. If many rows can tie, pass columns that
        distinguish them in ``spread`` so that they can be split across slices. With ``one_pass``,
        counting and sampling share a single read, at the cost of storing a small sample.
        """
        if not by:
            df = df.withColumn("_everything", F.lit(0))
            by = ["_everything"]
        hot_groups = _find_hot_groups(df, by, order, one_pass)
        if hot_groups is not None:
            df = _assign_slices(df, by, order, spread, hot_groups)
        return cls(df, by, order, hot_groups)

    def hot_keys(self) -> HotKeys:
        """Return the keys of the sliced groups, so a join on the same keys can skip sampling."""
        if not self._is_sliced:
            return HotKeys(None)
        salt_counts = pc.list_value_length(self._hot_groups["_cuts"]).cast(pa.int64())
        return HotKeys(
            self._hot_groups.select(self._by).append_column("_salts", salt_counts)
        )

    def with_columns(self, **columns: Running) -> "OrderedGroups":
        """Add running aggregates, which may reference earlier ones without an extra shuffle."""
        partition_keys = [*self._by, "_hot", "_slice"] if self._is_sliced else self._by
        frames = {spec.frame for spec in columns.values()}
        windows = {frame: frame.window(partition_keys, self._order) for frame in frames}
        window_cols = {
            name: spec.aggregate(spec.value).over(windows[spec.frame])
            for name, spec in columns.items()
        }
        df = self._rows.withColumns(window_cols)
        if self._is_sliced:
            df = self._top_up(df, columns)
        return replace(self, _rows=df)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows; subsequent aggregates see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def rows(self) -> DataFrame:
        """Return the DataFrame with the aggregates added so far, dropping internal columns."""
        return self._rows.drop("_hot", "_slice", "_everything")

    @property
    def _is_sliced(self) -> bool:
        return self._hot_groups is not None

    def _top_up(self, windowed_df: DataFrame, columns: dict[str, Running]) -> DataFrame:
        slice_totals_df = (
            self._rows.where(F.col("_hot").isNotNull())
            .groupBy("_hot", "_slice")
            .agg(
                *[
                    spec.aggregate(spec.value).alias(name)
                    for name, spec in columns.items()
                ]
            )
        )
        carry_cols, merged_cols = {}, {}
        for name, spec in columns.items():
            slice_window = spec.frame.of_other_slices.window(["_hot"], ["_slice"])
            carry_cols[f"_carried_{name}"] = spec.aggregate(name).over(slice_window)
            merge_fn = (
                F.coalesce
                if spec.frame is _Frame.WHOLE
                else _MERGE_FUNCTIONS[spec.aggregate]
            )
            merged_cols[name] = merge_fn(F.col(f"_carried_{name}"), F.col(name))
        carry_df = F.broadcast(slice_totals_df.withColumns(carry_cols).drop(*columns))
        merged_df = windowed_df.join(carry_df, ["_hot", "_slice"], "left").withColumns(
            merged_cols
        )
        return merged_df.drop(*carry_cols)


def add_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    spread: Sequence[str] = (),
    **columns: Running,
) -> DataFrame:
    """Add running aggregate columns to ``df``. See ``OrderedGroups`` for details.

    Example: ``add_running_aggregates(df, ["patient"], ["start"], spent=inclusive(F.sum, "cost"))``.
    """
    return OrderedGroups.of(df, by, order, spread).with_columns(**columns).rows()


def _position(df: DataFrame, order: Sequence[str], tie_fraction: Column) -> Column:
    """Build the sort key of a row or boundary. Both share a type to avoid a cast per comparison."""
    dtypes = dict(df.dtypes)
    fields_ddl = schemas.to_ddl(
        {**{name: dtypes[name] for name in order}, "_share": "double"}
    )
    return F.struct(*order, tie_fraction).cast(f"struct<{fields_ddl}>")


def _find_hot_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[str], one_pass: bool
) -> pa.Table | None:
    """Find the groups that need multiple slices, with their ascending boundaries in ``_cuts``.

    When several boundaries fall on the same value, each one's ``_share`` is the fraction of the
    tied rows that precede it.
    """
    sample = sample_for_skew(df, [*by, *order] if one_pass else ())
    if sample is None:
        return None
    group_window = Window.partitionBy(*by)
    tie_window = Window.partitionBy(*by, *order)
    return collect_hot_keys(
        sample.rows.withColumn(
            "_rank", F.row_number().over(group_window.orderBy(*order))
        )
        .withColumn("_sampled", F.count("*").over(group_window))
        .where(
            (F.col("_sampled") > sample.per_hot_key)
            & (F.col("_rank") % sample.per_slice == 0)
        )
        .withColumn("_share", F.percent_rank().over(tie_window.orderBy("_rank")))
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(_position(df, order, F.col("_share")))).alias(
                "_cuts"
            ),
            (F.max("_share") > 0).alias("_has_ties"),
        )
    )


def _assign_slices(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    spread: Sequence[str],
    hot_groups: pa.Table,
) -> DataFrame:
    """Add ``_hot`` (hot group id or null) and ``_slice`` (boundary count at or before the row)."""
    should_split_ties = spread and pc.any(hot_groups["_has_ties"]).as_py()
    tie_fraction = deterministic_uniform(*spread) if should_split_ties else F.lit(0.0)
    position = F.when(F.col("_hot").isNotNull(), _position(df, order, tie_fraction))
    indexed_groups = hot_groups.append_column(
        "_hot", pa.array(range(hot_groups.num_rows), pa.int32())
    )
    sliced_df = mark_hot_rows(df, indexed_groups, by).withColumns(
        {"_position": position, "_slice": F.lit(0)}
    )
    max_boundaries = pc.max(pc.list_value_length(hot_groups["_cuts"])).as_py()
    # Binary search with one projection per step, which stays in whole-stage codegen with the join.
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        next_slice = F.expr(
            f"_slice + if(get(_cuts, _slice + {step - 1}) <= _position, {step}, 0)"
        )
        sliced_df = sliced_df.withColumn("_slice", next_slice)
    return sliced_df.select(*map(backticked, df.columns), "_hot", "_slice")
