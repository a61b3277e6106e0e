"""As-of joins that match each row to its nearest earlier or later event without a range join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import backticked
from bounceback.operators.ordered import add_running_aggregates, inclusive


def asof_join(
    df: DataFrame,
    events_df: DataFrame | None = None,
    *,
    by: Sequence[str],
    row_at: Column,
    event_at: Column,
    take: Mapping[str, str],
    forward: bool = False,
    strict: bool = False,
    spread: Sequence[str] = (),
) -> DataFrame:
    """Add columns from the nearest event in each row's group, or nulls if there is no match.

    If ``events_df`` is omitted, this is a self-join that scans ``df`` only once. ``row_at`` and
    ``event_at`` are numeric ordering keys on the same scale, and nulls never match. The match is
    the last event at or before the row, or with ``forward`` the first at or after it; ``strict``
    excludes exact matches. ``spread`` names columns that distinguish rows or events with the same
    ordering key.

    ``take`` maps output column names to event columns. The first event column must increase with
    ``event_at``. The others break ties: the largest values win in a backward join and the smallest
    in a forward join.

    Rows and events are unioned and sorted within each group, so the nearest event is a running
    maximum or minimum. This costs one sort, regardless of how dense a group is.
    """
    if events_df is None:
        combined_df = df.withColumn("_is_event", F.explode(F.lit([False, True])))
    else:
        combined_df = df.withColumn("_is_event", F.lit(False)).unionByName(
            events_df.withColumn("_is_event", F.lit(True)), allowMissingColumns=True
        )
    is_event = F.col("_is_event")
    nearest = F.col("_nearest")
    if len(take) == 1:
        payload = F.col(*take.values())
        output_columns = dict.fromkeys(take, nearest)
    else:
        payload = F.struct(*take.values())
        output_columns = {name: nearest[take[name]] for name in take}
    order_key = F.when(is_event, event_at).otherwise(row_at)
    timeline_df = combined_df.where(~is_event | event_at.isNotNull()).withColumns(
        {
            "_at": -order_key if forward else order_key,
            "_goes_second": is_event if strict else ~is_event,
            "_identity": F.xxhash64(is_event, *spread),
            "_offer": F.when(is_event, payload),
            # Null out the non-key columns of events so that only their payload is shuffled.
            **{
                name: F.expr(f"if(_is_event, null, {backticked(name)})")
                for name in df.columns
                if name not in by
            },
        }
    )
    matched_df = add_running_aggregates(
        timeline_df,
        by,
        order=["_at", "_goes_second"],
        spread=["_identity"],
        _nearest=inclusive(F.min if forward else F.max, "_offer"),
    )
    return (
        matched_df.where(~is_event)
        .withColumns(output_columns)
        .select(*map(backticked, df.columns), *take)
    )
