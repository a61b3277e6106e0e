"""Tests for running aggregates and as-of joins against Python loops, with and without skew handling."""

import random

import pytest
from pyspark.sql import functions as F

from bounceback.operators.asof import asof_join
from bounceback.operators.ordered import (
    after,
    exclusive,
    add_running_aggregates,
    inclusive,
    whole,
)
from bounceback.sources.tables import create_small_df
from tests.support import index_by_key

COLUMNS = {"id": "int", "group": "string", "at": "bigint", "value": "bigint"}


def generate_skewed_rows(seed, size=200):
    """Generate rows with two hot keys (one of them null) and many ties and null values."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot"] * 6 + [None] * 4 + [f"rare {rng.randrange(9)}"]),
            rng.choice([None, 5, 5, 5, *range(-6, 9)]),
            rng.choice([None, *range(-3, 9)]),
        )
        for row_id in range(size)
    ]


@pytest.mark.parametrize("by", [["group"], []], ids=["grouped", "ungrouped"])
def test_all_window_frames_match_python_reference(spark, either_size, by):
    rows = generate_skewed_rows(1)
    actual = add_running_aggregates(
        create_small_df(spark, rows, COLUMNS),
        by,
        ["at", "id"],
        so_far=inclusive(F.sum, "value"),
        highest=exclusive(F.max, "value"),
        lowest=after(F.min, "value"),
        total=whole(F.sum, "value"),
    )

    def aggregate(func, frame):
        values = [value for *_, value in frame if value is not None]
        return func(values) if values else None

    sorted_rows = sorted(rows, key=lambda row: (row[2] is not None, row[2], row[0]))
    expected = {}
    for row in rows:
        group = [other for other in sorted_rows if not by or other[1] == row[1]]
        index = group.index(row)
        frames = group[: index + 1], group[:index], group[index + 1 :], group
        expected[row[0]] = tuple(map(aggregate, (sum, max, min, sum), frames))
    assert (
        index_by_key(actual, "id", "so_far", "highest", "lowest", "total") == expected
    )


@pytest.mark.parametrize(
    ("forward", "strict", "own_events"),
    [
        (False, False, False),
        (False, True, True),
        (True, False, True),
        (True, True, False),
    ],
)
def test_asof_join_matches_brute_force_search(
    spark, either_size, forward, strict, own_events
):
    rows = generate_skewed_rows(2)
    events = rows if own_events else generate_skewed_rows(3)
    actual = asof_join(
        create_small_df(spark, rows, COLUMNS),
        None if own_events else create_small_df(spark, events, COLUMNS),
        by=["group"],
        row_at=F.col("value"),
        event_at=F.col("at"),
        take={"event_at": "at", "event_id": "id"},
        forward=forward,
        strict=strict,
        spread=["id"],
    )

    def find_nearest_event(group, row_at):
        candidates = [
            (event_at, event_id)
            for event_id, event_group, event_at, _ in events
            if event_group == group
            and None not in (event_at, row_at)
            and (event_at - row_at if forward else row_at - event_at) >= strict
        ]
        return (min if forward else max)(candidates, default=(None, None))

    expected = {
        row_id: find_nearest_event(group, value) for row_id, group, _, value in rows
    }
    assert index_by_key(actual, "id", "event_at", "event_id") == expected
