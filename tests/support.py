"""Test helpers for comparing Spark results with DuckDB and plain Python references."""

import datetime as dt
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from bounceback.sources.sizing import (
    BROADCAST_BYTES,
    SKEWED_GROUP_ROWS,
    SMALL_INPUT_BYTES,
)

# Force the large-input code paths: no table counts as small, and even tiny groups count as skewed.
LARGE_INPUT_SETTINGS = {
    SMALL_INPUT_BYTES.setting: "0",
    BROADCAST_BYTES.setting: "0",
    SKEWED_GROUP_ROWS.setting: "2",
}


def at(text):
    """Parse an ISO 8601 string as a UTC timestamp, passing None through."""
    return text and dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement).arrow())


def read_pandas_table(data_dir, table_name):
    """Read a Parquet table from a directory into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def as_arrow(data):
    return data if isinstance(data, pa.Table) else data.toArrow()


def as_pandas(data):
    return as_arrow(data).to_pandas()


def index_by_key(data, key, *columns):
    """Map each unique key to its column value, or to a tuple if several columns are given."""
    records = as_arrow(data).to_pylist()
    values_by_key = {row[key]: tuple(row[name] for name in columns) for row in records}
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return (
        values_by_key
        if len(columns) > 1
        else {key_value: value for key_value, (value,) in values_by_key.items()}
    )


def _sorted_rows(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    return sorted(rows, key=lambda row: [repr(row[index]) for index in sort_indices])


def _values_match(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that two tables have the same columns and rows, ignoring row order."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual.column_names}: got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def pairwise_concordance(labels, scores):
    """Score each positive-negative pair: 1 if the positive ranks higher, 0.5 if tied, else 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2


def roc_auc(labels, scores):
    return pairwise_concordance(labels, scores).mean()


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])


def read_csv_lines(directory):
    """Return the header followed by the data lines of all CSV part files, in order."""
    parts = [
        path.read_text().splitlines() for path in sorted(Path(directory).glob("part-*"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def get_commit_times(directory):
    """Map each committed output under a directory to the mtime of its _SUCCESS marker."""
    markers = Path(directory).rglob("_SUCCESS")
    return {
        str(marker.parent.relative_to(directory)): marker.stat().st_mtime_ns
        for marker in markers
    }


def mark_uncommitted(directory):
    """Delete the _SUCCESS marker to simulate a job that failed just before committing."""
    Path(directory, "_SUCCESS").unlink()
