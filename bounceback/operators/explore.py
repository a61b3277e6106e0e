"""Data exploration: table sizes, column profiles, text search and observation summaries."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
    TimestampType,
)

from bounceback.functions.columns import any_of, backticked, quoted
from bounceback.functions.numbers import finite_or_null, safe_numeric
from bounceback.functions.text import as_text
from bounceback.operators.reshape import union_all
from bounceback.sources.tables import create_small_df

# Most search patterns are a literal word or an alternation of literal words.
_LITERAL_WORDS_PATTERN = re.compile(r"[A-Za-z]+(\|[A-Za-z]+)*")

# The only letter sequences that occur in a number, date or timestamp formatted as a string.
_NUMERIC_LITERAL_WORDS = "e nan infinity"


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.lit(len(df.columns)).cast("bigint").alias("n_columns"),
        )
        for name, df in tables.items()
    )


def _cell(column_id: int, field: StructField) -> str:
    """Build SQL for a cell as ``text``, ``whole`` or ``real``, to avoid formatting numbers."""
    column = backticked(field.name)
    data_type = field.dataType
    string_expr = integer_expr = double_expr = "null"
    if isinstance(data_type, TimestampType):
        integer_expr = f"unix_micros({column})"
    elif isinstance(data_type, DateType):
        integer_expr = f"unix_date({column})"
    elif isinstance(data_type, IntegralType):
        integer_expr = column
    elif isinstance(data_type, DoubleType | FloatType):
        double_expr = column
    else:
        string_expr = column
    value_fields = f"string({string_expr}) AS text, bigint({integer_expr}) AS whole, double({double_expr}) AS real"
    return f"struct({column_id} AS number, {value_fields})"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and top value frequency.

    Each table is scanned once, and skewed values are aggregated map-side before the shuffle.
    """
    table_columns = [
        (name, column) for name, df in tables.items() for column in df.columns
    ]
    column_ids = {pair: column_id for column_id, pair in enumerate(table_columns)}

    def explode_cells(name: str, df: DataFrame) -> DataFrame:
        cell_exprs = ", ".join(
            _cell(column_ids[name, field.name], field) for field in df.schema
        )
        return df.selectExpr(f"inline(array({cell_exprs}))")

    cells_df = union_all(explode_cells(name, df) for name, df in tables.items())
    is_null = F.col("text").isNull() & F.col("whole").isNull() & F.col("real").isNull()
    aggregates = {
        "n_rows": F.sum("count"),
        "n_null": F.sum(F.when(is_null, F.col("count"))),
        "n_distinct": F.count_if(~is_null),
        "top_count": F.max(F.when(~is_null, F.col("count"))),
    }
    value_counts = cells_df.groupBy(*cells_df.columns).count()
    profiles = value_counts.groupBy("number").agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    columns_df = create_small_df(
        profiles.sparkSession,
        [(column_id, *pair) for pair, column_id in column_ids.items()],
        {"number": "int", "table_name": "string", "column_name": "string"},
    )
    return columns_df.join(profiles, "number", "left").drop("number").fillna(0)


def search_rows(df: DataFrame, pattern: str) -> DataFrame:
    """Return the rows where any cell, formatted as a string, contains a match for a regex.

    Matching is Unicode case-insensitive. Nulls never match, and an empty pattern keeps all rows.
    """
    if not pattern:
        return df
    return df.where(any_of(_cell_matches(field, pattern) for field in df.schema))


def _cell_matches(field: StructField, pattern: str) -> Column:
    """Check a cell for a match. Literal words use substring search, which is several times faster."""
    text = as_text(quoted(field.name), field.dataType)
    regex_match = text.rlike(f"(?iu){pattern}")
    if not _LITERAL_WORDS_PATTERN.fullmatch(pattern):
        return regex_match
    words = pattern.lower().split("|")
    if isinstance(field.dataType, NumericType | DateType | TimestampType):
        return (
            regex_match
            if any(word in _NUMERIC_LITERAL_WORDS for word in words)
            else F.lit(False)
        )
    is_ascii = F.length(text) == F.octet_length(text)
    lowercase_text = F.lower(text)
    return F.when(is_ascii, any_of(map(lowercase_text.contains, words))).otherwise(
        regex_match
    )


def preview_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in order, using a per-partition top-N, not a global sort."""
    return df.orderBy(*order_by).limit(limit)


def count_matches_by_patient(
    tables: Mapping[str, DataFrame], pattern: str
) -> DataFrame:
    """Count the rows that match a pattern, per table and patient.

    Matches in a table without a patient id column are counted under null.
    """

    def find_matches(name: str, df: DataFrame) -> DataFrame:
        id_columns = ("id",) if name == "patients" else ("patient", "patientid")
        patient_id = next(
            (quoted(column) for column in df.columns if column.lower() in id_columns),
            F.lit(None),
        )
        return search_rows(df, pattern).select(
            F.lit(name).alias("table_name"),
            patient_id.cast("string").alias("patient_id"),
        )

    matches_df = union_all(find_matches(name, df) for name, df in tables.items())
    return matches_df.groupBy("table_name", "patient_id").agg(
        F.count("*").alias("n_hits")
    )


def summarize_observations(observations: DataFrame) -> DataFrame:
    """Return the row count and the numeric values' count, min, mean and max per code and unit."""
    numeric_value = F.col("number")
    # Values parsed from free text can overflow the sum even if their mean is finite, so fall back
    # to averaging scaled values.
    scale = 2.0**-64
    mean = F.coalesce(
        finite_or_null(F.avg(numeric_value)), F.avg(numeric_value * scale) / scale
    )
    return (
        observations.withColumn("number", safe_numeric("obs_value"))
        .groupBy("code", "units")
        .agg(
            F.count("*").alias("n"),
            F.count(numeric_value).alias("n_numeric"),
            F.min(numeric_value).alias("min_value"),
            mean.alias("mean_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
