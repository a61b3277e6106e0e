"""Validate and parse raw CSV exports, given as one row per line.

Every file has its own header, so column positions are resolved per file with a join. A file's
lines are never collected in one place, so files can be of any length.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bounceback.functions.columns import any_of
from bounceback.functions.text import PARSERS, csv_fields, unquote
from bounceback.operators.skew import salted_join
from bounceback.sources.schemas import ENCOUNTER_HEADERS, ENCOUNTER_BASE_COLUMNS
from bounceback.sources.sizing import fits_broadcast

# Reasons for rejecting a line, in the order they are checked.
ERROR_TYPES = ("header", "shape", "key", "value")

_REQUIRED_COLUMNS = ("id", "patient")


def filter_by_folder(lines: DataFrame, folder: str) -> DataFrame:
    """Return the lines of the files in one folder of an export."""
    return lines.where(F.col("file_name").startswith(f"{folder}/"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's column ``names``, skipping files with a missing or misquoted header."""
    column_names = F.transform(csv_fields("line_text"), lambda name: unquote(name))
    headers_df = lines.where("line_no = 1").select(
        "file_name", column_names.alias("names")
    )
    return headers_df.where(F.col("names").isNotNull())


def _join_by_file(lines: DataFrame, file_metadata: DataFrame, how: str) -> DataFrame:
    """Join lines to per-file metadata, broadcasting it when it fits to avoid a shuffle."""
    if fits_broadcast(file_metadata):
        return lines.join(F.broadcast(file_metadata), "file_name", how)
    return salted_join(lines, file_metadata, ["file_name"], spread=["line_no"], how=how)


def _parse_columns(lines: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Split data lines into one string column per entry in ``headers``, plus two validity flags.

    ``has_header`` is true if the file's header has every requested column. ``fits`` is true if the
    line is correctly quoted and has as many fields as the header.
    """
    positions = [F.array_position("names", header) for header in headers.values()]
    file_layouts = _parse_headers(lines).select(
        "file_name",
        F.size("names").alias("width"),
        F.array(*positions).cast("array<int>").alias("places"),
    )
    return (
        _join_by_file(lines.where("line_no != 1"), file_layouts, "left")
        .withColumn("fields", csv_fields("line_text"))
        .selectExpr(
            *lines.columns,
            "NOT array_contains(places, 0) AS has_header",
            "array_size(fields) = width AS fits",
            *[
                f"get(fields, places[{index}] - 1) AS {name}"
                for index, name in enumerate(headers)
            ],
        )
        .withColumns({name: unquote(name) for name in headers})
        .fillna(False, ["has_header", "fits"])
    )


def validate_encounter_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed encounter, or return its ``problem`` and raw text.

    ``header``: the file's header is absent or lacks a column. ``shape``: the quoting is malformed
    or the field count differs from the header's. ``key``: the encounter or patient id is empty.
    ``value``: a time or amount does not parse as its declared type. Nothing is trimmed or repaired.
    """
    types_to_parse = {
        name: data_type
        for name, data_type in ENCOUNTER_BASE_COLUMNS.items()
        if data_type in PARSERS
    }
    parsed_df = _parse_columns(lines, ENCOUNTER_HEADERS).withColumns(
        {
            f"typed_{name}": PARSERS[data_type](name)
            for name, data_type in types_to_parse.items()
        }
    )
    parse_failures = (
        F.col(name).isNotNull() & F.col(f"typed_{name}").isNull()
        for name in types_to_parse
    )
    error_type = (
        F.when(~F.col("has_header"), "header")
        .when(~F.col("fits"), "shape")
        .when(any_of(F.col(name).isNull() for name in _REQUIRED_COLUMNS), "key")
        .when(any_of(parse_failures), "value")
    )
    values = {
        name: F.col(f"typed_{name}" if name in types_to_parse else name)
        for name in ENCOUNTER_BASE_COLUMNS
    }
    is_valid = F.col("problem").isNull()
    return parsed_df.withColumn("problem", error_type).select(
        "file_name",
        "line_no",
        "problem",
        F.when(~is_valid, F.col("line_text")).alias("line_text"),
        *[F.when(is_valid, value).alias(name) for name, value in values.items()],
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, with their file name and line number."""
    return validated_df.where(F.col("problem").isNull()).drop("line_text", "problem")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text."""
    return validated_df.where(F.col("problem").isNotNull()).drop(
        *ENCOUNTER_BASE_COLUMNS
    )


def summarize_files(validated_df: DataFrame) -> DataFrame:
    """Return each file's total, loaded and per-error line counts and its latest encounter start."""
    error_type = F.col("problem")
    return validated_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(error_type.isNull()).alias("n_loaded"),
        *[
            F.count_if(error_type == name).alias(f"n_bad_{name}")
            for name in ERROR_TYPES
        ],
        F.max("start_time").alias("latest_start"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column across all files, and count its non-null values.

    There is no sampling, so a single nonconforming value widens the type. Lines that do not match
    their header are skipped, and a column without values is inferred as string.
    """
    records = (
        _join_by_file(lines, _parse_headers(lines), "inner")
        .withColumn("fields", csv_fields("line_text"))
        .where(F.array_size("fields") == F.array_size("names"))
    )
    # Include the header as a row of nulls so that the columns of empty files are kept.
    cells_df = records.select(
        "line_no", F.inline(F.arrays_zip("names", "fields"))
    ).select(
        F.col("names").alias("column_name"),
        F.when(F.col("line_no") != 1, unquote("fields")).alias("text"),
    )
    n_values = F.count("text")
    candidate_types = [
        F.when((n_values > 0) & (F.count(parse("text")) == n_values), data_type)
        for data_type, parse in PARSERS.items()
    ]
    return (
        cells_df.dropna(subset="column_name")
        .groupBy("column_name")
        .agg(
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            n_values.alias("n_values"),
        )
    )


def build_typed_table(lines: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse the well-formed lines into one typed table, with nulls where a file lacks a column.

    Spark column names are case-insensitive, so colliding names get underscores appended.
    """
    headers = {f"cell_{index}": name for index, name in enumerate(column_types)}
    columns = {}
    for raw_column, name in headers.items():
        value = PARSERS.get(column_types[name], F.col)(raw_column)
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = value.alias(name)
    return _parse_columns(lines, headers).where("fits").select(*columns.values())
