"""Read and write CSV with a header, in a dialect that round-trips losslessly.

A path is a single file or a directory of part files. Fields may contain line breaks, so Spark
cannot split a file across tasks. Tables are therefore written with a row limit per part file, and
large external files are split on record boundaries before parsing.
"""

import re
from collections.abc import Collection, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bounceback.functions.columns import quoted
from bounceback.functions.parsing import cast_or_fail
from bounceback.sources import folders, schemas
from bounceback.sources.long_csv import split_on_record_boundaries, is_line_splittable
from bounceback.sources.sizing import LONG_CSV_BYTES, estimate_input_bytes

ROWS_PER_FILE = 500_000

_MAX_HEADER_BYTES = 1 << 15

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# With ``enforceSchema`` off, a file with a mismatched header fails instead of being read by position.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df``, writing nulls as empty fields and preserving any sort order."""
    folders.safe_overwrite_writer(df, path).options(**_WRITE_OPTIONS).csv(path)


def write_and_reload_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with ``write_csv`` and read it back."""
    write_csv(df, path)
    return read_csv_output(df.sparkSession, path, dict(df.dtypes))


def read_csv_inferred(
    spark: SparkSession, path: str, keep_text: Collection[str] = ()
) -> DataFrame:
    """Read a CSV table using Spark's schema inference.

    ``keep_text`` lists the lowercase names of columns to keep as strings even if their values look
    numeric.
    """
    files = _Files.at(spark, path)
    splittable_files = files.splittable()
    return splittable_files.read(
        _infer_schema(files.header(), splittable_files, keep_text)
    )


def preview_csv(spark: SparkSession, path: str, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows in file order, with a leading 1-based ``row_no`` column.

    Types are inferred as in ``read_csv_inferred``. Part files are read in file name order.
    """
    files = _Files.at(spark, path)
    schema = _infer_schema(files.header(), files.splittable())
    chunks = []
    for file_uri in sorted(files.listing.inputFiles()):
        if (remaining := num_rows - sum(map(len, chunks))) > 0 or not chunks:
            chunks.append(
                files._replace(path=unquote(file_uri))
                .read(schema)
                .limit(remaining)
                .toArrow()
            )
    arrow_table = pa.concat_tables(chunks)
    row_numbers = pa.array(range(1, arrow_table.num_rows + 1), pa.int32())
    return spark.createDataFrame(arrow_table.add_column(0, "row_no", row_numbers))


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV table."""
    return _Files.at(spark, path).header()


def read_csv(
    spark: SparkSession,
    path: str,
    columns: schemas.Columns | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the declared columns, matching the header case-insensitively by name or alias.

    Other columns are ignored; if none are declared, all are read as strings. A missing file or
    column raises immediately. Values are cast with ``cast_or_fail``, so an invalid value fails with
    an error naming its column, and ``63000.0`` is accepted as an integer.
    """
    files = _Files.at(spark, path)
    string_schema = dict.fromkeys(files.header(), "string")
    columns, aliases = columns or string_schema, aliases or {}
    header_lookup = {name.lower(): name for name in string_schema}
    source_names = {
        name: header_lookup.get(name.lower())
        or header_lookup.get(aliases.get(name, name).lower())
        for name in columns
    }
    missing = [
        name for name, source_name in source_names.items() if source_name is None
    ]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    typed_columns = [
        cast_or_fail(
            quoted(source_names[name]), dtype, f"The column {name} of {path}"
        ).alias(name)
        for name, dtype in columns.items()
    ]
    return (
        files.splittable().read(string_schema, mode="FAILFAST").select(*typed_columns)
    )


def read_csv_output(
    spark: SparkSession, path: str, schema: schemas.Columns
) -> DataFrame:
    """Read the output of ``write_csv``; ``schema`` must match the written columns exactly."""
    return _Files.at(spark, path).splittable().read(schema, mode="FAILFAST")


class _Files(NamedTuple):
    """The files of a CSV table and their reader options."""

    path: str
    listing: DataFrame
    options: dict

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "_Files":
        """List the files at ``path`` and detect the line separator from the header.

        Without an explicit ``lineSep``, Spark would normalize line breaks inside fields.
        """
        if not folders.exists(spark, path):
            raise FileNotFoundError(f"There is no CSV file at {path}")
        listing = spark.read.format("binaryFile").load(path)
        file_paths = map(unquote, sorted(listing.inputFiles()))
        heads = (
            folders.read_first_bytes(spark, file_path, _MAX_HEADER_BYTES)
            for file_path in file_paths
        )
        header, line_sep = re.match(
            rb"([^\r\n]*)(\r?\n?)", next(filter(None, heads), b"")
        ).groups()
        if line_sep and not header.strip():
            raise ValueError(f"The first line of {path} is not a header")
        return cls(
            path, listing, {**_READ_OPTIONS, "lineSep": line_sep.decode() or "\n"}
        )

    def read(self, schema: schemas.Columns | None = None, **options) -> DataFrame:
        reader = self.listing.sparkSession.read.options(**self.options, **options)
        return reader.csv(self.path, schemas.to_ddl(schema) if schema else None)

    def header(self) -> list[str]:
        return self.read().columns

    def splittable(self) -> "_Files":
        """Return an equivalent source in which no large file is read by a single task."""
        spark = self.listing.sparkSession
        line_sep = self.options["lineSep"]
        max_bytes = LONG_CSV_BYTES.of(spark)
        if (
            estimate_input_bytes(self.listing) <= max_bytes
            or self.listing.where(f"length > {max_bytes}").isEmpty()
        ):
            return self
        if is_line_splittable(spark, self.path, line_sep):
            return self._replace(options={**_READ_OPTIONS, "multiLine": False})
        parts_dir = split_on_record_boundaries(spark, self.path, line_sep[-1])
        return self._replace(path=parts_dir, options={**self.options, "header": False})


def _infer_schema(
    header: list[str], files: _Files, keep_text: Collection[str] = ()
) -> schemas.Columns:
    """Infer column types, widening int to bigint so the schema stays stable as the table grows."""
    inferred_dtypes = files.read(inferSchema=True).dtypes
    types = ["bigint" if dtype == "int" else dtype for _, dtype in inferred_dtypes]
    return {
        name: "string" if name.lower() in keep_text else dtype
        for name, dtype in zip(header, types, strict=True)
    }
