"""Read and write ``<table>.parquet`` tables, and collect or create small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bounceback.concurrency import map_concurrently
from bounceback.sources import folders, schemas
from bounceback.sources.csv_files import read_csv_inferred, read_csv

# Source tables available for browsing and search.
SOURCE_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "observations",
    "medications",
    "clinical_procedures",
    "procedures",
    "claims",
)


def table_path(folder: str, name: str) -> str:
    """Return the path of a Parquet table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``schemas.TABLES``."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[name])).parquet(
        table_path(folder, name)
    )


def read_all_columns(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table, including any not in its declared schema."""
    return spark.read.parquet(table_path(folder, name))


def read_table_from_path(
    spark: SparkSession, path: str, columns: schemas.Columns | None = None
) -> DataFrame:
    """Read a user-supplied path as Parquet if it ends in ``.parquet``, otherwise as CSV.

    The table must contain ``columns``. If omitted, all columns are read with their stored types
    (strings for CSV).
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(*(columns or ["*"]))
    return read_csv(spark, path, columns)


def read_existing_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read the named tables that exist in ``folder``, preferring Parquet over CSV."""
    names = list(names)
    file_names = set(folders.list_directory(spark, folder))
    existing = [
        name for name in names if {f"{name}.parquet", f"{name}.csv"} & file_names
    ]
    if not existing:
        raise FileNotFoundError(f"{folder} holds none of the tables {', '.join(names)}")

    def load_table(name: str) -> DataFrame:
        if f"{name}.parquet" in file_names:
            return read_all_columns(spark, folder, name)
        return read_csv_inferred(spark, f"{folder}/{name}.csv")

    return dict(
        zip(existing, map_concurrently(spark, load_table, existing), strict=True)
    )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the DataFrame as Parquet and return the written table."""
    folders.safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising if it exceeds ``limit`` rows."""
    arrow_table = df.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise ValueError(f"Found more than {limit:,} {description}")
    return arrow_table


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: schemas.Columns
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, such as model parameters."""
    rows = list(rows)
    schema = StructType.fromDDL(schemas.to_ddl(columns))
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values, to_arrow_schema(schema))).coalesce(1)
