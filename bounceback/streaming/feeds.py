"""Streaming file sources, and replay of stored tables as streams for backfills."""

import math

from pyspark.sql import DataFrame, SparkSession

from bounceback.sources import schemas
from bounceback.sources.lines import add_file_metadata, write_lines

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: schemas.Columns,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory using the given schema."""
    reader = spark.readStream.schema(schemas.to_ddl(columns))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_text_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = 1000,
    line_end: str | None = None,
) -> DataFrame:
    """Stream lines from text files under a directory, with ``add_file_metadata`` applied.

    The directory is searched recursively, and files are never split across micro-batches. Any
    standard line ending is accepted unless ``line_end`` is specified.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return add_file_metadata(
        reader.text(folder, recursiveFileLookup=True, lineSep=line_end), folder
    )


def replay_table(
    df: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Write a table to an empty directory and stream it back in about ``n_batches`` batches."""
    spark = df.sparkSession
    rows_per_file = _share(df.count(), n_batches)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, mode="append")
    n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_parquet_stream(
        spark, folder, dict(df.dtypes), _share(n_files, n_batches)
    )


def replay_files(
    lines_df: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Rebuild the source files of numbered lines in an empty directory and stream them back."""
    n_files = lines_df.select("file_name").distinct().count()
    stream_df = read_text_stream(
        lines_df.sparkSession, folder, _share(n_files, n_batches), line_end="\n"
    )
    write_lines(lines_df, folder)
    return stream_df


def _share(total: int, n_batches: int) -> int:
    return max(math.ceil(total / n_batches), 1)
