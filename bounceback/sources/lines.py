"""Read and write raw text files as rows of ``file_name``, ``line_no`` and ``line_text``."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bounceback.sources import folders
from bounceback.sources.scratch import cached
from bounceback.sources.sizing import broadcast_if_fits


def _decode_path(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def add_file_metadata(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Add each line's ``file_name``, relative to ``base_dir``, and ``block`` start offset.

    ``text_df`` is a batch or streaming DataFrame from Spark's text source. For output of
    ``write_lines``, the original file name is recovered from the partition directory.
    """
    base_uri = folders.qualify_path(text_df.sparkSession, base_dir)
    relative_path = F.substr(
        _decode_path(F.col("_metadata.file_path")), F.lit(len(base_uri) + 2)
    )
    partition_value = F.regexp_extract(relative_path, r"\Afile_name=([^/]+)/", 1)
    return text_df.select(
        F.when(partition_value == "", relative_path)
        .otherwise(_decode_path(partition_value))
        .alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def read_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all text files under a directory recursively and apply ``add_file_metadata``."""
    return add_file_metadata(
        spark.read.text(input_dir, recursiveFileLookup=True), input_dir
    )


@contextmanager
def numbered_lines(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``add_file_metadata`` output with a 1-based ``line_no``, valid inside the context.

    A large file is read by multiple tasks. Each assigns consecutive IDs to the lines of its blocks,
    even when retried; the line counts of the preceding blocks then give each block's offset.
    """
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    with cached(df.withColumn("serial", F.monotonically_increasing_id())) as lines:
        offsets = (
            lines.groupBy("file_name", "block")
            .agg(F.count("*").alias("size"), F.max("serial").alias("last_serial"))
            .select(
                "file_name",
                "block",
                (cumulative_lines - F.col("last_serial")).alias("offset"),
            )
        )
        line_no = (F.col("serial") + F.col("offset")).alias("line_no")
        with_offsets = lines.join(broadcast_if_fits(offsets), ["file_name", "block"])
        yield with_offsets.select("file_name", "block", line_no, "line_text")


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write numbered lines as one text file per ``file_name``, with a blank line for a missing header."""
    header_counts = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_no") == 1).alias("found")
    )
    blank_headers = header_counts.where("found = 0").select(
        "file_name", F.lit(1).alias("line_no"), F.lit("").alias("line_text")
    )
    (
        lines.unionByName(blank_headers)
        .repartition("file_name")
        .sortWithinPartitions("file_name", F.col("line_no") != 1, "line_no")
        .select("file_name", "line_text")
        .write.mode("append")
        .partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )
