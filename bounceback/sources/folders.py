"""File system helpers built on the Hadoop FileSystem API, so they also work on object stores."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Marker file that Spark creates in the output directory when a write commits.
_SUCCESS_MARKER = "_SUCCESS"

# Name prefixes of Spark's output files, both committed and temporary.
_OUTPUT_PREFIXES = ("part-", "_", ".")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first bytes of a file without a Spark job, decompressing based on its extension."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )
    finally:
        stream.close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a directory contains the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{path}/{_SUCCESS_MARKER}")


def get_commit_time(spark: SparkSession, path: str) -> int | None:
    """Return a directory's commit time in epoch milliseconds, or None if it is uncommitted."""
    fs, marker_path = resolve_hadoop_path(spark, f"{path}/{_SUCCESS_MARKER}")
    if not fs.exists(marker_path):
        return None
    return fs.getFileStatus(marker_path).getModificationTime()


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``path`` holds only Spark output, if any.

    Without this check, a mistyped path could wipe an unrelated directory.
    """
    spark = df.sparkSession
    names = [] if is_committed(spark, path) else list_directory(spark, path)
    unexpected_names = [name for name in names if not name.startswith(_OUTPUT_PREFIXES)]
    if unexpected_names:
        raise FileExistsError(
            f"Will not replace {path}: {unexpected_names[0]} is not a job's output"
        )
    return df.write.mode("overwrite")
