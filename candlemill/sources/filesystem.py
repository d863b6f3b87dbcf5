"""File system helpers that use the Hadoop FileSystem API, so they work on any location Spark can read."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``. Spark treats paths as globs when reading, but literally when writing."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the files and directories directly under ``path``, or an empty list if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files(
    spark: SparkSession, path: str, pattern: str
) -> list[tuple[str, int, int]]:
    """Return the path, modification time in milliseconds and size of each file in ``path`` matching ``pattern``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    files = (status for status in statuses if status.isFile())
    return [
        (file.getPath().toString(), file.getModificationTime(), file.getLen())
        for file in files
    ]


def build_compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's Parquet codec if set, else zstd, which is more compact than the default."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )
