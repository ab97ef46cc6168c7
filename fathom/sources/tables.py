"""Reading the landed tables.

Tables are Parquet files named ``<table>.parquet`` inside a data folder. Reads
are lazy, so the filters and projections of each job reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop filesystem that
    serves it (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to watch for ``path``: a folder is watched
    whole; a single file is watched through its folder, filtered to its name."""
    if is_directory(spark, path):
        return path, None
    folder, _, name = path.rstrip("/").rpartition("/")
    return folder or ".", name
