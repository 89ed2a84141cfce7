"""Scanning the landed tables.

Each table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of
files).  Reads pass the declared schema from :mod:`freightdesk.schemas`, so
nothing is inferred and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from freightdesk import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of one landed table under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(tables_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system that Spark reads, is a folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream.

    The stream watches ``tables_dir`` and picks the files of this table by
    name, so one folder can hold every table and new files land beside them.
    A folder named ``<name>.parquet`` is watched directly.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.BY_TABLE[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
