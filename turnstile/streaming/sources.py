"""Streaming reads of stored tables, and storage helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from .. import schemas


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_status(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders under ``path`` that a Spark job finished writing, going by its commit marker."""
    fs, hpath = _fs_status(spark, path)
    if not fs.exists(hpath):
        return []
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return [s.getPath().toString() for s in fs.listStatus(hpath) if fs.exists(marker(s.getPath(), "_SUCCESS"))]


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table as its files land, with the table's declared schema.

    The table is either a folder ``<name>.parquet/`` of part files, or a single
    ``<name>.parquet`` file inside ``data_dir``; new files are picked up as they
    appear, and progress is kept by the query's checkpoint.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = os.path.join(data_dir, f"{name}.parquet")
    if is_directory(spark, location):
        return reader.parquet(location)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_trigger(writer: DataStreamWriter, available_now: bool) -> DataStreamWriter:
    """Take everything there is and stop, or look for more every minute."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything a streaming job wrote under ``path`` (empty with ``schema`` if nothing yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
