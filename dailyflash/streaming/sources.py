"""Source tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..sources.tables import table_path


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (only names matching ``file_glob``) with a declared schema.

    New files are picked up in the order they appear. Files already processed
    are recorded in the query's checkpoint, so a restart neither reprocesses
    nor skips any.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``, on whatever file system the cluster's Hadoop settings resolve it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system the cluster's Hadoop settings resolve it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, source_dir: str, table: str, schema: T.StructType,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Stream a source table stored as ``<source_dir>/<table>.parquet``.

    A table stored as a folder streams the files in that folder; a table stored
    as one file streams that file out of ``source_dir``.
    """
    path = table_path(source_dir, table)
    if is_folder(spark, path):
        return stream_files(spark, path, schema, None, files_per_trigger)
    return stream_files(spark, source_dir, schema, f"{table}.parquet", files_per_trigger)
