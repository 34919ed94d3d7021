"""Readers for the feeds, in batch and as streams, always with declared schemas.

A table lives at ``<data_dir>/<name>.parquet``: a single Parquet file or a
folder of part files.  Batch reads go straight to Spark's Parquet source so
filters and column selections reach the scan.  Stream reads use the file
source on the table's folder of part files, or for a single-file table on its
parent folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a known table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events: START and END records, in arrival order."""
    return read_table(spark, data_dir, "taxi_rides")


def read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares, in arrival order."""
    return read_table(spark, data_dir, "taxi_fares")


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def read_data_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_words")


def read_control_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_words")


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_transactions")


def stream_files(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder``.

    New files are picked up oldest first; ``max_files_per_trigger`` bounds
    the size of one micro-batch.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any filesystem that Spark reaches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what the folder ``path`` holds; none if there is no such folder."""
    if not is_folder(spark, path):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted(status.getPath().getName() for status in listed)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a stream.

    A table that is a folder of part files is watched itself; for one that is
    a single file, its parent folder is watched for that name.
    """
    path = table_path(data_dir, name)
    folder, only = (path, None) if is_folder(spark, path) else (data_dir, f"{name}.parquet")
    return stream_files(spark, folder, schemas.TABLES[name], file_glob=only,
                        max_files_per_trigger=max_files_per_trigger)
