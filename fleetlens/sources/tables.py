"""Reading the monitoring tables from a folder of Parquet files.

A folder holds ``telemetry`` (the event store as received), ``instances``
(the registry), ``poll_inputs`` (collector configuration), ``log_files``
(closed server log files) and ``pushed_files`` (pushed envelope batches),
each as ``<name>.parquet``, which is one file or a folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import ENVELOPE_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """The path of a table as a pattern: a stream takes a plain path for a folder, a pattern for a file as well."""
    return table_path(root, f"{{{name}}}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The raw event table with its eight envelope columns."""
    return read_table(spark, root, "telemetry").select(*ENVELOPE_COLUMNS)


def instances(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instances").select("host", "cluster")


def poll_inputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "poll_inputs")


def log_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_files").select("path", "modified_at", "content")


def pushed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pushed_files").select("path", "arrived_at", "body")
