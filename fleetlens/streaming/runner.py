"""Starting the streams: sources, sinks and checkpoints.

Sources are folders where Parquet files land (the event table, closed log
files, pushed batches).  Append-mode results go to a Parquet file sink, which
with its checkpoint gives exactly-once output across restarts; results that
change as events arrive (open windows, one row per host) are written as
updates, one folder per micro-batch.  ``available_now=True`` processes what has landed and stops,
which is how a scheduled job or a test runs a stream.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from fleetlens.schemas import ENVELOPE, ENVELOPE_COLUMNS
from fleetlens.sources import commits
from fleetlens.sources.store import EVENTS, PARTITION_COLUMNS

LOG_FILES_SCHEMA = "path string, modified_at timestamp, content string"
PUSHED_FILES_SCHEMA = "path string, arrived_at timestamp, body string"


def landed_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of the rows of Parquet files landing in ``folder``, a path or a pattern.

    ``name_glob`` selects files by name (e.g. ``"telemetry*.parquet"``).
    Files must be complete when they appear; Spark does not tail files.
    Subfolders named ``column=value`` give their files that column.
    """
    r = spark.readStream.schema(schema)
    fixed, *pattern = re.split(r"[{\[*?]", folder, maxsplit=1)
    if pattern:
        # Under a pattern, Spark looks for such columns only below a base path.
        r = r.option("basePath", fixed.rpartition("/")[0] or "/")
    if name_glob:
        r = r.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def event_stream(spark: SparkSession, folder: str, name_glob: str | None = None, **kw) -> DataFrame:
    return landed_stream(spark, folder, ENVELOPE, name_glob, **kw).select(*ENVELOPE_COLUMNS)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    available_now: bool = True,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append-mode stream into a Parquet file sink (exactly once with its checkpoint)."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, interval).start(path)


def to_commits(
    df: DataFrame, path: str, checkpoint: str, events: Callable[[DataFrame], DataFrame], available_now: bool = True
) -> StreamingQuery:
    """Stream whose micro-batches, turned into store events by ``events``, are commits of a store at ``path``.

    ``events`` may use any batch operation.  A micro-batch repeated after a crash adds nothing twice.
    """
    run = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = {EVENTS: events(batch)}
        commits.commit(batch.sparkSession, path, rows, f"{run}-{batch_id}", {EVENTS: PARTITION_COLUMNS})

    return _trigger(df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now, None).start()


def to_updates(df: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Update-mode stream: each micro-batch writes the rows it changed to a folder of its own.

    Open windows are visible at once.  A replayed micro-batch overwrites its
    folder, so a restart repeats nothing; :func:`read_updates` gives the state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now, interval).start()


def read_updates(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest row of every key written by :func:`to_updates`."""
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(path)
    values = [c for c in schema.names if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"newest.{c}") for c in schema.names])


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``available_now`` query to finish; re-raise its failure."""
    query.awaitTermination()
    return query
