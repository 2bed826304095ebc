"""Continuous ingestion of landed log files and pushed envelope batches.

Both streams reuse the batch parsers unchanged: a log file or a pushed body
is one row, and every record is cut out of it inside that row, so a stream
needs no window or state.  Output goes to file sinks with checkpoints, so a
restart neither skips nor repeats a landed file.  A streaming store folder is
owned by its stream (its commit log decides which files readers see); batch
appends go to a different folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from fleetlens.schemas import ENVELOPE, ENVELOPE_COLUMNS
from fleetlens.sources import logfiles, pushed
from fleetlens.sources.store import PARTITION_COLUMNS, store_date
from fleetlens.streaming.runner import LOG_FILES_SCHEMA, PUSHED_FILES_SCHEMA, landed_stream, to_files


def _store_layout(events: DataFrame) -> DataFrame:
    """Store columns and date.  Each task writes what it parsed: a landed file
    holds few sourcetypes and dates, so a task touches few directories."""
    return events.select(*ENVELOPE_COLUMNS).withColumn("date", store_date())


def ingest_logs(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    name_glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse newly landed log-file rows into store events (``_seq`` is the line)."""
    files = landed_stream(spark, landing, LOG_FILES_SCHEMA, name_glob, max_files_per_trigger=max_files_per_trigger)
    events = logfiles.as_store_events(logfiles.log_events(files))
    return to_files(_store_layout(events), store, checkpoint, PARTITION_COLUMNS, available_now)


def ingest_pushed(
    spark: SparkSession,
    landing: str,
    store: str,
    quarantine: str,
    checkpoint: str,
    name_glob: str | None = None,
    input_name: str = pushed.DEFAULT_INPUT_NAME,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over the same landed batches: envelopes into the store,
    unreadable bodies into the quarantine, each with its own checkpoint.

    The stored envelopes keep ``path`` and ``position``, which identify them.
    """
    def src() -> DataFrame:
        return landed_stream(spark, landing, PUSHED_FILES_SCHEMA, name_glob, max_files_per_trigger=max_files_per_trigger)

    events = pushed.pushed_events(src(), input_name).withColumn("date", store_date())
    q1 = to_files(events, store, f"{checkpoint}/events", PARTITION_COLUMNS, available_now)
    q2 = to_files(pushed.quarantine(src()), quarantine, f"{checkpoint}/quarantine", (), available_now)
    return q1, q2


STORED_LOGS = StructType([*ENVELOPE.fields, StructField("date", DateType())])
STORED_PUSHED = (
    "path string, position int, _time timestamp, _ingest_time timestamp, host string, index string,"
    " source string, sourcetype string, _raw string, date date"
)


def stored_pushed_events(spark: SparkSession, store: str) -> DataFrame:
    """The pushed envelopes as written by :func:`ingest_pushed`."""
    return spark.read.schema(STORED_PUSHED).parquet(store).select(
        "path", "position", "_time", "_ingest_time", "host", "index", "source", "sourcetype", "_raw"
    )


def stored_log_events(spark: SparkSession, store: str) -> DataFrame:
    """Log records as written by :func:`ingest_logs`, with ``line`` and ``level``."""
    s = spark.read.schema(STORED_LOGS).parquet(store)
    level = F.nullif(F.regexp_extract("_raw", logfiles.LEVEL_AFTER_TIME, 1), F.lit(""))
    return s.select(
        "source", F.col("_seq").alias("line"), "host", "sourcetype", "_time", "_ingest_time", level.alias("level"), "_raw"
    )
