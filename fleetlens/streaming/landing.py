"""Ingesting a landing folder of real files: server logs and pushed JSON batches.

The folder is followed as a stream whose checkpoint remembers the files already
read.  A scheduled job runs it with ``available_now`` and takes what is new; a
rerun adds nothing.  A file must be complete when it appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fleetlens.functions.timecols import parse_log_time
from fleetlens.sources import commits, logfiles, pushed
from fleetlens.sources.loglines import split_log_events, text_lines
from fleetlens.sources.store import EVENTS, store_date
from fleetlens.streaming.runner import to_commits, to_files

LOG_NAMES = "{" + ",".join(f"{prefix}*.log" for prefix, _ in logfiles.LOG_PREFIXES) + "}"
BATCH_NAMES = "*.json"
LOGS, PUSHED = "logs", "pushed"
STORED = (
    "path string, position bigint, event_time timestamp, _time timestamp, _ingest_time timestamp, _seq bigint,"
    " index string, host string, source string, sourcetype string, _raw string, date date"
)


def _path_below(folder: str) -> Column:
    """A file's path as seen from ``folder``."""
    # File paths are percent-encoded, where a plus sign stands for itself.
    whole = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.concat(F.lit("/"), F.substring_index(whole, folder.rstrip("/").split(":", 1)[-1] + "/", -1))


def _reader(spark: SparkSession, names: str) -> DataStreamReader:
    return spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", names)


def landed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of the pushed batches below ``folder``: ``path``, ``arrived_at`` and ``body``."""
    return _reader(spark, BATCH_NAMES).text(folder, wholetext=True).select(
        _path_below(folder).alias("path"), F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("body")
    )


def log_folder_events(lines: DataFrame) -> DataFrame:
    """The records of new log files with the time each states itself (``event_time``)."""
    stamp = parse_log_time(F.regexp_extract("_raw", logfiles.TIME_PREFIX, 1))
    return split_log_events(lines).select(
        F.col("source").alias("path"), F.col("line").alias("position"), stamp.alias("event_time"),
        "_time", "_ingest_time", F.lit(logfiles.DEFAULT_INDEX).alias("index"), "host", "source", "sourcetype", "_raw",
    )


def ingest_folder(
    spark: SparkSession, folder: str, store: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> tuple[StreamingQuery, ...]:
    """Append the events of new files to the store, and unreadable batches with
    their path and a reason to the quarantine.

    Log files may be of any size.
    """
    lines = text_lines(_reader(spark, LOG_NAMES), folder, _path_below(folder))
    return (
        to_commits(lines, f"{store}/{LOGS}", f"{checkpoint}/logs", lambda new: _stored(log_folder_events(new)), available_now),
        to_commits(
            landed_batches(spark, folder), f"{store}/{PUSHED}", f"{checkpoint}/events",
            lambda new: _stored(pushed.envelope_events(new)), available_now,
        ),
        to_files(pushed.quarantine(landed_batches(spark, folder)), quarantine, f"{checkpoint}/quarantine", (), available_now),
    )


def _stored(events: DataFrame) -> DataFrame:
    position = F.col("position").cast("bigint")
    return events.withColumn("position", position).withColumn("_seq", position).withColumn("date", store_date())


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """The events written by :func:`ingest_folder`, keyed by ``(path, position)``."""
    logs, batches = (commits.read(spark, f"{store}/{part}", EVENTS, STORED) for part in (LOGS, PUSHED))
    return logs.unionByName(batches).select("path", "position", "host", "sourcetype", "event_time", "_raw")
