"""Server log files landed whole, turned into one event per log record.

A ``log_files`` row is one closed file (``path``, ``modified_at``,
``content``).  The file is split into its non-empty lines inside the row with
array functions, so line order never depends on partitioning and no window
or shuffle is needed: in app logs a line that does not open with a
``dddd-dd-dd dd:dd:dd,ddd`` timestamp continues the record before it (stack
traces), in bootstrap and user logs every line is a record.  One file must
fit in one task; :mod:`fleetlens.sources.loglines` reads files of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timecols import LOG_TIME_PATTERN, parse_log_time
from fleetlens.schemas import LOG_APP, LOG_BOOTSTRAP, LOG_USER

# File name prefixes of the three server logs and their sourcetypes.
LOG_PREFIXES = (("nifi-app", LOG_APP), ("nifi-bootstrap", LOG_BOOTSTRAP), ("nifi-user", LOG_USER))

LINE_BREAK = r"[\r\n]+"
RECORD_START = "^" + LOG_TIME_PATTERN
TIME_PREFIX = "^(" + LOG_TIME_PATTERN + ")"
LEVEL_AFTER_TIME = "^" + LOG_TIME_PATTERN + r"[ \t]+([A-Za-z0-9_]+)"
DEFAULT_INDEX = "nifi"


def file_sourcetype(path: Column) -> Column:
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    st = F.lit(None).cast("string")
    for prefix, sourcetype in reversed(LOG_PREFIXES):
        st = F.when(name.startswith(prefix), F.lit(sourcetype)).otherwise(st)
    return st


def file_host(path: Column) -> Column:
    """Name of the folder just above the file, as written."""
    return F.nullif(F.regexp_extract(path, r"([^/]+)/[^/]*$", 1), F.lit(""))


def _marks(lines: Column) -> Column:
    """Array of ``(pos, text, start)``: each line with its number and whether a record starts there."""
    return F.transform(
        lines,
        lambda x, i: F.struct(
            (i + 1).cast("bigint").alias("pos"),
            x.alias("text"),
            ((i == 0) | x.rlike(RECORD_START)).alias("start"),
        ),
    )


def _records(marks: Column, lines: Column, is_app: Column) -> Column:
    """Array of ``(line, _raw)`` records of one file's non-empty lines.

    Every lambda below looks only at its own element, so each step is linear
    in the file: lines are marked as record starts, joined into one text with
    a CR before each start (a line never holds a CR after the split), and
    that text is split again on CR into the records.
    """
    joined = F.array_join(
        F.transform(marks, lambda m: F.concat(F.when(m["start"], F.lit("\r")).otherwise(F.lit("\n")), m["text"])),
        "",
    )
    pieces = F.split(joined, "\r")
    records = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    starts = F.transform(F.filter(marks, lambda m: m["start"]), lambda m: m["pos"])
    merged = F.arrays_zip(starts.alias("line"), records.alias("_raw"))
    single = F.transform(lines, lambda x, i: F.struct((i + 1).cast("bigint").alias("line"), x.alias("_raw")))
    return F.when(is_app, merged).otherwise(single)


def log_events(log_files: DataFrame) -> DataFrame:
    """One row per log record: ``source, line, host, sourcetype, _time,
    _ingest_time, level, _raw``.

    ``_time`` is the leading timestamp read as UTC, else (missing or an
    impossible date) the file's close time; ``level`` is the word after the
    timestamp, null if there is none.
    """
    is_app = F.coalesce(file_sourcetype(F.col("path")) == F.lit(LOG_APP), F.lit(False))
    lines = F.filter(F.split(F.col("content"), LINE_BREAK), lambda x: x != "")
    # Lines and marks are columns, so that a file is split and searched once however often they are used.
    files = log_files.select("path", "modified_at", is_app.alias("_app"), lines.alias("_lines"))
    files = files.withColumn("_marks", F.when(F.col("_app"), _marks(F.col("_lines"))))
    records = _records(F.col("_marks"), F.col("_lines"), F.col("_app"))
    return typed_records(files.select("path", "modified_at", F.inline(records).alias("line", "text")))


def typed_records(records: DataFrame) -> DataFrame:
    """The columns of :func:`log_events` from each record's ``path``, ``modified_at``, ``line`` and ``text``."""
    path = F.col("path")
    stamp = F.regexp_extract("text", TIME_PREFIX, 1)
    return records.select(
        path.alias("source"),
        "line",
        file_host(path).alias("host"),
        file_sourcetype(path).alias("sourcetype"),
        F.coalesce(parse_log_time(stamp), F.col("modified_at")).alias("_time"),
        F.col("modified_at").alias("_ingest_time"),
        F.nullif(F.regexp_extract("text", LEVEL_AFTER_TIME, 1), F.lit("")).alias("level"),
        F.col("text").alias("_raw"),
    )


def stored_records(events: DataFrame) -> DataFrame:
    """Log records again from store events made by :func:`as_store_events`."""
    level = F.nullif(F.regexp_extract("_raw", LEVEL_AFTER_TIME, 1), F.lit(""))
    return events.select(
        "source", F.col("_seq").alias("line"), "host", "sourcetype", "_time", "_ingest_time", level.alias("level"), "_raw"
    )


def as_store_events(records: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """Log records in the envelope layout of the event store (``_seq`` is the line)."""
    return records.select(
        "_time",
        "_ingest_time",
        F.col("line").alias("_seq"),
        F.lit(index).alias("index"),
        "host",
        "source",
        "sourcetype",
        "_raw",
    )
