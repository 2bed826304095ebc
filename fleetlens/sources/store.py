"""The event store: commits of Parquet partitioned by ``index``, ``sourcetype`` and ``date``.

``date`` is the UTC calendar date of ``_time`` (of ``_ingest_time`` when the
event time is missing), so a time-range report prunes whole directories
before it opens a file.  Writes only ever append, each as one commit
(:mod:`fleetlens.sources.commits`).
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetlens.functions.patterns import match
from fleetlens.functions.timecols import in_range, utc, utc_date
from fleetlens.schemas import ENVELOPE, ENVELOPE_COLUMNS, INTERNAL_INDEX
from fleetlens.sources import commits

PARTITION_COLUMNS = ("index", "sourcetype", "date")
STORED = StructType(ENVELOPE.fields + [StructField("date", DateType())])

#: Tables of the store's folder.
EVENTS = "events"
INGESTED = "ingested"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """A table of raw events (the eight envelope columns) from Parquet."""
    return spark.read.parquet(path).select(*ENVELOPE_COLUMNS)


def scan(events: DataFrame, index: str = "*", sourcetype: str = "*") -> DataFrame:
    """Events whose ``index`` and ``sourcetype`` match the patterns.

    ``*`` matches any run of characters and case is ignored; the bare ``*``
    index never selects the collector's ``_internal`` index, an explicit
    pattern that matches it does.  Null values match nothing.
    """
    cond = match("index", index) & match("sourcetype", sourcetype)
    if index == "*":
        cond = cond & (F.col("index") != F.lit(INTERNAL_INDEX))
    return events.where(cond)


def store_date() -> Column:
    """Partition date of an event: UTC date of ``_time``, else of ``_ingest_time``."""
    return utc_date(F.coalesce(F.col("_time"), F.col("_ingest_time")))


def write_events(
    events: DataFrame, path: str, name: str | None = None, ingested: DataFrame | None = None, replaces: Iterable[str] = ()
) -> str:
    """Append events to the store as one commit, and return its name.

    A commit that is repeated under the same ``name`` adds nothing.  ``ingested``
    lists the files (``path``) that the events come from; it is published with them.
    """
    tables = {EVENTS: events.select(*ENVELOPE_COLUMNS).withColumn("date", store_date())}
    if ingested is not None:
        tables[INGESTED] = ingested.select("path")
    return commits.commit(events.sparkSession, path, tables, name, {EVENTS: PARTITION_COLUMNS}, replaces)


def read_store(spark: SparkSession, path: str, of: Iterable[str] | None = None) -> DataFrame:
    """Stored events, or those ``of`` some commits, with their partition columns; ``date`` is a date."""
    return commits.read(spark, path, EVENTS, STORED, of).select(*ENVELOPE_COLUMNS, "date")


def ingested_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` of every file whose events are in the store."""
    return commits.read(spark, path, INGESTED, "path string").select("path")


def compact(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the store with every event once, and read it back.

    Rows that differ in nothing but ``_ingest_time`` are one event, which keeps the least.
    Readers see the old commits until the new one is published.
    """
    old = commits.current(spark, path, EVENTS)
    files = commits.current(spark, path, INGESTED)
    same = [c for c in ENVELOPE_COLUMNS if c != "_ingest_time"]
    once = read_store(spark, path, old).groupBy(*same).agg(F.min("_ingest_time").alias("_ingest_time"))
    write_events(once, path, ingested=commits.read(spark, path, INGESTED, "path string", files), replaces=old)
    return read_store(spark, path)


def time_range(events: DataFrame, col: str, start: datetime, end: datetime) -> DataFrame:
    """Rows with ``col`` in ``[start, end)``.

    On a store read (a ``date`` column is present) a range on ``_time`` also
    filters ``date``, which prunes partitions; ``date`` is derived from
    ``_time``, so this drops nothing.  Ranges on ``_ingest_time`` are not
    pruned, because a late row may sit under any earlier date.
    """
    df = events.where(in_range(col, start, end))
    if "date" in events.columns and col == "_time":
        lo = utc(start).date()
        hi = utc(end).date()
        df = df.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    return df


def ingest_range(
    events: DataFrame,
    start: datetime,
    end: datetime,
    max_lateness: timedelta | None = None,
    max_clock_skew: timedelta = timedelta(0),
) -> DataFrame:
    """Rows ingested in ``[start, end)``, pruning store directories when it is safe.

    ``date`` is the date of the event time, and a late row can sit under any
    earlier date, so by default no directory is skipped.  When every row is
    ingested at most ``max_lateness`` after its event time, and at most
    ``max_clock_skew`` before it, the rows of the range all sit under dates
    from ``start - max_lateness`` to ``end + max_clock_skew``; only those
    directories are read.  Rows without an event time use their ingest date,
    which lies inside that span too.
    """
    df = events.where(in_range("_ingest_time", start, end))
    if max_lateness is not None and "date" in events.columns:
        lo = (utc(start) - max_lateness).date()
        hi = (utc(end) + max_clock_skew).date()
        df = df.where((F.col("date") >= F.lit(lo)) & (F.col("date") <= F.lit(hi)))
    return df
