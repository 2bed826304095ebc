"""The collector's own log: parsed fields, HTTP response trends, line search.

Collector lines live in the ``_internal`` index and contain ``Nifi Log``
(case ignored).  Their event time is ``_time``, falling back to the ingest
time when a line carries none.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.labels import error_class, extract, http_class
from fleetlens.functions.patterns import contains_ci, keywords
from fleetlens.functions.timecols import bucket_start, in_range, utc
from fleetlens.operators.timeseries import bucket_frame
from fleetlens.schemas import INTERNAL_INDEX

ONE_DAY = timedelta(hours=24)
FIVE_MINUTES = timedelta(minutes=5)
ONE_HOUR = timedelta(hours=1)

# Collector log line fields: the word before the marker, the run id, and the
# parts of a response note.
SEVERITY_PATTERN = r"(?i)([A-Za-z0-9_]+)\s+nifi log"
RUN_ID_PATTERN = r'pid="([^"]*)"'
STATUS_CODE_PATTERN = r"(?i)status_code:\s*(\d*)"
ELAPSED_PATTERN = r"(?i)response_elapsed:\s*([0-9.eE+-]+)"
REASON_PATTERN = r"(?i)reason: ([^,]*)"
URL_PATTERN = r"(?is)url:(.*)$"


def collector_lines(events: DataFrame) -> DataFrame:
    """Collector log lines with ``event_time``."""
    rows = events.where((F.col("index") == F.lit(INTERNAL_INDEX)) & contains_ci("_raw", "nifi log"))
    return rows.withColumn("event_time", F.coalesce(F.col("_time"), F.col("_ingest_time")))


def status_code(raw="_raw"):
    return extract(raw, STATUS_CODE_PATTERN).try_cast("int")


def parse_collector_log(events: DataFrame) -> DataFrame:
    """Typed fields of every collector line; missing or non-numeric parts are null."""
    lines = collector_lines(events)
    return lines.select(
        "_seq",
        "event_time",
        "host",
        extract("_raw", SEVERITY_PATTERN).alias("severity"),
        extract("_raw", RUN_ID_PATTERN).alias("run_id"),
        status_code().alias("status_code"),
        extract("_raw", ELAPSED_PATTERN).try_cast("double").alias("response_elapsed"),
        extract("_raw", REASON_PATTERN).alias("reason"),
        F.nullif(F.trim(extract("_raw", URL_PATTERN)), F.lit("")).alias("url"),
    )


def _in_window(lines: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    end = utc(as_of)
    return lines.where(in_range("event_time", end - lookback, end))


def collector_http_trend(
    spark: SparkSession,
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_DAY,
    span: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Responses per bucket as OK (200) and ERROR (404), both series zero-filled.

    The grid rows are unioned in with a count of 0, so the zero fill is part
    of the one aggregation.
    """
    end = utc(as_of)
    lines = _in_window(collector_lines(events), as_of, lookback)
    lines = lines.where(contains_ci("_raw", "status_code"))
    hits = lines.select(
        bucket_start("event_time", span).alias("bucket"),
        http_class(status_code()).alias("status"),
        F.lit(1).alias("n"),
    ).where(F.col("status").isNotNull())
    grid = bucket_frame(spark, end - lookback, end, span).select(
        "bucket", F.explode(F.array(F.lit("OK"), F.lit("ERROR"))).alias("status"), F.lit(0).alias("n")
    )
    return (
        hits.unionByName(grid)
        .groupBy("bucket", "status")
        .agg(F.sum("n").cast("bigint").alias("count"))
    )


def collector_http_codes(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_DAY,
    span: timedelta = ONE_HOUR,
    error_codes: Iterable[int] | None = None,
) -> DataFrame:
    """Responses per bucket by every status code, classed OK or ERROR."""
    lines = _in_window(collector_lines(events), as_of, lookback)
    coded = lines.select(
        bucket_start("event_time", span).alias("bucket"), status_code().alias("status_code")
    ).where(F.col("status_code").isNotNull())
    counts = coded.groupBy("bucket", "status_code").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "bucket", "status_code", error_class("status_code", error_codes).alias("status"), "count"
    )


def collector_log_search(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_DAY,
    severity: str | None = None,
    terms: Iterable[str] = (),
) -> DataFrame:
    """Collector lines holding the severity word and every term (free text)."""
    lines = _in_window(collector_lines(events), as_of, lookback)
    words = ([severity] if severity else []) + list(terms)
    return lines.where(keywords("_raw", words)).select("_seq", "event_time", "host", "_raw")
