"""Tracing trouble: outages, the log errors around a bulletin, recurring
exceptions, and configured requests that servers fail to answer."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import jsoncols as J
from fleetlens.functions.timecols import bucket_floor, bucket_start, in_range, span_micros, utc
from fleetlens.operators.enrich import registered_hosts, registry
from fleetlens.operators.parsing import parse_bulletins
from fleetlens.plans.logs import tagged_log_events
from fleetlens.schemas import CORRUPT, FLOW_STATUS, HISTORY_TYPES, LOG_APP
from fleetlens.sources.polling import poll_plan

FIVE_MINUTES = timedelta(minutes=5)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)
ONE_WEEK = timedelta(days=7)
COMPONENT_ID_JSON = f"statusHistory struct<componentDetails: struct<Id: string>>, {CORRUPT} string"


def _later(ts: Column, by: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(span_micros(by)))


def server_outages(
    events: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_WEEK,
    timeout: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """One row per unbroken down period of every registered server in ``[as_of - lookback, as_of)``.

    A server is up for ``timeout`` after each flow-status event.  Two events in
    one ``timeout``-wide bucket never have an outage between them, so only the
    first and last event of each bucket are compared: a busy server costs as
    many rows as the range has buckets.
    """
    end = utc(as_of)
    before = end - lookback - timeout
    reports = events.where((F.col("sourcetype") == FLOW_STATUS) & in_range("_ingest_time", before, end))
    heard = reports.groupBy("host", bucket_start("_ingest_time", timeout).alias("bucket")).agg(
        F.min("_ingest_time").alias("first"), F.max("_ingest_time").alias("last")
    )
    servers = registered_hosts(instances)
    # Counting each server as heard just out of reach makes the range's start the earliest outage.
    opening = servers.select("host", "cluster", F.lit(before).alias("first"), F.lit(before).alias("last"))
    rows = opening.unionByName(heard.drop("bucket").join(servers, "host"))
    in_order = Window.partitionBy("host").orderBy("first", "last")
    periods = rows.select(
        "host", "cluster", _later(F.col("last"), timeout).alias("down_from"), F.lead("first").over(in_order).alias("up_at")
    )
    length = F.unix_micros(F.coalesce("up_at", F.lit(end))) - F.unix_micros("down_from")
    return periods.withColumn("down_seconds", length / F.lit(1_000_000)).where("down_seconds > 0")


def log_exceptions(
    log_files: DataFrame, instances: DataFrame, as_of: datetime, lookback: timedelta = ONE_WEEK
) -> DataFrame:
    """Exceptions of the application logs, ranked within each cluster by their number of events.

    An event's exception is its second line up to the first colon; lines with
    white space there (stack traces, plain text) name none.
    """
    end = utc(as_of)
    ev = tagged_log_events(log_files, instances).where(
        (F.col("sourcetype") == LOG_APP) & in_range("_time", end - lookback, end)
    )
    named = ev.withColumn("exception", F.substring_index(F.get(F.split("_raw", "\n", 3), F.lit(1)), ":", 1))
    per_host = (
        named.where(F.col("exception").rlike(r"^\S+$"))
        .groupBy("cluster", "exception", "host")
        .agg(F.count("*").alias("n"), F.min("_time").alias("first"), F.max("_time").alias("last"))
    )
    found = per_host.groupBy("cluster", "exception").agg(
        F.sum("n").alias("events"),
        F.count("host").alias("hosts"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("events"), "exception"))
    return found.select(
        "cluster", "exception", place.cast("bigint").alias("rank"), "events", "hosts", "first_seen", "last_seen"
    )


def bulletin_log_context(
    events: DataFrame,
    log_files: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_DAY,
    reach: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Every error bulletin with the number of errors in the same server's log at
    most ``reach`` away, and the nearest of them.

    Bulletins and log errors meet in one time-ordered pass per server and time
    slice, with running counts in place of pairs.  A log error near the edge of
    a slice also joins the next one.
    """
    end, near = utc(as_of), span_micros(reach)
    slice_width = 12 * near
    bulletins = parse_bulletins(events, registry(instances)).where(
        (F.col("level") == "ERROR") & in_range("event_time", bucket_floor(end - lookback, ONE_HOUR), end)
    )
    asked = bulletins.select(
        "_seq", "event_time", "host", "cluster", "source_name", "message", F.unix_micros("event_time").alias("at")
    ).withColumn("slice", F.floor(F.col("at") / slice_width))

    errors = tagged_log_events(log_files, instances).where((F.col("level") == "ERROR") & F.col("host").isNotNull())
    first = F.min(F.struct("source", "line", "_raw"))
    errors = errors.groupBy("host", F.unix_micros("_time").alias("at")).agg(F.count("*").alias("n"), first.alias("first"))
    slices = F.sequence(F.floor((F.col("at") - near) / slice_width), F.floor((F.col("at") + near) / slice_width))
    errors = errors.select("host", "at", "n", F.struct("at", "first").alias("error"), F.explode(slices).alias("slice"))

    rows = asked.withColumn("asked", F.lit(True)).unionByName(errors, allowMissingColumns=True)
    group = Window.partitionBy("host", "slice")
    onward, back = group.orderBy("at"), group.orderBy(F.desc("at"))
    start = Window.unboundedPreceding
    up_to = F.sum("n").over(onward.rangeBetween(start, near))
    out_of_reach = F.sum("n").over(onward.rangeBetween(start, -near - 1))
    rows = rows.select(
        "*",
        (F.coalesce(up_to, F.lit(0)) - F.coalesce(out_of_reach, F.lit(0))).alias("log_errors"),
        F.last("error", ignorenulls=True).over(onward.rangeBetween(start, 0)).alias("earlier"),
        F.last("error", ignorenulls=True).over(back.rangeBetween(start, 0)).alias("later"),
    ).where("asked")
    use_earlier = F.col("later").isNull() | (F.col("at") - F.col("earlier.at") <= F.col("later.at") - F.col("at"))
    nearest = F.when(F.col("log_errors") > 0, F.when(use_earlier, F.col("earlier")).otherwise(F.col("later")))
    return rows.withColumn("nearest", nearest).select(
        "_seq",
        "event_time",
        "host",
        "cluster",
        "source_name",
        "message",
        "log_errors",
        F.timestamp_micros("nearest.at").alias("log_time"),
        F.col("nearest.first.source").alias("log_source"),
        F.col("nearest.first.line").alias("log_line"),
        F.col("nearest.first._raw").alias("log_text"),
    )


def poll_coverage(
    inputs: DataFrame, events: DataFrame, as_of: datetime, lookback: timedelta = ONE_DAY
) -> DataFrame:
    """Every planned request with the polls due in the range and the answers stored."""
    end = utc(as_of)
    start = bucket_floor(end - lookback, ONE_HOUR)
    is_history = F.col("sourcetype").isin(*HISTORY_TYPES)
    component = F.when(is_history, J.parse("_raw", COMPONENT_ID_JSON)["statusHistory"]["componentDetails"]["Id"])
    answers = (
        events.where(in_range("_ingest_time", start, end) & F.col("sourcetype").startswith("nifi:api:"))
        .where(J.is_valid_json("_raw"))
        .groupBy("host", "sourcetype", component.alias("component_id"))
        .agg(F.count_distinct("_seq").alias("answered"), F.max("_ingest_time").alias("last_received"))
    )
    plan, a = poll_plan(inputs).alias("plan"), answers.alias("a")
    same = [F.col(f"plan.{c}") == F.col(f"a.{c}") for c in ("host", "sourcetype")]
    same.append(F.col("plan.component_id").eqNullSafe(F.col("a.component_id")))
    period = F.col("interval").cast("bigint") * 1_000_000
    due = F.when(period > 0, F.floor(F.lit(span_micros(end - start)) / period))
    received = F.coalesce("answered", F.lit(0)).cast("bigint")
    return plan.join(a, same, "left").select(
        "name",
        "url",
        "plan.host",
        "plan.sourcetype",
        "plan.component_id",
        due.alias("due"),
        received.alias("received"),
        F.when(due.isNotNull(), F.greatest(due - received, F.lit(0))).alias("missing"),
        "last_received",
    )
