"""Server log page: counts, selectors, totals, trends, search and paging.

Log events are the records :func:`fleetlens.sources.logfiles.log_events`
makes from landed files, timed by ``_time`` and tagged with cluster.  The
free-text terms are applied to each event (never to pre-aggregated rows), so
the total, the trend and the search always agree.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.patterns import keywords, match
from fleetlens.functions.timecols import bucket_start, in_range, utc
from fleetlens.operators.enrich import enrich, registry
from fleetlens.operators.paging import page
from fleetlens.operators.timeseries import wide_counts
from fleetlens.sources.logfiles import log_events

ONE_HOUR = timedelta(minutes=60)
FIVE_MINUTES = timedelta(minutes=5)
# Levels offered by the log page, in display order.
LOG_LEVELS = ("ERROR", "WARN", "INFO", "DEBUG")


def tagged_log_events(log_files: DataFrame, instances: DataFrame) -> DataFrame:
    """Log events with ``cluster`` from the registry (``standalone`` when unlisted).

    ``log_files`` holds landed files, or the records already cut out of them.
    """
    records = log_events(log_files) if "content" in log_files.columns else log_files
    ev = records.withColumn("index", F.lit(None).cast("string"))
    return enrich(ev, registry(instances)).drop("index")


def _range(df: DataFrame, as_of: datetime, lookback: timedelta) -> DataFrame:
    end = utc(as_of)
    return df.where(in_range("_time", end - lookback, end))


def apply_filters(
    df: DataFrame,
    host: str = "*",
    cluster: str = "*",
    sourcetype: str = "*",
    levels: Iterable[str] | None = LOG_LEVELS,
    terms: Iterable[str] = (),
) -> DataFrame:
    """Pattern filters on host, cluster and sourcetype, a level list (case
    ignored; a null level never matches) and free-text terms."""
    cond = match("host", host) & match("cluster", cluster) & match("sourcetype", sourcetype)
    if levels is not None:
        cond = cond & F.upper(F.col("level")).isin([lv.upper() for lv in levels])
    cond = cond & keywords("_raw", list(terms))
    return df.where(cond)


def filtered_events(
    log_files: DataFrame, instances: DataFrame, as_of: datetime, lookback: timedelta = ONE_HOUR, **filters
) -> DataFrame:
    return apply_filters(_range(tagged_log_events(log_files, instances), as_of, lookback), **filters)


def log_summary(
    log_files: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_HOUR,
    span: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Events per bucket, host, sourcetype, level and cluster (null levels left out)."""
    ev = _range(tagged_log_events(log_files, instances), as_of, lookback).where(F.col("level").isNotNull())
    return (
        ev.withColumn("bucket", bucket_start("_time", span))
        .groupBy("bucket", "host", "sourcetype", "level", "cluster")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def log_facets(
    log_files: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_HOUR,
    cluster: str = "*",
) -> DataFrame:
    """Selector values ``(facet, value)``: clusters, hosts of the chosen clusters, sourcetypes."""
    ev = _range(tagged_log_events(log_files, instances), as_of, lookback)
    stacked = ev.select(
        F.explode(
            F.array(
                F.struct(F.lit("cluster").alias("facet"), F.col("cluster").alias("value")),
                F.struct(F.lit("sourcetype").alias("facet"), F.col("sourcetype").alias("value")),
                F.struct(
                    F.lit("host").alias("facet"), F.when(match("cluster", cluster), F.col("host")).alias("value")
                ),
            )
        ).alias("f")
    ).select("f.facet", "f.value")
    return stacked.where(F.col("value").isNotNull()).distinct()


def log_total(
    log_files: DataFrame, instances: DataFrame, as_of: datetime, lookback: timedelta = ONE_HOUR, **filters
) -> DataFrame:
    """Number of matching events; 0 when none."""
    ev = filtered_events(log_files, instances, as_of, lookback, **filters)
    return ev.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def log_trend(
    log_files: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_HOUR,
    span: timedelta = FIVE_MINUTES,
    **filters,
) -> DataFrame:
    """Matching events per bucket and level (stored case)."""
    ev = filtered_events(log_files, instances, as_of, lookback, **filters)
    return (
        ev.withColumn("bucket", bucket_start("_time", span))
        .groupBy("bucket", "level")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def log_trend_wide(
    spark: SparkSession,
    log_files: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_HOUR,
    span: timedelta = FIVE_MINUTES,
    **filters,
) -> DataFrame:
    """Matching events per bucket with one column per level, every bucket present."""
    end = utc(as_of)
    ev = filtered_events(log_files, instances, as_of, lookback, **filters)
    ev = ev.withColumn("bucket", bucket_start("_time", span))
    wide = wide_counts(ev, spark, "level", LOG_LEVELS, end - lookback, end, span, ignore_case=True)
    return wide.select("bucket", *[F.col(c).cast("bigint").alias(c) for c in LOG_LEVELS])


def log_search(
    log_files: DataFrame, instances: DataFrame, as_of: datetime, lookback: timedelta = ONE_HOUR, **filters
) -> DataFrame:
    """The matching events with their whole multi-line text."""
    ev = filtered_events(log_files, instances, as_of, lookback, **filters)
    return ev.select("source", "line", "_time", "host", "cluster", "sourcetype", "level", "_raw")


def log_page(
    log_files: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_HOUR,
    size: int = 20,
    number: int = 0,
    **filters,
) -> DataFrame:
    """One page of matching events, newest first."""
    ev = filtered_events(log_files, instances, as_of, lookback, **filters)
    order = [
        F.desc_nulls_last("_time"),
        F.asc_nulls_last("host"),
        F.asc_nulls_last("source"),
        F.desc_nulls_last("line"),
    ]
    return page(ev, order, size, number).select("position", "source", "line", "_time", "host", "level", "_raw")
