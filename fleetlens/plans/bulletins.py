"""Bulletin page: counts, selectors, totals, trend and detail rows.

All reports start from the same base, the bulletin events of a range with
their typed fields and cluster; filters are wildcard patterns (``*`` any run,
case ignored, a lone ``*`` meaning "not null") on cluster, host, category,
level and source name.  Event time is the ingest time.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.patterns import match
from fleetlens.functions.timecols import bucket_start, in_range, utc, utc_midnight
from fleetlens.operators.enrich import enrich, registry
from fleetlens.operators.paging import page
from fleetlens.operators.parsing import bulletin_rows
from fleetlens.operators.timeseries import wide_counts

ONE_HOUR = timedelta(hours=1)
FILTER_FIELDS = ("cluster", "host", "category", "level", "source_name")
# Bulletin levels drawn by the trend chart, in display order.
CHART_LEVELS = ("ERROR", "WARNING", "INFO")


def _bounds(as_of: datetime, start: datetime | None) -> tuple[datetime, datetime]:
    end = utc(as_of)
    return (utc(start) if start is not None else utc_midnight(end)), end


def bulletin_events(
    events: DataFrame, instances: DataFrame | None, as_of: datetime, start: datetime | None = None
) -> DataFrame:
    """Typed bulletins with ingest time in ``[start, as_of)``, tagged with cluster.

    ``instances=None`` skips the registry (reports that never look at cluster).
    """
    lo, hi = _bounds(as_of, start)
    rows = events.where(in_range("_ingest_time", lo, hi))
    b = bulletin_rows(rows)
    if instances is not None:
        b = enrich(b, registry(instances))
    return b.withColumn("event_time", F.col("_ingest_time"))


def apply_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    unknown = set(filters) - set(FILTER_FIELDS)
    if unknown:
        raise TypeError(f"unknown bulletin filters: {sorted(unknown)}")
    cond = F.lit(True)
    for name in FILTER_FIELDS:
        cond = cond & match(name, filters.get(name, "*"))
    return df.where(cond)


def bulletin_summary(
    events: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    start: datetime | None = None,
    span: timedelta = ONE_HOUR,
) -> DataFrame:
    """Bulletins per bucket, host, cluster, category, level and source name."""
    b = bulletin_events(events, instances, as_of, start)
    keys = ["host", "cluster", "category", "level", "source_name"]
    b = b.dropna(subset=keys)
    return (
        b.withColumn("bucket", bucket_start("event_time", span))
        .groupBy("bucket", *keys)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def bulletin_facets(
    events: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    start: datetime | None = None,
    cluster: str = "*",
) -> DataFrame:
    """Selector values as ``(facet, value)``: clusters, hosts of the chosen
    clusters, categories, levels and source names."""
    b = bulletin_events(events, instances, as_of, start)
    cols = ["cluster", "category", "level", "source_name"]
    stacked = b.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("facet"), F.col(c).alias("value")) for c in cols],
                F.struct(
                    F.lit("host").alias("facet"),
                    F.when(match("cluster", cluster), F.col("host")).alias("value"),
                ),
            )
        ).alias("f")
    ).select("f.facet", "f.value")
    return stacked.where(F.col("value").isNotNull()).distinct()


def bulletin_total(
    events: DataFrame, instances: DataFrame, as_of: datetime, start: datetime | None = None, **filters
) -> DataFrame:
    """Number of bulletins in the range under the filters; 0 when none."""
    b = apply_filters(bulletin_events(events, instances, as_of, start), **filters)
    return b.agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def bulletin_trend(
    events: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    start: datetime | None = None,
    span: timedelta = ONE_HOUR,
    **filters,
) -> DataFrame:
    """Filtered bulletins per bucket and (non-null) level."""
    b = apply_filters(bulletin_events(events, instances, as_of, start), **filters)
    return (
        b.where(F.col("level").isNotNull())
        .withColumn("bucket", bucket_start("event_time", span))
        .groupBy("bucket", "level")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def bulletin_details(
    events: DataFrame, instances: DataFrame, as_of: datetime, start: datetime | None = None, **filters
) -> DataFrame:
    """The filtered bulletins themselves, fields copied exactly from the payload."""
    b = apply_filters(bulletin_events(events, instances, as_of, start), **filters)
    return b.select(
        "_seq", "event_time", "cluster", "host", "level", "category", "source_name", "message"
    )


def bulletin_page(
    events: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    start: datetime | None = None,
    size: int = 10,
    number: int = 0,
    **filters,
) -> DataFrame:
    """One page of filtered bulletins, newest first."""
    b = apply_filters(bulletin_events(events, instances, as_of, start), **filters)
    order = [
        F.desc_nulls_last("event_time"),
        F.asc_nulls_last("host"),
        F.asc_nulls_last("source"),
        F.desc_nulls_last("_seq"),
    ]
    p = page(b, order, size, number)
    return p.select(
        "position", "_seq", "event_time", "host", "level", "category", "source_name", "message"
    )


def bulletin_trend_wide(
    spark: SparkSession,
    events: DataFrame,
    as_of: datetime,
    start: datetime | None = None,
    span: timedelta = ONE_HOUR,
) -> DataFrame:
    """Bulletins per bucket with one column per chart level, every bucket present."""
    lo, hi = _bounds(as_of, start)
    b = bulletin_events(events, None, as_of, lo).withColumn("bucket", bucket_start("event_time", span))
    wide = wide_counts(b, spark, "level", CHART_LEVELS, lo, hi, span)
    return wide.select("bucket", *[F.col(c).cast("bigint").alias(c) for c in CHART_LEVELS])
