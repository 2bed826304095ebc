"""Status history of processors and process groups: selectors, metric lists,
trends, and the handling of repeated snapshots.

History events are selected by ingest time but bucketed by snapshot time; a
snapshot stored twice counts twice unless it is deduplicated explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.patterns import exact_any, match
from fleetlens.functions.timecols import bucket_start, in_range, order_key, utc
from fleetlens.operators.aggregates import op_column
from fleetlens.operators.enrich import enrich, registry
from fleetlens.operators.parsing import history_rows, history_snapshots
from fleetlens.operators.timeseries import connect_gaps, to_wide
from fleetlens.schemas import PROCESSORS_HISTORY

ONE_DAY = timedelta(hours=24)
ONE_MINUTE = timedelta(minutes=1)


def history_events(
    events: DataFrame, instances: DataFrame | None, as_of: datetime, lookback: timedelta = ONE_DAY
) -> DataFrame:
    """Valid history events with ingest time in ``[as_of - lookback, as_of)``."""
    end = utc(as_of)
    rows = events.where(in_range("_ingest_time", end - lookback, end))
    h = history_rows(rows)
    if instances is not None:
        h = enrich(h, registry(instances))
    return h


def _first_nulls_last(cols: Sequence[str]):
    """Ordering struct where nulls sort after every value, column by column."""
    parts = []
    for c in cols:
        parts.append(F.col(c).isNull().alias(f"{c}_null"))
        parts.append(F.col(c).alias(c))
    return F.struct(*parts)


def history_components(
    events: DataFrame, instances: DataFrame, as_of: datetime, lookback: timedelta = ONE_DAY
) -> DataFrame:
    """One row per component id: the smallest (name, cluster, host, sourcetype), nulls last."""
    h = history_events(events, instances, as_of, lookback).where(F.col("component_id").isNotNull())
    cols = ["name", "cluster", "host", "sourcetype"]
    h = h.withColumn("name", F.col("component_name"))
    best = h.groupBy(F.col("component_id").alias("id")).agg(F.min(_first_nulls_last(cols)).alias("b"))
    return best.select("id", *[F.col("b").getField(c).alias(c) for c in cols])


def history_components_per_host(
    events: DataFrame, instances: DataFrame, as_of: datetime, lookback: timedelta = ONE_DAY
) -> DataFrame:
    """Every component on every host that reported it, with the newest name and event count."""
    h = history_events(events, instances, as_of, lookback).where(F.col("component_id").isNotNull())
    key = order_key("_ingest_time", "_seq")
    return h.groupBy("component_id", "host", "sourcetype").agg(
        F.max_by("component_name", key).alias("name"),
        F.min("cluster").alias("cluster"),
        F.count(F.lit(1)).alias("events"),
    )


def history_facets(
    events: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    cluster: str = "*",
    hosts: Iterable[str] | None = None,
    kind: str = PROCESSORS_HISTORY,
    lookback: timedelta = ONE_DAY,
) -> DataFrame:
    """Selector rows ``(facet, value, label)`` from the component table."""
    comp = history_components(events, instances, as_of, lookback)
    clusters = comp.select(F.lit("cluster").alias("facet"), F.col("cluster").alias("value"), F.col("cluster").alias("label"))
    hosts_f = comp.where(match("cluster", cluster)).select(
        F.lit("host").alias("facet"), F.col("host").alias("value"), F.col("host").alias("label")
    )
    chosen = comp.where(
        match("cluster", cluster) & exact_any("host", hosts) & (F.col("sourcetype") == F.lit(kind))
    )
    components = chosen.select(F.lit("component").alias("facet"), F.col("id").alias("value"), F.col("name").alias("label"))
    out = clusters.unionByName(hosts_f).unionByName(components)
    return out.where(F.col("value").isNotNull()).distinct()


def history_metrics(
    events: DataFrame, as_of: datetime, kind: str = PROCESSORS_HISTORY, lookback: timedelta = ONE_DAY
) -> DataFrame:
    """Metrics a component type offers: field, label and description from the
    newest event holding the field (its first such element)."""
    h = history_events(events, None, as_of, lookback).where(F.col("sourcetype") == F.lit(kind))
    d = h.select(
        "_ingest_time",
        "_seq",
        F.posexplode(F.coalesce(F.col("_j.statusHistory.fieldDescriptors"), F.array())).alias("pos", "d"),
    ).where(F.col("d.field").isNotNull())
    order = F.struct(F.col("_ingest_time"), F.col("_seq"), (-F.col("pos")).alias("p"))
    best = d.groupBy(F.col("d.field").alias("field")).agg(
        F.max_by(F.struct(F.col("d.label").alias("label"), F.col("d.description").alias("description")), order).alias("b")
    )
    return best.select("field", "b.label", "b.description")


def snapshot_values(
    events: DataFrame,
    as_of: datetime,
    kind: str | None,
    metric: str,
    hosts: Iterable[str] | None = None,
    ids: Iterable[str] | None = None,
    lookback: timedelta = ONE_DAY,
) -> DataFrame:
    """``(snapshot_time, name, value)`` of one metric for the chosen components."""
    h = history_events(events, None, as_of, lookback)
    if kind is not None:
        h = h.where(F.col("sourcetype") == F.lit(kind))
    h = h.where(exact_any("host", hosts) & exact_any("component_id", ids))
    s = history_snapshots(h)
    return s.select(
        "snapshot_time",
        F.col("component_name").alias("name"),
        F.col("metrics").getItem(metric).alias("value"),
    ).where(F.col("value").isNotNull())


def history_trend(
    events: DataFrame,
    as_of: datetime,
    kind: str | None,
    metric: str,
    hosts: Iterable[str] | None = None,
    ids: Iterable[str] | None = None,
    op: str = "avg",
    span: timedelta = ONE_MINUTE,
    lookback: timedelta = ONE_DAY,
) -> DataFrame:
    """``op`` of one metric per snapshot-time bucket and component name."""
    v = snapshot_values(events, as_of, kind, metric, hosts, ids, lookback)
    return (
        v.withColumn("bucket", bucket_start("snapshot_time", span))
        .groupBy("bucket", "name")
        .agg(op_column(op, "value").cast("double").alias("value"))
    )


def history_trend_connected(
    events: DataFrame,
    as_of: datetime,
    kind: str | None,
    metric: str,
    hosts: Iterable[str] | None = None,
    ids: Iterable[str] | None = None,
    op: str = "avg",
    span: timedelta = ONE_MINUTE,
    lookback: timedelta = ONE_DAY,
) -> DataFrame:
    """The trend on the full bucket grid, gaps filled on the line between neighbours."""
    end = utc(as_of)
    trend = history_trend(events, as_of, kind, metric, hosts, ids, op, span, lookback)
    return connect_gaps(trend, "name", end - lookback, end, span)


def history_trend_wide(
    events: DataFrame,
    as_of: datetime,
    kind: str | None,
    metric: str,
    names: Sequence[str] | None = None,
    hosts: Iterable[str] | None = None,
    ids: Iterable[str] | None = None,
    op: str = "avg",
    span: timedelta = ONE_MINUTE,
    lookback: timedelta = ONE_DAY,
) -> DataFrame:
    """The trend with one column per component name (chart layout): all names, or those given."""
    trend = history_trend(events, as_of, kind, metric, hosts, ids, op, span, lookback)
    return to_wide(trend, "name", names)


def dedup_history_snapshots(events: DataFrame) -> DataFrame:
    """One value per (host, component, snapshot time, metric), from the newest
    event holding it and, within that event, its last position."""
    s = history_snapshots(history_rows(events)).where(
        F.col("host").isNotNull() & F.col("component_id").isNotNull()
    )
    m = s.select(
        "host",
        "component_id",
        "snapshot_time",
        "_ingest_time",
        "_seq",
        "position",
        F.explode("metrics").alias("metric", "value"),
    )
    order = F.struct("_ingest_time", "_seq", "position")
    return m.groupBy("host", "component_id", "snapshot_time", "metric").agg(
        F.max_by("value", order).alias("value")
    )
