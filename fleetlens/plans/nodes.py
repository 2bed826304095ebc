"""Per-node detail: one counter over time, JVM garbage collection, full disks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import jsoncols as J
from fleetlens.functions.timecols import bucket_start, in_range, utc
from fleetlens.operators.aggregates import op_column
from fleetlens.operators.enrich import registry
from fleetlens.operators.parsing import (
    diagnostics_rows,
    diagnostics_volumes,
    garbage_collection,
    of_type,
    registry_cluster,
)
from fleetlens.schemas import FLOW_STATUS, FLOW_STATUS_MAP_JSON, REPORTING_TASK, REPORTING_TASK_JSON

ONE_DAY = timedelta(hours=24)
FIVE_MINUTES = timedelta(minutes=5)


def _host_window(events: DataFrame, host: str, as_of: datetime, lookback: timedelta) -> DataFrame:
    end = utc(as_of)
    return events.where((F.col("host") == F.lit(host)) & in_range("_ingest_time", end - lookback, end))


def node_metric_trend(
    events: DataFrame,
    host: str,
    metric: str,
    as_of: datetime,
    source: str = "flow",
    op: str = "avg",
    lookback: timedelta = ONE_DAY,
    span: timedelta = FIVE_MINUTES,
    scale: float = 1.0,
) -> DataFrame:
    """A flow-status counter (``source="flow"``) or reporting-task metric
    (``source="task"``) of one node: ``op`` per bucket, divided by ``scale``.

    A reporting-task payload that is an array counts each element.
    """
    rows = _host_window(events, host, as_of, lookback)
    if source == "flow":
        j = J.parse("_raw", FLOW_STATUS_MAP_JSON)
        vals = of_type(rows, FLOW_STATUS).select(
            "_ingest_time",
            F.when(J.read_ok(j), J.to_double(j.getField("controllerStatus").getItem(metric))).alias("value"),
        )
    elif source == "task":
        elems = F.when(J.is_valid_json("_raw"), F.from_json("_raw", REPORTING_TASK_JSON))
        vals = of_type(rows, REPORTING_TASK).select(
            "_ingest_time", F.explode(F.coalesce(elems, F.array())).alias("_e")
        ).select("_ingest_time", J.to_double(F.col("_e.metrics").getItem(metric)).alias("value"))
    else:
        raise ValueError("source must be 'flow' or 'task'")
    vals = vals.where(F.col("value").isNotNull())
    return (
        vals.withColumn("bucket", bucket_start("_ingest_time", span))
        .groupBy("bucket")
        .agg((op_column(op, "value").cast("double") / F.lit(float(scale))).alias("value"))
    )


def node_jvm_trend(
    events: DataFrame,
    host: str,
    as_of: datetime,
    lookback: timedelta = ONE_DAY,
    span: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Per bucket and collector of one node: the largest collection count and time."""
    rows = _host_window(events, host, as_of, lookback)
    gc = garbage_collection(diagnostics_rows(rows)).where(F.col("name").isNotNull())
    return (
        gc.withColumn("bucket", bucket_start("_ingest_time", span))
        .groupBy("bucket", "name")
        .agg(
            F.max("collection_count").alias("collection_count"),
            F.max("collection_millis").alias("collection_millis"),
        )
    )


def disk_threshold_events(
    events: DataFrame,
    instances: DataFrame,
    as_of: datetime,
    lookback: timedelta = ONE_DAY,
    percent: float = 80.0,
) -> DataFrame:
    """One row per storage volume of a diagnostics event whose usage exceeds ``percent``."""
    end = utc(as_of)
    rows = events.where(in_range("_ingest_time", end - lookback, end))
    vols = diagnostics_volumes(diagnostics_rows(rows))
    used = F.try_divide(F.col("used_bytes").cast("double") * F.lit(100.0), F.col("total_bytes").cast("double"))
    vols = vols.where(
        F.col("used_bytes").isNotNull() & F.col("total_bytes").isNotNull() & (F.col("total_bytes") != 0)
    ).withColumn("used_pct", used)
    vols = vols.where(F.col("used_pct") > F.lit(float(percent)))
    vols = registry_cluster(vols, registry(instances))
    return vols.select(
        "_seq",
        F.col("_ingest_time").alias("event_time"),
        "host",
        "cluster",
        "repository",
        "position",
        "identifier",
        "used_pct",
    )
