"""Typed datasets parsed from stored JSON events.

Each parser selects its sourcetype with an equality filter (pushed into the
Parquet scan), parses ``_raw`` once with a pruned schema, and keeps payloads
it cannot read as flagged rows or leaves them out, as each dataset requires;
a bad payload never fails a job.  ``lookup`` is the registry lookup of
:mod:`fleetlens.operators.enrich`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import jsoncols as J
from fleetlens.functions.labels import percent
from fleetlens.functions.timecols import epoch_ms_to_time
from fleetlens.operators.enrich import registry_cluster
from fleetlens.schemas import (
    BULLETIN,
    BULLETIN_JSON,
    CONTROLLER_CLUSTER,
    FLOW_COUNTERS,
    FLOW_STATUS,
    FLOW_STATUS_JSON,
    HISTORY_TYPES,
    OPEN_JSON_TYPES,
    STATUS_HISTORY_JSON,
    SYSTEM_DIAGNOSTICS,
    SYSTEM_DIAGNOSTICS_JSON,
)


def of_type(events: DataFrame, *sourcetypes: str) -> DataFrame:
    if len(sourcetypes) == 1:
        return events.where(F.col("sourcetype") == F.lit(sourcetypes[0]))
    return events.where(F.col("sourcetype").isin(list(sourcetypes)))


def is_parsed(events: DataFrame) -> bool:
    """Whether ``events`` are rows of a stored dataset, whose payload was parsed before."""
    return "_raw" not in events.columns


def _tag(df: DataFrame, lookup: DataFrame | None, exclude: Column | None = None) -> DataFrame:
    if lookup is None:
        return df
    return registry_cluster(df, lookup, exclude=exclude)


# ---------------------------------------------------------------- flow status


def flow_status_rows(events: DataFrame) -> DataFrame:
    """Flow-status events with ``parse_ok`` and the fourteen counters as bigint.

    ``parse_ok`` is true when the payload is an object whose ``controllerStatus``
    is an object; otherwise every counter is null and the row stays.
    """
    if is_parsed(events):
        return events
    j = J.parse("_raw", FLOW_STATUS_JSON)
    df = of_type(events, FLOW_STATUS).withColumn("_j", j)
    ok = J.read_ok(F.col("_j")) & F.col("_j.controllerStatus").isNotNull()
    counters = [
        F.when(ok, J.to_long(F.col("_j.controllerStatus").getField(c))).alias(c) for c in FLOW_COUNTERS
    ]
    keep = [c for c in events.columns if c != "_raw"]
    return df.select(*keep, ok.alias("parse_ok"), *counters)


def parse_flow_status(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """One typed row per flow-status event, tagged with cluster."""
    df = flow_status_rows(events)
    df = _tag(df, lookup)
    return df.select(
        "_seq",
        F.col("_ingest_time").alias("event_time"),
        "host",
        "cluster",
        "parse_ok",
        *FLOW_COUNTERS,
    )


# -------------------------------------------------------- system diagnostics

_VOLUME_FIELDS = (
    ("identifier", "identifier"),
    ("utilization", "utilization"),
    ("usedSpace", "used_space"),
    ("freeSpace", "free_space"),
)


def _volume(v: Column, repository: str, position: Column) -> Column:
    return F.struct(
        F.lit(repository).alias("repository"),
        position.cast("int").alias("position"),
        *[v.getField(src).alias(dst) for src, dst in _VOLUME_FIELDS],
        J.to_long(v.getField("usedSpaceBytes")).alias("used_bytes"),
        J.to_long(v.getField("freeSpaceBytes")).alias("free_bytes"),
        J.to_long(v.getField("totalSpaceBytes")).alias("total_bytes"),
    )


def diagnostics_rows(events: DataFrame) -> DataFrame:
    """Diagnostics events with valid JSON and their parsed ``_j`` struct."""
    if is_parsed(events):
        return events
    return J.with_parsed(of_type(events, SYSTEM_DIAGNOSTICS), "_j", "_raw", SYSTEM_DIAGNOSTICS_JSON)


def diagnostics_volumes(diag: DataFrame) -> DataFrame:
    """One row per content, provenance and flow-file volume of :func:`diagnostics_rows`."""
    snap = F.col("_j.systemDiagnostics.aggregateSnapshot")
    content = F.transform(
        F.coalesce(snap.getField("contentRepositoryStorageUsage"), F.array()),
        lambda v, i: _volume(v, "content", i),
    )
    provenance = F.transform(
        F.coalesce(snap.getField("provenanceRepositoryStorageUsage"), F.array()),
        lambda v, i: _volume(v, "provenance", i),
    )
    flow = snap.getField("flowFileRepositoryStorageUsage")
    flow_arr = F.when(flow.isNotNull(), F.array(_volume(flow, "flowfile", F.lit(0)))).otherwise(
        F.array()
    )
    keep = [c for c in diag.columns if c not in ("_raw", "_j")]
    vols = F.concat(content, flow_arr, provenance)
    return diag.select(*keep, F.inline(vols))


def parse_system_diagnostics(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per storage volume of each valid diagnostics event, tagged with cluster."""
    vols = diagnostics_volumes(diagnostics_rows(events))
    vols = _tag(vols, lookup)
    return vols.select(
        "_seq",
        F.col("_ingest_time").alias("event_time"),
        "host",
        "cluster",
        "repository",
        "position",
        "identifier",
        "utilization",
        percent("utilization").alias("utilization_pct"),
        "used_space",
        "free_space",
        "used_bytes",
        "free_bytes",
        "total_bytes",
    )


def garbage_collection(diag: DataFrame) -> DataFrame:
    """One row per garbage collector of each diagnostics event."""
    gc = F.coalesce(F.col("_j.systemDiagnostics.aggregateSnapshot.garbageCollection"), F.array())
    keep = [c for c in diag.columns if c not in ("_raw", "_j")]
    rows = diag.select(*keep, F.explode(gc).alias("_gc"))
    return rows.select(
        *keep,
        F.col("_gc.name").alias("name"),
        J.to_long(F.col("_gc.collectionCount")).alias("collection_count"),
        J.to_long(F.col("_gc.collectionMillis")).alias("collection_millis"),
    )


# ------------------------------------------------------------ status history


def history_rows(events: DataFrame) -> DataFrame:
    """History events (both types) with valid JSON and their parsed ``_j`` struct."""
    if is_parsed(events):
        return of_type(events, *HISTORY_TYPES)
    return J.with_parsed(of_type(events, *HISTORY_TYPES), "_j", "_raw", STATUS_HISTORY_JSON).withColumns(
        {
            "component_id": F.col("_j.statusHistory.componentDetails.Id"),
            "component_name": F.col("_j.statusHistory.componentDetails.Name"),
        }
    )


def history_snapshots(hist: DataFrame) -> DataFrame:
    """One row per element of ``aggregateSnapshots`` with its 0-based ``position``,
    ``snapshot_time`` (epoch ms floored to seconds) and ``metrics`` as doubles."""
    keep = [c for c in hist.columns if c not in ("_raw", "_j")]
    snaps = F.coalesce(F.col("_j.statusHistory.aggregateSnapshots"), F.array())
    rows = hist.select(*keep, F.posexplode(snaps).alias("position", "_s"))
    return rows.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        epoch_ms_to_time(J.to_long(F.col("_s.timestamp"))).alias("snapshot_time"),
        J.to_double_map(F.col("_s.statusMetrics")).alias("metrics"),
    )


def parse_status_history(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per snapshot and metric of every valid history event, tagged with cluster."""
    snaps = history_snapshots(history_rows(events))
    rows = snaps.select(
        *[c for c in snaps.columns if c != "metrics"], F.explode("metrics").alias("metric", "value")
    )
    rows = _tag(rows, lookup)
    return rows.select(
        "_seq",
        "position",
        "metric",
        F.col("_ingest_time").alias("event_time"),
        "host",
        "cluster",
        "sourcetype",
        "component_id",
        "component_name",
        "snapshot_time",
        "value",
    )


def trim_history_snapshots(events: DataFrame) -> DataFrame:
    """Last snapshot (by position) of each valid history payload, as the collector keeps it."""
    hist = history_rows(events)
    snaps = F.col("_j.statusHistory.aggregateSnapshots")
    last = F.try_element_at(snaps, F.lit(-1))
    return hist.select(
        "_seq",
        "host",
        "component_id",
        F.size(snaps).cast("int").alias("_n"),
        epoch_ms_to_time(J.to_long(last.getField("timestamp"))).alias("last_snapshot_time"),
        J.to_double_map(last.getField("statusMetrics")).alias("last_metrics"),
        snaps.isNull().alias("_missing"),
    ).select(
        "_seq",
        "host",
        "component_id",
        F.when(F.col("_missing"), F.lit(None).cast("int")).otherwise(F.col("_n")).alias("snapshots_in"),
        "last_snapshot_time",
        "last_metrics",
    )


# ------------------------------------------------------------------ bulletins


def bulletin_rows(events: DataFrame) -> DataFrame:
    """Bulletin events whose payload is a JSON object, with the five typed fields."""
    if is_parsed(events):
        return events
    df = J.with_parsed(of_type(events, BULLETIN), "_j", "_raw", BULLETIN_JSON)
    df = df.where(J.read_ok(F.col("_j")))
    keep = [c for c in events.columns if c != "_raw"]
    return df.select(
        *keep,
        F.col("_j.bulletinLevel").alias("level"),
        F.col("_j.bulletinCategory").alias("category"),
        F.col("_j.bulletinSourceName").alias("source_name"),
        F.col("_j.bulletinSourceId").alias("source_id"),
        F.col("_j.bulletinMessage").alias("message"),
    )


def parse_bulletins(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Typed bulletin rows tagged with cluster."""
    df = _tag(bulletin_rows(events), lookup)
    return df.select(
        "_seq",
        F.col("_ingest_time").alias("event_time"),
        "host",
        "cluster",
        "level",
        "category",
        "source_name",
        "source_id",
        "message",
    )


# ------------------------------------------------------------------ open JSON


def parse_open_json_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reporting-task, site-to-site and controller-cluster events with a variant payload."""
    df = J.with_variant(of_type(events, *OPEN_JSON_TYPES), "payload", "_raw")
    df = _tag(df, lookup, exclude=F.col("sourcetype") == F.lit(CONTROLLER_CLUSTER))
    return df.select(
        "_seq",
        F.col("_ingest_time").alias("event_time"),
        "host",
        "cluster",
        "sourcetype",
        F.col("payload").isNotNull().alias("parse_ok"),
        "payload",
    )


# ---------------------------------------------------------------- bad payloads


def flag_malformed_payloads(events: DataFrame) -> DataFrame:
    """JSON events (``nifi:api:*``, ``nifi:reporting:*``) whose payload is not valid JSON."""
    df = events.where(
        F.col("sourcetype").startswith("nifi:api:") | F.col("sourcetype").startswith("nifi:reporting:")
    )
    return df.where(~J.is_valid_json("_raw")).select(
        "_seq",
        "_ingest_time",
        "host",
        "sourcetype",
        F.octet_length("_raw").cast("bigint").alias("raw_bytes"),
    )


HISTORY_SIZE_LIMIT = 1_000_000


def flag_oversize_history(events: DataFrame, limit: int = HISTORY_SIZE_LIMIT) -> DataFrame:
    """Every history event with its UTF-8 size and whether it exceeds ``limit``."""
    nbytes = F.octet_length("_raw").cast("bigint")
    return of_type(events, *HISTORY_TYPES).select(
        "_seq", "host", "sourcetype", nbytes.alias("bytes"), (nbytes > F.lit(limit)).alias("oversize")
    )
