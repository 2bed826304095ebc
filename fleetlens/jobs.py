"""Ready-to-run jobs: each reads the tables of one folder and returns a report.

A job takes ``(spark, root)``, where ``root`` holds the monitoring tables as
``<name>.parquet`` (see :mod:`fleetlens.sources.tables`).  Unless told
otherwise, a job reports over the whole history in its input: the range runs
from the first to just after the last event on the time column the report
filters, found with one small aggregate.  Jobs that write (event store,
registry, quarantine) write under a new folder of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timecols import utc
from fleetlens.plans import bulletins, collector, datasets, history, incidents, ingest, logs, nodes, overview, sqlref
from fleetlens.operators import parsing
from fleetlens.operators.enrich import registry
from fleetlens.schemas import FLOW_STATUS, PROCESSORS_HISTORY, SYSTEM_DIAGNOSTICS
from fleetlens.session import new_run_dir
from fleetlens.sources import logfiles, polling, store, tables
from fleetlens.streaming import ingest as stream_ingest
from fleetlens.streaming import alerts, live, runner

ONE_MICROSECOND = timedelta(microseconds=1)
FIVE_MINUTES = timedelta(minutes=5)
ONE_HOUR = timedelta(hours=1)

# Parameters of the history jobs: processor history, one metric, 5-minute
# bins (the snapshots themselves are 5-minute bins).
HISTORY_KIND = PROCESSORS_HISTORY
HISTORY_METRIC = "flowFilesOut"
HISTORY_SPAN = FIVE_MINUTES
PARSED_REPORTS = ("flow_status", "system_diagnostics", "status_history", "bulletins")
# Flow-status counter charted by the node trend job.
NODE_METRIC = "activeThreadCount"


def history_window(df: DataFrame, col: Column | str) -> tuple[datetime, datetime]:
    """``[first, last + 1us)`` of a time column; a fixed day for an empty input."""
    c = F.col(col) if isinstance(col, str) else col
    row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    if row is None or row["lo"] is None:
        epoch = datetime(1970, 1, 1)
        return utc(epoch), utc(epoch) + timedelta(days=1)
    return utc(row["lo"]), utc(row["hi"]) + ONE_MICROSECOND


def window_sql(table: str, expr: str) -> tuple[str, str]:
    """The same window as scalar SQL subqueries over ``table``."""
    lo = f"(SELECT min({expr}) FROM {table})"
    hi = f"(SELECT max({expr}) + INTERVAL 1 MICROSECOND FROM {table})"
    return lo, hi


def _ingest_window(ev: DataFrame) -> tuple[datetime, datetime]:
    return history_window(ev, "_ingest_time")


def _event_time_window(ev: DataFrame) -> tuple[datetime, datetime]:
    return history_window(ev, F.coalesce(F.col("_time"), F.col("_ingest_time")))


def _inputs(spark: SparkSession, root: str):
    return tables.telemetry(spark, root), tables.instances(spark, root)


# ------------------------------------------------------------------ overview


def fleet_status(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return overview.fleet_status(ev, inst, hi, hi - lo)


def cluster_status_rollup(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return overview.cluster_status_rollup(ev, inst, hi, hi - lo)


def repository_usage(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return overview.repository_usage(ev, inst, hi, hi - lo)


def bulletins_by_host(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    return overview.bulletins_by_host(ev, hi, hi - lo, FIVE_MINUTES)


def host_discovery(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    return overview.host_discovery(ev, hi, hi - lo)


def unregistered_hosts(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return overview.unregistered_hosts(ev, inst, hi, hi - lo)


def silent_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Registered hosts silent in the last five minutes of the history."""
    ev, inst = _inputs(spark, root)
    _, hi = _ingest_window(ev)
    return overview.silent_hosts(ev, inst, hi, FIVE_MINUTES)


def registry_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return overview.registry_conflicts(tables.instances(spark, root))


# ------------------------------------------------------------------ parsing


def parse_flow_status(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    return parsing.parse_flow_status(ev, registry(inst))


def parse_system_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    return parsing.parse_system_diagnostics(ev, registry(inst))


def parse_status_history(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    return parsing.parse_status_history(ev, registry(inst))


def parse_bulletins(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    return parsing.parse_bulletins(ev, registry(inst))


def parse_open_json_events(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    return parsing.parse_open_json_events(ev, registry(inst))


def parse_collector_log(spark: SparkSession, root: str) -> DataFrame:
    return collector.parse_collector_log(tables.telemetry(spark, root))


def flag_malformed_payloads(spark: SparkSession, root: str) -> DataFrame:
    return parsing.flag_malformed_payloads(tables.telemetry(spark, root))


def flag_oversize_history(spark: SparkSession, root: str) -> DataFrame:
    return parsing.flag_oversize_history(tables.telemetry(spark, root))


def trim_history_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return parsing.trim_history_snapshots(tables.telemetry(spark, root))


def dedup_history_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return history.dedup_history_snapshots(tables.telemetry(spark, root))


# ------------------------------------------------------------------ store


def scan_events(spark: SparkSession, root: str) -> DataFrame:
    """Every non-collector event (index ``*``, sourcetype ``*``)."""
    return store.scan(tables.telemetry(spark, root))


def enrich_cluster(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    return ingest.enrich_cluster(ev, inst)


def write_event_store(spark: SparkSession, root: str) -> DataFrame:
    return ingest.write_event_store(spark, tables.telemetry(spark, root), new_run_dir(spark, "event-store"))


def compact_event_store(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_dir(spark, "store")
    store.write_events(tables.telemetry(spark, root), path)
    return store.compact(spark, path)


def refresh_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Activity per dataset after the events have come in three runs, out of order."""
    run = new_run_dir(spark, "datasets")
    events, files = _inputs(spark, root)[0], tables.log_files(spark, root)
    for part in range(3):
        store.write_events(events.where(F.pmod(F.xxhash64("_seq"), F.lit(3)) == part), f"{run}/store")
        ingest.ingest_log_files(spark, files.where(F.pmod(F.xxhash64("path"), F.lit(3)) <= part), f"{run}/store")
        datasets.refresh_datasets(spark, f"{run}/store", f"{run}/datasets")
    return datasets.dataset_activity(spark, f"{run}/datasets", tables.instances(spark, root))


def load_instance_registry(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_instance_registry(spark, tables.instances(spark, root), new_run_dir(spark, "registry"))


def ingest_log_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_log_files(spark, tables.log_files(spark, root), new_run_dir(spark, "event-store"))


def ingest_pushed_batches(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "pushed")
    return ingest.ingest_pushed_batches(
        spark, tables.pushed_files(spark, root), f"{run}/store", f"{run}/quarantine"
    )


def build_poll_plan(spark: SparkSession, root: str) -> DataFrame:
    return polling.poll_plan(tables.poll_inputs(spark, root))


# ------------------------------------------------------------------ bulletins


def _bulletin_range(ev: DataFrame) -> tuple[datetime, datetime]:
    return _ingest_window(ev)


def bulletin_summary(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _bulletin_range(ev)
    return bulletins.bulletin_summary(ev, inst, hi, lo)


def bulletin_facets(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _bulletin_range(ev)
    return bulletins.bulletin_facets(ev, inst, hi, lo)


def bulletin_total(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _bulletin_range(ev)
    return bulletins.bulletin_total(ev, inst, hi, lo)


def bulletin_trend(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _bulletin_range(ev)
    return bulletins.bulletin_trend(ev, inst, hi, lo)


def bulletin_details(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _bulletin_range(ev)
    return bulletins.bulletin_details(ev, inst, hi, lo)


def bulletin_page(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _bulletin_range(ev)
    return bulletins.bulletin_page(ev, inst, hi, lo)


def bulletin_trend_wide(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _bulletin_range(ev)
    return bulletins.bulletin_trend_wide(spark, ev, hi, lo)


# ------------------------------------------------------------------ logs


def _log_inputs(spark: SparkSession, root: str):
    """The log records, stored so that the files are parsed once, and their range."""
    path = new_run_dir(spark, "log-records")
    logfiles.log_events(tables.log_files(spark, root)).write.parquet(path)
    records = spark.read.parquet(path)
    lo, hi = history_window(records, "_time")
    return records, tables.instances(spark, root), lo, hi


def log_summary(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return logs.log_summary(lf, inst, hi, hi - lo)


def log_facets(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return logs.log_facets(lf, inst, hi, hi - lo)


def log_total(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return logs.log_total(lf, inst, hi, hi - lo)


def log_trend(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return logs.log_trend(lf, inst, hi, hi - lo)


def log_trend_wide(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return logs.log_trend_wide(spark, lf, inst, hi, hi - lo)


def log_search(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return logs.log_search(lf, inst, hi, hi - lo)


def log_page(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return logs.log_page(lf, inst, hi, hi - lo)


# ------------------------------------------------------------------ collector


def collector_http_trend(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _event_time_window(ev)
    return collector.collector_http_trend(spark, ev, hi, hi - lo, FIVE_MINUTES)


def collector_http_codes(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _event_time_window(ev)
    return collector.collector_http_codes(ev, hi, hi - lo, ONE_HOUR)


def collector_log_search(spark: SparkSession, root: str) -> DataFrame:
    """Collector lines with the severity word ERROR (free text, so INFO lines
    that mention an error match too)."""
    ev = tables.telemetry(spark, root)
    lo, hi = _event_time_window(ev)
    return collector.collector_log_search(ev, hi, hi - lo, severity="ERROR")


# ------------------------------------------------------------------ history


def history_components(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return history.history_components(ev, inst, hi, hi - lo)


def history_components_per_host(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return history.history_components_per_host(ev, inst, hi, hi - lo)


def history_facets(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return history.history_facets(ev, inst, hi, kind=HISTORY_KIND, lookback=hi - lo)


def history_metrics(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    return history.history_metrics(ev, hi, HISTORY_KIND, hi - lo)


def history_trend(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    return history.history_trend(ev, hi, HISTORY_KIND, HISTORY_METRIC, span=HISTORY_SPAN, lookback=hi - lo)


def history_trend_connected(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    return history.history_trend_connected(
        ev, hi, HISTORY_KIND, HISTORY_METRIC, span=HISTORY_SPAN, lookback=hi - lo
    )


def history_trend_wide(spark: SparkSession, root: str) -> DataFrame:
    """The history trend with one column for each component name."""
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    return history.history_trend_wide(ev, hi, HISTORY_KIND, HISTORY_METRIC, span=HISTORY_SPAN, lookback=hi - lo)


# ------------------------------------------------------------------ nodes


def busiest_host(ev: DataFrame, sourcetype: str) -> str | None:
    """Host with the most events of ``sourcetype`` (smallest name on ties)."""
    row = (
        ev.where((F.col("sourcetype") == F.lit(sourcetype)) & F.col("host").isNotNull())
        .groupBy("host")
        .count()
        .orderBy(F.desc("count"), F.asc("host"))
        .first()
    )
    return None if row is None else row["host"]


def node_metric_trend(spark: SparkSession, root: str) -> DataFrame:
    """Active threads of the node with the most flow-status events."""
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    host = busiest_host(ev, FLOW_STATUS) or ""
    return nodes.node_metric_trend(ev, host, NODE_METRIC, hi, "flow", "avg", hi - lo, FIVE_MINUTES)


def node_jvm_trend(spark: SparkSession, root: str) -> DataFrame:
    """Garbage collection of the node with the most diagnostics events."""
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    host = busiest_host(ev, SYSTEM_DIAGNOSTICS) or ""
    return nodes.node_jvm_trend(ev, host, hi, hi - lo, FIVE_MINUTES)


def disk_threshold_events(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return nodes.disk_threshold_events(ev, inst, hi, hi - lo, 80.0)


# ------------------------------------------------------------------ incidents


def server_outages(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return incidents.server_outages(ev, inst, hi, hi - lo)


def log_exceptions(spark: SparkSession, root: str) -> DataFrame:
    lf, inst, lo, hi = _log_inputs(spark, root)
    return incidents.log_exceptions(lf, inst, hi, hi - lo)


def bulletin_log_context(spark: SparkSession, root: str) -> DataFrame:
    ev, inst = _inputs(spark, root)
    lo, hi = _ingest_window(ev)
    return incidents.bulletin_log_context(ev, tables.log_files(spark, root), inst, hi, hi - lo)


def poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    ev = tables.telemetry(spark, root)
    lo, hi = _ingest_window(ev)
    return incidents.poll_coverage(tables.poll_inputs(spark, root), ev, hi, hi - lo)


# ------------------------------------------------------------------ streams
#
# Each stream job reads its table as a landing zone, processes everything
# that has landed (availableNow), writes through a checkpointed sink under a
# new run folder, and returns the sink read back as a table.


def _telemetry_stream(spark: SparkSession, root: str) -> DataFrame:
    return runner.event_stream(spark, tables.stream_path(root, "telemetry"))


def _append_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by=()) -> DataFrame:
    run = new_run_dir(spark, name)
    runner.run(runner.to_files(df, f"{run}/out", f"{run}/checkpoint", tuple(partition_by)))
    return spark.read.parquet(f"{run}/out")


def stream_ingest_logs(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-logs")
    q = stream_ingest.ingest_logs(spark, tables.stream_path(root, "log_files"), f"{run}/store", f"{run}/checkpoint")
    runner.run(q)
    return stream_ingest.stored_log_events(spark, f"{run}/store")


def stream_ingest_pushed(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-pushed")
    q1, q2 = stream_ingest.ingest_pushed(
        spark, tables.stream_path(root, "pushed_files"), f"{run}/store", f"{run}/quarantine", f"{run}/checkpoint"
    )
    runner.run(q1)
    runner.run(q2)
    return stream_ingest.stored_pushed_events(spark, f"{run}/store")


def stream_enrich_events(spark: SparkSession, root: str) -> DataFrame:
    live_events = live.enrich_stream(_telemetry_stream(spark, root), tables.instances(spark, root))
    return _append_and_read(spark, live_events, "stream-enrich")


def stream_bulletin_counts(spark: SparkSession, root: str) -> DataFrame:
    return _append_and_read(spark, live.bulletin_counts(_telemetry_stream(spark, root)), "stream-bulletin-counts")


def _update_and_read(spark: SparkSession, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    run = new_run_dir(spark, name)
    runner.run(runner.to_updates(df, f"{run}/out", f"{run}/checkpoint"))
    return runner.read_updates(spark, f"{run}/out", df.schema, keys)


def stream_bulletins_trailing(spark: SparkSession, root: str) -> DataFrame:
    counts = live.trailing_bulletins(_telemetry_stream(spark, root))
    return _update_and_read(spark, counts, "stream-trailing", ["window_start", "host"])


def stream_collector_http_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = live.collector_http_counts(_telemetry_stream(spark, root))
    return _update_and_read(spark, counts, "stream-http", ["bucket", "status"])


def stream_dedup_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _append_and_read(spark, live.dedup_snapshots(_telemetry_stream(spark, root)), "stream-dedup")


def stream_latest_status(spark: SparkSession, root: str) -> DataFrame:
    return _update_and_read(spark, live.latest_status(_telemetry_stream(spark, root)), "stream-latest", ["host"])


def stream_liveness(spark: SparkSession, root: str) -> DataFrame:
    state = live.liveness_state(_telemetry_stream(spark, root))
    newest = _update_and_read(spark, state, "stream-liveness", live.LIVENESS_KEYS)
    return live.liveness_view(newest, tables.instances(spark, root))


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    start, end = _ingest_window(tables.telemetry(spark, root))
    run = new_run_dir(spark, "stream-alerts")
    before = {name: spark.conf.get(name, None) for name in alerts.STATE_STORE}
    for name, value in alerts.STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        # The history's clock strikes once, when all its events are settled.
        spark.createDataFrame([(end + ONE_HOUR,)], "tick timestamp").write.parquet(f"{run}/ticks")
        ticks = runner.landed_stream(spark, f"{run}/ticks", "tick timestamp")
        found = alerts.alerts(_telemetry_stream(spark, root), tables.instances(spark, root), ticks, start, end)
        runner.run(runner.to_updates(found, f"{run}/out", f"{run}/checkpoint"))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return runner.read_updates(spark, f"{run}/out", found.schema, alerts.ALERT_KEYS)


# ------------------------------------------------------------------ reference SQL


def _window_params(table: str, expr: str) -> dict:
    lo, hi = window_sql(table, expr)
    return {"start": sqlref.Raw(lo), "end": sqlref.Raw(hi)}


def reference_sql() -> dict[str, str]:
    """Reference SQL of every job whose answer is fixed by its input, keyed by job name.

    Plain DuckDB SQL over the input tables registered as views under their
    names, with the same parameters the jobs use; tests compare each job with it.
    """
    ingest = _window_params("telemetry", "_ingest_time")
    event = _window_params("telemetry", "coalesce(_time, _ingest_time)")
    logs = _window_params("ev", "_time")
    history = dict(ingest, kind=HISTORY_KIND, metric=HISTORY_METRIC, span=HISTORY_SPAN)
    log_events = sqlref.Raw(sqlref.render("ingest_log_files"))
    return {
        "server_outages": sqlref.render("server_outages", timeout=FIVE_MINUTES, **ingest),
        "log_exceptions": sqlref.render("log_exceptions", log_events=log_events, **logs),
        "bulletin_log_context": sqlref.render(
            "bulletin_log_context",
            bulletins=sqlref.Raw(sqlref.render("parse_bulletins")),
            log_events=log_events,
            reach=FIVE_MINUTES,
            **ingest,
        ),
        "poll_coverage": sqlref.render("poll_coverage", plan=sqlref.Raw(sqlref.render("build_poll_plan")), **ingest),
        "fleet_status": sqlref.render("fleet_status", **ingest),
        "cluster_status_rollup": sqlref.render("cluster_status_rollup", **ingest),
        "repository_usage": sqlref.render("repository_usage", **ingest),
        "host_discovery": sqlref.render("host_discovery", **ingest),
        "unregistered_hosts": sqlref.render("unregistered_hosts", **ingest),
        "silent_hosts": sqlref.render(
            "silent_hosts",
            start=sqlref.Raw("((SELECT max(_ingest_time) + INTERVAL 1 MICROSECOND FROM telemetry) - INTERVAL 5 MINUTE)"),
            end=ingest["end"],
        ),
        "registry_conflicts": sqlref.render("registry_conflicts"),
        "load_instance_registry": sqlref.render("load_instance_registry"),
        "refresh_datasets": sqlref.render(
            "refresh_datasets",
            log_events=log_events,
            **{name: sqlref.Raw(sqlref.render(f"parse_{name}")) for name in PARSED_REPORTS},
        ),
        "compact_event_store": sqlref.render("compact_event_store"),
        "write_event_store": sqlref.render("write_event_store"),
        "enrich_cluster": sqlref.render("enrich_cluster"),
        "scan_events": sqlref.render("scan_events"),
        "parse_flow_status": sqlref.render("parse_flow_status"),
        "parse_bulletins": sqlref.render("parse_bulletins"),
        "parse_open_json_events": sqlref.render("parse_open_json_events"),
        "parse_system_diagnostics": sqlref.render("parse_system_diagnostics"),
        "parse_status_history": sqlref.render("parse_status_history"),
        "parse_collector_log": sqlref.render("parse_collector_log"),
        "flag_malformed_payloads": sqlref.render("flag_malformed_payloads"),
        "flag_oversize_history": sqlref.render("flag_oversize_history", limit=1_000_000),
        "trim_history_snapshots": sqlref.render("trim_history_snapshots"),
        "dedup_history_snapshots": sqlref.render("dedup_history_snapshots"),
        "disk_threshold_events": sqlref.render("disk_threshold_events", percent=80.0, **ingest),
        "bulletins_by_host": sqlref.render("bulletins_by_host", span=FIVE_MINUTES, **ingest),
        "bulletin_summary": sqlref.render("bulletin_summary", span=ONE_HOUR, **ingest),
        "bulletin_facets": sqlref.render("bulletin_facets", **ingest),
        "bulletin_total": sqlref.render("bulletin_total", **ingest),
        "bulletin_trend": sqlref.render("bulletin_trend", span=ONE_HOUR, **ingest),
        "bulletin_details": sqlref.render("bulletin_details", **ingest),
        "bulletin_page": sqlref.render("bulletin_page", size=10, **ingest),
        "bulletin_trend_wide": sqlref.render("bulletin_trend_wide", span=ONE_HOUR, **ingest),
        "collector_http_trend": sqlref.render("collector_http_trend", span=FIVE_MINUTES, **event),
        "collector_http_codes": sqlref.render("collector_http_codes", span=ONE_HOUR, **event),
        "collector_log_search": sqlref.render(
            "collector_log_search", severity_regex=r"(?i)(^|[^\p{L}\p{N}])ERROR($|[^\p{L}\p{N}])", **event
        ),
        "history_components": sqlref.render("history_components", **ingest),
        "history_components_per_host": sqlref.render("history_components_per_host", **ingest),
        "history_facets": sqlref.render("history_facets", kind=HISTORY_KIND, **ingest),
        "history_metrics": sqlref.render("history_metrics", kind=HISTORY_KIND, **ingest),
        "history_trend": sqlref.render("history_trend", **history),
        "history_trend_connected": sqlref.render("history_trend_connected", **history),
        "node_metric_trend": sqlref.render(
            "node_metric_trend", metric=NODE_METRIC, span=FIVE_MINUTES, scale=1.0, **ingest
        ),
        "node_jvm_trend": sqlref.render("node_jvm_trend", span=FIVE_MINUTES, **ingest),
        "build_poll_plan": sqlref.render("build_poll_plan"),
        "ingest_log_files": sqlref.render("ingest_log_files"),
        "ingest_pushed_batches": sqlref.render("ingest_pushed_batches"),
        "stream_ingest_pushed": sqlref.render("ingest_pushed_batches"),
        "stream_ingest_logs": sqlref.render("ingest_log_files"),
        "log_summary": sqlref.render("log_summary", span=FIVE_MINUTES, **logs),
        "log_facets": sqlref.render("log_facets", **logs),
        "log_total": sqlref.render("log_total", **logs),
        "log_trend": sqlref.render("log_trend", span=FIVE_MINUTES, **logs),
        "log_trend_wide": sqlref.render("log_trend_wide", span=FIVE_MINUTES, **logs),
        "log_search": sqlref.render("log_search", **logs),
        "log_page": sqlref.render("log_page", size=20, **logs),
        "stream_enrich_events": sqlref.render("enrich_cluster"),
        "stream_latest_status": sqlref.render("stream_latest_status"),
        "stream_liveness": sqlref.render("stream_liveness", timeout=FIVE_MINUTES),
        "stream_alerts": sqlref.render(
            "stream_alerts",
            outages=sqlref.Raw(sqlref.render("server_outages", timeout=FIVE_MINUTES, **ingest)),
            readings=sqlref.Raw(sqlref.render("disk_threshold_events", percent=-1.0, **ingest)),
            percent=80.0,
        ),
        "stream_bulletin_counts": sqlref.render("stream_bulletin_counts"),
        "stream_bulletins_trailing": sqlref.render("stream_bulletins_trailing"),
        "stream_collector_http_counts": sqlref.render("stream_collector_http_counts"),
    }
