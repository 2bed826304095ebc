"""Physical plans of the reports: filters reach the Parquet scan, the registry
is broadcast, no report runs Python per row, and store reads prune
directories by date."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir

from fleetlens import jobs
from fleetlens.sources import store, tables

REPORTS = (
    "fleet_status",
    "repository_usage",
    "bulletins_by_host",
    "bulletin_summary",
    "bulletin_details",
    "history_components",
    "history_trend",
    "collector_http_trend",
    "parse_flow_status",
    "parse_system_diagnostics",
    "parse_status_history",
    "parse_bulletins",
    "enrich_cluster",
    "disk_threshold_events",
    "dedup_history_snapshots",
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_on_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in PYTHON_NODES:
        assert node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ("fleet_status", "parse_bulletins", "history_trend", "repository_usage"))
def test_sourcetype_filter_reaches_the_scan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "telemetry" in line]
    assert scans
    assert all("sourcetype" in line.split("PushedFilters")[1] for line in scans)


@pytest.mark.parametrize("name", ("enrich_cluster", "parse_flow_status", "fleet_status"))
def test_registry_is_broadcast(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_reports_read_only_the_columns_they_need(spark):
    plan = _plan(jobs.fleet_status(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "telemetry" in line)
    read = scan.split("ReadSchema: ")[1]
    assert "source:" not in read and "index:" not in read


def test_store_range_prunes_dates(spark, tmp_path):
    path = str(tmp_path / "store")
    store.write_events(tables.telemetry(spark, data_dir("sf0.001")), path)
    ev = store.read_store(spark, path)
    start = datetime(2024, 3, 5, tzinfo=timezone.utc)
    end = datetime(2024, 3, 6, tzinfo=timezone.utc)
    df = store.time_range(ev, "_time", start, end)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(date" in plan
    assert df.count() == ev.where((ev["_time"] >= start) & (ev["_time"] < end)).count()


def test_ingest_range_prunes_only_under_a_lateness_bound(spark, tmp_path):
    path = str(tmp_path / "store")
    ev_all = tables.telemetry(spark, data_dir("sf0.001"))
    store.write_events(ev_all, path)
    ev = store.read_store(spark, path)
    start = datetime(2024, 3, 7, 12, tzinfo=timezone.utc)
    end = datetime(2024, 3, 7, 18, tzinfo=timezone.utc)
    plain = store.ingest_range(ev, start, end)
    assert "PartitionFilters: []" in _plan(plain)
    lag = ev_all.selectExpr("max(unix_micros(_ingest_time) - unix_micros(_time)) AS late",
                            "max(unix_micros(_time) - unix_micros(_ingest_time)) AS early").first()
    pruned = store.ingest_range(
        ev, start, end,
        max_lateness=timedelta(microseconds=max(lag["late"], 0)),
        max_clock_skew=timedelta(microseconds=max(lag["early"], 0)),
    )
    assert "PartitionFilters: [isnotnull(date" in _plan(pruned)
    want = ev_all.where((ev_all["_ingest_time"] >= start) & (ev_all["_ingest_time"] < end)).count()
    assert plain.count() == want
    assert pruned.count() == want
