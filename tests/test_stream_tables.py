"""Live jobs over tables that are folders of several files."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens import jobs
from fleetlens.schemas import BULLETIN, ENVELOPE, FLOW_STATUS, INTERNAL_INDEX, PROCESSORS_HISTORY

MIDNIGHT = datetime(2024, 3, 4, tzinfo=timezone.utc)


def minute(n: int) -> datetime:
    return MIDNIGHT + timedelta(minutes=n)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Made-up events of one registered host, half of them in each file."""
    snapshot = {"timestamp": 1709510400000, "statusMetrics": {"flowFilesOut": 2}}
    history = {"statusHistory": {"componentDetails": {"Id": "p1", "Name": "Read"}, "aggregateSnapshots": [snapshot]}}
    events = [
        (1, BULLETIN, {"bulletinLevel": "ERROR"}),
        (3, BULLETIN, {"bulletinLevel": "INFO"}),
        (1, "collector", "nifi log status_code: 200"),
        (2, "collector", "nifi log status_code: 200"),
        (1, FLOW_STATUS, {"controllerStatus": {"activeThreadCount": 3}}),
        (4, FLOW_STATUS, {"controllerStatus": {"activeThreadCount": 5}}),
        (1, PROCESSORS_HISTORY, history),
        (2, PROCESSORS_HISTORY, history),
        (40, "other", "the clock moves on"),
        (40, BULLETIN, {"bulletinLevel": "INFO"}),
    ]
    folder = str(tmp_path_factory.mktemp("tables"))
    for half in (0, 1):
        rows = [
            (minute(at), minute(at), i, INTERNAL_INDEX if kind == "collector" else "nifi", "n1", "test", kind, raw if isinstance(raw, str) else json.dumps(raw))
            for i, (at, kind, raw) in enumerate(events)
            if i % 2 == half
        ]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{folder}/telemetry.parquet")
    spark.createDataFrame([("n1", "east")], "host string, cluster string").write.parquet(f"{folder}/instances.parquet")
    return folder


@pytest.fixture(scope="module")
def divided(spark, root, tmp_path_factory):
    """The same tables, the events in a subfolder for each index and sourcetype."""
    folder = str(tmp_path_factory.mktemp("divided"))
    spark.read.parquet(f"{root}/telemetry.parquet").write.partitionBy("index", "sourcetype").parquet(f"{folder}/telemetry.parquet")
    spark.read.parquet(f"{root}/instances.parquet").write.parquet(f"{folder}/instances.parquet")
    return folder


def found(df) -> list[tuple]:
    return sorted(tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r) for r in df.collect())


def test_ingested_files(spark, tmp_path):
    """Log lines and pushed bodies in it are made up."""
    for n in (1, 2):
        log = [(f"/logs/n{n}/nifi-user.log", minute(n), "2024-03-04 00:00:00,000 INFO started")]
        body = [(f"/push/{n}.json", minute(n), json.dumps({"host": f"n{n}", "event": {"up": True}}))]
        for name, rows, column in (("log_files", log, "modified_at"), ("pushed_files", body, "arrived_at")):
            df = spark.createDataFrame(rows, f"path string, {column} timestamp, {'content' if log is rows else 'body'} string")
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.stream_ingest_logs, jobs.stream_ingest_pushed):
        assert found(job(spark, str(tmp_path)).select("host")) == [("n1",), ("n2",)]


def test_bulletin_counts(spark, root):
    assert found(jobs.stream_bulletin_counts(spark, root))[0] == (minute(0), "n1", 2)


def test_trailing_bulletins(spark, root):
    counts = {-3: 1, -2: 1, -1: 2, 0: 2, 1: 2, 2: 1, 3: 1} | dict.fromkeys(range(36, 41), 1)
    assert found(jobs.stream_bulletins_trailing(spark, root)) == [(minute(start), "n1", n) for start, n in counts.items()]


def test_collector_http_counts(spark, root):
    assert found(jobs.stream_collector_http_counts(spark, root)) == [(minute(0), "OK", 2)]


def test_repeated_snapshots(spark, root):
    assert found(jobs.stream_dedup_snapshots(spark, root)) == [("n1", "p1", minute(0), {"flowFilesOut": 2.0})]


def test_tagged_events(spark, root):
    rows = found(jobs.stream_enrich_events(spark, root).select("_seq", "cluster"))
    assert rows == [(i, None if i in (2, 3) else "east") for i in range(10)]


def test_latest_status(spark, root):
    latest = jobs.stream_latest_status(spark, root).select("host", "last_seen", "activeThreadCount")
    assert found(latest) == [("n1", minute(4), 5)]


def test_liveness(spark, root):
    assert found(jobs.stream_liveness(spark, root)) == [("n1", "east", minute(4), "Down")]


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_bulletin_counts,
        jobs.stream_bulletins_trailing,
        jobs.stream_collector_http_counts,
        jobs.stream_dedup_snapshots,
        jobs.stream_enrich_events,
        jobs.stream_latest_status,
        jobs.stream_liveness,
    ],
)
def test_events_in_subfolders(spark, root, divided, job):
    rows = found(job(spark, divided))
    assert rows and rows == found(job(spark, root))
