"""Reporting-task metric trend of one node against a brute force over its raw
payloads in Python: valid JSON only, every element of an array payload
counts, non-numeric values are ignored, buckets are 5 minutes on ingest time."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta

from conftest import data_dir
from pyspark.sql import functions as F

from fleetlens import jobs
from fleetlens.plans import nodes
from fleetlens.sources import tables

TASK = "nifi:reporting:task"


def _numeric(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def test_task_metric_trend_matches_brute_force(spark):
    for scale in ("sf0.01", "odd"):
        ev = tables.telemetry(spark, data_dir(scale))
        host = jobs.busiest_host(ev, TASK)
        lo, hi = jobs.history_window(ev, "_ingest_time")
        got = {
            r["bucket"].replace(tzinfo=None): r["value"]
            for r in nodes.node_metric_trend(
                ev, host, "ActiveThreads", hi, "task", "avg", hi - lo, timedelta(minutes=5), 2.0
            ).collect()
        }
        sums, counts = {}, {}
        rows = ev.where((F.col("host") == host) & (F.col("sourcetype") == TASK)).select("_ingest_time", "_raw").collect()
        epoch = datetime(1970, 1, 1)
        for r in rows:
            try:
                doc = json.loads(r["_raw"])
            except ValueError:
                continue
            t = r["_ingest_time"]  # naive UTC: the test session's zone is UTC
            bucket = epoch + timedelta(seconds=((t - epoch) // timedelta(seconds=1)) // 300 * 300)
            for e in doc if isinstance(doc, list) else [doc]:
                m = e.get("metrics") if isinstance(e, dict) else None
                v = _numeric(m.get("ActiveThreads")) if isinstance(m, dict) else None
                if v is not None:
                    sums[bucket] = sums.get(bucket, 0.0) + v
                    counts[bucket] = counts.get(bucket, 0) + 1
        want = {b: sums[b] / counts[b] / 2.0 for b in sums}
        assert set(got) == set(want), scale
        for b in want:
            assert math.isclose(got[b], want[b], rel_tol=1e-9), (scale, b)
