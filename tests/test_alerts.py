"""Alerts of silent servers and full volumes: late and unordered events, restarts, and a silent fleet."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from fleetlens.schemas import ENVELOPE, FLOW_STATUS, SYSTEM_DIAGNOSTICS
from fleetlens.streaming import alerts, runner

START = datetime(2024, 3, 4, tzinfo=timezone.utc)


def at(minutes):
    return START + timedelta(minutes=minutes)


def event(host, minutes, used=None):
    volume = {"identifier": "v", "usedSpaceBytes": used, "totalSpaceBytes": 100}
    payload = {"systemDiagnostics": {"aggregateSnapshot": {"flowFileRepositoryStorageUsage": volume}}}
    raw, sourcetype = ("{}", FLOW_STATUS) if used is None else (json.dumps(payload), SYSTEM_DIAGNOSTICS)
    return (at(minutes), at(minutes), 0, "nifi", host, "s", sourcetype, raw)


def test_alerts_survive_restarts_and_need_no_events(spark, tmp_path):
    for name, value in alerts.STATE_STORE.items():
        spark.conf.set(name, value)
    servers = spark.createDataFrame([("a", "c"), ("never", "c")], "host string, cluster string")
    seen = []

    def go_on(rows, until):
        spark.createDataFrame(rows, ENVELOPE).write.mode("append").parquet(f"{tmp_path}/in")
        stream = runner.event_stream(spark, f"{tmp_path}/in")
        spark.createDataFrame([(at(until),)], "tick timestamp").write.mode("append").parquet(f"{tmp_path}/ticks")
        ticks = runner.landed_stream(spark, f"{tmp_path}/ticks", "tick timestamp")
        found = alerts.alerts(stream, servers, ticks, START, at(until), wait=0)
        runner.run(runner.to_updates(found, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        newest = runner.read_updates(spark, f"{tmp_path}/out", found.schema, alerts.ALERT_KEYS).collect()
        seen.append({(r.kind, r.host, minutes(r.raised_at), minutes(r.cleared_at)) for r in newest})

    def minutes(time):
        return None if time is None else (time.astimezone(timezone.utc) - START) / timedelta(minutes=1)

    early = ("down", "a", 0, 1)
    go_on([event("a", 4), event("a", 1), event("a", 2, used=81), event("a", 3, used=80)], 8)
    assert seen[-1] == {early, ("down", "never", 0, None), ("disk", "a", 2, 3)}
    go_on([], 20)
    assert seen[-1] == {early, ("down", "never", 0, None), ("down", "a", 9, None), ("disk", "a", 2, 3)}
    go_on([event("a", 30), event("never", 31), event("a", 32, used=99)], 33)
    assert seen[-1] == {early, ("down", "never", 0, 31), ("down", "a", 9, 30), ("disk", "a", 2, 3), ("disk", "a", 32, None)}
    for name in alerts.STATE_STORE:
        spark.conf.unset(name)
