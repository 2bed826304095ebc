"""Outages, exceptions and log context on a few rows written for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from fleetlens.plans import incidents
from fleetlens.schemas import BULLETIN, ENVELOPE, FLOW_STATUS

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
REGISTRY = "host string, cluster string"
LOG_FILES = "path string, modified_at timestamp, content string"


def minute(n: float) -> datetime:
    return NOON + timedelta(minutes=n)


def event(at: datetime, host: str, sourcetype: str, raw: str = "{}", seq: int = 1) -> tuple:
    return (at, at, seq, "nifi", host, "test", sourcetype, raw)


def naive(ts: datetime) -> datetime:
    return ts.replace(tzinfo=None)


def test_outages_are_cut_at_the_range_and_close_at_the_next_report(spark):
    # a reports just before the range, falls silent at 3, is back at 20 and stays up; b never reports.
    times = [-2, 20, 20, 24, 28]
    ev = spark.createDataFrame([event(minute(t), "a", FLOW_STATUS) for t in times], ENVELOPE)
    inst = spark.createDataFrame([("a", "c1"), ("a", None), ("b", None)], REGISTRY)
    out = incidents.server_outages(ev, inst, minute(30), timedelta(minutes=30)).collect()
    got = {(r.host, (naive(r.down_from) - naive(NOON)).seconds, r.up_at and (naive(r.up_at) - naive(NOON)).seconds, r.down_seconds) for r in out}
    assert got == {("a", 180, 1200, 1020.0), ("b", 0, None, 1800.0)}


def test_exception_is_the_second_line_up_to_its_colon(spark):
    head = "2024-03-04 12:00:00,000 ERROR [main] o.a.Thing failed\n"
    records = ["a.b.Broken: pipe\n\tat x", "a.b.Broken\n\tat y", "\tat only.a.trace", "two words: no", ": empty", ""]
    content = "".join(head + r + "\n" for r in records)
    files = spark.createDataFrame([("/landing/h/nifi-app_1.log", minute(1), content)], LOG_FILES)
    inst = spark.createDataFrame([("h", "c1")], REGISTRY)
    rows = incidents.log_exceptions(files, inst, minute(5)).collect()
    assert [(r.cluster, r.exception, r["rank"], r.events, r.hosts) for r in rows] == [("c1", "a.b.Broken", 1, 2, 1)]


def test_nearest_log_error_ties_go_to_the_earlier(spark):
    raw = json.dumps({"bulletinLevel": "ERROR", "bulletinMessage": "m"})
    ev = [event(minute(t), host, BULLETIN, raw, seq) for seq, (t, host) in enumerate([(10, "h"), (10, "h"), (40, "h"), (10, None)])]
    lines = [f"2024-03-04 12:{m:02d}:{s:02d},000 {level} [main] text" for m, s, level in
             [(5, 0, "ERROR"), (8, 0, "ERROR"), (9, 0, "WARN"), (12, 0, "ERROR"), (15, 1, "ERROR")]]
    files = spark.createDataFrame([("/landing/h/nifi-app_1.log", minute(60), "\n".join(lines))], LOG_FILES)
    inst = spark.createDataFrame([("h", "c1")], REGISTRY)
    out = incidents.bulletin_log_context(spark.createDataFrame(ev, ENVELOPE), files, inst, minute(60))
    assert sorted((r._seq, r.log_errors, r.log_line) for r in out.collect()) == [(0, 3, 2), (1, 3, 2), (2, 0, None), (3, 0, None)]
