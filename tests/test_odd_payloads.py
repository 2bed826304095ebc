"""JSON and log lines that are nearly, or unusually, well-formed; all made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens.functions.jsoncols import is_valid_json, json_fields, json_value
from fleetlens.operators.enrich import registry
from fleetlens.operators.parsing import parse_open_json_events
from fleetlens.plans.collector import parse_collector_log
from fleetlens.plans.nodes import node_metric_trend
from fleetlens.schemas import ENVELOPE
from fleetlens.sources.pushed import pushed_events, quarantine

NOW = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)


@pytest.fixture
def events(spark):
    def build(sourcetype, *raws, index="nifi"):
        return spark.createDataFrame([(NOW, NOW, i, index, "h", "s", sourcetype, raw) for i, raw in enumerate(raws)], ENVELOPE)

    return build


def test_only_whole_json_is_valid(spark):
    good = ['{"a":"it\'s","a":1}', '"\'"', "1", "null", "[]", '{"a":{"b":1}}']
    bad = ["404 Not Found", "{'a':1}", '1,"v":2', "", '{"a":1', "[1] 2", "it's"]
    df = spark.createDataFrame([(x,) for x in good + bad], "raw string")
    assert [r[0] for r in df.select(is_valid_json("raw")).collect()] == [True] * len(good) + [False] * len(bad)
    partly = spark.createDataFrame([('{"a":1} trailing',), ('{"a":1}',)], "raw string")
    assert [r[0] for r in partly.select(json_value("raw", "$.a", "int")).collect()] == [None, 1]
    assert [r.a for r in json_fields(partly, "raw", "a int").collect()] == [None, 1]


def test_open_json_with_text_behind_it_or_repeated_names(spark, events):
    lookup = registry(spark.createDataFrame([("h", "c")], "host string, cluster string"))
    rows = parse_open_json_events(events("nifi:reporting:task", "404 Not Found", '{"a":1,"a":2}', "[1]"), lookup).collect()
    assert {r._seq: (r.parse_ok, r.payload and r.payload.toPython()) for r in rows} == {
        0: (False, None), 1: (True, {"a": 2}), 2: (True, [1]),
    }


def test_metrics_of_invalid_payloads_do_not_count(events):
    rows = events("nifi:reporting:task", '{"metrics":{"m":5}} trailing', '{"metrics":{"m":7}}')
    trend = node_metric_trend(rows, "h", "m", NOW + timedelta(hours=1), source="task", op="sum").collect()
    assert [r.value for r in trend] == [7.0]


def test_an_address_before_a_line_break_is_kept(events):
    line = 'INFO Nifi Log pid="x" Get OK - status_code: 200, url: http://a/b\n'
    row = parse_collector_log(events("collector:log", line, index="_internal")).first()
    assert row.url.strip() == "http://a/b"


def test_pushed_events_keep_their_type(spark):
    values = ["123", '{"x":1}', "plain", 'quo"te', 5, 1.5, True, {"x": "1"}, [1, "2"]]
    bodies = [json.dumps([{"event": v} for v in values]), "\n".join(json.dumps({"event": v}) for v in values), "[null]", "[1]"]
    bodies += ['["{"]', "[]", json.dumps({"event": "7"})]
    pushed = spark.createDataFrame([(str(i), NOW, b) for i, b in enumerate(bodies)], "path string, arrived_at timestamp, body string")
    got = {(r.path, r.position): json.loads(r["_raw"]) for r in pushed_events(pushed).collect()}
    assert got == {(p, i): v for p in "01" for i, v in enumerate(values)} | {("6", 0): "7"}
    assert {r.path for r in quarantine(pushed).collect()} == {"2", "3", "4"}
