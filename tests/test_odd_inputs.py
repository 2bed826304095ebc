"""Payloads, bodies and names that are easily misread, each with its expected rows.

All payloads and bodies here are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetlens.functions.jsoncols import is_valid_json
from fleetlens.operators.timeseries import connect_gaps, fill_gaps
from fleetlens.plans.collector import status_code
from fleetlens.sources.pushed import pushed_events, quarantine

START = datetime(2024, 3, 4, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)


def test_only_one_whole_json_value_is_valid(spark):
    good = ['{"a":1}', '{"a":1,"a":2}', "[1,2]", ' {"a":"it\'s"}\n', "null", "7"]
    bad = ["503 Service Unavailable", '{"a":1} x', "{'a':1}", "1,2", "", '{"a":', '{"a":1}{"b":2}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r.ok for r in df.select(is_valid_json("t").alias("ok")).collect()] == [True] * len(good) + [False] * len(bad)


def test_pushed_bodies(spark):
    envelope = '{"host": "h", "event": {"a": 1}}'
    bodies = {
        "array after a line break": f"\n[{envelope}]",
        "object over lines": envelope.replace(", ", ",\n") + "\n",
        "per line": f"{envelope}\r\n\n{envelope}",
        "text event": '{"host": "h", "event": "hello"}',
        "cut off": f"[{envelope}] cut",
        "plain": "nothing",
    }
    pushed = spark.createDataFrame([(k, START, v) for k, v in bodies.items()], "path string, arrived_at timestamp, body string")
    rows = pushed_events(pushed).select("path", "_raw").collect()
    assert sorted((r.path, r._raw.replace(" ", "")) for r in rows) == [
        ("array after a line break", '{"a":1}'),
        ("object over lines", '{"a":1}'),
        ("per line", '{"a":1}'),
        ("per line", '{"a":1}'),
        ("text event", '"hello"'),
    ]
    assert {r.path for r in quarantine(pushed).collect()} == {"cut off", "plain"}


def test_only_the_first_status_code_counts(spark):
    lines = ["status_code: 200, status_code: 404", "status_code: abc, status_code: 404", "none"]
    df = spark.createDataFrame([(t,) for t in lines], "_raw string")
    assert [r.code for r in df.select(status_code().alias("code")).collect()] == [200, None, None]


def test_a_series_without_a_name_keeps_its_values(spark):
    at = F.timestamp_seconds(F.col("t") + int(START.timestamp()))
    values = spark.createDataFrame([(0, None, 1.0), (120, None, 3.0)], "t long, name string, value double")
    values = values.select(at.alias("bucket"), "name", "value")
    line = connect_gaps(values, "name", START, START + 3 * MINUTE, MINUTE).orderBy("bucket").collect()
    assert [(r.value, r.filled) for r in line] == [(1.0, True), (2.0, False), (3.0, True)]
    filled = fill_gaps(values, ["name"], START, START + 3 * MINUTE, MINUTE, "value").orderBy("bucket").collect()
    assert [r.value for r in filled] == [1.0, 0.0, 3.0]
