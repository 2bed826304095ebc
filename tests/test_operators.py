"""Operators and column functions on small hand-built rows, odd rows included.

All hosts, paths, messages and payloads below are made up for these tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from fleetlens.functions.patterns import any_of, keywords, match
from fleetlens.operators.enrich import enrich, registry
from fleetlens.operators.paging import page
from fleetlens.operators.timeseries import connect_gaps, fill_gaps
from fleetlens.sources import logfiles, polling, pushed

T0 = datetime(2024, 3, 5, 10, 0, tzinfo=timezone.utc)


def _ts(minutes: float) -> datetime:
    return (T0 + timedelta(minutes=minutes)).replace(tzinfo=None)


def test_match_wildcards_literals_and_case(spark):
    df = spark.createDataFrame([("Disk 50% full",), ("disk_a",), ("diskXa",), (None,)], "s string")

    def hits(cond):
        return sorted(r["s"] for r in df.where(cond).collect())

    assert hits(match("s", "disk*")) == ["Disk 50% full", "diskXa", "disk_a"]
    assert hits(match("s", "disk_a")) == ["disk_a"]
    assert hits(match("s", "*50%*")) == ["Disk 50% full"]
    assert hits(match("s", "*")) == ["Disk 50% full", "diskXa", "disk_a"]
    assert hits(any_of("s", ["diskx*", "*full"])) == ["Disk 50% full", "diskXa"]


def test_keywords_ignore_case_and_respect_word_edges(spark):
    rows = [("INFO Nifi Log started",), ("an errors list",), ("ERROR: timeout (30s)",), ("x.y+z",)]
    df = spark.createDataFrame(rows, "s string")

    def hits(terms):
        return sorted(r["s"] for r in df.where(keywords("s", terms)).collect())

    assert hits(["nifi log"]) == ["INFO Nifi Log started"]
    assert hits("error") == ["ERROR: timeout (30s)"]
    assert hits(["timeout", "(30s)"]) == ["ERROR: timeout (30s)"]
    assert hits(["y+z"]) == ["x.y+z"]
    assert len(hits(None)) == 4


def test_fill_gaps_gives_every_bucket_a_count(spark):
    span = timedelta(minutes=5)
    counts = spark.createDataFrame([(_ts(5), "h1", 2), (_ts(15), "h2", 1)], "bucket timestamp, host string, count long")
    out = fill_gaps(counts, ["host"], T0, T0 + timedelta(minutes=20), span)
    got = sorted((r["host"], r["bucket"].minute, r["count"]) for r in out.collect())
    assert len(got) == 8
    assert ("h1", 5, 2) in got and ("h1", 10, 0) in got and ("h2", 0, 0) in got and ("h2", 15, 1) in got


def test_connect_gaps_interpolates_inside_and_leaves_ends_empty(spark):
    span = timedelta(minutes=1)
    vals = spark.createDataFrame([(_ts(1), "p", 10.0), (_ts(4), "p", 40.0)], "bucket timestamp, name string, value double")
    out = connect_gaps(vals, "name", T0, T0 + timedelta(minutes=6), span)
    got = {r["bucket"].minute: (r["value"], r["filled"]) for r in out.collect()}
    assert got[0] == (None, False)
    assert got[1] == (10.0, True)
    assert abs(got[2][0] - 20.0) < 1e-9 and got[2][1] is False
    assert abs(got[3][0] - 30.0) < 1e-9
    assert got[4] == (40.0, True)
    assert got[5] == (None, False)


def test_page_is_newest_first_and_numbers_rows(spark):
    df = spark.createDataFrame([(_ts(i), i) for i in range(25)], "t timestamp, i int")
    p1 = page(df, [F.desc("t")], size=10, number=1).orderBy("position").collect()
    assert [r["i"] for r in p1] == list(range(14, 4, -1))
    assert [r["position"] for r in p1] == list(range(10, 20))
    assert page(df, [F.desc("t")], size=10, number=3).count() == 0


def test_log_records_keep_stack_traces_and_fall_back_on_bad_dates(spark):
    app = (
        "\tat leftover.Frame(Frame.java:1)\r\n"  # file opens with a continuation line
        "2024-03-05 10:00:00,123 ERROR [main] o.a.Thing failed\r\n"
        "java.lang.IllegalStateException: boom\r\n"
        "\tat o.a.Thing.run(Thing.java:42)\r\n"
        "\r\n"
        "2024-02-30 10:01:00,000 INFO [main] o.a.Thing impossible date\n"
        "2024-03-05 10:02:00,000 no level here\n"
    )
    closed = datetime(2024, 3, 5, 11, 0)
    files = spark.createDataFrame(
        [("/landing/logs/HOST-A/nifi-app_2024-03-05_10.0.log", closed, app),
         ("/landing/logs/host-b/nifi-user_2024-03-05_10.0.log", closed, "2024-03-05 10:00:00,000 INFO [x] y\nplain\n")],
        "path string, modified_at timestamp, content string",
    )
    recs = logfiles.log_events(files).orderBy("source", "line").collect()
    app_recs = [r for r in recs if r["sourcetype"] == "nifi:log:app"]
    assert [r["line"] for r in app_recs] == [1, 2, 5, 6]  # positions among non-empty lines
    assert app_recs[1]["_raw"].count("\n") == 2 and app_recs[1]["level"] == "ERROR"
    assert app_recs[1]["_time"] == datetime(2024, 3, 5, 10, 0, 0, 123000)
    assert app_recs[2]["_time"] == closed and app_recs[2]["level"] == "INFO"
    assert app_recs[3]["level"] == "no"
    assert app_recs[0]["host"] == "HOST-A"
    user = [r for r in recs if r["sourcetype"] == "nifi:log:user"]
    assert [r["_raw"] for r in user] == ["2024-03-05 10:00:00,000 INFO [x] y", "plain"]


def test_pushed_bodies_in_every_shape(spark):
    env = '{"time": "1709632800.250", "host": "%s", "source": "s", "sourcetype": "nifi:reporting:bulletin", "event": {"bulletinLevel": "ERROR"}}'
    bodies = [
        ("a", "[" + env % "n1" + "," + env % "$decideOnStartup" + "]"),
        ("b", env % "n2"),
        ("c", env % "n3" + "\n" + env % "" + "\n"),
        ("d", "[" + env % "n4"),  # cut off in transfer
    ]
    arrived = datetime(2024, 3, 5, 10, 5)
    df = spark.createDataFrame([(p, arrived, b) for p, b in bodies], "path string, arrived_at timestamp, body string")
    ev = pushed.pushed_events(df, input_name="push-in").collect()
    assert sorted(r["host"] for r in ev) == ["n1", "n2", "n3", "push-in", "push-in"]
    assert {r["_time"] for r in ev} == {datetime(2024, 3, 5, 10, 0, 0, 250000)}
    assert all(r["_raw"] is not None and "ERROR" in r["_raw"] for r in ev)
    q = pushed.quarantine(df).collect()
    assert [r["path"] for r in q] == ["d"]


def test_poll_plan_splits_ids_and_joins_urls(spark):
    inputs = spark.createDataFrame(
        [("in1", "h1", "http://h1:8080/api/", "none", True, False, True, " p1,\n\np2 , ,", None, None),
         ("in2", "h2", "http://h2:8080/api", "basic", False, None, False, None, "g1\r\ng1", 30)],
        "name string, host string, api_url string, auth_type string, endpoint_flow_status boolean,"
        " endpoint_site_to_site boolean, endpoint_system_diagnostics boolean,"
        " endpoint_processors_history string, endpoint_process_groups_history string, interval int",
    )
    plan = {(r["name"], r["url"], r["component_id"], r["interval"]) for r in polling.poll_plan(inputs).collect()}
    assert plan == {
        ("in1", "http://h1:8080/api/flow/status", None, 60),
        ("in1", "http://h1:8080/api/system-diagnostics", None, 60),
        ("in1", "http://h1:8080/api/flow/processors/p1/status/history", "p1", 60),
        ("in1", "http://h1:8080/api/flow/processors/p2/status/history", "p2", 60),
        ("in2", "http://h2:8080/api/flow/process-groups/g1/status/history", "g1", 30),
    }


def test_enrich_never_multiplies_rows(spark):
    inst = spark.createDataFrame([("h1", "c2"), ("h1", "c1"), ("h2", None), (None, "c9")], "host string, cluster string")
    ev = spark.createDataFrame(
        [("h1", "nifi", "nifi:api:flow_status"), ("h2", "nifi", "nifi:api:flow_status"),
         ("h3", "nifi", "nifi:api:flow_status"), (None, "nifi", "nifi:reporting:bulletin"),
         ("c-host", "_internal", "collector:log"), ("h1", "nifi", "nifi:api:controller_cluster")],
        "host string, index string, sourcetype string",
    )
    out = enrich(ev, registry(inst)).collect()
    assert len(out) == 6
    got = [(r["host"], r["sourcetype"], r["cluster"]) for r in out]
    assert ("h1", "nifi:api:flow_status", "c1") in got
    assert ("h2", "nifi:api:flow_status", None) in got
    assert ("h3", "nifi:api:flow_status", "standalone") in got
    assert (None, "nifi:reporting:bulletin", "standalone") in got
    assert ("c-host", "collector:log", None) in got
    assert ("h1", "nifi:api:controller_cluster", None) in got
