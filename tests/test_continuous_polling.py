"""Continuous polling of made-up servers: due times, restarts, crashes and dead servers."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from fleetlens.schemas import COLLECTOR_LOG
from fleetlens.sources import polling, store
from fleetlens.streaming import polling as continuous
from fleetlens.streaming.runner import run

START = datetime(2024, 3, 4, 0, 0, 30, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def answer():
    """One server never answers, one refuses the first token; the tokens are made up."""

    def send(method, url, token, request):
        if "dead" in url:
            return polling.Response(None, None, None, "TimeoutError")
        if method == "POST":
            return polling.Response(201, "made-up-token", 0.1)
        if request["auth_type"] != "none" and token != "made-up-token":
            return polling.Response(401, "log in", 0.1, "Unauthorized")
        return polling.Response(200, "{}", 0.1)

    return lambda request: polling.Session(send, {"secured": "made-up-stale-token"})(request)


@pytest.fixture
def requests(spark):
    inputs = [
        ("plain", "a", "http://a/api", "none", True, 60),
        ("secured", "b", "http://b/api/", "basic", True, 120),
        ("dead", "dead", "http://dead/api", "none", True, 60),
        ("never", "d", "http://d/api", "none", True, 0),
    ]
    columns = "name string, host string, api_url string, auth_type string, endpoint_flow_status boolean, interval int"
    more = "endpoint_system_diagnostics boolean, endpoint_site_to_site boolean, endpoint_processors_history string,"
    more += " endpoint_process_groups_history string"
    rows = [(*i, False, False, None, None) for i in inputs]
    return polling.planned_requests(spark.createDataFrame(rows, f"{columns}, {more}"))


def test_restarts_and_crashes_neither_skip_nor_repeat_a_poll(spark, tmp_path, requests, answer, monkeypatch):
    folders = [str(tmp_path / name) for name in ("store", "answers", "checkpoint")]

    def poll_until(end):
        run(continuous.poll_continuously(requests, *folders, START, end, answer, available_now=True))

    poll_until(START + 3 * MINUTE)
    with monkeypatch.context() as m:
        m.setattr(continuous.store, "write_events", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            poll_until(START + 5 * MINUTE)
    poll_until(START + 5 * MINUTE)
    poll_until(START + 10 * MINUTE)
    got = continuous.polled_answers(spark, folders[1]).collect()
    first = datetime(2024, 3, 4, 0, 1, tzinfo=timezone.utc)
    times = {(r.name, r.poll_time.astimezone(timezone.utc)) for r in got}
    want = {(name, first + k * MINUTE) for name in ("plain", "dead") for k in range(10)}
    want |= {("secured", first + k * MINUTE) for k in range(1, 10, 2)}
    assert times == want and len(got) == len(want)
    assert {(r.name, r.status_code) for r in got} == {("plain", 200), ("secured", 200), ("dead", None)}
    events = store.read_store(spark, folders[0]).collect()
    lines = [e["_raw"] for e in events if e.sourcetype == COLLECTOR_LOG]
    assert Counter(e.host for e in events if e.sourcetype != COLLECTOR_LOG) == {"a": 10, "b": 5}
    refused = sum("status_code: 401" in line for line in lines)
    logins = sum("/access/token" in line for line in lines)
    assert refused == logins > 0 and len(lines) == len(want) + refused + logins
    assert not any("made-up" in line for line in lines)
