"""Logging in, renewing a token and timeouts, with a made-up server in place of the network."""

from __future__ import annotations

import io
import json
from datetime import datetime, timezone
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import functions as F

from fleetlens.sources import polling

REQUEST = {"name": "in", "url": "https://a/api/flow/status", "login_url": "https://a/api/access/token", "auth_type": "basic"}


class Answer(io.BytesIO):
    status, reason = 200, "OK"


class Server:
    """Accepts the newest token it gave out; the password is made up for the test."""

    def __init__(self):
        self.tokens, self.sent = 0, []

    def __call__(self, request, timeout):
        self.sent.append(request.get_method())
        if request.get_method() == "POST":
            assert request.data == b"username=u&password=made-up"
            self.tokens += 1
            return Answer(f"t{self.tokens}".encode())
        if request.get_header("Authorization") != f"Bearer t{self.tokens}":
            raise HTTPError(request.full_url, 401, "Unauthorized", {}, io.BytesIO(b"log in"))
        return Answer(b"{}")


def session(open_url, tokens=None):
    return polling.Session(polling.HttpClient(lambda name: ("u", "made-up"), open_url=open_url), tokens)


def test_one_login_serves_all_requests_and_a_401_renews_it():
    server = Server()
    ask = session(server)
    assert [ask(REQUEST).status for _ in range(2)] == [200, 200]
    server.tokens += 1  # the token expires
    assert ask(REQUEST).status == 200
    assert server.sent == ["POST", "GET", "GET", "GET", "POST", "GET"]
    assert session(Server(), {"in": "stale"})(REQUEST).status == 200


def test_no_answer_in_time_has_no_status():
    def silent(request, timeout):
        raise TimeoutError

    answer = session(silent)({**REQUEST, "auth_type": "none"})
    assert (answer.status, answer.body, answer.reason) == (None, None, "TimeoutError")


def test_last_snapshot_text():
    body = json.dumps({"statusHistory": {"aggregateSnapshots": [{"timestamp": 1}, {"timestamp": 2}], "x": 1}})
    assert json.loads(polling.keep_last_snapshot_text(body)) == {"statusHistory": {"aggregateSnapshots": [{"timestamp": 2}], "x": 1}}
    assert polling.keep_last_snapshot_text("not json") == "not json"


def test_small_answers_share_a_batch_and_large_ones_do_not():
    requests = pa.RecordBatch.from_pylist([{**REQUEST, "host": "a", "sourcetype": "s", "auth_type": "none"}] * 250)

    def sizes(body):
        answer = polling.Response(200, body, 0.1)
        return [b.num_rows for b in polling.answer_batches(iter([requests]), lambda request: answer)]

    assert sizes("{}") == [250]
    assert sizes("x" * polling.BATCH_CHARACTERS) == [1] * 250


def test_odd_requests_and_answers_are_kept_as_they_are(spark):
    at = datetime(2024, 3, 4, 0, 1, tzinfo=timezone.utc)
    answers = {
        "http://a/1": polling.Response(200, "", 0.5),
        "http://a/2": polling.Response(None, None, None, "TimeoutError"),
        "http://a/3": polling.Response(200, None, float("nan")),
    }
    rows = [
        (at, "in", "http://a/1", "a", "s", "none"),
        (at, "in", "http://a/1", "a", "s", "none"),
        (None, "in", "http://a/2", None, None, "none"),
        (at, None, "http://a/3", "", "s", "none"),
    ]
    columns = "poll_time timestamp, name string, url string, host string, sourcetype string, auth_type string"
    requests = spark.createDataFrame(rows, columns)

    def fetched(requests):
        out = polling.fetch(requests, lambda request: answers[request["url"]]).withColumn("poll_time", F.unix_seconds("poll_time"))
        kept = out.select("poll_time", "name", "url", "host", "sourcetype", "status_code", "response_elapsed", "_raw", F.size("log_lines"))
        return sorted(map(tuple, kept.collect()), key=str)

    seconds = int(at.timestamp())
    want = [
        (seconds, "in", "http://a/1", "a", "s", 200, 0.5, "", 1),
        (seconds, "in", "http://a/1", "a", "s", 200, 0.5, "", 1),
        (None, "in", "http://a/2", None, None, None, None, None, 1),
        (seconds, None, "http://a/3", "", "s", 200, None, None, 1),
    ]
    assert fetched(requests) == sorted(want, key=str)
    assert fetched(requests.drop("poll_time")) == sorted(((None, *row[1:]) for row in want), key=str)
    assert fetched(requests.where("false")) == []
