"""Polling the servers' REST APIs from the cluster.

:func:`poll_plan` expands the polling inputs into one row per request: the
switched endpoints plus one status-history request per watched component id.
:func:`fetch` runs the requests on executors, partitioned by host so that each
server is polled by one task at a time, and gives one answer per request;
:func:`as_events` turns answers into response events and collector log lines.
Servers that require a login get a token, renewed once after a 401.  Tokens and
passwords are never written to rows or log lines.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import (
    COLLECTOR_LOG,
    ENVELOPE_COLUMNS,
    FLOW_STATUS,
    HISTORY_TYPES,
    INTERNAL_INDEX,
    PROCESS_GROUPS_HISTORY,
    PROCESSORS_HISTORY,
    SITE_TO_SITE,
    SYSTEM_DIAGNOSTICS,
)

DEFAULT_INTERVAL = 60
HTTP_TIMEOUT_SECONDS = 30
COLLECTOR_SOURCE = "collector"
LOGIN_PATH = "/access/token"

# Switched endpoints: input column, REST path and sourcetype of the response.
SWITCHED_ENDPOINTS = (
    ("endpoint_flow_status", "flow/status", FLOW_STATUS),
    ("endpoint_system_diagnostics", "system-diagnostics", SYSTEM_DIAGNOSTICS),
    ("endpoint_site_to_site", "site-to-site", SITE_TO_SITE),
)
# Component lists: input column, REST path template and sourcetype.
COMPONENT_ENDPOINTS = (
    ("endpoint_processors_history", "flow/processors/{id}/status/history", PROCESSORS_HISTORY),
    ("endpoint_process_groups_history", "flow/process-groups/{id}/status/history", PROCESS_GROUPS_HISTORY),
)

PLAN_COLUMNS = ("name", "url", "host", "sourcetype", "component_id", "auth_type", "interval")


def component_ids(col: Column) -> Column:
    """Distinct ids of a comma/newline separated list; pieces trimmed, blanks dropped."""
    pieces = F.split(F.coalesce(col, F.lit("")), r"[,\r\n]")
    trimmed = F.transform(pieces, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda x: x != ""))


def _component_request(prefix: str, suffix: str, sourcetype: str):
    def build(i: Column) -> Column:
        return F.struct(
            F.concat(F.lit(prefix), i, F.lit(suffix)).alias("path"),
            F.lit(sourcetype).alias("sourcetype"),
            i.alias("component_id"),
        )

    return build


def planned_requests(inputs: DataFrame) -> DataFrame:
    """The poll plan, with the address where each input logs in (``login_url``)."""
    base = F.regexp_replace(F.col("api_url"), "/+$", "")
    null_id = F.lit(None).cast("string")
    requests = [
        F.when(
            F.coalesce(F.col(flag), F.lit(False)),
            F.array(F.struct(F.lit(path).alias("path"), F.lit(st).alias("sourcetype"), null_id.alias("component_id"))),
        ).otherwise(F.array().cast("array<struct<path:string,sourcetype:string,component_id:string>>"))
        for flag, path, st in SWITCHED_ENDPOINTS
    ]
    for col, template, st in COMPONENT_ENDPOINTS:
        prefix, suffix = template.split("{id}")
        requests.append(F.transform(component_ids(F.col(col)), _component_request(prefix, suffix, st)))
    rows = inputs.select(
        "name",
        "host",
        "auth_type",
        F.coalesce(F.col("interval").cast("int"), F.lit(DEFAULT_INTERVAL)).alias("interval"),
        base.alias("_base"),
        F.inline(F.concat(*requests)),
    )
    return rows.select(
        "name",
        F.concat(F.col("_base"), F.lit("/"), F.col("path")).alias("url"),
        "host",
        "sourcetype",
        "component_id",
        "auth_type",
        "interval",
        F.concat(F.col("_base"), F.lit(LOGIN_PATH)).alias("login_url"),
    )


def poll_plan(inputs: DataFrame) -> DataFrame:
    """One row per REST request of each input per poll."""
    return planned_requests(inputs).select(*PLAN_COLUMNS)


@dataclass
class Response:
    """An answer; ``earlier`` holds the address and answer of what was sent for it before (logins, refused tokens)."""

    status: int | None
    body: str | None
    elapsed: float | None
    reason: str | None = None
    earlier: tuple[tuple[str, Response], ...] = ()


class HttpClient:
    """Sends one request and waits at most ``timeout`` seconds for its answer.

    ``credentials`` gives the user name and password of an input by its name, so
    that they can come from a secret store on the executor.  TLS certificates
    are verified.
    """

    def __init__(
        self,
        credentials: Callable[[str], tuple[str, str]] | None = None,
        timeout: float = HTTP_TIMEOUT_SECONDS,
        open_url: Callable = urllib.request.urlopen,
    ):
        self.credentials = credentials
        self.timeout = timeout
        self.open_url = open_url

    def __call__(self, method: str, url: str, token: str | None, request: dict) -> Response:
        form = None
        if method == "POST":
            if self.credentials is None:
                return Response(None, None, None, "no credentials")
            user, password = self.credentials(request["name"])
            form = urllib.parse.urlencode({"username": user, "password": password}).encode()
        sent = urllib.request.Request(url, form, {"Accept": "application/json"}, method=method)
        if token:
            sent.add_header("Authorization", f"Bearer {token}")
        start = time.monotonic()
        try:
            with self.open_url(sent, timeout=self.timeout) as r:
                return Response(r.status, r.read().decode("utf-8", "replace"), time.monotonic() - start, r.reason)
        except urllib.error.HTTPError as e:
            return Response(e.code, e.read().decode("utf-8", "replace"), time.monotonic() - start, str(e.reason))
        except (OSError, ValueError, http.client.HTTPException) as e:
            return Response(None, None, None, type(e).__name__)


class Session:
    """Answers planned requests through ``send``, logging in where an input requires it.

    Every input but those with ``auth_type`` ``none`` does.  A token is kept for the later
    requests of its input.  After a 401 a new one is fetched and the request sent once more.
    """

    def __init__(self, send: Callable[[str, str, str | None, dict], Response] | None = None, tokens: dict[str, str] | None = None):
        self.send = send or HttpClient()
        self.tokens = dict(tokens or {})

    def _log_in(self, request: dict, earlier: list[tuple[str, Response]]) -> str | None:
        answer = self.send("POST", request["login_url"], None, request)
        earlier.append((request["login_url"], answer))
        accepted = answer.status is not None and answer.status < 400
        self.tokens[request["name"]] = answer.body if accepted else None
        return self.tokens[request["name"]]

    def __call__(self, request: dict) -> Response:
        if request["auth_type"] == "none":
            return self.send("GET", request["url"], None, request)
        earlier: list[tuple[str, Response]] = []
        known = request["name"] in self.tokens
        token = self.tokens[request["name"]] if known else self._log_in(request, earlier)
        answer = self.send("GET", request["url"], token, request)
        if answer.status == 401:
            refused = answer
            if token := self._log_in(request, again := []):
                answer = self.send("GET", request["url"], token, request)
                earlier.append((request["url"], refused))
            earlier += again
        return replace(answer, earlier=tuple(earlier))


ANSWER_SCHEMA = (
    "poll_time timestamp, name string, url string, host string, sourcetype string, status_code int, response_elapsed double,"
    " _raw string, answered_at timestamp, seq bigint, log_lines array<string>"
)
_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<string>": pa.list_(pa.string()),
}
_ARROW_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (c.split() for c in ANSWER_SCHEMA.split(","))])

#: Answers leave a task together until their texts have this many characters.
BATCH_CHARACTERS = 100_000


def _collector_line(now: datetime, run_id: str, url: str, resp: Response) -> str:
    stamp = now.strftime("%Y-%m-%d %H:%M:%S,") + f"{now.microsecond // 1000:03d}"
    head = f'{stamp} {"INFO" if resp.status and resp.status < 400 else "ERROR"} Nifi Log pid="{run_id}"'
    if resp.status is None:
        return f"{head} Error request - {resp.reason}"
    if resp.status < 400:
        return f"{head} Get OK - status_code: {resp.status}, response_elapsed: {resp.elapsed or 0:.6f}, url: {url}"
    return f"{head} Error HTTP request - status_code: {resp.status}, reason: {resp.reason}, url: {url}"


def keep_last_snapshot_text(body: str) -> str:
    """A status-history response with only its last aggregate snapshot.

    The collector stores one snapshot per response, since every poll returns
    the recent history again.  A body that is not a JSON object, or has no
    snapshot list, is returned unchanged.
    """
    try:
        doc = json.loads(body)
    except ValueError:
        return body
    hist = doc.get("statusHistory") if isinstance(doc, dict) else None
    snaps = hist.get("aggregateSnapshots") if isinstance(hist, dict) else None
    if not isinstance(snaps, list) or len(snaps) <= 1:
        return body
    hist["aggregateSnapshots"] = snaps[-1:]
    return json.dumps(doc, separators=(",", ":"))


def _event_seq(now: datetime, position: int) -> int:
    """Tie-breaker of a polled event: microseconds since the epoch, then position."""
    return int(now.timestamp() * 1_000_000) * 1000 + position % 1000


def _rows(batch: pa.RecordBatch, at_once: int = 100) -> Iterator[dict]:
    """Rows of a batch, which may have thousands, as dicts made for a few of them at a time."""
    for start in range(0, batch.num_rows, at_once):
        yield from batch.slice(start, at_once).to_pylist()


def _answer_batch(answers: list[tuple]) -> pa.RecordBatch:
    """Answers as one Arrow batch; NaN becomes null."""
    columns = [pa.array(values, f.type, from_pandas=True) for f, values in zip(_ARROW_SCHEMA, zip(*answers))]
    return pa.RecordBatch.from_arrays(columns, schema=_ARROW_SCHEMA)


def answer_batches(batches: Iterator[pa.RecordBatch], session: Callable[[dict], Response]) -> Iterator[pa.RecordBatch]:
    """One answer per request, failed ones included.  History keeps its last snapshot.

    ``poll_time`` is that of the request, null for one that has none.
    """
    run_id = str(uuid.uuid4())
    position = 0
    # Small answers share a batch, as each batch has a cost of its own.  A large one completes
    # its batch, so that a task does not hold the answers of all its requests.
    answers: list[tuple] = []
    characters = 0
    for batch in batches:
        for request in _rows(batch):
            resp = session(request)
            now = datetime.now(timezone.utc)
            body = resp.body
            if body is not None and request["sourcetype"] in HISTORY_TYPES:
                body = keep_last_snapshot_text(body)
            row = [request.get("poll_time"), *(request[c] for c in ("name", "url", "host", "sourcetype"))]
            lines = [_collector_line(now, run_id, url, sent) for url, sent in (*resp.earlier, (request["url"], resp))]
            answers.append((*row, resp.status, resp.elapsed, body, now, _event_seq(now, position), lines))
            position += 1 + len(lines)
            characters += len(body or "") + sum(map(len, lines))
            if characters >= BATCH_CHARACTERS:
                yield _answer_batch(answers)
                answers, characters = [], 0
    if answers:
        yield _answer_batch(answers)


def fetch(requests: DataFrame, session: Callable[[dict], Response] | None = None) -> DataFrame:
    """Send every planned request (:func:`planned_requests`) from the executors, one task per host at a time.

    The number of tasks is given outright, since Spark would merge such small
    partitions and a few dead servers would then hold up all others.
    """
    session = session or Session()
    parts = requests.repartition(max(1, requests.select("host").distinct().count()), "host")
    return parts.mapInArrow(lambda batches: answer_batches(batches, session), ANSWER_SCHEMA)


def as_events(answers: DataFrame, index: str = "nifi", collector_host: str = "collector") -> DataFrame:
    """Answers in the store's envelope layout: a response event for each that
    succeeded, and the collector's log lines for every one, its logins and refused tokens included."""
    path = F.concat(F.lit("/"), F.regexp_extract("url", r"^[^:]+://[^/]*/(.*)$", 1))

    def event(seq: Column, index: str, host: Column, source: Column, sourcetype: Column, raw: Column) -> Column:
        values = (F.col("answered_at"), F.col("answered_at"), seq, F.lit(index), host, source, sourcetype, raw)
        return F.struct(*[v.alias(c) for v, c in zip(values, ENVELOPE_COLUMNS)])

    response = event(F.col("seq"), index, F.col("host"), path, F.col("sourcetype"), F.col("_raw"))

    def logged(line: Column, place: Column) -> Column:
        source = F.lit(collector_host), F.lit(COLLECTOR_SOURCE), F.lit(COLLECTOR_LOG)
        return event(F.col("seq") + 1 + place, INTERNAL_INDEX, *source, line)

    lines = F.transform("log_lines", logged)
    succeeded = (F.col("status_code") < 400) & F.col("_raw").isNotNull()
    return answers.select(F.inline(F.when(succeeded, F.concat(F.array(response), lines)).otherwise(lines)))
