"""Alerts raised and cleared as events arrive, and as time passes without any.

Every server and every storage volume keeps a small state and an event-time timer.  A
server that falls silent gets its alert when the timeout ends, since the clock moves the
watermark on; a volume gets one when a reading passes the threshold.  An alert is written
when it is raised and again when it is cleared.

Events count in order of time: each waits until the watermark has passed it, so the order
of arrival changes nothing.  A shorter watermark gives earlier alerts and ignores more late
events.  The state of a server holds the events of one watermark, at most two for each timeout.

The session needs the RocksDB state store (:data:`STATE_STORE`).
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetlens.functions.timecols import in_range, span_micros, utc
from fleetlens.operators.enrich import registered_hosts
from fleetlens.operators.parsing import diagnostics_rows, diagnostics_volumes
from fleetlens.schemas import FLOW_STATUS

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}

DOWN, DISK, TICK = "down", "disk", "clock"
ALERT_KEYS = ["kind", "host", "repository", "identifier", "raised_at"]
FIVE_MINUTES = timedelta(minutes=5)
LAST = datetime(9999, 1, 1, tzinfo=timezone.utc)


class Alerts(StatefulProcessor):
    """The alerts of one server or volume before ``end``; all times are microseconds since the epoch."""

    def __init__(self, timeout: int, end: int):
        self.timeout, self.end = timeout, end

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", "heard long, raised long, times array<long>, above array<boolean>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self._keep(key, initialState.micros, None, {}, timerValues)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] == TICK:
            return
        heard, raised, waiting = self._known()
        for row in rows:
            waiting[row.micros] = waiting.get(row.micros, False) or row.above
        yield from self._advance(key, heard, raised, waiting, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._advance(key, *self._known(), timerValues)

    def close(self) -> None:
        pass

    def _known(self) -> tuple[int | None, int | None, dict[int, bool]]:
        if not self.state.exists():
            return None, None, {}
        heard, raised, times, above = self.state.get()
        return heard, raised, dict(zip(times, above))

    def _keep(self, key, heard: int | None, raised: int | None, waiting: dict[int, bool], timer_values) -> None:
        times = sorted(waiting)
        if key[0] == DOWN:
            # An event between two that are no further apart than the timeout says nothing more.
            needed = times[:1]
            for at, after in zip(times[1:], [*times[2:], None]):
                if after is None or after - needed[-1] > self.timeout:
                    needed.append(at)
            times = needed
        self.state.update((heard, raised, times, [waiting[t] for t in times]))
        due = times[:1]
        if key[0] == DOWN and heard is not None and raised is None:
            due.append(heard + self.timeout)
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if due:
            # What lies beyond `end` waits for a run with a later one.
            self.handle.registerTimer(max(min(due) // 1000, timer_values.getCurrentWatermarkInMs()) + 1)

    def _advance(self, key, heard, raised, waiting: dict[int, bool], timer_values) -> Iterator[Row]:
        now = min(timer_values.getCurrentWatermarkInMs() * 1000, self.end)
        alerts: dict[int, int | None] = {}
        for at in sorted(t for t in waiting if t < now):
            above = waiting.pop(at)
            if key[0] == DOWN:
                if heard is not None and at > heard + self.timeout:
                    alerts[heard + self.timeout] = at
                heard, raised = max(at, heard or at), None
            elif above and raised is None:
                alerts[at], raised = None, at
            elif not above and raised is not None:
                alerts[raised], raised = at, None
        if key[0] == DOWN and heard is not None and raised is None and heard + self.timeout < now:
            raised = heard + self.timeout
            alerts[raised] = None
        self._keep(key, heard, raised, waiting, timer_values)
        for at, cleared in alerts.items():
            yield Row(kind=key[0], host=key[1], repository=key[2], identifier=key[3], raised=at, cleared=cleared)


def alerts(
    stream: DataFrame,
    instances: DataFrame,
    ticks: DataFrame,
    start: datetime,
    end: datetime | None = None,
    timeout: timedelta = FIVE_MINUTES,
    percent: float = 80.0,
    wait: int = 10,
) -> DataFrame:
    """Alerts of kind ``down`` (a registered server silent for ``timeout``) and ``disk`` (a volume used above ``percent``).

    ``ticks`` is a stream of times (``tick``) that goes on when no events arrive, such as
    :func:`fleetlens.sources.clock.ticks`.  Run in update mode; the newest row of each of :data:`ALERT_KEYS` is the alert's state.
    A server not heard from since ``start`` counts as silent from then on.  Events more than
    ``wait`` minutes behind the newest of an earlier micro-batch may be ignored.
    """
    servers = registered_hosts(instances).select("host")
    before = utc(start) - timeout
    until = utc(end) if end else LAST
    null = F.lit(None).cast("string")

    heard = stream.where((F.col("sourcetype") == FLOW_STATUS) & in_range("_ingest_time", before, until)).join(servers, "host")
    heard = heard.select(
        F.lit(DOWN).alias("kind"), "host", null.alias("repository"), null.alias("identifier"), "_ingest_time", F.lit(False).alias("above")
    )
    volumes = diagnostics_volumes(diagnostics_rows(stream.where(in_range("_ingest_time", start, until))))
    used = F.try_divide(F.col("used_bytes").cast("double") * 100, F.col("total_bytes").cast("double"))
    readings = volumes.withColumn("above", used > percent).where("above is not null")
    readings = readings.select(F.lit(DISK).alias("kind"), "host", "repository", "identifier", "_ingest_time", "above")
    passing = ticks.select(
        F.lit(TICK).alias("kind"), null.alias("host"), null.alias("repository"), null.alias("identifier"),
        F.col("tick").alias("_ingest_time"), F.lit(False).alias("above"),
    )
    rows = heard.unionByName(readings).unionByName(passing).withColumn("micros", F.unix_micros("_ingest_time"))
    keys = ALERT_KEYS[:-1]
    opening = servers.select(
        F.lit(DOWN).alias("kind"), "host", null.alias("repository"), null.alias("identifier"),
        F.unix_micros(F.lit(before)).alias("micros"),
    )
    found = rows.withWatermark("_ingest_time", f"{wait} minutes").groupBy(*keys).transformWithState(
        Alerts(span_micros(timeout), int(until.timestamp() * 1_000_000)),
        "kind string, host string, repository string, identifier string, raised long, cleared long",
        "Update",
        "EventTime",
        initialState=opening.groupBy(*keys),
    )
    return found.select(*keys, F.timestamp_micros("raised").alias("raised_at"), F.timestamp_micros("cleared").alias("cleared_at"))
