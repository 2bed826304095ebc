"""Polling the servers' REST APIs continuously, every request at its own interval."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlens.sources import clock, commits, polling, store

ANSWERS = "answers"


def poll_continuously(
    requests: DataFrame,
    path: str,
    answers_path: str,
    checkpoint: str,
    start: datetime,
    end: datetime | None = None,
    session: Callable[[dict], polling.Response] | None = None,
    available_now: bool = False,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Send each planned request at every multiple of its ``interval`` (seconds) from ``start`` on.

    Answers go to ``answers_path``, response events and collector log lines to the store at
    ``path``.  The checkpoint holds the time up to which all polls are done.  A micro-batch that
    is repeated after a crash sends nothing for answers that are kept already, and stores their
    events once.  Requests with an interval that is not positive are never sent.
    """
    spark = requests.sparkSession
    intervals = [r.interval for r in requests.where("interval > 0").select("interval").distinct().collect()]
    run = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def poll(due: DataFrame, batch: int) -> None:
        name = f"{run}-{batch}"
        planned = requests.join(due.withColumnRenamed("every", "interval"), "interval").withColumnRenamed("tick", "poll_time")
        answers = polling.fetch(planned, session)
        commits.commit(spark, answers_path, {ANSWERS: answers}, name)
        kept = commits.read(spark, answers_path, ANSWERS, polling.ANSWER_SCHEMA, [name])
        store.write_events(polling.as_events(kept), path, name)

    stream = clock.ticks(spark, intervals or [polling.DEFAULT_INTERVAL], start, end)
    writer = stream.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
    return writer.trigger(**({"availableNow": True} if available_now else {"processingTime": every})).start()


def polled_answers(spark: SparkSession, answers_path: str) -> DataFrame:
    """One row per request and poll time, failed ones included."""
    return commits.read(spark, answers_path, ANSWERS, polling.ANSWER_SCHEMA).select(
        "name", "url", "poll_time", "host", "sourcetype", "status_code", "response_elapsed", "_raw"
    )
