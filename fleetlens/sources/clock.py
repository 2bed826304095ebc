"""A stream of regular times, for work that is due whether or not data arrives.

``spark.readStream.format("clock")`` gives a row for every multiple of each interval
since the epoch, once it has passed.  The offset is the time itself, so a stream that
restarts from its checkpoint goes on where it stopped and takes no time twice.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from fleetlens.functions.timecols import utc

CLOCK_SCHEMA = "tick timestamp, every int"


class Ticks(InputPartition):
    """The times of one interval from ``start`` on and before ``end``, in seconds since the epoch."""

    def __init__(self, every: int, start: float, end: float):
        self.every, self.start, self.end = every, start, end


class ClockReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.intervals = sorted({int(x) for x in options["intervals"].split(",") if int(x) > 0})
        self.start = float(options["start"])
        self.end = float(options.get("end", "inf"))

    def initialOffset(self) -> dict:
        return {"before": self.start}

    def latestOffset(self) -> dict:
        return {"before": max(self.start, min(time.time(), self.end))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [Ticks(every, start["before"], end["before"]) for every in self.intervals]

    def read(self, partition: Ticks) -> Iterator[tuple[datetime, int]]:
        at = -int(-partition.start // partition.every) * partition.every
        while at < partition.end:
            yield datetime.fromtimestamp(at, timezone.utc), partition.every
            at += partition.every


class Clock(DataSource):
    """Options: ``intervals`` (seconds, comma-separated), ``start`` and, where it ends, ``end`` (seconds since the epoch)."""

    @classmethod
    def name(cls) -> str:
        return "clock"

    def schema(self) -> str:
        return CLOCK_SCHEMA

    def streamReader(self, schema) -> ClockReader:
        return ClockReader(self.options)


def ticks(spark: SparkSession, intervals: Iterable[int], start: datetime, end: datetime | None = None) -> DataFrame:
    """Stream of ``tick`` and the interval it belongs to (``every``), from ``start`` on and before ``end``."""
    spark.dataSource.register(Clock)
    reader = spark.readStream.format("clock").option("start", utc(start).timestamp())
    if end is not None:
        reader = reader.option("end", utc(end).timestamp())
    return reader.option("intervals", ",".join(map(str, intervals))).load()
