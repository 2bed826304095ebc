"""Log records of files of any size, put together across the splits of a file.

Spark reads a large text file in splits that begin and end between lines, but not between
records: a stack trace may start in one split and end in the next.  Each split is read once, in
order, and holds one open record at a time.  What comes before its first record, and its last
record, are then joined with those of its neighbours; these are two rows a split, and every
other record stays where it is.  Line numbers follow from the number of lines of the splits before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.schemas import LOG_APP
from fleetlens.session import stored
from fleetlens.sources.logfiles import RECORD_START, file_sourcetype, typed_records

#: A record or a part of one: ``headless`` parts go on with the record before their split, and a
#: split's last row has the number of its ``lines``.
PART_SCHEMA = "path string, modified_at timestamp, block bigint, line bigint, text string, headless boolean, lines bigint"


class _Split:
    """The open record of one split, and how many lines came before."""

    def __init__(self, key: tuple):
        self.key, self.count, self.open, self.line, self.headless = key, 0, [], 1, True

    def part(self, lines: int | None = None) -> tuple:
        return (*self.key, self.line, "\n".join(self.open), self.headless, lines)

    def add(self, lines: list[str], starts: np.ndarray) -> Iterator[tuple]:
        begin = 0
        for start in starts.tolist():
            self.open += lines[begin:start]
            if self.open:
                yield self.part()
            self.open, self.line, self.headless, begin = [], self.count + start + 1, False, start
        self.open += lines[begin:]
        self.count += len(lines)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in PART_SCHEMA.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"lines": "Int64", "modified_at": "datetime64[us]"})

    split = None
    for batch in batches:
        rows: list[tuple] = []
        change = (batch["path"] != batch["path"].shift()) | (batch["block"] != batch["block"].shift())
        begins = np.flatnonzero(change.to_numpy())
        for begin, end in zip(begins, [*begins[1:], len(batch)]):
            some = batch.iloc[begin:end]
            key = tuple(some[["path", "modified_at", "block"]].iloc[0])
            if split is None or split.key != key:
                if split:
                    rows.append(split.part(split.count))
                split = _Split(key)
            rows += split.add(some["value"].tolist(), np.flatnonzero(some["start"].to_numpy()))
        yield frame(rows)
    if split:
        yield frame([split.part(split.count)])


def split_log_events(lines: DataFrame) -> DataFrame:
    """One row per log record, as :func:`fleetlens.sources.logfiles.log_events` gives for whole files.

    ``lines`` come straight from a text scan: ``path``, ``modified_at``, ``block`` (where the line's split
    begins in the file) and ``value``, in the order of the file within each split.
    """
    app = F.coalesce(file_sourcetype(F.col("path")) == LOG_APP, F.lit(False))
    filled = lines.where("value != ''").select("path", "modified_at", "block", "value", (~app | F.col("value").rlike(RECORD_START)).alias("start"))
    parts = stored(filled.mapInPandas(_parts, PART_SCHEMA), "log-records")

    in_file = Window.partitionBy("path").orderBy("block")
    before = F.coalesce(F.sum("lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = parts.where("lines is not null").select("path", "block", before.alias("before"))
    placed = parts.join(offsets, ["path", "block"]).withColumn("line", F.col("line") + F.col("before"))

    edge = F.col("headless") | F.col("lines").isNotNull()
    begun = F.sum((~F.col("headless")).cast("int")).over(Window.partitionBy("path").orderBy("line"))
    pieces = F.array_sort(F.collect_list(F.struct("line", "text")))
    joined = (
        placed.where(edge)
        .withColumn("record", begun)
        .groupBy("path", "modified_at", "record")
        .agg(F.min("line").alias("line"), F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    )
    whole = placed.where(~edge).select("path", "modified_at", "line", "text")
    return typed_records(whole.unionByName(joined.drop("record")))


def text_lines(reader, folder: str, path: Column) -> DataFrame:
    """Lines below ``folder`` from a batch or stream ``reader``, as :func:`split_log_events` takes them."""
    return reader.text(folder).select(
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
