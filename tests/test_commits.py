"""Commits of the event store: crashes, repeats, replacement and the list of ingested files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import ingest
from fleetlens.sources import commits, store, tables
from conftest import data_dir, spark_rows


def _crash(*_):
    raise RuntimeError("made-up crash before publishing")


def test_rerun_after_a_crash_adds_every_log_file_once(spark, tmp_path, monkeypatch):
    path, files = str(tmp_path / "store"), tables.log_files(spark, data_dir("sf0.001"))
    some = files.where(F.crc32(F.col("path").cast("binary")) % 3 == 0)
    want = spark_rows(ingest.ingest_log_files(spark, files, str(tmp_path / "other")))
    ingest.ingest_log_files(spark, some, path)
    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", _crash)
        with pytest.raises(RuntimeError):
            ingest.ingest_log_files(spark, files, path)
    assert store.ingested_files(spark, path).count() == some.count()
    assert spark_rows(ingest.ingest_log_files(spark, files, path)) == want
    before = commits.published(spark, path)
    assert spark_rows(ingest.ingest_log_files(spark, files, path)) == want
    assert commits.published(spark, path) == before


def test_a_commit_of_the_same_name_is_written_once(spark, tmp_path):
    path, events = str(tmp_path / "store"), tables.telemetry(spark, data_dir("sf0.001")).limit(50)
    for _ in range(2):
        store.write_events(events, path, name="poll-1")
    assert store.read_store(spark, path).count() == 50


@pytest.mark.parametrize("scale", ("sf0.001", "odd"))
def test_compaction_keeps_every_event_once(spark, tmp_path, scale):
    path, events = str(tmp_path / "store"), tables.telemetry(spark, data_dir(scale))
    store.write_events(events, path)
    reader = store.read_store(spark, path)
    before = reader.count()
    same = [c for c in events.columns if c != "_ingest_time"]
    want = spark_rows(
        events.groupBy(*same).agg(F.min("_ingest_time").alias("_ingest_time")).select(*events.columns)
    )
    once = store.compact(spark, path)
    assert spark_rows(once.drop("date")) == want
    assert reader.count() == before
    assert spark_rows(store.compact(spark, path)) == spark_rows(once)
