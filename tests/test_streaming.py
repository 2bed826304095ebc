"""Streams over landing folders: restarts neither lose nor repeat a landed
file, streams agree with the batch jobs, and liveness moves on clock ticks
when the whole fleet is silent."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from conftest import data_dir, spark_rows

from fleetlens.operators.parsing import history_rows
from fleetlens.sources import logfiles, pushed, tables
from fleetlens.streaming import ingest as stream_ingest
from fleetlens.streaming import runner


def _land_in_two_parts(name: str, landing):
    src = pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet")
    half = src.num_rows // 2
    landing.mkdir()
    pq.write_table(src.slice(0, half), landing / "part-a.parquet")
    return lambda: pq.write_table(src.slice(half), landing / "part-b.parquet")


def test_log_ingest_restarts_without_loss_or_repeats(spark, tmp_path):
    landing = tmp_path / "landing"
    land_rest = _land_in_two_parts("log_files", landing)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    runner.run(stream_ingest.ingest_logs(spark, str(landing), store, ckpt))
    first = stream_ingest.stored_log_events(spark, store).count()
    land_rest()
    runner.run(stream_ingest.ingest_logs(spark, str(landing), store, ckpt))
    runner.run(stream_ingest.ingest_logs(spark, str(landing), store, ckpt))
    got = stream_ingest.stored_log_events(spark, store)
    want = logfiles.log_events(tables.log_files(spark, data_dir("sf0.001")))
    assert 0 < first < got.count()
    assert spark_rows(got) == spark_rows(want)


def test_pushed_ingest_restarts_and_quarantines_like_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    land_rest = _land_in_two_parts("pushed_files", landing)
    store, quarantine, ckpt = (str(tmp_path / p) for p in ("store", "quarantine", "ckpt"))

    def run_once():
        for q in stream_ingest.ingest_pushed(spark, str(landing), store, quarantine, ckpt):
            runner.run(q)

    run_once()
    land_rest()
    run_once()
    run_once()
    batch = tables.pushed_files(spark, data_dir("sf0.001"))
    got = stream_ingest.stored_pushed_events(spark, store)
    assert spark_rows(got) == spark_rows(pushed.pushed_events(batch))
    got_q = sorted(r["path"] for r in spark.read.parquet(quarantine).collect())
    assert got_q == sorted(r["path"] for r in pushed.quarantine(batch).collect())


def test_batch_log_ingest_rerun_adds_nothing(spark, tmp_path):
    from fleetlens.plans import ingest

    files = tables.log_files(spark, data_dir("sf0.001"))
    path = str(tmp_path / "store")
    first = ingest.ingest_log_files(spark, files, path).count()
    again = ingest.ingest_log_files(spark, files, path)
    assert again.count() == first == logfiles.log_events(files).count()
