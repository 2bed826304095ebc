"""A landing folder of real files; their text is made up for the test."""

from __future__ import annotations

import random
from datetime import datetime

from fleetlens.sources.logfiles import log_events
from fleetlens.streaming import landing, runner

LOG = "2024-03-04 12:00:00,000 ERROR [main] a b\r\n\tat x\r\n2024-02-30 12:00:00,000 WARN [main] c d\r\n"


def ingest(spark, folder):
    for query in landing.ingest_folder(spark, f"{folder}/in", f"{folder}/store", f"{folder}/bad", f"{folder}/checkpoint"):
        runner.run(query)
    return sorted((r.path, r.position, r.host, r.event_time is None, r._raw) for r in landing.stored_events(spark, f"{folder}/store").collect())


def test_only_new_files_are_read_and_unreadable_batches_set_aside(spark, tmp_path):
    logs, push = tmp_path / "in/logs/h 1+2", tmp_path / "in/push"
    logs.mkdir(parents=True)
    push.mkdir()
    assert ingest(spark, tmp_path) == []

    (logs / "nifi-app_1.log").write_bytes(LOG.encode())
    (logs / "other.log").write_text("ignored")
    (push / "cut.json").write_text('[{"host": "a", "ev')
    want = [
        ("/logs/h 1+2/nifi-app_1.log", 1, "h 1+2", False, "2024-03-04 12:00:00,000 ERROR [main] a b\n\tat x"),
        ("/logs/h 1+2/nifi-app_1.log", 3, "h 1+2", True, "2024-02-30 12:00:00,000 WARN [main] c d"),
    ]
    assert ingest(spark, tmp_path) == want
    assert [r.path for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == ["/push/cut.json"]

    (push / "one.json").write_text('{"time": 1709553600.5, "host": "a", "event": {"k": 1}}')
    assert ingest(spark, tmp_path) == want + [("/push/one.json", 0, "a", False, '{"k":1}')]


def test_records_are_whole_across_the_splits_of_a_file(spark, tmp_path):
    dice = random.Random(2)
    names = ["logs/a/nifi-app_1.log", "logs/a/nifi-app_2.log", "logs/b/nifi-user_1.log"]
    head = "2024-03-04 12:00:{:02},000 ERROR [main] record {}"
    for name in names:
        lines = ["\tno record before this"] * 30
        for i in range(60):
            lines += [head.format(i, i), *("\tat é line " + "x" * dice.randrange(60) for _ in range(dice.choice([0, 0, 1, 2, 40])))]
            lines += [""] * dice.randrange(2)
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(dice.choice(["\n", "\r\n"]).join(lines).encode())
    files = [("/" + n, datetime(2024, 3, 5), (tmp_path / "in" / n).read_bytes().decode()) for n in names]
    whole = log_events(spark.createDataFrame(files, "path string, modified_at timestamp, content string"))
    want = sorted((r.source, r.line, r.host, False, r._raw) for r in whole.collect())
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, 700)
    try:
        got = ingest(spark, tmp_path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [(*r[:3], False, r[4]) for r in got] == want
