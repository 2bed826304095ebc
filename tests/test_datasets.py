"""Stored datasets: reports over them equal reports over raw events, and only new commits are parsed."""

from __future__ import annotations

import pytest

from conftest import AS_OF, SPAN_ALL, START, data_dir, spark_rows
from fleetlens.operators import parsing
from fleetlens.plans import bulletins, datasets, history, logs, nodes
from fleetlens.plans.ingest import ingest_log_files
from fleetlens.schemas import ENVELOPE
from fleetlens.sources import commits, store, tables
from fleetlens.sources.logfiles import log_events


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder, root = str(tmp_path_factory.mktemp("datasets")), data_dir("sf0.001")
    store.write_events(tables.telemetry(spark, root), f"{folder}/store")
    ingest_log_files(spark, tables.log_files(spark, root), f"{folder}/store")
    assert datasets.refresh_datasets(spark, f"{folder}/store", f"{folder}/parsed") == 2
    return folder


@pytest.mark.parametrize(
    "name, report",
    [
        ("Reporting_Bulletin", lambda ev, inst: bulletins.bulletin_summary(ev, inst, AS_OF, START)),
        ("Reporting_Bulletin", lambda ev, inst: bulletins.bulletin_details(ev, inst, AS_OF, START)),
        ("System_Diagnostics", lambda ev, inst: nodes.disk_threshold_events(ev, inst, AS_OF, SPAN_ALL)),
        ("Status_History", lambda ev, inst: history.history_metrics(ev, AS_OF, lookback=SPAN_ALL)),
        ("Status_History", lambda ev, inst: history.history_components(ev, inst, AS_OF, SPAN_ALL)),
        ("Logs", lambda ev, inst: logs.log_summary(ev, inst, AS_OF, SPAN_ALL)),
    ],
)
def test_reports_read_stored_datasets_without_parsing(spark, stored, name, report):
    root = data_dir("sf0.001")
    raw = tables.log_files(spark, root) if name == "Logs" else tables.telemetry(spark, root)
    inst = tables.instances(spark, root)
    typed = report(datasets.parsed_events(spark, f"{stored}/parsed", name), inst)
    assert spark_rows(typed) == spark_rows(report(raw, inst)) != []
    plan = typed._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "from_json" not in plan and "jsontostructs" not in plan


def test_a_run_without_new_commits_or_after_compaction_changes_nothing(spark, stored):
    before = commits.published(spark, f"{stored}/parsed")
    assert datasets.refresh_datasets(spark, f"{stored}/store", f"{stored}/parsed") == 0
    store.compact(spark, f"{stored}/store")
    assert datasets.refresh_datasets(spark, f"{stored}/store", f"{stored}/parsed") == 0
    assert commits.published(spark, f"{stored}/parsed") == before


def test_payloads_and_files_are_read_once(spark):
    events = spark.createDataFrame([], ENVELOPE)
    files = spark.createDataFrame([], "path string, modified_at timestamp, content string")

    def plan(df) -> str:
        return df._jdf.queryExecution().analyzed().toString()

    for rows, field in ((parsing.diagnostics_rows(events), "systemDiagnostics"), (parsing.history_rows(events), "statusHistory")):
        conditions = [line for line in plan(rows).splitlines() if "Filter" in line]
        assert conditions and not any("_j#" in line or f"StructField({field}" in line for line in conditions)
    assert plan(log_events(files)).count("split(content") == 1
