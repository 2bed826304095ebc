"""Table verbs, JSON accessors and the named datasets.

All hosts and payloads below are made up for these tests.
"""

from __future__ import annotations

from datetime import datetime

from conftest import data_dir
from pyspark.sql import functions as F

from fleetlens.functions.jsoncols import json_fields, json_value
from fleetlens.operators.frames import dedup, expand, project, rename, union_sources
from fleetlens.plans.datasets import DATASETS, dataset, diagnostics_aliases, read_dataset, register_datasets, write_datasets
from fleetlens.sources import tables


def test_project_keeps_order_and_fills_unknown(spark):
    df = spark.createDataFrame([(1, "a", True)], "x int, y string, z boolean")
    out = project(df, keep=["y", "nope", "x"])
    assert out.columns == ["y", "nope", "x"]
    assert out.first()["nope"] is None
    assert project(df, drop=["z"]).columns == ["x", "y"]


def test_rename_mapping_and_prefix(spark):
    df = spark.createDataFrame([(1, 2, (3, 4))], "`Logs.a` int, `Logs.b` int, s struct<p:int,q:int>")
    assert rename(df, strip_prefix="Logs").columns == ["a", "b", "s"]
    assert rename(df, strip_prefix="s").columns == ["Logs.a", "Logs.b", "p", "q"]
    assert rename(df, {"Logs.a": "first"}).columns[0] == "first"


def test_union_sources_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, only_a string")
    b = spark.createDataFrame([(1, 2.0), (1, 2.0)], "k int, only_b double")
    out = union_sources(a, b)
    assert out.count() == 3
    assert set(out.columns) == {"k", "only_a", "only_b"}


def test_dedup_keeps_newest_whole_row_and_drops_null_keys(spark):
    rows = [
        ("h1", datetime(2024, 3, 5, 10), 1, "old"),
        ("h1", datetime(2024, 3, 5, 11), 1, "new"),
        ("h1", datetime(2024, 3, 5, 11), 0, "new-but-earlier-seq"),
        ("h2", None, 5, "no-time"),
        (None, datetime(2024, 3, 5, 12), 1, "null-key"),
    ]
    df = spark.createDataFrame(rows, "host string, _time timestamp, _seq long, v string")
    got = {r["host"]: r["v"] for r in dedup(df, ["host"]).collect()}
    assert got == {"h1": "new", "h2": "no-time"}
    oldest = {r["host"]: r["v"] for r in dedup(df, ["host"], newest=False).collect()}
    assert oldest["h1"] == "old"
    assert dedup(df, ["host"]).columns == df.columns


def test_expand_drops_empty_arrays(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k int, a array<int>")
    assert [r["a"] for r in expand(df, "a").orderBy("a").collect()] == [1, 2]


def test_json_value_and_fields(spark):
    df = spark.createDataFrame(
        [('{"metrics": {"ActiveThreads": 35}, "id": "c1"}',), ("[1, 2]",), ("cut off {",), (None,)], "raw string"
    )
    vals = [r[0] for r in df.select(json_value("raw", "$.metrics.ActiveThreads")).collect()]
    assert vals == [35.0, None, None, None]
    out = json_fields(df, "raw", "metrics map<string,double>, id string")
    assert out.columns == ["raw", "metrics", "id"]
    assert out.first()["id"] == "c1"


def test_datasets_and_views(spark):
    root = data_dir("sf0.001")
    ev, inst, lf = tables.telemetry(spark, root), tables.instances(spark, root), tables.log_files(spark, root)
    names = register_datasets(ev, inst, lf, prefix="t_")
    assert names == ["t_" + n for n in DATASETS]
    for n in DATASETS:
        assert spark.sql(f"SELECT count(*) FROM t_{n}").first()[0] == dataset(ev, inst, n, lf).count()
    flow = dataset(ev, inst, "Flow_Status")
    assert flow.count() == ev.where(F.col("sourcetype") == "nifi:api:flow_status").count()


def test_diagnostics_aliases_are_arrays_per_path(spark):
    root = data_dir("sf0.001")
    al = diagnostics_aliases(tables.telemetry(spark, root))
    alias_cols = [c for c in al.columns if "." in c]
    assert len(alias_cols) == 20
    r = al.where(F.size(F.col("`contentRepositoryStorageUsage.utilization`")) > 0).first()
    assert all(v is None or v.endswith("%") for v in r["contentRepositoryStorageUsage.utilization"])


def test_written_datasets_read_back_whole(spark, tmp_path):
    root = data_dir("sf0.001")
    ev, inst, lf = tables.telemetry(spark, root), tables.instances(spark, root), tables.log_files(spark, root)
    path = str(tmp_path / "datasets")
    written = write_datasets(ev, inst, path, lf)
    assert sorted(written) == sorted(DATASETS)
    for n in DATASETS:
        back = read_dataset(spark, path, n)
        direct = dataset(ev, inst, n, lf)
        assert back.drop("date").select(*direct.columns).exceptAll(direct).count() == 0
        assert back.count() == direct.count()
