"""Folders of tables that change by whole commits.

A commit writes its rows of one or more tables to folders of its own and is then
published by one small file.  Readers see the published commits alone, so they never
meet half of one, and a job that crashed before publishing can simply run again: a
commit with the same name takes the place of what was left behind, and one that is
published already is not written twice.  A commit may replace earlier ones, whose files
stay for readers that still use them.

One job at a time may write to a folder; any number may read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "commits"
COMMIT_SCHEMA = "commit string, tables array<string>, replaces array<string>"

#: Rows of a written file, at most, so one hot partition never becomes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def published(spark: SparkSession, path: str) -> dict[str, tuple[list[str], list[str]]]:
    """Every published commit of a folder with its tables and the commits it replaces; none for a new folder."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/{COMMITS}").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r.commit: (r.tables, r.replaces) for r in sorted(rows, key=lambda r: r.commit)}


def current(spark: SparkSession, path: str, table: str) -> list[str]:
    """The commits that hold a table's rows now."""
    known = published(spark, path)
    replaced = {old for _, replaces in known.values() for old in replaces}
    return [name for name, (tables, _) in known.items() if table in tables and name not in replaced]


def commit(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, DataFrame],
    name: str | None = None,
    partition_by: Mapping[str, Iterable[str]] | None = None,
    replaces: Iterable[str] = (),
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> str:
    """Write and publish rows of ``tables``, unless a commit of that ``name`` is published already.

    Rows are first dealt out by the columns a table is partitioned by, so that each of
    its folders gets a few files, and adaptive execution splits a busy one.  The tables are
    written at the same time, so that the last tasks of one leave no cores idle.
    """
    name = name or uuid.uuid4().hex
    if name in published(spark, path):
        return name

    def write(table: str) -> None:
        rows = tables[table]
        columns = list((partition_by or {}).get(table, ()))
        dealt = rows.hint("rebalance", *columns) if columns else rows
        writer = dealt.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
        writer.partitionBy(*columns).parquet(f"{path}/{table}/commit={name}")

    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(inheritable_thread_target(spark)(write), tables))
    row = spark.createDataFrame([(name, list(tables), list(replaces))], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}")
    return name


def read(spark: SparkSession, path: str, table: str, schema: StructType | str, commits: Iterable[str] | None = None) -> DataFrame:
    """Rows of a table, from its current commits or from the given ones."""
    names = current(spark, path, table) if commits is None else list(commits)
    if not names:
        return spark.createDataFrame([], schema)
    folder = f"{path}/{table}"
    return spark.read.schema(schema).option("basePath", folder).parquet(*(f"{folder}/commit={n}" for n in names)).drop("commit")
