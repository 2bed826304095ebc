"""Storing and tagging events: the event store, the registry, landed logs and
pushed batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.enrich import enrich, registry
from fleetlens.schemas import LOG_TYPES
from fleetlens.sources import logfiles, polling, pushed, store
from fleetlens.sources.registry import load_instances, save_instances


def enrich_cluster(events: DataFrame, instances: DataFrame) -> DataFrame:
    """Every event once, plus the cluster of its host."""
    return enrich(events, registry(instances))


def write_event_store(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """Append ``events`` to the store at ``path`` and read the store back."""
    store.write_events(events, path)
    return store.read_store(spark, path)


def load_instance_registry(spark: SparkSession, instances: DataFrame, path: str) -> DataFrame:
    """Store the registry at ``path`` (replacing any earlier one) and read it back."""
    save_instances(instances, path)
    return load_instances(spark, path)


def ingest_log_files(
    spark: SparkSession, log_files: DataFrame, path: str, index: str = logfiles.DEFAULT_INDEX
) -> DataFrame:
    """Append the records of files not yet ingested and return every stored log record.

    The store lists the files of every append, so a rerun reads that list and adds
    nothing, also after a crash in the middle of an append.
    """
    new_files = log_files.join(store.ingested_files(spark, path), on="path", how="left_anti")
    if not new_files.isEmpty():
        store.write_events(logfiles.as_store_events(logfiles.log_events(new_files), index), path, ingested=new_files)
    return stored_log_records(spark, path)


def stored_log_records(spark: SparkSession, path: str) -> DataFrame:
    """Log records as read back from the store, with ``line`` and ``level``."""
    return logfiles.stored_records(store.read_store(spark, path).where(F.col("sourcetype").isin(list(LOG_TYPES))))


def ingest_pushed_batches(
    spark: SparkSession,
    pushed_files: DataFrame,
    path: str,
    quarantine_path: str,
    input_name: str = pushed.DEFAULT_INPUT_NAME,
) -> DataFrame:
    """Append every envelope to the store, quarantine unreadable bodies, and
    return the envelopes as events keyed by ``(path, position)``."""
    events = pushed.pushed_events(pushed_files, input_name)
    store.write_events(pushed.as_store_events(events), path)
    pushed.quarantine(pushed_files).write.mode("append").parquet(quarantine_path)
    return events


def poll_servers(
    requests: DataFrame, path: str, answers_path: str, session: Callable[[dict], polling.Response] | None = None
) -> DataFrame:
    """Send every planned request once, append response events and collector log
    lines to the store, and return the answers, kept at ``answers_path``."""
    fetched = polling.fetch(requests, session)
    fetched.write.parquet(answers_path)
    answers = requests.sparkSession.read.schema(fetched.schema).parquet(answers_path)
    store.write_events(polling.as_events(answers), path)
    return answers
