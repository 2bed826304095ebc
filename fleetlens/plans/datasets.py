"""The five typed, cluster-tagged datasets every report starts from.

``dataset(events, instances, name)`` returns one of them as a DataFrame and
``register_datasets`` exposes all of them as temporary views, so they can be
queried with ``spark.sql`` as well:

* ``Flow_Status`` - one row per flow-status event with its 14 controller counters;
* ``System_Diagnostics`` - one row per content, flow-file and provenance volume;
* ``Reporting_Bulletin`` - one row per bulletin;
* ``Logs`` - one row per server log record (from landed log files);
* ``Status_History`` - one row per history snapshot and metric.

``write_datasets`` stores them as Parquet partitioned by date, so payloads are
parsed once at ingest and later queries read typed columns instead of JSON.

``refresh_datasets`` keeps the parsed events of an event store beside it: each run
parses the commits that no run has parsed before.  ``parsed_events`` reads them back, and
every report on bulletins, diagnostics, history or logs takes them in place of raw events.
They carry no cluster, so reports always use the registry as it is.

``diagnostics_aliases`` gives the array paths of the diagnostics payload the
plain names the reports use: a field of an array of structs is an array.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import parsing
from fleetlens.operators.enrich import registry
from fleetlens.functions.timecols import utc_date
from fleetlens.plans.logs import tagged_log_events
from fleetlens.schemas import ENVELOPE, LOG_TYPES
from fleetlens.sources import commits, logfiles, store

DATASETS = ("Flow_Status", "System_Diagnostics", "Reporting_Bulletin", "Logs", "Status_History")

# Plain names for the array paths of a diagnostics payload: 8 content-repository
# fields, 4 garbage-collection fields and 8 provenance-repository fields.
VOLUME_FIELDS = (
    "freeSpace",
    "freeSpaceBytes",
    "identifier",
    "totalSpace",
    "totalSpaceBytes",
    "usedSpace",
    "usedSpaceBytes",
    "utilization",
)
GARBAGE_COLLECTION_FIELDS = ("collectionCount", "collectionMillis", "collectionTime", "name")
ALIASED_ARRAYS = (
    ("contentRepositoryStorageUsage", VOLUME_FIELDS),
    ("garbageCollection", GARBAGE_COLLECTION_FIELDS),
    ("provenanceRepositoryStorageUsage", VOLUME_FIELDS),
)


def diagnostics_aliases(events: DataFrame) -> DataFrame:
    """Valid diagnostics events with one array column per aliased path, named
    ``<array>.<field>`` as in the payload without the element marker."""
    diag = parsing.diagnostics_rows(events)
    snap = F.col("_j.systemDiagnostics.aggregateSnapshot")
    cols = [
        snap.getField(array).getField(field).alias(f"{array}.{field}")
        for array, fields in ALIASED_ARRAYS
        for field in fields
    ]
    keep = [c for c in diag.columns if c not in ("_j",)]
    return diag.select(*keep, *cols)


def dataset(events: DataFrame, instances: DataFrame, name: str, log_files: DataFrame | None = None) -> DataFrame:
    """One named dataset, tagged with the cluster of its host."""
    lookup = registry(instances)
    if name == "Flow_Status":
        return parsing.parse_flow_status(events, lookup)
    if name == "System_Diagnostics":
        return parsing.parse_system_diagnostics(events, lookup)
    if name == "Reporting_Bulletin":
        return parsing.parse_bulletins(events, lookup)
    if name == "Status_History":
        return parsing.parse_status_history(events, lookup)
    if name == "Logs":
        if log_files is None:
            raise ValueError("the Logs dataset is read from landed log files; pass log_files")
        return tagged_log_events(log_files, instances)
    raise ValueError(f"unknown dataset {name!r}; expected one of {', '.join(DATASETS)}")


def register_datasets(
    events: DataFrame, instances: DataFrame, log_files: DataFrame | None = None, prefix: str = ""
) -> list[str]:
    """Create or replace a temporary view per dataset; returns the view names."""
    names = []
    for name in DATASETS:
        if name == "Logs" and log_files is None:
            continue
        dataset(events, instances, name, log_files).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def _date_column(df: DataFrame):
    """UTC date of the dataset's time: ``event_time``, or ``_time`` for log records."""
    ts = "event_time" if "event_time" in df.columns else "_time"
    return F.to_date(F.col(ts))


def write_datasets(
    events: DataFrame,
    instances: DataFrame,
    path: str,
    log_files: DataFrame | None = None,
    names: tuple[str, ...] = DATASETS,
) -> dict[str, str]:
    """Append each named dataset under ``<path>/<name>``, partitioned by ``date``.

    Rows are rebalanced on ``date`` before writing, so each date gets a few
    right-sized files; adaptive execution splits a busy date over several
    tasks.  Returns the folder of each dataset written.
    """
    out = {}
    for name in names:
        if name == "Logs" and log_files is None:
            continue
        df = dataset(events, instances, name, log_files)
        target = f"{path.rstrip('/')}/{name}"
        (
            df.withColumn("date", _date_column(df))
            .hint("rebalance", "date")
            .write.mode("append")
            .partitionBy("date")
            .parquet(target)
        )
        out[name] = target
    return out


def read_dataset(spark, path: str, name: str) -> DataFrame:
    """A dataset written by :func:`write_datasets`, with its ``date`` column."""
    if name not in DATASETS:
        raise ValueError(f"unknown dataset {name!r}; expected one of {', '.join(DATASETS)}")
    return spark.read.parquet(f"{path.rstrip('/')}/{name}")


#: How each stored dataset is parsed from raw events.
PARSED = {
    "Flow_Status": lambda events: parsing.flow_status_rows(events),
    "System_Diagnostics": lambda events: parsing.diagnostics_rows(events).drop("_raw"),
    "Reporting_Bulletin": lambda events: parsing.bulletin_rows(events),
    "Logs": lambda events: logfiles.stored_records(events.where(F.col("sourcetype").isin(list(LOG_TYPES)))),
    "Status_History": lambda events: parsing.history_rows(events).drop("_raw"),
}
PARSED_COMMITS = "parsed"


def refresh_datasets(spark: SparkSession, store_path: str, path: str) -> int:
    """Parse what the event store has gained since the last run, and return the number of new commits.

    The datasets and the list of parsed commits are published together, so a run that
    crashed leaves nothing behind that counts, and late events are parsed once, when they come.
    """
    known = commits.published(spark, store_path)
    done = {r.name for r in commits.read(spark, path, PARSED_COMMITS, "name string").collect()}
    # A commit that replaces others holds their events again.
    new = [name for name, (tables, replaces) in known.items() if store.EVENTS in tables and not replaces and name not in done]
    if not new:
        return 0
    events = store.read_store(spark, store_path, new).drop("date")
    rows = {name: parse(events).withColumn("date", utc_date(F.col("_ingest_time"))) for name, parse in PARSED.items()}
    names = spark.createDataFrame([(name,) for name in new], "name string")
    run = uuid.uuid5(uuid.NAMESPACE_OID, ",".join(new)).hex
    commits.commit(spark, path, {**rows, PARSED_COMMITS: names}, run, {name: ["date"] for name in rows})
    return len(new)


def parsed_events(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The parsed events of one dataset kept by :func:`refresh_datasets`, with the ``date`` they were ingested."""
    schema = PARSED[name](spark.createDataFrame([], ENVELOPE)).schema
    return commits.read(spark, path, name, schema.add("date", "date"))


def dataset_activity(spark: SparkSession, path: str, instances: DataFrame) -> DataFrame:
    """Stored rows per dataset, minute, host and level."""
    lookup = registry(instances)
    reads = {
        "Flow_Status": parsing.parse_flow_status,
        "System_Diagnostics": parsing.parse_system_diagnostics,
        "Status_History": parsing.parse_status_history,
        "Reporting_Bulletin": parsing.parse_bulletins,
    }
    parts = [read(parsed_events(spark, path, name), lookup).withColumn("dataset", F.lit(name)) for name, read in reads.items()]
    logs = tagged_log_events(parsed_events(spark, path, "Logs"), instances)
    parts.append(logs.withColumn("event_time", F.col("_time")).withColumn("dataset", F.lit("Logs")))
    counts = None
    for part in parts:
        level = F.col("level") if "level" in part.columns else F.lit(None).cast("string")
        keys = ["dataset", F.date_trunc("minute", "event_time").alias("minute"), "host", "cluster", level.alias("level")]
        found = part.groupBy(*keys).agg(F.count("*").alias("rows"))
        counts = found if counts is None else counts.unionByName(found)
    return counts
