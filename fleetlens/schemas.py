"""Names and schemas of the event store and of the JSON payloads it holds.

JSON leaves are declared as strings and cast afterwards with ``try_cast``:
a value of an unexpected type then becomes null in its own column instead of
turning the whole payload into a corrupt record.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sourcetypes of the event store.
FLOW_STATUS = "nifi:api:flow_status"
SYSTEM_DIAGNOSTICS = "nifi:api:system_diagnostics"
SITE_TO_SITE = "nifi:api:site_to_site"
PROCESSORS_HISTORY = "nifi:api:processors_history"
PROCESS_GROUPS_HISTORY = "nifi:api:process_groups_history"
CONTROLLER_CLUSTER = "nifi:api:controller_cluster"
REPORTING_TASK = "nifi:reporting:task"
BULLETIN = "nifi:reporting:bulletin"
LOG_APP = "nifi:log:app"
LOG_BOOTSTRAP = "nifi:log:bootstrap"
LOG_USER = "nifi:log:user"
COLLECTOR_LOG = "collector:log"

HISTORY_TYPES = (PROCESSORS_HISTORY, PROCESS_GROUPS_HISTORY)
OPEN_JSON_TYPES = (REPORTING_TASK, SITE_TO_SITE, CONTROLLER_CLUSTER)
LOG_TYPES = (LOG_APP, LOG_BOOTSTRAP, LOG_USER)

# Index of the collector's own log lines.
INTERNAL_INDEX = "_internal"
# Cluster of hosts that the registry does not list.
STANDALONE = "standalone"
# Placeholder host that pushed events carry before a node knows its name.
UNRESOLVED_HOST = "$decideOnStartup"

# The fourteen controller counters of a flow-status payload, in payload order.
FLOW_COUNTERS = (
    "activeThreadCount",
    "bytesQueued",
    "flowFilesQueued",
    "runningCount",
    "stoppedCount",
    "invalidCount",
    "disabledCount",
    "activeRemotePortCount",
    "inactiveRemotePortCount",
    "upToDateCount",
    "locallyModifiedCount",
    "staleCount",
    "locallyModifiedAndStaleCount",
    "syncFailureCount",
)

ENVELOPE = StructType(
    [
        StructField("_time", TimestampType()),
        StructField("_ingest_time", TimestampType()),
        StructField("_seq", LongType()),
        StructField("index", StringType()),
        StructField("host", StringType()),
        StructField("source", StringType()),
        StructField("sourcetype", StringType()),
        StructField("_raw", StringType()),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE.fields)

# Column that from_json fills with the text of a payload it cannot read.
CORRUPT = "_corrupt"

FLOW_STATUS_JSON = (
    "controllerStatus struct<"
    + ", ".join(f"{c}: string" for c in FLOW_COUNTERS)
    + f">, {CORRUPT} string"
)

FLOW_STATUS_MAP_JSON = f"controllerStatus map<string, string>, {CORRUPT} string"

_VOLUME = (
    "struct<identifier: string, utilization: string, freeSpace: string, usedSpace: string,"
    " totalSpace: string, freeSpaceBytes: string, usedSpaceBytes: string, totalSpaceBytes: string>"
)

SYSTEM_DIAGNOSTICS_JSON = (
    "systemDiagnostics struct<aggregateSnapshot: struct<"
    f"contentRepositoryStorageUsage: array<{_VOLUME}>, "
    f"provenanceRepositoryStorageUsage: array<{_VOLUME}>, "
    f"flowFileRepositoryStorageUsage: {_VOLUME}, "
    "garbageCollection: array<struct<name: string, collectionCount: string,"
    " collectionMillis: string, collectionTime: string>>>>, "
    f"{CORRUPT} string"
)

STATUS_HISTORY_JSON = (
    "statusHistory struct<"
    "componentDetails: struct<Id: string, Name: string, Type: string>, "
    "fieldDescriptors: array<struct<field: string, label: string, description: string>>, "
    "aggregateSnapshots: array<struct<timestamp: string, statusMetrics: map<string, string>>>>, "
    f"{CORRUPT} string"
)

BULLETIN_JSON = (
    "bulletinLevel string, bulletinCategory string, bulletinSourceName string,"
    f" bulletinSourceId string, bulletinMessage string, {CORRUPT} string"
)

# A reporting-task payload is one object or an array of them; an array schema reads both.
REPORTING_TASK_JSON = "array<struct<metrics: map<string, string>>>"
