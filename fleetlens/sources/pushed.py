"""Envelope batches that servers push to a landing folder.

A ``pushed_files`` row is one landed body (``path``, ``arrived_at``, ``body``):
a JSON array of envelopes, a single envelope object, or one envelope object
per line.  Each envelope becomes one event; a body that is none of these is
quarantined with its path and a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.jsoncols import is_valid_json
from fleetlens.schemas import CORRUPT, UNRESOLVED_HOST

ENVELOPE_FIELDS = "time: string, host: string, source: string, sourcetype: string, index: string, event: string"
BATCH_SCHEMA = f"array<struct<{ENVELOPE_FIELDS}>>"
EVENT_SCHEMA = "event variant"
LINE_SCHEMA = f"{ENVELOPE_FIELDS.replace(': ', ' ')}, {CORRUPT} string"
DEFAULT_INDEX = "nifi"
DEFAULT_INPUT_NAME = "push"
UNREADABLE = "body is not a JSON array of envelopes, an envelope object, or one envelope object per line"

_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _envelopes(body: Column) -> Column:
    """Array of envelope structs of a body, null when the body is unreadable.

    A body is one JSON value (an array of objects or an object), or every line that is
    not blank is an envelope object.  Events are JSON text.
    """
    text = F.regexp_replace(body, r"^\s+|\s+$", "")
    whole = (text.startswith("[") | text.startswith("{")) & is_valid_json(text)
    lines = F.filter(F.split(text, r"[\r\n]+"), lambda x: x.rlike(r"\S"))
    every_line_ok = F.forall(lines, lambda x: x.rlike(r"^\s*\{") & is_valid_json(x))
    parsed = F.transform(lines, lambda x: F.from_json(x, LINE_SCHEMA, _OPTS).dropFields(CORRUPT))
    typed = F.transform(lines, lambda x: F.from_json(x, EVENT_SCHEMA))
    batch = _with_event_text(F.from_json(text, BATCH_SCHEMA), F.from_json(text, f"array<struct<{EVENT_SCHEMA}>>"))
    objects = F.forall(F.from_json(text, "array<string>"), lambda x: F.coalesce(x.startswith("{"), F.lit(False)))
    return (
        F.when(whole & text.startswith("{"), batch)
        .when(whole & objects, batch)
        .when(~whole & (F.size(lines) > 0) & every_line_ok, _with_event_text(parsed, typed))
    )


def _with_event_text(envelopes: Column, typed: Column) -> Column:
    """Envelopes with their events as JSON text.

    An event that is a string is read without its quotes; ``typed``, the same
    envelopes with the event as a variant, tells which are.
    """

    def text(envelope: Column, i: Column) -> Column:
        event = envelope["event"]
        quoted = F.to_json(F.struct(event.alias("v")))
        is_string = F.coalesce(F.schema_of_variant(F.get(typed, i)["event"]) == "STRING", F.lit(False))
        whole = F.when(is_string, F.substring(quoted, 6, F.length(quoted) - 6)).otherwise(event)
        return envelope.withField("event", whole)

    return F.transform(envelopes, text)


def epoch_seconds_to_time(text: Column) -> Column:
    """Epoch seconds with a fraction, as text, to a timestamp (exact to the microsecond)."""
    micros = (text.try_cast("decimal(24,6)") * F.lit(1_000_000)).try_cast("bigint")
    return F.timestamp_micros(micros)


def resolve_host(host: Column, input_name: str) -> Column:
    """A missing, empty or placeholder host becomes the input name."""
    bad = host.isNull() | (host == F.lit("")) | (host == F.lit(UNRESOLVED_HOST))
    return F.when(bad, F.lit(input_name)).otherwise(host)


def parse_batches(pushed: DataFrame) -> DataFrame:
    """Pushed rows with their envelope array ``_envs`` (null when unreadable)."""
    return pushed.withColumn("_envs", _envelopes(F.col("body")))


def envelope_events(pushed: DataFrame, input_name: str = DEFAULT_INPUT_NAME) -> DataFrame:
    """One event per envelope, with the time the envelope states (``event_time``,
    null if missing or invalid) beside ``_time``, which falls back on the arrival."""
    b = parse_batches(pushed).where(F.col("_envs").isNotNull())
    rows = b.select("path", "arrived_at", F.posexplode("_envs").alias("position", "e"))
    return rows.select(
        "path",
        F.col("position").cast("int").alias("position"),
        epoch_seconds_to_time(F.col("e.time")).alias("event_time"),
        F.coalesce(epoch_seconds_to_time(F.col("e.time")), F.col("arrived_at")).alias("_time"),
        F.col("arrived_at").alias("_ingest_time"),
        resolve_host(F.col("e.host"), input_name).alias("host"),
        F.coalesce(F.col("e.index"), F.lit(DEFAULT_INDEX)).alias("index"),
        F.col("e.source").alias("source"),
        F.col("e.sourcetype").alias("sourcetype"),
        F.col("e.event").alias("_raw"),
    )


def pushed_events(pushed: DataFrame, input_name: str = DEFAULT_INPUT_NAME) -> DataFrame:
    """One event per envelope: ``path, position, _time, _ingest_time, host,
    index, source, sourcetype, _raw``."""
    return envelope_events(pushed, input_name).drop("event_time")


def quarantine(pushed: DataFrame) -> DataFrame:
    """Bodies that cannot be read, as ``path, arrived_at, reason, body``."""
    b = parse_batches(pushed).where(F.col("_envs").isNull())
    return b.select("path", "arrived_at", F.lit(UNREADABLE).alias("reason"), "body")


def as_store_events(events: DataFrame) -> DataFrame:
    """Pushed events in the store's envelope layout; ``_seq`` is the body position."""
    return events.select(
        "_time",
        "_ingest_time",
        F.col("position").cast("bigint").alias("_seq"),
        "index",
        "host",
        "source",
        "sourcetype",
        "_raw",
    )
