"""Time expressions that do not depend on the session time zone.

All bucketing is done on microseconds since the UTC epoch, so a bucket
``[b, b + span)`` always starts at a multiple of ``span`` since 1970-01-01 UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of server and collector log timestamps.
LOG_TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}"
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"


def utc(ts: datetime) -> datetime:
    """Return ``ts`` as an aware UTC datetime; a naive value is taken as UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def utc_midnight(ts: datetime) -> datetime:
    """Start of the UTC calendar day holding ``ts``."""
    t = utc(ts)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def span_micros(span: timedelta) -> int:
    us = span // timedelta(microseconds=1)
    if us <= 0:
        raise ValueError(f"span must be positive, got {span!r}")
    return us


def bucket_start(ts: Column | str, span: timedelta) -> Column:
    """Start of the ``span``-wide bucket holding ``ts``, aligned to the UTC epoch."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    width = F.lit(span_micros(span))
    return F.timestamp_micros(us - F.pmod(us, width))


def bucket_floor(ts: datetime, span: timedelta) -> datetime:
    """Python-side twin of :func:`bucket_start` for a literal instant."""
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    us = (utc(ts) - epoch) // timedelta(microseconds=1)
    width = span_micros(span)
    return epoch + timedelta(microseconds=us - us % width)


def snapped_lookback(end: datetime, lookback: timedelta, unit: timedelta) -> timedelta:
    """``lookback`` lengthened so that the range before ``end`` starts on a full
    ``unit``, such as a minute or an hour (UTC)."""
    return utc(end) - bucket_floor(utc(end) - lookback, unit)


def bucket_grid(start: datetime, end: datetime, span: timedelta) -> list[datetime]:
    """Starts of every bucket from the one holding ``start`` to the one holding
    the last instant before ``end``; empty when the range is empty."""
    start, end = utc(start), utc(end)
    if end <= start:
        return []
    first = bucket_floor(start, span)
    last = bucket_floor(end - timedelta(microseconds=1), span)
    n = (last - first) // span + 1
    return [first + i * span for i in range(n)]


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def epoch_ms_to_time(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, fraction of the second dropped."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_seconds(F.floor(c / F.lit(1000)))


def parse_log_time(text: Column) -> Column:
    """Read a ``yyyy-MM-dd HH:mm:ss,SSS`` text as UTC; null when invalid (e.g. Feb 30)."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(LOG_TIME_FORMAT + "Z"))


def in_range(col: Column | str, start: datetime, end: datetime) -> Column:
    """Half-open ``[start, end)`` predicate with literal bounds (pushed to Parquet)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(utc(start))) & (c < F.lit(utc(end)))


_DEC = "decimal(38,0)"


def order_key(ts: Column | str, seq: Column | str) -> Column:
    """One decimal that orders rows by ``(ts, seq)``.

    Packing both parts into a single fixed-width number keeps ``max_by`` and
    ``max`` inside a hash aggregate; a struct ordering would force a sort
    aggregate.  ``seq`` is shifted by 2**63 so negative values still order.
    Null when ``ts`` is null.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    s = F.col(seq) if isinstance(seq, str) else seq
    shift = F.expr(f"CAST(9223372036854775808 AS {_DEC})")
    scale = F.expr(f"CAST(100000000000000000000 AS {_DEC})")
    seq_part = F.coalesce(s.cast(_DEC), F.expr(f"CAST(0 AS {_DEC})")) + shift
    return F.unix_micros(t).cast(_DEC) * scale + seq_part
