"""JSON payload columns.

``parse(col, schema)`` reads a payload with a fixed schema in one pass and
keeps the unreadable text in a corrupt-record field instead of failing.  Text
that is not one whole JSON value is never read, not even in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import CORRUPT

_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_STRICT = {**_OPTIONS, "allowSingleQuotes": "false"}
_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_json(raw: Column | str) -> Column:
    """Whether the whole text is one JSON value of any shape.

    Parsers stop after the first value, so text behind it (``404 Not Found``)
    would pass.  Inside brackets and as a member of an object it cannot.
    """
    text = _as_col(raw)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    # These two functions allow single quotes around names and strings.
    read = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v string, {CORRUPT} string", _STRICT)
    strict = ~F.contains(text, F.lit("'")) | read.getField(CORRUPT).isNull()
    return F.coalesce(alone & (F.size(member) == 1) & strict, F.lit(False))


def parse(raw: Column | str, schema: str) -> Column:
    """``from_json`` with a corrupt-record field (``_corrupt``) in ``schema``; null when not valid JSON."""
    return F.when(is_valid_json(raw), F.from_json(_as_col(raw), schema, _OPTIONS))


def read_ok(parsed: Column) -> Column:
    """True when ``parsed`` (a :func:`parse` result) read the payload as an object."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def with_parsed(df: DataFrame, name: str, raw: str, schema: str) -> DataFrame:
    """Rows whose text is valid JSON of any shape, read with ``schema`` as :func:`parse` does.

    A condition on a parsed column makes Spark parse once for the condition and again for
    the column, so the text alone is checked first.
    """
    return df.where(is_valid_json(raw)).withColumn(name, F.from_json(F.col(raw), schema, _OPTIONS))


def to_long(c: Column) -> Column:
    """Integer JSON leaf read as text; null for non-integers and overflow."""
    return c.try_cast("bigint")


def to_double(c: Column) -> Column:
    """Numeric JSON leaf read as text; null when not a number."""
    return c.try_cast("double")


def to_double_map(m: Column) -> Column:
    """``map<string,string>`` of metric texts to ``map<string,double>``."""
    return F.transform_values(m, lambda _k, v: v.try_cast("double"))


def with_variant(df: DataFrame, name: str, raw: str) -> DataFrame:
    """``df`` with JSON text of any shape as a variant column, null when not valid JSON.

    Of repeated names in an object the last counts.  Spark fixes that when it
    analyses the expression, so the setting is needed only here.
    """
    conf = df.sparkSession.conf
    before = conf.get(_REPEATED_NAMES, None)
    conf.set(_REPEATED_NAMES, "true")
    try:
        return df.withColumn(name, F.when(is_valid_json(raw), F.try_parse_json(raw)))
    finally:
        conf.unset(_REPEATED_NAMES) if before is None else conf.set(_REPEATED_NAMES, before)


def json_value(raw: Column | str, path: str, type_name: str = "double") -> Column:
    """One scalar at a path chosen at run time, e.g. ``$.metrics.ActiveThreads``.

    Null when the text is not JSON, the path is missing, or the value does not
    convert to ``type_name``.
    """
    value = F.when(is_valid_json(raw), F.try_parse_json(_as_col(raw)))
    return F.try_variant_get(value, path, type_name)


def json_fields(df, raw: str, schema: str):
    """Promote the top-level keys of a JSON column (read with ``schema``) to columns."""
    parsed = df.withColumn("_fields", F.when(is_valid_json(raw), F.from_json(F.col(raw), schema)))
    return parsed.select(*[F.col(f"`{c}`") for c in df.columns], "_fields.*")
