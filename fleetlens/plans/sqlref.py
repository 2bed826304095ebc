"""Reference SQL of the reports, for checking them against a second engine.

Each ``<report>.sql`` file beside the report code states in plain DuckDB SQL
what the report returns, straight from the base tables (``telemetry``,
``instances``, ``log_files``, ...).  Parameters are written ``{{name}}`` and
filled in by :func:`render`; timestamps become ``TIMESTAMPTZ`` literals.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


class Raw(str):
    """SQL text inserted as is, such as a scalar subquery for a bound."""


def _literal(value) -> str:
    if isinstance(value, Raw):
        return str(value)
    if isinstance(value, datetime):
        from fleetlens.functions.timecols import utc

        return "TIMESTAMPTZ '" + utc(value).strftime("%Y-%m-%d %H:%M:%S.%f") + "+00'"
    if isinstance(value, timedelta):
        return str(value // timedelta(microseconds=1))
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join(_literal(v) for v in value) + "]"
    if value is None:
        return "NULL"
    return "'" + str(value).replace("'", "''") + "'"


def render(name: str, **params) -> str:
    """SQL text of ``name`` with every ``{{param}}`` replaced by a literal.

    Timedeltas become microsecond counts, strings quoted literals, lists
    DuckDB list literals.  A parameter left unfilled raises ``KeyError``.
    """
    text = (_HERE / f"{name}.sql").read_text()
    for key, value in params.items():
        text = text.replace("{{" + key + "}}", _literal(value))
    if "{{" in text:
        start = text.index("{{")
        raise KeyError(f"unfilled parameter in {name}.sql: {text[start:text.index('}}', start) + 2]}")
    return text
