"""Whole-frame operators: projection, renaming, unions, one row per key, expansion.

These are the table verbs the reports are written with.  ``dedup`` keeps one
row per key with an aggregate rather than a window, so Spark reduces every
key to one candidate row per task before the shuffle; a key that holds a
third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Keep ``keep`` in that order (an unknown column becomes a null string),
    then drop ``drop``."""
    out = df
    if keep is not None:
        have = set(df.columns)
        out = out.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in keep])
    if drop:
        out = out.drop(*drop)
    return out


def rename(df: DataFrame, mapping: Mapping[str, str] | None = None, strip_prefix: str | None = None) -> DataFrame:
    """Rename columns by ``mapping``, and strip ``strip_prefix`` + ``.``.

    With ``strip_prefix``, a struct column of that name is replaced by its
    fields, and flat columns named ``<prefix>.<x>`` become ``x``.
    """
    out = df
    if strip_prefix:
        cols = []
        for f in out.schema.fields:
            if f.name == strip_prefix and f.dataType.typeName() == "struct":
                cols.append(F.col(f"`{f.name}`.*"))
            elif f.name.startswith(strip_prefix + "."):
                cols.append(F.col(f"`{f.name}`").alias(f.name[len(strip_prefix) + 1:]))
            else:
                cols.append(F.col(f"`{f.name}`"))
        out = out.select(*cols)
    if mapping:
        out = out.withColumnsRenamed(dict(mapping))
    return out


def union_sources(*frames: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates; a column missing on one side is null there."""
    if not frames:
        raise ValueError("union_sources needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def dedup(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("_time", "_seq"),
    newest: bool = True,
) -> DataFrame:
    """One whole row per non-null key: the row with the greatest ``order``
    values (the smallest with ``newest=False``), compared left to right."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    rows = df.dropna(subset=keys)
    ranking = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in rest])
    pick = F.max_by(row, ranking) if newest else F.min_by(row, ranking)
    best = rows.groupBy(*keys).agg(pick.alias("_row"))
    return best.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest]).select(*df.columns)


def expand(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One row per element of the array ``col``; an empty or null array gives no row."""
    return df.withColumn(alias or col, F.explode(F.col(col)))


def sort_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Ascending plain-text order with nulls last, as the overview tables sort."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
