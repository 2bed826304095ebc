"""Zero-filled grids, wide series and straight-line gap filling.

The grid of buckets is derived from the requested range and span only, so its
size is bounded by the parameters, not by the data.  Every series gets its own
buckets through ``explode(sequence(...))`` on the series row; nothing is
cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.timecols import bucket_grid, span_micros


def _micros(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def grid_bounds(start: datetime, end: datetime, span: timedelta) -> tuple[datetime, datetime] | None:
    g = bucket_grid(start, end, span)
    if not g:
        return None
    return g[0], g[-1]


def bucket_frame(spark: SparkSession, start: datetime, end: datetime, span: timedelta) -> DataFrame:
    """One row per bucket start of the range, ``(bucket)``."""
    g = bucket_grid(start, end, span)
    if not g:
        return spark.range(0).select(F.lit(None).cast("timestamp").alias("bucket"))
    n = len(g)
    width = span_micros(span)
    first_us = _micros(g[0])
    return spark.range(n).select(
        F.timestamp_micros(F.lit(first_us) + F.col("id") * F.lit(width)).alias("bucket")
    )


def with_bucket_grid(series: DataFrame, start: datetime, end: datetime, span: timedelta) -> DataFrame:
    """Each series row repeated once per bucket of the range, adding ``bucket``."""
    b = grid_bounds(start, end, span)
    if b is None:
        return series.withColumn("bucket", F.lit(None).cast("timestamp")).where(F.lit(False))
    width = span_micros(span)
    seq = F.sequence(F.lit(_micros(b[0])), F.lit(_micros(b[1])), F.lit(width))
    return series.withColumn("bucket", F.explode(F.transform(seq, lambda us: F.timestamp_micros(us))))


def _matched(grid: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Grid rows with the value ``_v`` of their bucket and series; a null key is a series too."""
    names = ["bucket", *keys]
    known = known.select(F.col("_v"), *[F.col(k).alias(f"_known_{k}") for k in names])
    same = [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in names]
    return grid.join(known, same, "left").drop(*[f"_known_{k}" for k in names])


def fill_gaps(
    counts: DataFrame,
    keys: Sequence[str],
    start: datetime,
    end: datetime,
    span: timedelta,
    col: str = "count",
    series: DataFrame | None = None,
    value=0,
) -> DataFrame:
    """Every bucket of the range for every series, ``value`` where ``counts`` has none.

    ``series`` defaults to the distinct key combinations present in ``counts``.
    """
    keys = list(keys)
    if series is None:
        series = counts.select(*keys).distinct()
    grid = with_bucket_grid(series, start, end, span)
    out = _matched(grid, counts.select("bucket", *keys, F.col(col).alias("_v")), keys)
    return out.select("bucket", *keys, F.coalesce(F.col("_v"), F.lit(value)).alias(col))


def level_columns(level_col: str, levels: Sequence[str], ignore_case: bool = False) -> list:
    """Conditional counts, one column per level, for a pivot with a fixed width."""
    lv = F.upper(F.col(level_col)) if ignore_case else F.col(level_col)
    return [
        F.count(F.when(lv == (name.upper() if ignore_case else name), F.lit(1))).alias(name)
        for name in levels
    ]


def wide_counts(
    events: DataFrame,
    spark: SparkSession,
    level_col: str,
    levels: Sequence[str],
    start: datetime,
    end: datetime,
    span: timedelta,
    ignore_case: bool = False,
) -> DataFrame:
    """Counts per bucket with one column per level, every bucket of the range present.

    ``events`` must already carry ``bucket``.  Grid rows are unioned in with a
    null level, so the zero fill costs one aggregation and no join.
    """
    grid = bucket_frame(spark, start, end, span).select(
        "bucket", F.lit(None).cast("string").alias(level_col)
    )
    rows = events.select("bucket", F.col(level_col).cast("string").alias(level_col)).unionByName(grid)
    return rows.groupBy("bucket").agg(*level_columns(level_col, levels, ignore_case))


def to_wide(long: DataFrame, series_col: str, series: Sequence[str] | None = None, value: str = "value") -> DataFrame:
    """Spread a long ``(bucket, series, value)`` frame into one column per series.

    An explicit ``series`` list fixes the result's schema.  Without one every
    series gets its column, and Spark raises an error if there are more than
    ``spark.sql.pivotMaxValues``.
    """
    return long.groupBy("bucket").pivot(series_col, None if series is None else list(series)).agg(F.first(value))


def connect_gaps(
    values: DataFrame,
    key: str,
    start: datetime,
    end: datetime,
    span: timedelta,
) -> DataFrame:
    """Grid of ``(bucket, key)`` with straight-line interpolation between known values.

    ``values`` is ``(bucket, key, value)``.  A bucket with a value keeps it
    (``filled`` true); a bucket between two known values gets the value on
    the line through them; buckets before the first or after the last value
    stay null.  The window of one series holds at most one row per bucket of
    the range, so its size is fixed by the parameters.
    """
    series = values.select(key).distinct()
    grid = with_bucket_grid(series, start, end, span)
    known = values.select("bucket", key, F.col("value").alias("_v"))
    g = _matched(grid, known, [key])
    t = F.unix_micros("bucket").cast("double")
    g = g.withColumn("_t", t).withColumn("_tv", F.when(F.col("_v").isNotNull(), F.col("_t")))
    # Both neighbours come from running frames (start of partition to the
    # current row), one in each direction; Spark evaluates a running frame
    # incrementally, whereas a frame that runs to the end of the partition is
    # re-aggregated for every row.
    before = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, 0)
    g = (
        g.withColumn("_pv", F.last("_v", ignorenulls=True).over(before))
        .withColumn("_pt", F.last("_tv", ignorenulls=True).over(before))
        .withColumn("_nv", F.last("_v", ignorenulls=True).over(after))
        .withColumn("_nt", F.last("_tv", ignorenulls=True).over(after))
    )
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_t") - F.col("_pt")) / (
        F.col("_nt") - F.col("_pt")
    )
    value = F.when(F.col("_v").isNotNull(), F.col("_v")).when(
        F.col("_pt").isNotNull() & F.col("_nt").isNotNull(), interp
    )
    return g.select(
        "bucket", key, value.alias("value"), F.col("_v").isNotNull().alias("filled")
    )
