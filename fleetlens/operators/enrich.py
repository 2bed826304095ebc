"""Cluster tagging from the instance registry.

The registry is reduced to one row per exact host string (its smallest
non-null cluster), so a host listed twice can never multiply event rows.
Spark broadcasts that lookup while its bytes stay under
``spark.sql.autoBroadcastJoinThreshold``; a larger registry is joined with a
shuffle join, where adaptive execution splits a hot host's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.schemas import CONTROLLER_CLUSTER, INTERNAL_INDEX, STANDALONE

_REG = "_registered"
_LOOKUP_CLUSTER = "_registry_cluster"


def registry(instances: DataFrame) -> DataFrame:
    """``(host, _registry_cluster, _registered)``: one row per distinct non-null host."""
    return (
        instances.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.min("cluster").alias(_LOOKUP_CLUSTER))
        .withColumn(_REG, F.lit(True))
    )


def registry_cluster(
    events: DataFrame, lookup: DataFrame, out: str = "cluster", exclude: Column | None = None
) -> DataFrame:
    """Left-join ``lookup`` on exact ``host`` and add ``out``.

    A listed host gets its registry cluster (null when all its entries are
    null), an unlisted or null host gets ``standalone``, and rows matched by
    ``exclude`` get null.
    """
    joined = events.join(lookup, on="host", how="left")
    cluster = F.when(F.col(_REG), F.col(_LOOKUP_CLUSTER)).otherwise(F.lit(STANDALONE))
    if exclude is not None:
        cluster = F.when(exclude, F.lit(None).cast("string")).otherwise(cluster)
    cols = [c for c in events.columns]
    return joined.select(*[F.col(c) for c in cols], cluster.alias(out))


def not_tagged() -> Column:
    """Rows that never get a cluster: collector lines and controller-cluster payloads."""
    return F.coalesce(
        (F.col("index") == INTERNAL_INDEX) | (F.col("sourcetype") == CONTROLLER_CLUSTER),
        F.lit(False),
    )


def enrich(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every event once, envelope unchanged, plus ``cluster``."""
    return registry_cluster(events, lookup, exclude=not_tagged())


def registered_hosts(instances: DataFrame) -> DataFrame:
    """``(host, cluster)`` per distinct non-null registry host, smallest non-null cluster."""
    return (
        instances.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.min("cluster").alias("cluster"))
    )


def join_summaries(instances: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Every registered host (one row each, as :func:`registered_hosts`) with
    the columns of each per-host summary left-joined on ``host``.

    Summaries must already be one row per host, so silent hosts stay visible
    with nulls and no join can multiply rows.
    """
    out = registered_hosts(instances)
    for s in summaries:
        out = out.join(s, on="host", how="left")
    return out
