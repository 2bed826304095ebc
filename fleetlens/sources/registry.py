"""The instance registry: which servers are monitored and their cluster.

The registry is stored as Parquet and replaced as a whole on every load, so
loading the same upload twice gives the same rows.  Rows are kept exactly as
uploaded (no trimming, case folding or de-duplication); lookups reduce them
later, see :mod:`fleetlens.operators.enrich`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGISTRY_SCHEMA = "host string, cluster string"


def read_instances_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows from an uploaded CSV whose header names ``host`` and
    ``cluster`` (in any order, other columns ignored); values stay text."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(F.col("host").cast("string"), F.col("cluster").cast("string"))


def save_instances(instances: DataFrame, path: str) -> None:
    """Store the registry, replacing the previous one entirely."""
    instances.select(F.col("host").cast("string"), F.col("cluster").cast("string")).write.mode(
        "overwrite"
    ).parquet(path)


def load_instances(spark: SparkSession, path: str) -> DataFrame:
    """The stored registry."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)
