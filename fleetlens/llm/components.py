"""Connected components of a large graph, by alternating star operations.

Each pass replaces the edges by stars around smaller and smaller nodes.  No
node's neighbours are ever gathered in one task: the passes only use minima,
which are combined before the shuffle, and joins that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import stored


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """One pass: neighbours move to the least node around ``u``.

    The large pass moves neighbours above ``u``; the small one moves those
    below it, and ``u`` itself.
    """
    if small:
        around = edges
    else:
        around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    moved = around.join(least, "u")
    if small:
        out = moved.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v"))
        )
    else:
        out = moved.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return out.filter("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node with an edge (a, b).

    Null ends and loops are ignored; repeated edges count once.
    """
    now = stored(
        edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == before or seen[0] == 0:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = seen
        now = stored(_stars(_stars(now, small=False), small=True), "stars")
