"""Exact top-k search by inner product in three phases with one threshold.

The score of a vector is the sum of its scores over slices of the dimensions.

1. Every block of vectors lists, for each query and slice, the k vectors with
   the highest scores in that slice.  The k-th best total among all listed is a
   safe cutoff: at least k vectors reach it.
2. The cutoffs go to all blocks with the queries.  A vector can reach a cutoff
   only if some slice scores at least the cutoff divided by the number of
   slices; the blocks collect those vectors.
3. The totals of the collected vectors are resolved exactly, and the k best
   remain.

Queries meet vectors in blocks of fixed size, so a task's memory is bounded and
a block's work does not depend on the number of equal vectors.

Defined cases: rows whose id or vector is null, or whose vector holds a null,
take no part; a shorter vector counts as ending in zeros; ties go to the smaller
id; repeated ids count as separate rows; an empty side gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTORS_AT_ONCE = 8192
QUERIES_AT_ONCE = 4096
#: Queries whose scores a task holds at one time.
ROWS_OF_SCORES = 256

HITS = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _scores(queries: pd.DataFrame, vectors: pd.DataFrame, slices: int):
    """Per batch of queries: where it starts, the scores by slice, and who is itself.

    Whole numbers are exact in double precision up to 2**53.
    """
    width = max(map(len, [*queries["vector"], *vectors["vector"]]), default=0)
    q, v = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
    cuts = np.array_split(np.arange(width), slices)
    ids = vectors["vec_id"].to_numpy()
    for at in range(0, len(q), ROWS_OF_SCORES):
        part = slice(at, at + ROWS_OF_SCORES)
        own = queries["query_id"].to_numpy()[part, None] == ids if len(ids) else None
        yield at, [q[part, c] @ v[:, c].T for c in cuts], own


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of each query."""
    order = np.lexsort((vec, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _table(queries: pd.DataFrame, vectors: pd.DataFrame, found: list[tuple], k: int) -> pd.DataFrame:
    q, v, s = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in range(3))
    q, v = queries["query_id"].to_numpy()[q], vectors["vec_id"].to_numpy()[v]
    keep = _best(q, v, s, k)
    return pd.DataFrame({"query_id": q[keep], "vec_id": v[keep], "score": s[keep].astype("int64")})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, slices: int = 2) -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors of each query.

    ``vectors`` has vec_id and vector, ``queries`` query_id and vector, both with
    arrays of whole numbers.  A query's own row (equal id) is no candidate.
    """
    whole = "vector is not null and forall(vector, x -> x is not null)"
    vectors = vectors.select("vec_id", "vector").filter(whole).filter("vec_id is not null")
    # The new name for the same column keeps the sides apart when both come from one table.
    queries = queries.select("query_id", F.col("vector").alias("vector")).filter(whole).filter("query_id is not null")
    n_shards = -(-vectors.count() // VECTORS_AT_ONCE) or 1
    n_groups = -(-queries.count() // QUERIES_AT_ONCE) or 1
    shard, group = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)), F.pmod(F.xxhash64("query_id"), F.lit(n_groups))
    every_group, every_shard = F.sequence(F.lit(0), F.lit(n_groups - 1)), F.sequence(F.lit(0), F.lit(n_shards - 1))
    dealt = vectors.select("*", shard.cast("int").alias("shard"), F.explode(every_group).alias("group"))
    keys = ["shard", "group"]

    def in_blocks(asked: DataFrame, work) -> DataFrame:
        placed = asked.select("*", group.cast("int").alias("group"), F.explode(every_shard).alias("shard"))
        found = placed.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(work, HITS)
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    def listed(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        few = min(k + 1, len(block))
        for at, scores, own in _scores(asked, block, slices) if few else ():
            total = sum(scores)
            member = np.zeros(total.shape, bool)
            for s in scores:
                np.put_along_axis(member, np.argpartition(s, -few, axis=1)[:, -few:], True, axis=1)
            q, v = np.nonzero(member & ~own)
            found.append((q + at, v, total[q, v]))
        return _table(asked, block, found, k)

    def resolved(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for at, scores, own in _scores(asked, block, slices) if len(block) else ():
            cutoff = asked["cutoff"].to_numpy(float, na_value=-np.inf)[at : at + ROWS_OF_SCORES, None]
            enough = np.logical_or.reduce([s * len(scores) >= cutoff for s in scores])
            q, v = np.nonzero(enough & ~own)
            total = sum(s[q, v] for s in scores)
            reach = total >= cutoff[q, 0]
            q, v, total = q[reach], v[reach], total[reach]
            best = _best(q, block["vec_id"].to_numpy()[v], total, k)
            found.append((q[best] + at, v[best], total[best]))
        return _table(asked, block, found, k)

    cutoffs = in_blocks(queries, listed).filter(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    asked = queries.join(cutoffs.distinct(), "query_id", "left")
    return in_blocks(asked, resolved).select("query_id", "rank", "vec_id", "score")
