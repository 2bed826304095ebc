"""SimHash near-duplicates, found with a Gray-order hierarchical index.

Every text gets a 64-bit fingerprint: each bit is the majority vote of the
hashes of its word shingles.  Texts whose fingerprints differ in at most
``max_bits`` bits are linked, and linked texts form components.

Equal fingerprints are merged first, so a group of exact copies costs one
entry.  The bits are cut into ``max_bits + 1`` blocks; two linked fingerprints
agree on at least one block, so fingerprints meet in buckets by block value.
Large buckets are dealt out as pairs of chunks.  Inside a task the members of
the buckets are sorted by Gray rank, in which neighbours share most bits; runs
of neighbours form nodes that keep only the bits their members share, and runs
of nodes form upper nodes.  A pair of nodes whose shared bits already differ in
more than ``max_bits`` places is dropped with everything below it, as is a pair
whose members are known to be connected.  The links of a task leave it as one
edge per fingerprint, and a distributed connected-components pass joins them.

Defined cases: a null or blank text has fingerprint zero and is linked like any
other; ties and repeated rows share a component; rows with a null ``doc_id``
keep a fingerprint but no component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.text import stored

SEED = 42
#: Members of a node, and nodes of an upper node.
FAN_OUT = 16
#: Node pairs opened at once.  Each has up to FAN_OUT squared pairs below it, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 10
#: Members of a bucket that one task compares with one another.
CHUNK = 2048


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit number."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], blanks + 1))
    ends = np.append(blanks, len(joined))
    last = min(shingle_words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(starts) - last].tolist(), ends[last:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (long) of every document."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", of(F.col("text")).alias("fingerprint"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Groups:
    """Which members are known to be connected: each points at its least member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def _levels(codes: np.ndarray, buckets: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The index from single fingerprints (first) up to the top nodes (last)."""
    n = len(codes)
    at = np.arange(n)
    level = {"first": at, "last": at + 1, "ones": codes, "zeros": ~codes, "bucket": buckets}
    levels = [level]
    while True:
        owner = level["bucket"]
        new = np.append(True, owner[1:] != owner[:-1])
        begin = np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        heads = np.flatnonzero((np.arange(len(owner)) - begin) % FAN_OUT == 0)
        if len(heads) == len(owner):
            return levels
        tails = np.append(heads[1:], len(owner))
        level = {
            "first": heads,
            "last": tails,
            "ones": np.bitwise_and.reduceat(level["ones"], heads),
            "zeros": np.bitwise_and.reduceat(level["zeros"], heads),
            "bucket": owner[heads],
        }
        levels.append(level)


def _pairs_below(a: np.ndarray, b: np.ndarray, level: dict) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of children of each node pair, each pair once."""
    na, nb = (level["last"] - level["first"])[a], (level["last"] - level["first"])[b]
    count = na * nb
    of = np.repeat(np.arange(len(a)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    left = level["first"][a][of] + within // nb[of]
    right = level["first"][b][of] + within % nb[of]
    once = (a != b)[of] | (left <= right)
    return left[once], right[once]


def linked_groups(codes: np.ndarray, buckets: np.ndarray, max_bits: int) -> np.ndarray:
    """For fingerprints sorted by bucket and Gray rank, each one's connected group.

    Only members of one bucket are compared.  The group is named by the
    position of one of its members.
    """
    groups = Groups(len(codes))
    if len(codes) < 2:
        return groups.root
    near = np.flatnonzero((np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits) & (buckets[1:] == buckets[:-1]))
    groups.join(near, near + 1)
    levels = _levels(codes, buckets)
    top = np.arange(len(levels[-1]["bucket"]))
    waiting = [(len(levels) - 1, part, part) for part in np.array_split(top, len(top) // PAIRS_AT_ONCE + 1)]
    while waiting:
        depth, a, b = waiting.pop()
        if depth == 0:
            continue
        lowest, highest = groups.root, groups.root
        for below in levels[1 : depth + 1]:
            lowest = np.minimum.reduceat(lowest, below["first"])
            highest = np.maximum.reduceat(highest, below["first"])
        known = (lowest[a] == highest[a]) & (lowest[b] == highest[b]) & (lowest[a] == lowest[b])
        a, b = _pairs_below(a[~known], b[~known], levels[depth])
        depth -= 1
        level = levels[depth]
        apart = (level["ones"][a] & level["zeros"][b]) | (level["zeros"][a] & level["ones"][b])
        open_ = np.bitwise_count(apart) <= max_bits
        a, b = a[open_], b[open_]
        if depth == 0:
            groups.join(a, b)
            continue
        for part in range(0, len(a), PAIRS_AT_ONCE):
            waiting.append((depth, a[part : part + PAIRS_AT_ONCE], b[part : part + PAIRS_AT_ONCE]))
    return groups.root


def links(nodes: DataFrame, max_bits: int, chunk: int = CHUNK) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (node, fingerprint) within ``max_bits``.

    Fingerprints are distinct.  Linked nodes are connected by the edges, though
    not every linked pair has an edge of its own.
    """
    blocks, at = [], 0
    for k in range(max_bits + 1):
        width = (64 - at) // (max_bits + 1 - k)
        value = F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << width) - 1))
        blocks.append(F.struct(F.lit(k).alias("block"), value.alias("value")))
        at += width
    placed = nodes.select("node", "fingerprint", F.inline(F.array(*blocks)))
    large = placed.groupBy("block", "value").agg(F.count("*").alias("members")).filter(F.col("members") > chunk)
    parts = F.ceil(F.coalesce("members", F.lit(1)) / chunk).cast("int")
    own = F.pmod(F.hash("fingerprint"), parts)
    dealt = (
        placed.join(large, ["block", "value"], "left")
        .select("node", "fingerprint", "block", "value", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .withColumn("bucket", F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")))
        .select("bucket", "fingerprint", "node")
        .repartition("bucket")
    )

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"bucket": [], "fingerprint": [], "node": []}, dtype="int64"), *batches])
        bucket, node = rows["bucket"].to_numpy(), rows["node"].to_numpy()
        codes = rows["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(codes), bucket))
        bucket, node, codes = bucket[order], node[order], codes[order]
        root = linked_groups(codes, bucket, max_bits)
        away = np.flatnonzero(root != np.arange(len(root)))
        yield pd.DataFrame({"a": node[away], "b": node[root[away]]})

    return dealt.mapInPandas(connect, "a long, b long").filter("a != b")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    nodes = stored(
        prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints"
    )
    edges = stored(links(nodes, max_bits), "fingerprint-links")
    reached = connected_components(edges)
    named = nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` with one row of each component, the one of smallest ``doc_id``.

    Rows without a ``doc_id`` cannot be told apart and are left as they are.
    """
    found = near_duplicates(documents, shingle_words, max_bits)
    first = found.filter("doc_id = component_id").select("doc_id").distinct()
    named = documents.filter("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(documents.columns).unionByName(documents.filter("doc_id is null"))
