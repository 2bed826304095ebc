"""Quality by importance resampling between two hashed n-gram models.

Words and word pairs are hashed into buckets.  Two bag-of-n-grams models give
each bucket a probability: one from documents labelled good, one from the whole
raw corpus.  A document's importance weight is the ratio of its probabilities
under the two models.  Adding Gumbel noise to the log weights and keeping the k
highest keys draws k documents without replacement in proportion to the weights.

The k-th highest key is found by counting keys in ever finer ranges, so no task
sorts or holds all keys.

Defined cases: a null or empty text has log weight 0; the noise comes from a
hash of the ``doc_id``, so reruns agree and only repeated rows tie; tied keys
are kept or dropped together, rather kept; without good labels all weights are
equal; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import stored, training_sample

BUCKETS = 1 << 14
#: Rows of each label that the model of good text is fitted on, about.
ROWS_PER_LABEL = 20_000
#: Share of all documents that the sample keeps.
KEEP = 0.85
#: N-grams of the raw corpus that the model of good text is mixed with.
SMOOTHING = 1000.0
RANGES = 4096

_POWERS = np.full(256, 1_099_511_628_211, np.uint64).cumprod(dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(text: str | None) -> np.ndarray:
    """The buckets of all words and neighbouring word pairs, repeats included."""
    octets = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate(([False], octets > 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.int64)
    place = np.arange(len(octets)) - np.repeat(np.append(starts, 0), np.diff(np.append(np.append(0, starts[1:]), [len(octets), len(octets)])))
    valued = np.where(octets > 32, octets.astype(np.uint64) * _POWERS[place & 255], np.uint64(0))
    words = np.add.reduceat(valued, starts) * _MIX
    pairs = (words[:-1] * np.uint64(3) + words[1:]) * _MIX
    return (np.concatenate((words, pairs)) >> np.uint64(50)).astype(np.int64)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; the driver gets one row a bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    rows = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(BUCKETS)
    for bucket, n in rows:
        out[bucket] = n
    return out


def log_ratio(good: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the good model's probabilities over the raw one's.

    The good model is drawn towards the raw one, so rare n-grams weigh little.
    """
    share = raw / max(raw.sum(), 1)
    mixed = (good + SMOOTHING * share) / (good.sum() + SMOOTHING)
    return np.log(np.divide(mixed, share, out=np.ones(len(raw)), where=share > 0))


def kth_highest(keys: DataFrame, k: int) -> int | None:
    """The k-th highest value of the long column ``key``, by counting in ranges."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None or k < 1:
        return None
    while low < high:
        width = -(-(high - low + 1) // RANGES)
        part = F.floor((F.col("key") - F.lit(low)) / F.lit(width)).alias("part")
        counts = keys.filter(F.col("key").between(low, high)).groupBy(part).agg(F.count("*")).collect()
        for place, n in sorted(counts, reverse=True):
            if n >= k:
                low, high = low + place * width, min(high, low + (place + 1) * width - 1)
                break
            k -= n
        else:
            return low
    return low


def sample_by_importance(documents: DataFrame, labels: DataFrame, keep: float = KEEP) -> DataFrame:
    """doc_id, log_weight, noisy key and whether the sample kept it, of every document."""
    quality = training_sample(labels.select("doc_id", "quality"), "quality", ROWS_PER_LABEL).filter("quality = 1")
    good = bucket_counts(documents.select("doc_id", "text").join(F.broadcast(quality), "doc_id"))
    raw = bucket_counts(documents)
    ratio = log_ratio(good, raw) if good.any() else np.zeros(BUCKETS)

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratio[ngram_buckets(t)].sum()) for t in texts], dtype=float)

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    weighed = documents.select("doc_id", log_weight("text").alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise"))
    keyed = stored(
        weighed.withColumn("key", F.round((F.col("log_weight") + F.col("noise")) * 1e6).cast("long")).drop("noise"), "importance-keys"
    )
    cutoff = kth_highest(keyed, round(keep * keyed.count()))
    kept = F.col("key") >= F.lit(cutoff) if cutoff is not None else F.lit(False)
    return keyed.select("doc_id", "log_weight", (F.col("key") / 1e6).alias("key"), kept.alias("kept"))
