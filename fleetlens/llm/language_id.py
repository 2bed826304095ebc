"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character n-grams (one to three
characters, letters only, with word ends).  Document frequencies come from the
whole corpus.  A multinomial logistic model is trained on a bounded sample of
each language with the follow-the-regularised-leader update and elastic-net
penalties, which leaves most weights at zero; a temperature fitted on part of
the sample turns its outputs into calibrated probabilities.

Defined cases: a null text or one without letters is ``und`` with score 0; rows
with a null language are not learned from; with no labelled row at all every
text is ``und``; equal texts get equal results; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import held_out, training_sample

BUCKETS = 1 << 15
#: Training rows of each language.
ROWS_PER_LANGUAGE = 1000
UNKNOWN = "und"


class _Letters(dict):
    """Maps code points for ``str.translate``: letters stay, all else is a space."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalpha() else 32
        return self[code]


_LETTERS = _Letters()


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of a text's n-grams; empty if it has no letter."""
    folded = " ".join((text or "").lower().translate(_LETTERS).split())
    if not folded:
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.frombuffer(f" {folded} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    counts, hashed = np.zeros(BUCKETS, np.int64), np.zeros(len(codes), np.uint32)
    for n in range(3):
        hashed = (hashed[: len(codes) - n] + codes[n:]) * np.uint32(2654435761)
        counts += np.bincount(hashed >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


def weighted(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[found]
    return values / max(np.sqrt(values @ values), 1e-12)


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """The IDF of every bucket over ``documents``; the driver gets one row a bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[ngram_counts(text)[0]] += 1
            n += len(batch)
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": np.append(at, -1), "seen": np.append(seen[at], n)})

    counted = documents.select("text").mapInPandas(count, "bucket int, seen long").groupBy("bucket").agg(F.sum("seen"))
    seen = np.zeros(BUCKETS + 1)
    for bucket, n in counted.collect():
        seen[bucket] = n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha=0.5, beta=1.0, l1=0.02, l2=0.01, epochs=3) -> np.ndarray:
    """Weights by the follow-the-regularised-leader update, one row at a time."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs):
        for found, values, label in rows:
            zs, ns = z[found], n[found]
            w = weights(zs, ns)
            error = softmax(values @ w)
            error[label] -= 1
            g = np.outer(values, error)
            more = ns + g * g
            z[found] = zs + g - (np.sqrt(more) - np.sqrt(ns)) / alpha * w
            n[found] = more
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature of least log-loss on rows the weights have not seen."""
    tried = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))]) if len(labels) else 1.0


def identify_languages(documents: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document."""
    idf = inverse_frequencies(documents.filter(~held_out() & F.col("lang").isNotNull()))
    sample = training_sample(documents.select("doc_id", "lang"), "lang", rows_per_language)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_counts(t) for t in batch["text"]]
            packed = {"found": [f.astype("<i4").tobytes() for f, _ in found], "counts": [c.astype("<i4").tobytes() for _, c in found]}
            yield pd.DataFrame({"lang": batch["lang"].astype(object), **packed})

    learned = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("lang", "text", F.xxhash64("doc_id").alias("at"))
    rows = learned.sort("at").select("lang", "text").mapInPandas(vectors, "lang string, found binary, counts binary").collect()
    rows = [r for r in rows if r.found]
    names = sorted({r.lang for r in rows})
    data = [(f := np.frombuffer(r.found, "<i4"), weighted(f, np.frombuffer(r.counts, "<i4"), idf), names.index(r.lang)) for r in rows]
    data = [data[i] for i in np.random.default_rng(0).permutation(len(data))]
    fitted, rest = data[len(data) // 5 :], data[: len(data) // 5]
    w = train(fitted, len(names)) if names else np.zeros((BUCKETS, 1))
    logits = np.array([v @ w[f] for f, v, _ in rest]).reshape(len(rest), w.shape[1])
    temperature = fit_temperature(logits, np.array([y for *_, y in rest], int))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, score = [], []
            for text in batch["text"]:
                found, counts = ngram_counts(text)
                if len(found) and names:
                    p = softmax(weighted(found, counts, idf) @ w[found] / temperature)
                    best.append(names[int(p.argmax())])
                    score.append(float(p.max()))
                else:
                    best.append(UNKNOWN)
                    score.append(0.0)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": pd.Series(best, dtype=object), "score": score})

    return documents.select("doc_id", held_out().alias("held_out"), "text").mapInPandas(
        predict, "doc_id long, held_out boolean, lang_pred string, score double"
    )
