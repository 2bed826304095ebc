"""Toxicity by a weighted lexicon with exception phrases.

Texts are folded first: case, look-alike letters of other alphabets and digits
that stand for letters.  One Aho-Corasick automaton then finds all lexicon
entries, which are words or word beginnings, in one pass.  The weights of the
entries found, less those inside exception phrases, are summed and normalised
by the length of the text; a logistic curve maps the result to a probability.

The lexicon is learned from a bounded sample of labelled documents: word
beginnings that occur far more often in toxic documents than in others, each
weighted by its log-odds.  An entry's neighbouring word makes an exception
phrase if the two occur together only in documents that are not toxic.

Defined cases: a null or empty text has no entry and gets the lowest score;
equal texts get equal scores; without toxic labels the lexicon is empty and all
scores are 0; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import held_out, training_sample

#: Training rows of each label, about.
ROWS_PER_LABEL = 6000
#: Letters of a word beginning.
SHORTEST, LONGEST = 3, 9
MIN_DOCUMENTS = 4
#: Log-odds that an entry must have at least, two standard errors below its estimate.
MIN_LOG_ODDS = 2.0

# Cyrillic and Greek letters that look like Latin ones, and digits and signs
# that are written in place of letters.
LOOK_ALIKES = dict(zip("авеёкмнорстухіјѕԁɡαβεικνορτυχ", "abeekmhopctyxijsdgabeikvoptux"))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


class _Fold(dict):
    def __missing__(self, code: int) -> int:
        c = chr(code)
        self[code] = ord(LOOK_ALIKES.get(c) or SUBSTITUTES.get(c) or (c if c.isalpha() else " "))
        return self[code]


_FOLD = _Fold()


def folded_words(text: str | None) -> list[str]:
    return (text or "").lower().translate(_FOLD).split()


def beginnings(words: Iterable[str]) -> set[str]:
    """The lexicon candidates of a text: word beginnings, and whole words with a final space."""
    return {part for w in set(words) for part in (*(w[:n] for n in range(SHORTEST, min(len(w), LONGEST) + 1)), w[:40] + " ")}


class Lexicon:
    def __init__(self, weights: dict[str, float], exceptions: set[tuple[str, str]] = frozenset()):
        self.weights, self.exceptions = weights, exceptions
        self.automaton = None

    def __reduce__(self):
        return Lexicon, (self.weights, self.exceptions)

    def hits(self, words: list[str]) -> Iterator[tuple[str, str, str, float]]:
        """The word before, the word, the word after and the weight of every entry found."""
        if not self.weights:
            return
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self.automaton.add_word(" " + entry, (len(entry), weight))
            self.automaton.make_automaton()
        text = f" {' '.join(words)} "
        for end, (size, weight) in self.automaton.iter(text):
            start = end - size + 1
            stop = text.index(" ", start)
            before = text[text.rfind(" ", 0, start - 1) + 1 : start - 1] if start > 1 else ""
            after = text[stop + 1 : text.find(" ", stop + 1)] if stop + 1 < len(text) else ""
            yield before, text[start:stop], after, weight

    def density(self, text: str | None) -> float:
        """Summed weights by length, on a logarithmic scale; 0 without an entry."""
        words = folded_words(text)
        total = sum(
            w for before, word, after, w in self.hits(words) if (before, word) not in self.exceptions and (word, after) not in self.exceptions
        )
        return math.log1p(1000 * total / (len(words) + 20))


def choose_entries(counts: Iterable[tuple[str, int, int]], toxic: int, other: int) -> dict[str, float]:
    """Entries with their log-odds; of beginnings of one another, the surest stands for all."""
    sure = []
    for part, bad, good in counts:
        odds = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (other + 1))
        least = odds - 2 * math.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
        if least >= MIN_LOG_ODDS:
            sure.append((-least, len(part), part, odds))
    chosen: dict[str, float] = {}
    shorter: set[str] = set()
    for _, _, part, odds in sorted(sure):
        above = {part[:n] for n in range(SHORTEST, len(part))}
        if part not in shorter and not any(a in chosen for a in above):
            chosen[part] = odds
            shorter |= above
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton steps, held finite by a small penalty."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + np.eye(2) * 0.01, a.T @ (p - y) + 0.01 * w)
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, rows_per_label: int = ROWS_PER_LABEL) -> DataFrame:
    """doc_id, held_out and the probability ``score`` of every document."""
    sample = training_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")), "toxic", rows_per_label)
    learned = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                seen[int(toxic)].update(beginnings(folded_words(text)))
                seen[int(toxic)][""] += 1
        for toxic, parts in seen.items():
            yield pd.DataFrame({"part": pd.Series(list(parts), dtype=object), "bad": [n * toxic for n in parts.values()], "good": [n * (1 - toxic) for n in parts.values()]})

    counted = learned.mapInPandas(count, "part string, bad long, good long").groupBy("part").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    # Both totals stand in the row of the empty beginning; rare or plainly harmless ones cannot become entries.
    useful = counted.filter((F.col("part") == "") | ((F.col("bad") >= MIN_DOCUMENTS) & (F.col("good") <= F.col("bad")))).collect()
    totals = next(((r.bad, r.good) for r in useful if r.part == ""), (0, 0))
    lexicon = Lexicon(choose_entries([tuple(r) for r in useful if r.part], *totals))

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (*pair, int(toxic))
                for toxic, text in zip(batch["toxic"], batch["text"])
                for pair in {p for b, w, a, _ in lexicon.hits(folded_words(text)) for p in ((b, w), (w, a)) if all(p)}
            ]
            yield pd.DataFrame(found, columns=["first", "second", "toxic"], dtype=object)

    together = learned.mapInPandas(phrases, "first string, second string, toxic int").groupBy("first", "second")
    harmless = together.agg(F.max("toxic").alias("toxic"), F.count("*").alias("n")).filter((F.col("toxic") == 0) & (F.col("n") >= MIN_DOCUMENTS))
    lexicon = Lexicon(lexicon.weights, {(r.first, r.second) for r in harmless.select("first", "second").collect()})

    def densities(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "density": [lexicon.density(t) for t in batch["text"]]})

    points = np.array(learned.mapInPandas(densities, "toxic int, density double").collect(), float).reshape(-1, 2)
    if not lexicon.weights:
        return documents.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"))
    slope, offset = _logistic(points[:, 1], points[:, 0])

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + math.exp(-slope * lexicon.density(t) - offset)) for t in texts], dtype=float)

    return documents.select("doc_id", held_out().alias("held_out"), probability("text").alias("score"))
