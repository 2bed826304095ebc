"""Groups words of a corpus that are spelling variants of one another.

Two words are near when one inserted, deleted or replaced letter turns one into the
other.  One half of each is then the same in both, so a word is looked up twice: its first
half is matched exactly and the rest with one error, and the same from the end with its
second half.  Both searches run on FM-indexes over the vocabulary with a delimiter around
each word, one of the words as they are and one of the words reversed: a match is an interval
of suffix ranks, which every further letter narrows.

Words that share a half meet in the same shard of an index, and a shard holds many halves.
Where more words share a half than a shard should hold, they are dealt over several shards,
and all of those are searched.

A word's form is its most frequent near word (ties: the first in code-point order) if that
occurs at least twice as often; following the forms leads to its root.

Defined cases: null texts have no words; words that occur less often than ``least`` or are
shorter than ``shortest`` take no part; an empty table gives an empty result; repeated rows
count as often as they occur.  Only ``text`` is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import stored

#: Letters of a word: those of English, and the accented ones of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words in an index shard, about, and words looked up at a time.
SHARD = 8192
LOOKED_UP = 4096


def letter_runs(text: str | Column) -> Column:
    """The words of a text in order, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(f"({LETTERS})"))


def vocabulary(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """word and n, how often it occurs."""
    words = documents.select(F.explode(letter_runs("text")).alias("word")).filter(F.length("word") >= shortest)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


class Index:
    """An FM-index over different words, whose matches grow to the right.

    ``before[i, c]`` counts the letter c among the first i of the transformed text, and
    ``first[c]`` is the first rank of the suffixes that begin with it.  Letter 0 delimits.
    """

    def __init__(self, words: list[str]):
        # Backwards, as a search puts letters in front of those it has.
        text = np.frombuffer("".join("\0" + word[::-1] for word in words).encode("utf-32-le"), "<u4")
        self.letters, codes = np.unique(text, return_inverse=True)
        rank, step = codes, 1
        while rank.max() + 1 < len(codes):
            rank = np.unique(rank * np.int64(len(codes)) + np.roll(rank, -step), return_inverse=True)[1]
            step *= 2
        place = np.argsort(rank)
        last = codes[place - 1]
        self.before = np.zeros((len(codes) + 1, len(self.letters)), np.int32)
        self.before[np.arange(1, len(codes) + 1), last] = 1
        np.cumsum(self.before, axis=0, out=self.before)
        self.first = np.cumsum(self.before[-1]) - self.before[-1]
        self.word = (np.cumsum(codes == 0) - 1)[place]

    def wider(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the matches followed by a letter; none for the letter -1."""
        known = letter >= 0
        return (
            np.where(known, self.first[letter] + self.before[low, letter], 0),
            np.where(known, self.first[letter] + self.before[high, letter], 0),
        )

    def near(self, words: list[str], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a looked-up word and an indexed one that has its first ``halves`` letters and differs once behind them."""
        text = np.frombuffer("".join(word + "\0" for word in words).encode("utf-32-le"), "<u4")
        letter = np.minimum(np.searchsorted(self.letters, text), len(self.letters) - 1)
        letter = np.append(np.where(self.letters[letter] == text, letter, -1), 0)
        size = np.array([len(word) for word in words])
        start = np.cumsum(size + 1) - size - 1

        some = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.before[-1, 0], np.int64)
        wrong: list[tuple] = []
        at = 0
        while len(some):
            # From here on one letter may differ: of equal ways to name the difference, the last is taken.
            open_ = np.flatnonzero(halves[some] <= at)
            s, a, b = some[open_], low[open_], high[open_]
            here = letter[start[s] + at]
            gone = (here != 0) & (text[start[s] + at] != text[np.minimum(start[s] + at + 1, len(text) - 1)])
            wrong.append((s[gone], np.full(gone.sum(), at + 1), a[gone], b[gone]))
            other, found = np.nonzero(self.before[b] > self.before[a])
            differs = (found != 0) & (found != here[other])
            other, found = other[differs], found[differs]
            c, d = self.wider(a[other], b[other], found)
            wrong.append((s[other], np.full(len(other), at), c, d))
            replaced = here[other] != 0
            wrong.append((s[other][replaced], np.full(replaced.sum(), at + 1), c[replaced], d[replaced]))
            # And on without a difference.
            more = at < size[some]
            some, low, high = some[more], low[more], high[more]
            low, high = self.wider(low, high, letter[start[some] + at])
            some, low, high = some[low < high], low[low < high], high[low < high]
            at += 1

        s, at, low, high = map(np.concatenate, zip(*wrong))
        hits = []
        while len(s):
            low, high = self.wider(low, high, letter[start[s] + at])
            ended = (at == size[s]) & (low < high)
            hits.append((s[ended], low[ended]))
            on = (at < size[s]) & (low < high)
            s, at, low, high = s[on], at[on] + 1, low[on], high[on]
        s, low = map(np.concatenate, zip(*hits)) if hits else (np.zeros(0, int), np.zeros(0, int))
        return s, self.word[low]


def _sharded(words: DataFrame) -> DataFrame:
    """Rows of each ``shard``: words to index (``half`` is null) and words to look up by their first ``half`` letters.

    ``backwards`` words are reversed.
    """
    turned = words.select(F.reverse("word").alias("word"), "n", F.lit(True).alias("backwards"))
    both = words.select("word", "n", F.lit(False).alias("backwards")).unionByName(turned).withColumn("size", F.length("word"))

    def half(size: Column) -> Column:
        return F.floor((size + F.col("backwards").cast("int")) / 2).cast("int")

    # A near word may be one letter shorter or longer, and so may its half.
    halves = F.array_distinct(F.transform(F.sequence(F.col("size") - 1, F.col("size") + 1), half))
    key = F.xxhash64("backwards", F.expr("left(word, of)"))
    indexed = both.withColumn("of", F.explode(halves)).withColumn("key", key)
    sizes = stored(indexed.groupBy("key").agg(F.count("*").alias("rows")), "halves")
    rows = sizes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    shards = rows // SHARD + 1
    split = sizes.filter(F.col("rows") > SHARD).select("key", F.ceil(F.col("rows") / SHARD).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = indexed.join(split, "key", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts)).withColumn("half", F.lit(None).cast("int"))
    looked_up = (
        both.withColumn("of", half(F.col("size")))
        .withColumn("key", key)
        .join(split, "key", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("half", F.col("of"))
    )
    shard = F.pmod(F.xxhash64("key", "part"), F.lit(shards)).alias("shard")
    return dealt.unionByName(looked_up).select(shard, "backwards", "word", "n", "half")


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for every two words of a vocabulary (word, n) that differ in one letter."""

    def search(shard: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for backwards, rows in shard.groupby("backwards"):
            indexed = rows[rows["half"].isna()].drop_duplicates("word")
            asked = rows[rows["half"].notna()]
            if indexed.empty or asked.empty:
                continue
            index = Index(indexed["word"].tolist())
            for begin in range(0, len(asked), LOOKED_UP):
                some = asked.iloc[begin : begin + LOOKED_UP]
                one, other = index.near(some["word"].tolist(), some["half"].to_numpy(int))
                found = pd.DataFrame({"word": some["word"].to_numpy()[one], "n": some["n"].to_numpy()[one]})
                found["near"], found["near_n"] = indexed["word"].to_numpy()[other], indexed["n"].to_numpy()[other]
                if backwards:
                    # What the search from the front finds too is left to it.
                    found["word"], found["near"] = found["word"].str[::-1], found["near"].str[::-1]
                    new = [a[: len(a) // 2] != b[: len(a) // 2] for a, b in zip(found["word"], found["near"])]
                    found = found[np.array(new, bool)]
                yield found

    def searched(batch: pd.DataFrame) -> pd.DataFrame:
        found = list(search(batch))
        return pd.concat(found) if found else pd.DataFrame(columns=["word", "n", "near", "near_n"])

    return _sharded(words).groupBy("shard").applyInPandas(searched, "word string, n long, near string, near_n long")


def spelling_variants(documents: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Every word of the corpus with its form, root and number of near words."""
    words = stored(vocabulary(documents, shortest, least), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.n") >= 2 * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(follows, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(follows, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # Every step doubles how far a root is followed; n doubles with every form, so few are needed.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.filter("next is not null").isEmpty():
            break
        roots = roots.drop("next")
    return formed.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
