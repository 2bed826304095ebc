"""Stretches of a text that repeat one passage over and over.

A run is a stretch of words with period q (words q apart are equal, q as small as
possible) that is at least two periods and ``SHORTEST`` words long and that no
neighbouring word extends.  Every word of a run lies in a window of ``WINDOW`` words
that occurs twice in the text, so only stretches of such words are looked at.

Their words are compressed by Re-Pair: the most frequent pair of neighbouring symbols
becomes a new symbol, until no pair repeats, and what is left is joined to one symbol
a stretch.  Pairs that do not touch a more frequent one are replaced in the same pass.
The runs across the middle of a symbol are computed once, on its first occurrence, and
moved to all its other places.  Every run crosses the middle of the smallest symbol that
holds it; parts of it found in other symbols are merged with it.

Defined cases: null, empty and blank texts have no words and no runs; overlapping runs
are all returned; rows are treated one by one, so ties, repeated rows and empty tables
need no rule, and further columns stay as they are.  A text needs memory in proportion
to its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Words that a run has at least, and those that must then occur twice.
SHORTEST = 12
WINDOW = SHORTEST // 2
#: Words that are searched together, but for longer texts.
BATCH = 1 << 20
#: Pairs of a middle and a period that are compared at a time.
COMPARED = 1 << 22

RUNS = "array<struct<start: long, length: long, period: long>>"


def _numbered(*columns: np.ndarray) -> np.ndarray:
    """A number for each row, equal for equal rows."""
    number = columns[0].astype(np.int64)
    for column in columns[1:]:
        number = np.unique(number * (int(column.max(initial=0)) + 1) + column, return_inverse=True)[1]
    return number


def repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of ``WINDOW`` words that its text has twice."""
    inside = np.zeros(len(words) + 1, np.int64)
    if len(words) < WINDOW:
        return inside[:-1] > 0
    windows = len(words) - WINDOW + 1
    whole = text[:windows] == text[WINDOW - 1 :]
    # Equal windows get equal numbers; the few others that do only cost time.
    number = text[:windows].astype(np.uint64)
    for i in range(WINDOW):
        number = (number ^ (number >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[i : windows + i].astype(np.uint64)
    at = np.flatnonzero(whole)
    order = np.argsort(number[at], kind="stable")
    ranked = number[at][order]
    same = ranked[1:] == ranked[:-1]
    twice = at[np.append(order[1:][same], order[:-1][same])]
    np.add.at(inside, twice, 1)
    np.subtract.at(inside, twice + WINDOW, 1)
    return np.cumsum(inside)[:-1] > 0


def symbols(words: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every place where two symbols became one: number of the new symbol, begin, middle and end."""
    now, begin, end = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    found, free, made, repeats = [], int(words.max()) + 1, 0, True
    while len(now) > 1:
        joined = stretch[begin[1:]] == stretch[begin[:-1]]
        if not joined.any():
            break
        kind, counts = np.unique(now[:-1] * free + now[1:], return_inverse=True, return_counts=True)[1:]
        np.subtract.at(counts, kind[~joined], 1)
        repeats = repeats and bool((counts > 1).any())
        # More frequent pairs first; the order of equally frequent ones is any, but fixed.
        weight = counts * len(counts) + np.random.default_rng(len(counts)).permutation(len(counts))
        weight = np.where(joined & (counts[kind] > repeats), weight[kind], -1)
        # Places next to each other with the same pair (a a a) are taken by turns.
        new_group = np.append(True, weight[1:] != weight[:-1])
        first = np.flatnonzero(new_group)
        group = np.cumsum(new_group) - 1
        of_group = weight[first]
        most = (of_group > np.append(-1, of_group[:-1])) & (of_group > np.append(of_group[1:], -1))
        left = np.flatnonzero(most[group] & ((np.arange(len(weight)) - first[group]) % 2 == 0))
        found.append((made + kind[left], begin[left], end[left], end[left + 1]))
        now[left], end[left] = free + kind[left], end[left + 1]
        kept = np.ones(len(now), bool)
        kept[left + 1] = False
        now, begin, end = now[kept], begin[kept], end[kept]
        free, made = free + len(counts), made + len(counts)
        if free > 1 << 30:
            now = np.unique(now, return_inverse=True)[1]
            free = int(now.max()) + 1
    return tuple(map(np.concatenate, zip(*found)))


class Matches:
    """How far two places of ``words`` agree, to the right and to the left.

    Row k of the table numbers the windows of 2**k words.
    """

    def __init__(self, words: np.ndarray, longest: int):
        self.rows = [words.astype(np.int32)]
        while 2 << len(self.rows) <= 2 * longest and len(self.rows[-1]) > 1 << len(self.rows) - 1:
            half, last = 1 << len(self.rows) - 1, self.rows[-1]
            self.rows.append(_numbered(last[:-half], last[half:]).astype(np.int32))

    def right(self, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and from ``b`` > ``a`` on, ``room`` at most."""
        length = np.zeros_like(a)
        for k in reversed(range(len(self.rows))):
            fits = np.flatnonzero(length + (1 << k) <= room)
            i, j = a[fits] + length[fits], b[fits] + length[fits]
            length[fits[self.rows[k][i] == self.rows[k][j]]] += 1 << k
        return length

    def left(self, a: np.ndarray, b: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Equal words before ``a`` and before ``b``."""
        length = np.zeros_like(a)
        for k in reversed(range(len(self.rows))):
            fits = np.flatnonzero(length + (1 << k) <= room)
            i, j = a[fits] - length[fits] - (1 << k), b[fits] - length[fits] - (1 << k)
            length[fits[self.rows[k][i] == self.rows[k][j]]] += 1 << k
        return length


def _across(words: np.ndarray, matches: Matches, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple]:
    """Runs inside each symbol that hold the words on both sides of its middle: symbol, begin, end, period."""
    periods = (end - begin) // 2
    total = np.cumsum(periods)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(total, total[first] - periods[first] + COMPARED, "right")))
        some = np.repeat(np.arange(first, last), periods[first:last])
        period = np.arange(len(some)) - np.repeat(total[first:last] - periods[first:last] - (total[first] - periods[first]), periods[first:last]) + 1
        first = last
        for back in (0, 1):
            # One of the places `middle` and `middle - period` must agree with the place a period on.
            a = middle[some] - back * period
            inside = (a >= begin[some]) & (a + period < end[some])
            inside[inside] = words[a[inside]] == words[a[inside] + period[inside]]
            s, p, a = some[inside], period[inside], a[inside]
            right = matches.right(a, a + p, end[s] - a - p)
            left = matches.left(a, a + p, a - begin[s])
            long = left + right + p >= np.maximum(SHORTEST, 2 * p)
            yield s[long], (a - left)[long], (a + right + p)[long], p[long]


def runs_of(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and period of all runs, by begin, then period.

    ``words`` are the numbers of the words of several texts in a row, ``text`` says whose.
    """
    inside = np.flatnonzero(repeated(words, text))
    nothing = np.zeros(0, np.int64)
    if not len(inside):
        return nothing, nothing, nothing
    # Stretches of such words, put together.
    stretch = np.cumsum(np.append(True, (np.diff(inside) > 1) | (np.diff(text[inside]) != 0)))
    words = np.unique(words[inside], return_inverse=True)[1]
    symbol, begin, middle, end = symbols(words, stretch)
    _, once, same = np.unique(symbol, return_index=True, return_inverse=True)
    matches = Matches(words, int((end - begin).max()))
    found = list(_across(words, matches, begin[once], middle[once], end[once]))
    of, a, b, period = map(np.concatenate, zip(*found))
    a, b = a - begin[once][of], b - begin[once][of]
    # A longer period of the same stretch is no run of its own.
    order = np.lexsort((period, b, a, of))
    of, a, b, period = of[order], a[order], b[order], period[order]
    new = np.append(True, (np.diff(of) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0))[: len(of)]
    of, a, b, period = of[new], a[new], b[new], period[new]
    # To all places of each symbol.
    places = np.argsort(same, kind="stable")
    size = np.bincount(same, minlength=len(once))
    start = np.cumsum(size) - size
    copy = np.repeat(np.arange(len(of)), size[of])
    nth = np.arange(len(copy)) - np.repeat(np.cumsum(size[of]) - size[of], size[of])
    at = begin[places[start[of[copy]] + nth]]
    a, b, period = a[copy] + at, b[copy] + at, period[copy]
    # A part lies in the run whose begin is next before it among those of its period.
    order = np.lexsort((-b, a, period))
    a, b, period = a[order], b[order], period[order]
    furthest = np.maximum.accumulate(b + period * (len(words) + 1)) - period * (len(words) + 1)
    whole = np.append(True, (np.diff(period) != 0) | (b[1:] > furthest[:-1]))[: len(a)]
    a, b, period = a[whole], b[whole], period[whole]
    order = np.lexsort((period, b, a))
    a, b, period = a[order], b[order], period[order]
    new = np.append(True, (np.diff(a) != 0) | (np.diff(b) != 0))[: len(a)]
    a, b, period = a[new], b[new], period[new]
    order = np.lexsort((period, a))
    return inside[a[order]], inside[b[order] - 1] + 1, period[order]


def _searched(texts: list[list[str]]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs of each text, and its words without repeats."""
    sizes = np.array([len(words) for words in texts], np.int64)
    number = pd.factorize(np.array([word for words in texts for word in words], object))[0]
    begin, end, period = runs_of(number, np.repeat(np.arange(len(texts)), sizes))
    first = np.cumsum(sizes) - sizes
    owner = np.searchsorted(first + sizes, begin, "right")
    cut = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, words in enumerate(texts):
        some = slice(cut[i], cut[i + 1])
        a, b, p = (begin[some] - first[i]).tolist(), (end[some] - first[i]).tolist(), period[some].tolist()
        if a:
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, begin[some] - first[i] + period[some], 1)
            np.subtract.at(dropped, end[some] - first[i], 1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
        yield [(x, y - x, q) for x, y, q in zip(a, b, p)], " ".join(words)


def periodic_runs(text: Column | str) -> Column:
    """A struct of the ``runs`` of each text, by start, then period, and the ``collapsed`` text.

    The latter keeps one period of every run, with one space between words.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows, waiting, size = [], [], 0
        for whole in texts.fillna(""):
            waiting.append(WORD.findall(whole))
            size += len(waiting[-1])
            if size > BATCH:
                rows += _searched(waiting)
                waiting, size = [], 0
        rows += _searched(waiting)
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return search(text)
