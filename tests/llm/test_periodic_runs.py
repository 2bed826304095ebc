"""Periodic runs against a search of every period."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.jobs import longest_runs
from fleetlens.llm.periodic_runs import periodic_runs, runs_of


def every_run(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            begin = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - begin + period >= max(12, 2 * period):
                found.setdefault((begin, i + period), period)
            i += 1
    return sorted((begin, end - begin, period) for (begin, end), period in found.items())


def kept_words(words, runs):
    dropped = {i for begin, length, period in runs for i in range(begin + period, begin + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(dice):
    words = []
    while len(words) < dice.choice([1, 30, 150, 400]):
        part = [dice.choice("abcdefgh"[: dice.choice([1, 2, 8])]) for _ in range(dice.randrange(1, 12))]
        begin = dice.randrange(len(words) + 1)
        words += dice.choice([part, part * dice.randrange(2, 9), words[begin : begin + 60], [str(dice.random())]])
    return words


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(5)
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 3000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    fixed = [None, "", " \n ", "one", "a " * 11, "a " * 12, "\ta\n" * 13, "x y " * 40_000, " ".join(fibonacci[-1])]
    return fixed + [" ".join(random_words(dice)) for _ in range(300)] + ["a " * 12]


def test_runs_and_collapsed_texts_equal_brute_force(documents, texts):
    docs = documents(texts).withColumn("runs", F.lit(1)).repartition(3)
    rows = {r.doc_id: r for r in docs.select("doc_id", "runs", periodic_runs("text").alias("found")).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = [(0, 80_000, 2)] if len(words) == 80_000 else every_run(words)
        assert [tuple(r) for r in rows[i].found.runs] == want
        assert rows[i].found.collapsed == kept_words(words, want)
    assert docs.limit(0).select(periodic_runs("text")).count() == 0


def test_runs_do_not_cross_texts():
    begin, end, period = runs_of(np.zeros(24, int), np.repeat([0, 1, 2], [11, 1, 12]))
    assert (begin.tolist(), end.tolist(), period.tolist()) == ([12], [24], [1])


def test_digests_name_the_first_of_the_longest_runs(documents):
    text = "a b " * 6 + "- " + "c d e " * 4 + "+ " + "f " * 12
    none, row = longest_runs(documents(["no run", text])).orderBy("doc_id").collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert none == (0, 0, None, None, None, None, empty, hashlib.sha256(b"no run").hexdigest())
    lines = hashlib.sha256(b"0,12,2\n13,12,3\n26,12,1\n").hexdigest()
    assert row == (1, 3, 0, 12, 2, 6000, lines, hashlib.sha256(b"a b - c d e + f").hexdigest())
