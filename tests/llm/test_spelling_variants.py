"""Spelling variants against all pairs of words, and planted misspellings."""

import random
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import spelling_variants
from fleetlens.llm.spelling_variants import Index, near_words


def one_edit(word, letters):
    """Every other word that one inserted, deleted or replaced letter gives."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return changed | {a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def expected(counts):
    letters = set("".join(counts))
    near = {w: sorted((one_edit(w, letters) - {w}) & counts.keys(), key=lambda x: (-counts[x], x)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 2 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts[form[w]] if form[w] else None) for w in counts}


@pytest.fixture(scope="module")
def counts():
    dice = random.Random(3)
    words = {"".join(dice.choices("abcéß", k=dice.randrange(5, 9))) for _ in range(1500)} | {"z" * n for n in (5, 6, 7, 400, 401)}
    words |= {"aaaaa" + "".join(dice.choices("xyz", k=3)) for _ in range(30)}
    return {w: dice.choice([3, 4, 5, 6, 12, 30, 100]) for w in sorted(words)}


@pytest.mark.parametrize("shard", (8192, 40))
def test_forms_and_roots_equal_brute_force(documents, counts, monkeypatch, shard):
    monkeypatch.setattr(spelling_variants, "SHARD", shard)
    rare = "rarer seldom rarer ABCD abcd abcd abcd"
    texts = [None, "", "...", rare, *(f"{w.upper() if w.isascii() else w}, " * n for w, n in counts.items())]
    rows = spelling_variants.spelling_variants(documents(texts).withColumnRenamed("lang", "word")).collect()
    assert len(rows) == len(counts)
    assert set(map(tuple, rows)) == expected(counts)


def test_capitals_beyond_ascii_are_other_letters(documents):
    rows = spelling_variants.spelling_variants(documents(["Écoles écoles ÉCOLES " * 3])).collect()
    assert Counter(r.word for r in rows) == {"Écoles": 1, "écoles": 1}
    assert {r.n for r in rows} == {6, 3}


def test_empty_tables(spark, documents):
    assert spelling_variants.spelling_variants(documents([None])).count() == 0
    assert near_words(spark.createDataFrame([], "word string, n long")).count() == 0


def test_an_index_finds_each_near_word_once():
    index = Index(["hello", "hallo", "hell", "helloo", "hullo", "jello"])
    query, found = index.near(["hello", "absent"], np.array([2, 3]))
    assert sorted(zip(query.tolist(), found.tolist())) == [(0, 2), (0, 3)]
