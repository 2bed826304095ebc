"""Targets against sharing the excess step by step, and the mix against them."""

import random

import pytest

from fleetlens.llm.source_mixing import mix_documents, mix_sizes


def plain_targets(sizes, budget=1.5):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), budget * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if rest * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: rest * weight[s] / total for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        rest -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.fixture
def docs(documents):
    rng = random.Random(2)
    sources = ["a", "B", "é", None, "z", "\U0001f600", "tiny"]
    rows = [("w " * int(rng.lognormvariate(4, 1)), "en", rng.choice(sources[:6])) for _ in range(600)]
    rows += [("one two", "en", "tiny"), (None, "en", "a"), (" \t", None, "empty"), ("long " * 30_000, "en", "a")]
    return documents(rows)


def test_sources_meet_their_targets(docs):
    rows = mix_sizes(docs.withColumn("target", docs.text)).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    sizes, taken, target = {}, {}, {}
    for d in docs.collect():
        r = by_id[d.doc_id]
        assert r.size == len((d.text or "").split())
        assert 0 <= r.taken <= 2 * r.size
        sizes[d.source] = sizes.get(d.source, 0) + r.size
        taken[d.source] = taken.get(d.source, 0) + r.taken
        target[d.source] = r.target
    want = plain_targets(sizes)
    assert target == pytest.approx(want)
    for s in sizes:
        assert taken[s] == pytest.approx(want[s], rel=0.02, abs=2)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sizes(docs.withColumn("target", docs.text)).collect()))


def test_documents_repeat_as_the_sizes_say(docs):
    small = docs.filter("doc_id < 80").withColumn("copies", docs.source)
    mixed = mix_documents(small)
    assert mixed.columns == small.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len((r.text or "").split())
    assert words == {r.doc_id: r.taken for r in mix_sizes(small).collect() if r.taken}
    assert mix_documents(small.limit(0)).count() == 0


def test_rows_sharing_a_key_are_taken_by_their_own_size(docs):
    shared = docs.withColumn("doc_id", docs.doc_id % 5)
    rows = mix_sizes(shared).collect()
    assert len(rows) == shared.count()
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
