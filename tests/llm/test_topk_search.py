"""Exact top-k against comparing every pair."""

import random

from fleetlens.llm.topk_search import top_k


def test_equals_comparing_every_pair_with_many_ties(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randint(-3, 3) for _ in range(6)]) for i in range(150)]
    rows += [(1000 - i, [2, 2, 2, 2, 2, 2]) for i in range(80)]
    rows += [(2000, [9, 9]), (2001, []), (2002, None), (2003, [1, None, 1, 1, 1, 1]), (None, [5] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = vectors.filter("vec_id % 10 = 0").selectExpr("vec_id as query_id", "vector")
    good = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    for k in (7, 500):
        want = []
        for q, a in good:
            if q % 10 == 0:
                best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q)[:k]
                want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
        assert sorted(map(tuple, top_k(vectors, queries, k).collect())) == sorted(want)
    assert top_k(vectors.limit(0), queries).count() == 0
