"""Held-out accuracy of the trained operators on texts the tests make up."""

import random
import zlib

from pyspark.sql import functions as F

from fleetlens.llm.importance_sampling import kth_highest, sample_by_importance
from fleetlens.llm.language_id import identify_languages
from fleetlens.llm.toxicity import score_toxicity

LETTERS = {"aa": "aeiouklm", "bb": "äöürstnd", "cc": "жшоаевнт"}


def prose(rng, letters, n=40):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def test_languages(documents):
    rng = random.Random(3)
    rows = [(prose(rng, LETTERS[k]), k, "web") for k in LETTERS for _ in range(60)]
    odd = [(None, "aa", None), ("", None, None), ("123 !?", "bb", None), (prose(rng, LETTERS["cc"], 30_000), None, None)]
    docs = documents(rows + odd).withColumn("score", F.lit("x"))
    got = {r.doc_id: r for r in identify_languages(docs).collect()}
    held = [i for i in range(len(rows)) if got[i].held_out]
    assert held and all(got[i].lang_pred == rows[i][1] for i in held)
    n = len(rows)
    assert [got[n + i].lang_pred for i in range(4)] == ["und", "und", "und", "cc"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_toxicity(documents, spark):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        words, toxic = prose(rng, "abcdefghij", 60).split(), i % 4 == 0
        if toxic:
            for w in rng.sample(["zorkface", "zorkhead", "vlugger"], 2):
                words.insert(rng.randrange(60), w)
        elif i % 4 == 1:
            words[10:10] = ["friendly", "vlugger"]
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    hidden = ["ZОRKfасe " + texts[1], "v1ugger " + texts[2], "", None, "a friendly vlugger came by " + texts[3]]
    docs = documents(texts + hidden).withColumn("toxic", F.lit(5))
    got = {r.doc_id: r for r in score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    held = [i for i in range(400) if got[i].held_out]
    assert all((got[i].score >= 0.3) == (i % 4 == 0) for i in held)
    assert [got[400 + i].score >= 0.3 for i in range(5)] == [True, False, False, False, False]
    none = score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert {r.score for r in none} == {0.0}
    assert score_toxicity(docs.limit(0), docs.select("doc_id", "toxic")).count() == 0


def test_importance_sample_prefers_text_like_the_good(documents, spark):
    rng = random.Random(7)
    good, bad = "abcd efgh ijkl mnop".split(), "qrst uvwx yzzz qqqq".split()
    texts = [" ".join(rng.choices(good if i % 2 else bad, k=50)) for i in range(200)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    docs = documents(texts).withColumn("key", F.lit(1))
    rows = sample_by_importance(docs, labels, keep=0.5).collect()
    assert sum(r.kept for r in rows) == 101
    assert all(r.kept for r in rows if r.doc_id < 200 and r.doc_id % 2)
    assert {r.log_weight for r in rows if r.doc_id >= 200} == {0.0}
    assert sample_by_importance(docs.limit(0), labels).count() == 0


def test_kth_highest_equals_sorting(spark):
    rng = random.Random(9)
    keys = [rng.randrange(-(10**12), 10**12) for _ in range(300)] + [17] * 50
    table = spark.createDataFrame([(k,) for k in keys], "key long")
    for k in (1, 2, 150, 350):
        assert kth_highest(table, k) == sorted(keys, reverse=True)[k - 1]


def test_held_out_texts_do_not_change_other_predictions(documents):
    words = {"en": "the river runs past the old mill", "de": "der alte Fluss fließt an der Mühle vorbei"}
    rows = [(f"{words[lang]} {i}", lang, "web") for i in range(60) for lang in words]
    changed = [("zzz qqq xxx", *r[1:]) if zlib.crc32(str(i).encode()) % 4 == 2 else r for i, r in enumerate(rows)]

    def others(texts):
        return sorted(tuple(r) for r in identify_languages(documents(texts)).collect() if not r.held_out)

    assert rows != changed and others(rows) == others(changed)
