"""Statistics against plain Python; outliers against planted ones."""

import random
import re

from pyspark.sql import functions as F

from fleetlens.llm.quality_rules import document_verdicts, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def test_statistics_and_verdicts(documents):
    rng = random.Random(4)
    odd = [None, "", " \n ", "a", "a a a a", "x y z x y z\nx y\n\nx y\n \n \r\n", "é🙂 b\x0bc\x1cd\xa0e " * 30, "| # <b>\n" * 40]
    texts = odd + [prose(rng, 20_000)] + [prose(rng, rng.randint(60, 400)) for _ in range(300)]
    junk = [" ### ".join(prose(rng, 100).split()) for _ in range(10)]
    docs = documents([(t, None if i % 2 else "en", None) for i, t in enumerate(texts + junk)])
    rows = {r.doc_id: r for r in document_verdicts(docs.withColumn("words", F.lit(1))).collect()}
    for i, t in enumerate(texts + junk):
        r = rows[i]
        want = plain_statistics(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert all(rows[i].kept for i in range(len(odd), len(texts)))
    assert not any(rows[i].kept for i in range(len(texts), len(texts) + 10))


def test_rejected_documents_go(documents):
    docs = documents([prose(random.Random(1), 60), "too short", None]).withColumn("kept", F.lit(True))
    good = keep_good_documents(docs)
    assert good.columns == docs.columns
    assert [r.doc_id for r in good.collect()] == [0]
    assert document_verdicts(docs.limit(0)).count() == 0


def test_rows_with_shared_or_missing_keys_are_judged_by_their_own_text(documents):
    rng = random.Random(3)
    docs = documents([prose(rng, 60), "too short", prose(rng, 70), None])
    for key in (F.lit(7), F.lit(None)):
        shared = docs.withColumn("doc_id", key.cast("long")).withColumn("text_hash", F.lit(0))
        assert sorted(len(r.text.split()) for r in keep_good_documents(shared).collect()) == [60, 70]


def test_moderate_junk_goes_and_clean_text_stays_in_small_languages_too(documents):
    rng = random.Random(8)

    def symbols():
        return " ".join(w + " #" * (i % 4 == 0) for i, w in enumerate(prose(rng, 100).split()))

    def lines():
        return "\n".join([prose(rng, 8) for _ in range(27)] + ["home about contact"] * 14)

    clean = [(prose(rng, rng.randint(60, 400)), lang, None) for lang, n in (("en", 400), ("fo", 10)) for _ in range(n)]
    junk = [(make(), lang, None) for lang in ("en", "fo") for make in (symbols, lines) for _ in range(3)]
    kept = [r.kept for r in document_verdicts(documents(clean + junk)).orderBy("doc_id").collect()]
    assert sum(kept[:400]) >= 392 and sum(kept[400:410]) >= 9
    assert not any(kept[410:])
