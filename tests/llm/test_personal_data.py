"""Spans against Python's own pattern matching.  All data in it is made up."""

import re

from pyspark.sql import functions as F

from fleetlens.llm.personal_data import KINDS, personal_spans, redact
from fleetlens.llm.text import span_list

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TEXTS = [
    None,
    "",
    "write to a.b+c@mail.example.com.x@y.z or _@q.r, .@c.d a@b",
    "日本🙂 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8 and 000.01.002.0003",
    "4111 1111 1111 1111, 4111-1111-1111-1112, 4111  1111 1111 1111, 5500005555555559",
    "+1 (212) 555-0101, +49 30 901820, +12, +1+2 333 444 555 ., ++33 1 23 45 67 89",
    "call (212) 555-0101 or 212 555 0102\n1990-2000",
    "9" * 30_000 + "." + "a" * 30_000 + "@" + " " * 30_000 + "+1" + " " * 3000,
    "\u0001 x@y.zz \u0001 +1 (999) 555-0101",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d *= 1 + i % 2
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def test_base_spans_equal_plain_matching_and_stay(documents):
    import sys

    sys.set_int_max_str_digits(0)
    docs = documents(TEXTS).withColumn("base", F.col("text"))
    rows = personal_spans(docs).select("doc_id", span_list("base", KINDS).alias("b"), span_list("spans", KINDS).alias("s")).collect()
    assert {r.doc_id: r.b for r in rows} == {i: plain_spans(t) for i, t in enumerate(TEXTS)}
    for r in rows:
        assert set(filter(None, r.b.split(","))) <= set(r.s.split(","))


def test_trees_find_numbers_written_like_checked_ones(documents):
    texts = [f"ring +1 ({200 + i}) 555-{1000 + i} today, room {i}, order 77-{i:03d}000 ok" for i in range(200)]
    texts += ["ring 1 (999) 555-1234 today"]
    rows = {r.doc_id: r.s for r in personal_spans(documents(texts)).select("doc_id", span_list("spans", KINDS).alias("s")).collect()}
    assert rows[200] == "phone:5:21"
    assert all(s.count(":") == 2 for s in rows.values())


def test_numbers_without_a_plus_are_found_where_they_are_common(documents):
    texts = [f"ring +1 ({200 + i}) 555-{1000 + i} today" for i in range(100)]
    texts += [f"ring ({200 + i}) 555-{1000 + i} today" for i in range(300)]
    texts += [f"on 2024-03-{10 + i % 20} order 77-{i:03d}000, version 10.{i}.2024.1" for i in range(100)]
    found = personal_spans(documents(texts)).select("doc_id", span_list("spans", KINDS).alias("s")).orderBy("doc_id").collect()
    assert all(r.s.startswith("phone:5:") for r in found[:400])
    assert not any("phone" in r.s or "card" in r.s for r in found[400:])


def test_redacted_text_keeps_everything_else(documents):
    docs = documents([None, "", "no data", "🙂 a@b.cc, 10.0.0.1", "a@b.cc"]).withColumn("spans", F.col("source"))
    clean = redact(docs)
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [None, "", "no data", "🙂 [email], [ip]", "[email]"]
    assert redact(docs.limit(0)).count() == 0
