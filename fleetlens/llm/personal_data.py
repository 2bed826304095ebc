"""Personal data: spans proposed by patterns and selected by boosted trees.

Four patterns with their checks (parts of an address, digit counts, the Luhn
sum) find e-mail addresses, IP addresses, payment cards and phone numbers; these
spans always count.  A further generator proposes every longer group of digits,
once as a card and once as a phone number, overlapping the others.  Boosted
trees judge the proposals by format (digits, groups, brackets) and context (the
characters around, a telling word before).  Positive examples are the proposals
that a checked span of the same kind covers; negative ones are those that cannot
be of the kind: dates, order numbers, versions, parts of longer words, a wrong
digit count or Luhn sum.  All others are unlabelled and not learned from.  The
leading plus is no feature, so numbers written like checked ones are found
without it.  The threshold of each kind keeps the wanted recall of checked spans
on the half of the documents the trees have not seen; what cannot be of a kind is
never accepted as it.

Everything is a DataFrame expression over the whole text of a row; no text is
shuffled.

Defined cases: a null or empty text has no spans; equal and repeated texts have
equal spans; an overlap of two proposals keeps the earlier, then the longer; an
empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.boosting import fit_trees, score_cells, score_column, threshold_for_recall
from fleetlens.llm.text import stored

KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers only spare attempts that cannot
# succeed, so that long runs of one character take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9])[0-9](?:[\x20().-]{0,3}[0-9]){6,}+",
}
#: A cheaper test that every text with a match passes.
GUARDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]", "number": r"[0-9](?:[\x20().-]{0,3}[0-9]){6}"}
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
CUES = r"(?i)(?:phone|mobile|tel|fax|call|fon|card|carte|karte|tarjeta|visa|iban|account|konto|compte|cuenta)\W{0,4}$"
#: Words before a number that name something else, and forms of dates and spans of years.
OTHER_CUES = r"(?i)(?:order|invoice|ticket|serial|version|release|isbn|issn|item|article|part|build|bestellung|rechnung|commande|facture|pedido|factura)(?:\s*(?:no|nr|number|id)\b)?\W{0,4}$"
YEAR = "(?:19|20)[0-9]{2}"
DATES = rf"^(?:{YEAR}[\x20./-]{{1,3}}(?:{YEAR}$|[0-9]{{1,2}}[./-][0-9]{{1,2}}(?![0-9]))|[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-]{YEAR}(?![0-9]))"

FEATURES = ("digits", "groups", "last_group", "brackets", "before", "after", "cue")
RECALL = 0.95

SPAN = "struct<start:int,rank:int,end:int>"


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _as_spans(found: Column, kind: str) -> Column:
    rank = F.lit(KINDS.index(kind)).alias("rank")
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), rank, x["end"].alias("end")))


def _valid(kind: str, x: Column) -> Column:
    """Whether a match of the kind's pattern passes its check."""
    hit = x["hit"]
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return hit.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)


def _placed(kind: str) -> Column:
    """The matches of a pattern with start, end and the text around them.

    The text between matches gives their places.
    """
    hits, gaps = F.col(f"hits_{kind}"), F.col(f"gaps_{kind}")
    item = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(item).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["hit"])
        one = F.struct(
            begin.alias("start"), end.alias("end"), x["hit"].alias("hit"), F.right(x["gap"], F.lit(16)).alias("before"), F.left(x["next"], F.lit(1)).alias("after")
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    steps = F.transform(hits, lambda h, i: F.struct(h.alias("hit"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("next")))
    return F.aggregate(steps, start, step)["found"]


def _side(c: Column) -> Column:
    """What stands beside a number: nothing, white space, a letter, or a mark."""
    return F.when(c == "", 0).when(c.rlike(r"^\s$"), 1).when(c.rlike(r"^[\p{L}_]$"), 2).otherwise(3)


def _proposal(x: Column, base: Column) -> Column:
    digits = F.regexp_replace(x["hit"], "[^0-9]", "")
    groups = F.split(x["hit"], "[^0-9]+")

    def covered(kind: str) -> Column:
        rank = KINDS.index(kind)
        return F.exists(base, lambda b: (b["rank"] == rank) & (b["start"] < x["end"]) & (b["end"] > x["start"]))

    values = (
        F.least(F.length(digits), F.lit(21)),
        F.least(F.size(groups), F.lit(7)),
        F.least(F.length(F.element_at(groups, -1)), F.lit(9)),
        F.contains(x["hit"], F.lit(")")).cast("int"),
        _side(F.right(F.regexp_replace(x["before"], r"[+(]$", ""), F.lit(1))),
        _side(x["after"]),
        x["before"].rlike(CUES).cast("int"),
    )
    named = [v.cast("int").alias(n) for n, v in zip(FEATURES, values)]
    in_word = F.right(x["before"], F.lit(1)).rlike(r"[\p{L}_]") | x["after"].rlike(r"[\p{L}_]")
    other = in_word | x["before"].rlike(OTHER_CUES) | x["hit"].rlike(DATES) | covered("ip")
    no_card = other | covered("phone") | ~_valid("card", x)
    no_phone = other | covered("card") | (F.length(digits) > 15)
    labels = {"card": covered("card"), "phone": covered("phone")}
    labels |= {"no_card": no_card & ~labels["card"], "no_phone": no_phone & ~labels["phone"]}
    # A bracket that closes after the first digits opens before them.
    opened = F.endswith(x["before"], F.lit("(")) & x["hit"].rlike(r"^[0-9]+\)")
    return F.struct((x["start"] - opened.cast("int")).alias("start"), x["end"].alias("end"), *[v.alias(n) for n, v in labels.items()], *named)


def propose_spans(texts: DataFrame) -> DataFrame:
    """``texts`` (with a column ``text``) with arrays of ``base`` spans and ``proposals``."""
    none = F.array().cast("array<string>")
    text = F.coalesce("text", F.lit(""))
    guards = {k: F.contains(text, F.lit(g)) if g == "@" else text.rlike(g) for k, g in GUARDS.items()}
    cols = {f"may_{k}": g for k, g in guards.items()}
    df = texts.withColumns(cols)
    hits = {f"hits_{k}": F.when(F.col(f"may_{k}"), F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(none) for k, p in PATTERNS.items()}
    gaps = {f"gaps_{k}": F.when(F.col(f"may_{k}"), F.split(text, p)).otherwise(none) for k, p in PATTERNS.items()}
    df = df.withColumns(hits | gaps).withColumns({f"at_{k}": _placed(k) for k in PATTERNS})
    base = [_as_spans(F.filter(f"at_{k}", partial(_valid, k)), k) for k in KINDS]
    df = df.withColumn("base", F.sort_array(F.concat(*base)))
    df = df.withColumn("proposals", F.transform("at_number", lambda x: _proposal(x, F.col("base"))))
    return df.select(*texts.columns, "base", "proposals")


def fit_judges(proposed: DataFrame) -> dict[str, tuple[list, float]]:
    """Trees and threshold for cards and phone numbers.

    ``proposed`` has columns ``key`` and ``proposals``.  The driver receives
    one row per combination of feature values, of which there are at most
    21 * 7 * 9 * 2 * 4 * 4 * 2 per half.
    """
    half = F.pmod(F.xxhash64("key", F.lit("half")), F.lit(2)).alias("half")
    flat = proposed.select(half, F.inline("proposals"))
    labels = ("card", "no_card", "phone", "no_phone")
    counted = flat.groupBy("half", *FEATURES).agg(*[F.sum(F.col(k).cast("long")).alias(k) for k in labels])
    rows = np.array([[*r] for r in counted.orderBy("half", *FEATURES).collect()], dtype=float).reshape(-1, 5 + len(FEATURES))
    seen = rows[:, 0] == 0
    cells = rows[:, 1:-4]
    judges = {}
    for k, positive, negative in (("card", rows[:, -4], rows[:, -3]), ("phone", rows[:, -2], rows[:, -1])):
        known = seen & (positive + negative > 0)
        trees = fit_trees(cells[known], positive[known], negative[known])
        judges[k] = trees, threshold_for_recall(score_cells(trees, cells[~seen]), positive[~seen], RECALL)
    return judges


def _accepted(kind: str, trees: list, threshold: float, x: Column) -> Column:
    """Whether the trees accept a proposal that can be of the kind and that no base span touches."""
    free = ~F.exists("base", lambda b: (b["start"] < x["end"]) & (b["end"] > x["start"]))
    return free & ~x[f"no_{kind}"] & (score_column(trees, [x[f] for f in FEATURES]) >= threshold)


def select_spans(proposed: DataFrame, judges: dict[str, tuple[list, float]]) -> DataFrame:
    """``proposed`` with ``spans``: the base ones and the proposals the trees accept."""
    accepted = []
    for kind, (trees, threshold) in judges.items():
        if threshold == float("inf"):
            continue

        accepted.append(_as_spans(F.filter("proposals", partial(_accepted, kind, trees, threshold)), kind))
    df = proposed.withColumn("more", F.concat(*accepted) if accepted else F.array().cast(f"array<{SPAN}>"))
    # A number accepted as both kinds stays the first of them.
    first = F.filter("more", lambda x: ~F.exists("more", lambda y: (y["start"] == x["start"]) & (y["rank"] < x["rank"])))
    return df.withColumn("spans", F.sort_array(F.concat("base", first))).drop("more")


def personal_spans(documents: DataFrame) -> DataFrame:
    """doc_id, ``base`` and ``spans`` (start, rank of the kind, end) of every document."""
    found = stored(propose_spans(documents.select("doc_id", "text")).drop("text"), "span-proposals")
    return select_spans(found, fit_judges(found.withColumnRenamed("doc_id", "key"))).select("doc_id", "base", "spans")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span replaced by its kind in brackets, and ``n_chars`` to match."""
    found = propose_spans(documents.select("doc_id", "text")).drop("text")
    judges = fit_judges(found.withColumnRenamed("doc_id", "key"))
    whole = documents.select(F.struct("*").alias("row"), "text")
    df = select_spans(propose_spans(whole), judges)
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, s["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(kept, F.get(names, s["rank"])))
        joined = F.struct(s["end"].alias("at"), parts.alias("parts"))
        longer = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(s["start"] >= state["at"], joined).otherwise(longer)

    def whole_text(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring("text", state["at"] + 1, F.length("text")))

    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, cut, whole_text)).otherwise(F.col("text"))
    df = df.select("row", clean.alias("text"), (F.size("spans") > 0).alias("changed"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text")).otherwise(F.col("row")["n_chars"]).cast("long")}
    return df.select(*[new.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
