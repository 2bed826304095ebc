"""Quality rules: documents whose statistics are robust multivariate outliers.

Five statistics of each text are transformed to a common scale.  For every
language and source a minimum-covariance-determinant estimate gives the centre
and shape of the bulk of its documents: starting from medians, a few
concentration steps re-estimate mean and covariance from the three quarters of
the rows nearest to the current centre.  A document far from the bulk by
Mahalanobis distance is rejected.

The statistics come from one pass over the texts and are stored; the
concentration steps only aggregate them.  Everything runs as DataFrame
expressions.

Defined cases: a null or empty text has zero words and fails the base rule;
null languages and sources form their own groups; a group with fewer than
``min_rows`` usable documents is judged with the other small groups of its
language, and if those are too few as well, by the estimate over all documents;
where even all are too few, none is rejected by distance; repeated rows each count and get the same verdict; an empty table
gives an empty result.  Columns of the input other than those named are not
read, so their names cannot clash.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import BLANK, stored, words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"

#: Transformed statistics, and the smallest spread each is taken to have: a
#: statistic that is the same in nearly every document would otherwise make
#: the covariance singular and reject on a trifle.
SPREAD_FLOOR = {"z_length": 0.03, "z_symbols": 0.05, "z_lines": 0.05, "z_repeats": 0.05, "z_capitals": 0.03}
FEATURES = tuple(SPREAD_FLOOR)

#: The group of all documents; other groups are named by JSON objects.
EVERYTHING = "all"


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each whole text.

    ``n_repeat_words`` counts the words inside windows of three words that
    occur at least twice in the text.  Windows are compared by hash: each is a
    number with the hash in its high bits and the position in its low bits, so
    one sort of plain numbers brings equal windows together in text order.
    """
    d = documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    d = d.withColumn("words", words("text"))
    d = d.withColumn("n", F.size("words")).withColumn("bits", F.length(F.bin(F.col("n").cast("long"))))

    def window(i: Column) -> Column:
        three = [F.get("words", i + k) for k in range(3)]
        return F.call_function("shiftleft", F.xxhash64(*three), F.col("bits")).bitwiseOR(i.cast("long"))

    def hashed(x: Column) -> Column:
        return F.call_function("shiftright", x, F.col("bits"))

    none = F.array().cast("array<bigint>")
    d = d.withColumn(
        "windows", F.when(F.col("n") > 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(F.col("n") - 3, F.lit(0))), window))).otherwise(none)
    )
    again = F.filter(
        "windows",
        lambda x, i: (hashed(x) == hashed(F.get("windows", i - 1))) | (hashed(x) == hashed(F.get("windows", i + 1))),
    )
    position = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1
    d = d.withColumn("starts", F.sort_array(F.transform(again, lambda x: x.bitwiseAND(position))))
    three = F.lit(3).cast("long")
    covered = F.transform("starts", lambda x, i: F.least(three, F.coalesce(F.get("starts", i + 1) - x, three)))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(BLANK.replace("[", "[^", 1)))
    size = F.length("text")
    return (
        d.withColumn("lines", F.when(F.contains("text", F.lit("\n")), lines).otherwise(F.array().cast("array<string>")))
        .select(
            "doc_id",
            "lang",
            "source",
            F.col("n").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            (size - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
            (size - F.length(F.regexp_replace("text", r"\p{Lu}", ""))).cast("long").alias("n_capitals"),
            F.size("lines").cast("long").alias("n_lines"),
            F.xxhash64("text").alias("text_hash"),
        )
    )


def _transformed(stats: DataFrame) -> DataFrame:
    """The statistics on scales where ordinary documents spread evenly.

    Shares are drawn towards zero by a few pseudo-counts, so that short texts,
    whose shares vary most, do not look extreme.
    """
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")

    def share(count: str, of: Column) -> Column:
        return F.sqrt(F.col(count) / (of + 20))

    return stats.withColumns(
        {
            "z_length": F.log((F.col("word_chars") + 100.0) / (n + 20)),
            "z_symbols": share("n_symbols", n),
            "z_lines": share("n_dup_lines", F.col("n_lines").cast("double")),
            "z_repeats": F.col("n_repeat_words") / (n + 20),
            "z_capitals": share("n_capitals", F.col("word_chars").cast("double")),
        }
    )


def chi_square_quantile(degrees: int, z: float) -> float:
    """The chi-square quantile at standard-normal quantile ``z`` (Wilson-Hilferty)."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + z * sqrt(a)) ** 3


def _cholesky(params: DataFrame) -> DataFrame:
    """Rows of the inverse Cholesky factor of each group's covariance ``c_i_j``."""
    p = len(FEATURES)
    for i in range(p):
        for j in range(i + 1):
            s = F.col(f"c_{i}_{j}")
            for k in range(j):
                s = s - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(s, F.lit(1e-12))) if i == j else s / F.col(f"l_{j}_{j}")
            params = params.withColumn(f"l_{i}_{j}", value)
    return params.drop(*[f"c_{i}_{j}" for i in range(p) for j in range(i + 1)])


def _distance() -> Column:
    """Squared Mahalanobis distance by forward substitution in the factor."""
    solved: list[Column] = []
    for i, f in enumerate(FEATURES):
        s = F.col(f) - F.col(f"m_{i}")
        for k in range(i):
            s = s - F.col(f"l_{i}_{k}") * solved[k]
        solved.append(s / F.col(f"l_{i}_{i}"))
    return sum((x * x for x in solved[1:]), solved[0] * solved[0])


def _near(rows: DataFrame, params: DataFrame) -> DataFrame:
    return rows.join(params, "grp").withColumn("d2", _distance())


def robust_estimates(rows: DataFrame, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Per group ``grp``: centre, Cholesky factor and the median distance."""
    floors = list(SPREAD_FLOOR.values())
    p = len(FEATURES)
    quartiles = [F.percentile_approx(f, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, f in enumerate(FEATURES)]
    start = rows.groupBy("grp").agg(*quartiles)
    cols = {f"m_{i}": F.col(f"q_{i}")[1] for i in range(p)}
    for i in range(p):
        spread = (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349
        cols |= {f"c_{i}_{j}": spread * spread + floors[i] ** 2 if i == j else F.lit(0.0) for j in range(i + 1)}
    params = stored(_cholesky(start.select("grp", *[c.alias(k) for k, c in cols.items()])), "robust-start")
    for _ in range(steps):
        near = _near(rows, params)
        # Stored, their size is known, and Spark can broadcast them.
        cut = stored(near.groupBy("grp").agg(F.percentile_approx("d2", share).alias("cut")), "robust-cut")
        kept = near.join(cut, "grp").filter(F.col("d2") <= F.col("cut"))
        means = [F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)]
        covs = [
            (F.covar_pop(FEATURES[i], FEATURES[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
            for i in range(p)
            for j in range(i + 1)
        ]
        params = stored(_cholesky(kept.groupBy("grp").agg(*means, *covs)), "robust-step")
    middle = _near(rows, params).groupBy("grp").agg(F.percentile_approx("d2", 0.5).alias("middle"))
    return params.join(middle, "grp")


def document_verdicts(documents: DataFrame, min_rows: int = 100, strictness: float = 3.09) -> DataFrame:
    """Statistics, base rule and verdict of every document.

    ``strictness`` is the standard-normal quantile whose chi-square
    counterpart bounds the accepted squared distance; the default is that of 99.9 %.
    """
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    stats = stored(
        _transformed(text_statistics(documents)).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats),
        "text-statistics",
    )
    good = stats.filter(~F.col("base_failed"))
    own = good.groupBy("lang", "source").agg(F.count("*").alias("group_rows"))
    own = own.select(
        F.struct("lang", F.when(F.col("group_rows") >= min_rows, F.struct("source")).alias("of")).alias("grp"),
        F.col("lang").alias("own_lang"),
        F.col("source").alias("own_source"),
        "group_rows",
    ).withColumn("grp", F.to_json("grp", {"ignoreNullFields": "false"}))
    own = stored(own, "group-sizes")
    enough = own.groupBy("grp").agg(F.sum("group_rows").alias("n_fit")).filter(F.col("n_fit") >= min_rows)
    own = own.join(enough, "grp", "left").withColumn("grp", F.when(F.col("n_fit").isNotNull(), F.col("grp")).otherwise(EVERYTHING))
    own = own.drop("group_rows", "n_fit")
    same = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    grouped = stats.join(own, same, "left").drop("own_lang", "own_source")
    rows = grouped.filter(~F.col("base_failed")).select("grp", *FEATURES)
    if not own.filter(F.col("grp") == EVERYTHING).isEmpty():
        rows = rows.filter(F.col("grp") != EVERYTHING).unionByName(rows.withColumn("grp", F.lit(EVERYTHING)))
    estimates = robust_estimates(rows)
    enough = rows.groupBy("grp").agg(F.count("*").alias("n_fit")).filter(F.col("n_fit") >= min_rows)
    params = stored(estimates.join(enough, "grp"), "robust-estimates")
    p = len(FEATURES)
    # The bulk alone understates the spread; its median distance shows by how much.
    scaled = _distance() * chi_square_quantile(p, 0.0) / F.greatest(F.col("middle"), F.lit(chi_square_quantile(p, 0.0)))
    outlier = F.coalesce(scaled > chi_square_quantile(p, strictness), F.lit(False))
    return grouped.join(params, "grp", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~outlier).alias("kept"),
        F.when(~F.col("base_failed"), scaled).alias("distance"),
        "text_hash",
    )


def keep_good_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without the rejected ones.

    Rows are matched by ``doc_id`` and text, so rows without a ``doc_id`` and
    rows that share one are each judged by their own text.
    """
    good = document_verdicts(documents, **options).filter("kept").select("doc_id", "text_hash")
    own_hash = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    same = documents["doc_id"].eqNullSafe(good["doc_id"]) & (own_hash == good["text_hash"])
    return documents.join(good, same, "left_semi")
