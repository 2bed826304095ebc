"""Mixing sources to target weights by entropy balancing.

Each source is to contribute a target number of words.  Among all ways to give
the documents of a source rates between 0 and ``max_repeat``, the one closest
to taking each document once (in relative entropy) tilts the rate exponentially
in the document's size: ``min(max_repeat, exp(tilt * size / mean size))``.  The
tilt of every source solves the convex dual problem; Newton steps find it, each
one an aggregate over the counts of documents by source and size.  A step that
leaves the interval known to hold the solution is replaced by halving it.

Rates become whole copies by comparing their fraction with a hash of the
``doc_id``, so reruns agree.  What the rounding leaves of a source's target is
made up by a few documents of each size class, largest first.

Defined cases: a null or blank text has size 0 and is taken 0 words; null
sources form one source, ordered last; a source without words has target 0;
equal documents are rounded apart by their ``doc_id``; repeated rows are taken
alike, and rows that share only their ``doc_id`` each by their own size and
source; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import stored, words

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Documents of each source and size class that may make up for rounding.
SLOTS = 8
#: A source is solved when its words are this close to the target.
TOLERANCE = 1e-4


def same_source(other: str) -> Column:
    return F.col("source").eqNullSafe(F.col(other))


def source_targets(
    counts: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = 1.5, max_repeat: int = 2
) -> DataFrame:
    """of_source, source_size, mean_size and target of every source.

    The sources share ``budget`` times all words by weight.  A target stops at
    ``max_repeat`` times its source's words and the excess is shared again, so
    all targets that do not stop are one level times their weight.  In the order
    in which rising levels reach the stops, the level is the first that its own
    source's stop allows.
    """
    totals = counts.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("n")
    )
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place).cast("double"))
    stop = max_repeat * F.col("source_size")
    rising = Window.orderBy(stop / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = (budget * everything - F.coalesce(F.sum(stop).over(before), F.lit(0))) / rest
    tried = weighted.withColumns({"level": level, "stop": stop, "at": F.row_number().over(rising)})
    allowed = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.struct("at", "level"))
    chosen = F.min(allowed).over(Window.partitionBy())["level"]
    return tried.select(
        F.col("source").alias("of_source"),
        "source_size",
        F.greatest(F.col("source_size") / F.col("n"), F.lit(1.0)).alias("mean_size"),
        F.least(F.col("stop").cast("double"), F.coalesce(chosen, F.lit(float("inf"))) * F.col("weight")).alias("target"),
    )


def _rate(max_repeat: int) -> Column:
    exponent = F.least(F.col("tilt") * F.col("size") / F.col("mean_size"), F.lit(50.0))
    return F.least(F.lit(float(max_repeat)), F.exp(exponent))


def balanced_tilts(counts: DataFrame, targets: DataFrame, max_repeat: int = 2, most_steps: int = 60) -> DataFrame:
    """``targets`` with the ``tilt`` that gives each source its target words."""
    # The least rate of a source that must take everything max_repeat times is
    # reached by its smallest documents: exp(highest / mean_size) >= max_repeat.
    now = targets.withColumns({"tilt": F.lit(0.0), "low": F.lit(-1e6), "high": F.col("mean_size") * 2.0 * max_repeat})
    for _ in range(most_steps):
        rate, x = _rate(max_repeat), F.col("size") / F.col("mean_size")
        taken = F.col("size") * F.col("documents") * rate
        free = rate < max_repeat
        sums = (
            counts.join(now, same_source("of_source"))
            .groupBy("source")
            .agg(F.sum(taken).alias("words"), F.sum(F.when(free, taken * x).otherwise(0.0)).alias("slope"))
            .withColumnRenamed("source", "sum_source")
        )
        over = F.col("words") - F.col("target")
        solved = (F.abs(over) <= TOLERANCE * F.col("target")) | (F.col("source_size") == 0)
        low, high = F.when(over < 0, F.col("tilt")).otherwise(F.col("low")), F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.col("slope")
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
        step = F.when(solved, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2)
        now = stored(
            now.join(sums, F.col("of_source").eqNullSafe(F.col("sum_source"))).select(
                *targets.columns, step.alias("tilt"), low.alias("low"), high.alias("high"), solved.alias("solved")
            ),
            "source-tilts",
        )
        if now.filter("not solved").isEmpty():
            break
    return now.select(*targets.columns, "tilt")


def _rounded(sized: DataFrame, tilts: DataFrame, max_repeat: int) -> DataFrame:
    rate = _rate(max_repeat)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)
    return sized.join(tilts, same_source("of_source"), "left").withColumn(
        "copies", F.when(F.col("size") > 0, copies).otherwise(0).cast("int")
    )


def _corrections(rounded: DataFrame, max_repeat: int) -> DataFrame:
    """Copies to add or drop (``change``) so that sources meet their targets.

    A document is named by moved_id, moved_source and moved_size, as a
    ``doc_id`` alone may stand for several.
    """
    got = rounded.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("words"))
    helper = F.struct("size", "doc_id", "copies")
    helpers = (
        rounded.filter("size > 0 and doc_id is not null")
        .groupBy("source", F.length(F.bin("size")).alias("class"), F.pmod(F.hash("doc_id"), F.lit(SLOTS)).alias("slot"))
        .agg(F.max(helper).alias("helper"))
        .groupBy(F.col("source").alias("of"))
        .agg(F.sort_array(F.collect_list("helper"), asc=False).alias("helpers"))
    )
    start = F.struct(
        (F.col("target") - F.col("words")).alias("missing"),
        F.array().cast("array<struct<moved_id:bigint,moved_size:bigint,change:int>>").alias("moves"),
    )

    def settle(state: Column, h: Column) -> Column:
        wanted = F.round(state["missing"] / h["size"]).cast("int")
        change = F.greatest(-h["copies"], F.least(max_repeat - h["copies"], wanted))
        move = F.struct(h["doc_id"].alias("moved_id"), h["size"].alias("moved_size"), change.alias("change"))
        return F.struct(
            (state["missing"] - change * h["size"]).alias("missing"),
            F.when(change != 0, F.concat(state["moves"], F.array(move))).otherwise(state["moves"]).alias("moves"),
        )

    moves = F.aggregate("helpers", start, settle)["moves"]
    return got.join(helpers, same_source("of")).select(F.col("source").alias("moved_source"), F.inline(moves))


def copy_counts(documents: DataFrame, sized: DataFrame, max_repeat: int = 2, **shares) -> DataFrame:
    """``documents`` (doc_id, source, size and more) with target, source_size and copies.

    ``sized`` holds doc_id, source and size of the same documents, stored, so
    that the repeated aggregates need not read the texts.
    """
    counts = stored(sized.groupBy("source", "size").agg(F.count("*").alias("documents")), "size-counts")
    targets = stored(source_targets(counts, max_repeat=max_repeat, **shares), "source-targets")
    tilts = balanced_tilts(counts, targets, max_repeat)
    moves = stored(_corrections(_rounded(sized, tilts, max_repeat), max_repeat), "copy-corrections")
    moved = (F.col("doc_id") == F.col("moved_id")) & (F.col("size") == F.col("moved_size")) & same_source("moved_source")
    return (
        _rounded(documents, tilts, max_repeat)
        .join(moves, moved, "left")
        .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    return stored(
        documents.select("doc_id", "source", F.size(words("text")).cast("long").alias("size")), "document-sizes"
    )


def mix_sizes(documents: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target and taken words of every document."""
    sized = document_sizes(documents)
    mixed = copy_counts(sized, sized, **options)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with each row as many times as the mix takes it."""
    sized = document_sizes(documents)
    whole = documents.select("doc_id", "source", F.size(words("text")).cast("long").alias("size"), F.struct("*").alias("row"))
    mixed = copy_counts(whole, sized, **options).filter("copies > 0")
    repeated = mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return repeated.select(*[F.col("row")[c].alias(c) for c in documents.columns])
