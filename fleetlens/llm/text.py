"""What several text operators share: words, order-stable hashes, stored steps.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import new_run_dir

#: One character that separates words (space, and \x09 to \x0D).
BLANK = r"[\x20\x09-\x0D]"


def words(text: str | Column) -> Column:
    """The words of a text in order; an empty array for null and blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder, and reread.

    It cuts the plan, so later steps neither repeat the work nor lose it with
    an executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept out of training: a fixed quarter of all keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def even_sample(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each label, or all where there are fewer.

    A row is kept by a hash of its key, so reruns agree and no task has to see
    all rows of a label.
    """
    counts = rows.groupBy(F.col(label).alias("of")).agg(F.count("*").alias("rows"))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
    kept = place * F.col("rows") < F.lit(size << 30)
    return rows.join(counts, F.col(label) == F.col("of")).filter(kept).select(rows.columns)


def training_sample(labelled: DataFrame, label: str, size: int) -> DataFrame:
    """doc_id and ``label`` of about ``size`` training rows of each label.

    The result is small enough to broadcast: its size depends on ``size`` and
    the number of labels alone.
    """
    known = labelled.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    return even_sample(known.select("doc_id", label), label, "doc_id", size)


def span_list(spans: str, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of an array of spans (start, rank of the kind, end), comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")
