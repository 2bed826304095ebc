"""The operators of this package applied to the tables of one folder.

A job takes ``(spark, root)`` and reads ``documents``, ``labels`` or
``embeddings`` from ``root``.  It runs over the whole table and returns one row
per document, query or piece, with counts and digests in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    byte_pairs,
    importance_sampling,
    language_id,
    near_duplicates,
    packing,
    periodic_runs,
    personal_data,
    quality_rules,
    secret_scan,
    source_mixing,
    topk_search,
    toxicity,
)
from fleetlens.llm.text import span_list
from fleetlens.sources.tables import read_table


def _span_counts(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: ``base`` spans by kind, their digest, and the list of all ``spans``."""

    def count(rank: int):
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kinds[rank]}")

    return found.select(
        "doc_id",
        *map(count, range(len(kinds))),
        F.sha2(span_list("base", kinds), 256).alias("base_sha256"),
        span_list("spans", kinds).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, base rule and outlier verdict of every document."""
    return quality_rules.document_verdicts(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best partners by inner product of every 20th embedding, in steps of 1/64."""
    table = read_table(spark, root, "embeddings").select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("raw"))
    finite = F.forall("raw", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = table.filter(finite).select("vec_id", F.transform("raw", lambda x: F.floor(x * 64)).alias("vector"))
    queries = vectors.filter("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "vector")
    return topk_search.top_k(vectors, queries)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return source_mixing.mix_sizes(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the checked spans of each kind, their digest, and all spans."""
    return _span_counts(personal_data.personal_spans(read_table(spark, root, "documents")), personal_data.KINDS)


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document, and whether the sample keeps it."""
    return importance_sampling.sample_by_importance(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document with its probability."""
    return language_id.identify_languages(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is toxic, and the verdict at 0.3."""
    scored = toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the pattern matches of each kind, their digest, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, root, "documents"))
    return _span_counts(found, secret_scan.KINDS)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    documents = read_table(spark, root, "documents")
    coded = documents.select("doc_id", byte_pairs.round_trip("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def longest_runs(documents: DataFrame) -> DataFrame:
    """Per document: number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = documents.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select("doc_id", "found.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest")["col2"]).alias("start"),
        F.col("longest")["length"].alias("length"),
        (-F.col("longest")["col3"]).alias("period"),
        F.floor(F.col("longest")["length"] * 1000 / -F.col("longest")["col3"]).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
