"""Packing documents into training sequences with related neighbours.

Documents are tokenized once, each followed by an end token.  What fills whole
sequences is cut off at once; the rest of each document, its tail, is stored.
Terms are counted over the tails of the whole corpus, and a shuffle brings tails
that share a rare term into the same shard, wherever they were in the input.  A
term with more tails than a shard holds is spread evenly over several.

Each tail of a shard in turn seeds a sequence: an inverted index returns the
unused tails nearest to it by BM25 over all its terms, a few at a time.  Those
that fit are taken whole, and the nearest of the others is cut to fill the
window.  Only when no unused tail of the shard shares a term with the seed do the
next ones follow.  Rows with the same ``doc_id``, copies of a document, go into
different sequences while others can fill them.  The last tokens of a shard go
into sequences whose lengths are powers of two, so no sequence needs padding.

Defined cases: a null or empty text is its end token alone; repeated rows are
packed each; ties in score go to the earlier tail; an empty table gives an
empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.byte_pairs import load_vocabulary
from fleetlens.llm.text import stored

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
END_TOKEN = 0
TOKENS = 1 + max(SPECIAL_TOKENS.values())

PIECES = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"

#: Tails that share an index shard, about.
SHARD = 4096
#: Tails that should have a term for it to bring them together.
PEERS = 32
#: Neighbours that the index returns at a time.
NEIGHBOURS = 24
K1, B = 1.2, 0.75


def load_encoding(folder: str | None = None):
    """The tokenizer from its rank file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


class Terms(NamedTuple):
    """What BM25 needs to know of all tails: their mean length and each token's weight."""

    mean_length: float
    idf: np.ndarray

    @classmethod
    def of(cls, frequency: np.ndarray, tails: int, tokens: int) -> Terms:
        """From the number of tails that have each token.  The end token, which all have, says nothing."""
        idf = np.log1p((tails - frequency + 0.5) / (frequency + 0.5))
        idf[END_TOKEN] = 0
        return cls(tokens / max(tails, 1), idf)


def tail_frequency(tails: Iterable[np.ndarray]) -> np.ndarray:
    """In how many of ``tails`` each token occurs."""
    total = np.zeros(TOKENS, np.int64)
    for tail in tails:
        total[np.unique(tail)] += 1
    return total


class Shard:
    """An inverted index over token arrays, with BM25 weights per posting.

    Terms that many tails have are kept as full rows, which add up faster.
    """

    def __init__(self, tails: list[np.ndarray], known: Terms):
        n = len(tails)
        lengths = np.array([len(t) for t in tails])
        keys = np.concatenate([np.asarray(t, np.int64) * n + i for i, t in enumerate(tails)])
        keys, counts = np.unique(keys, return_counts=True)
        terms, self.owner = keys // n, keys % n
        self.terms, self.begin, found = np.unique(terms, return_index=True, return_counts=True)
        self.end = self.begin + found
        saturated = counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.owner] / known.mean_length))
        self.weight = saturated * known.idf[terms]
        self.size = n
        common = found > n / 8
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), n), np.float32)
        held = np.repeat(self.row, found)
        self.rows[held[held >= 0], self.owner[held >= 0]] = self.weight[held >= 0]

    def scores(self, tail: np.ndarray) -> np.ndarray:
        """BM25 of every tail of the shard for all terms of ``tail``, one of them."""
        at = np.searchsorted(self.terms, np.unique(tail))
        total = self.rows[self.row[at][self.row[at] >= 0]].sum(axis=0, dtype=np.float32).astype(float)
        rare = at[self.row[at] < 0]
        if len(rare):
            hits = np.concatenate([np.arange(a, b) for a, b in zip(self.begin[rare], self.end[rare])])
            total += np.bincount(self.owner[hits], self.weight[hits], self.size)
        return total


def _nearest(scores: np.ndarray) -> np.ndarray:
    """The next few tails with a score above zero, best first."""
    floor = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] if len(scores) > NEIGHBOURS else 0
    some = np.flatnonzero((scores >= floor) & (scores > 0))
    return some[np.argsort(-scores[some], kind="stable")][:NEIGHBOURS]


def pack_tails(
    tails: list[np.ndarray], window: int, known: Terms | None = None, document: np.ndarray | None = None
) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (tail, from, to) over all tokens of ``tails``.

    ``known`` describes the corpus they come from (default: ``tails`` are all of it).
    Tails of the same ``document`` (default: none are) share a sequence only where nothing else is left.
    """
    document = np.arange(len(tails)) if document is None else document
    shard = Shard(tails, known or Terms.of(tail_frequency(tails), len(tails), sum(map(len, tails))))
    at = np.zeros(len(tails), np.int64)
    size = np.array([len(t) for t in tails])
    unused = size > 0
    free = unused.copy()
    _, kind, rows = np.unique(document, return_inverse=True, return_counts=True)
    copied = rows[kind] > 1
    left, following = int(size.sum()), 0

    def take(i: int, room: int, pieces: list) -> int:
        upto = int(min(size[i], at[i] + room))
        pieces.append((i, int(at[i]), upto))
        room -= upto - int(at[i])
        at[i] = upto
        unused[i] = upto < size[i]
        free[document == document[i] if copied[i] else i] = False
        return room

    while left:
        room = window if left >= window else 1 << (left.bit_length() - 1)
        left -= room
        while not unused[following]:
            following += 1
        pieces: list[tuple[int, int, int]] = []
        seed = following
        free = unused.copy()
        room = take(seed, room, pieces)
        scores = shard.scores(tails[seed]) * free if room else np.zeros(0)
        while room and len(near := _nearest(scores)):
            for i in near:
                if room and free[i] and size[i] - at[i] <= room:
                    room = take(i, room, pieces)
            for i in near:
                if room and free[i]:
                    room = take(i, room, pieces)
            scores[near] = 0
        for i in np.flatnonzero(free) if room else ():
            if free[i]:
                room = take(i, room, pieces)
            if not room:
                break
        while room:
            while not unused[following]:
                following += 1
            room = take(following, room, pieces)
        yield pieces


def _tokenized(documents: DataFrame, window: int, tokenizer_folder: str | None) -> DataFrame:
    """Whole sequences, and tails: pieces without a ``sequence_id``.

    ``salt`` is an even number between 0 and 1 from the ``doc_id``, which differs for
    rows that repeat it one after the other.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(tokenizer_folder)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        last, repeat = None, 0

        def ready() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset", "salt"])
            rows.clear()
            return out.astype({"doc_id": "Int64", "sequence_id": "Int64"})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                try:
                    ids = encoding.encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
                except ValueError:  # its pattern cannot split very long white space
                    ids = np.frombuffer(load_vocabulary(tokenizer_folder).encode([text])[0], "<u4")
                ids = np.append(ids, END_TOKEN).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    rows.append((doc_id, start, ids[start : start + window].tobytes(), len(ids), sequence, 0, 0.0))
                    sequence += 1
                if whole < len(ids):
                    number = -1 if doc_id is pd.NA else int(doc_id)
                    last, repeat = number, repeat + 1 if number == last else 0
                    salt = (number * 0x9E3779B97F4A7C15 + repeat * 0xD1B54A32D192ED03) % (1 << 64) / (1 << 64)
                    rows.append((doc_id, whole, ids[whole:].tobytes(), len(ids), None, 0, min(salt, 1 - 1e-9)))
                if len(rows) >= SHARD:
                    yield ready()
        if rows:
            yield ready()

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return stored(texts.mapInPandas(cut, f"{PIECES}, salt double"), "tokenized")


def _counted(tails: DataFrame, count: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of ``count``, one number a token; the driver gets a row a token."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = count(np.frombuffer(t, "<u4") for batch in batches for t in batch["tokens"])
        found = np.flatnonzero(total)
        yield pd.DataFrame({"token": found, "n": total[found]})

    out = np.zeros(TOKENS, np.int64)
    for token, n in tails.select("tokens").mapInPandas(partial, "token int, n long").groupBy("token").agg(F.sum("n")).collect():
        out[token] = n
    return out


def _sharded(tails: DataFrame, frequency: np.ndarray) -> DataFrame:
    """``tails`` with their ``place`` in an order where those with the same rare term
    are neighbours, and the ``shard`` that holds it.

    A tail goes by its rarest term that enough others have.
    """
    order = np.where(frequency >= PEERS, 1.0, -1.0) / np.maximum(frequency, 1)
    order[END_TOKEN] = -2
    rank = np.argsort(np.argsort(order, kind="stable"))

    def term(tail: np.ndarray) -> int:
        return int(tail[rank[tail].argmax()])

    sizes = _counted(tails, lambda all_tails: np.bincount(np.fromiter(map(term, all_tails), np.int64), minlength=TOKENS))
    begin = np.cumsum(sizes) - sizes

    @F.pandas_udf("double")
    def place(tokens: pd.Series, salt: pd.Series) -> pd.Series:
        terms = np.array([term(np.frombuffer(t, "<u4")) for t in tokens], np.int64)
        return pd.Series(begin[terms] + salt.to_numpy() * sizes[terms], dtype=float)

    return tails.withColumn("place", place("tokens", "salt")).withColumn("shard", F.floor(F.col("place") / SHARD))


def pack_documents(documents: DataFrame, window: int = 1024, tokenizer_folder: str | None = None) -> DataFrame:
    """The pieces of all documents with their place in the packed sequences.

    ``tokens`` holds a piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of its document's ids before it, ``offset`` its place
    in the sequence.
    """
    pieces = _tokenized(documents, window, tokenizer_folder)
    tails = pieces.filter("sequence_id is null")
    n, tokens = tails.agg(F.count("*"), F.coalesce(F.sum(F.col("doc_tokens") - F.col("start")), F.lit(0))).first()
    frequency = _counted(tails, tail_frequency)
    known = Terms.of(frequency, n, tokens)

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["place", "doc_id", "start"], kind="stable")
        # Above the numbers of the whole sequences.
        sequence = (1 << 62) + (int(shard["shard"].iloc[0]) << 20)
        ids = [np.frombuffer(t, "<u4") for t in shard["tokens"]]
        tails = list(zip(shard["doc_id"].astype("Int64"), shard["start"], ids, shard["doc_tokens"]))
        document = pd.factorize(shard["doc_id"])[0]
        document = np.where(document < 0, -1 - np.arange(len(shard)), document)
        rows = []
        for sequence, taken in enumerate(pack_tails(ids, window, known, document), sequence):
            offset = 0
            for i, a, b in taken:
                doc_id, start, tail, total = tails[i]
                rows.append((doc_id, start + a, tail[a:b].tobytes(), total, sequence, offset))
                offset += b - a
        return pd.DataFrame(rows, columns=["doc_id", "start", "tokens", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})

    packed = _sharded(tails, frequency).drop("salt").groupBy("shard").applyInPandas(pack, PIECES)
    return pieces.filter("sequence_id is not null").drop("salt").unionByName(packed)
