"""Byte-pair encoding of whole texts, and decoding, as column expressions.

A text is split into pieces (words with the space before them, numbers, runs of
signs or white space).  The bytes of a piece are merged pair by pair: a segment
tree holds the rank of every adjacent pair, its root names the leftmost pair of
the lowest rank, and a merge changes three leaves.  A piece of n bytes thus takes
about n log n steps, also where it is one run of a million equal characters.
Pieces that were merged before are looked up, up to a fixed number of them.

Ids are held as bytes, each a little-endian unsigned 32-bit number.

Defined cases: a null text has no ids, like an empty one; the text of a special
token becomes that token; bytes that are no valid UTF-8 decode to U+FFFD; rows are
encoded one by one, so ties, repeated rows, further columns and empty tables need
no rule.  Long texts are split in parts where a piece ends anyway.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

VOCABULARY = "byte_bpe_50k.json"

#: How the vocabulary splits a text into pieces before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Letters, numbers and white space among the characters up to U+00FF.
LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
NUMBERS = r"0-9\xb2\xb3\xb9\xbc-\xbe"
BLANKS = r"\t-\r\x20\x85\xa0"
#: The same for texts that have no others, which are split faster so.
LATIN_SPLIT = (
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+"
    f"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
)

#: Characters that are split at a time.
PART = 1 << 20
#: Merged pieces that are remembered.
REMEMBERED = 1 << 18
REMEMBERED_LENGTH = 256
#: Bytes of a piece that is merged together with others, and how many of those at a time.
SHORT = 30
ROWS = 1 << 14

NO_PAIR = (1 << 63) - 1
#: Bits of a tree's numbers that hold the place of a pair.
PLACE = 40


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _parts(text: str) -> Iterator[str]:
    """``text`` cut before spaces that follow a visible character, where a piece always begins."""
    begin = 0
    while len(text) - begin > PART:
        cut = text.find(" ", begin + PART)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[begin:cut]
        begin = cut
    yield text[begin:]


class BytePairs:
    """A vocabulary, and the ids of the pieces met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, letters = file["model"]["vocab"], byte_letters()
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocabulary[letter]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in file["model"]["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs] or [0])
        self.rank = {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.pairs = np.array(sorted(self.rank), np.int64)
        self.ranks = np.array([self.rank[p] for p in self.pairs.tolist()], np.int64)
        #: Rank of the pair of two bytes, by the first times 256 plus the second.
        self.of_bytes = np.full(1 << 16, -1)
        first = self.first.tolist()
        for i, pair in enumerate(a << 32 | b for a in first for b in first):
            self.of_bytes[i] = self.rank.get(pair, -1)
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.token = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        self.token |= {i: token.encode() for token, i in self.special.items()}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.latin = re.compile(LATIN_SPLIT)
        self.unicode = pre_tokenizers.Split(Regex(SPLIT), "isolated")
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        n = len(piece)
        ids = array("q", self.first[np.frombuffer(piece, np.uint8)].tobytes())
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        leaves = 1 << (n - 1).bit_length()
        tree = array("q", [NO_PAIR]) * (2 * leaves)

        def pair(i: int) -> int:
            """Rank of the pair that begins at ``i``, then its place, as one number."""
            rank = self.rank.get(ids[i] << 32 | ids[after[i]]) if after[i] < n else None
            return NO_PAIR if rank is None else rank << PLACE | i

        def update(i: int, value: int) -> None:
            at = leaves + i
            while at and tree[at] != value:
                tree[at] = value
                value = min(value, tree[at ^ 1])
                at >>= 1

        for i in range(n):
            tree[leaves + i] = pair(i)
        for at in range(leaves - 1, 0, -1):
            tree[at] = min(tree[2 * at], tree[2 * at + 1])
        while (least := tree[1]) != NO_PAIR:
            i = least & (1 << PLACE) - 1
            gone = after[i]
            ids[i], after[i] = self.merged[least >> PLACE], after[gone]
            if after[i] < n:
                before[after[i]] = i
            update(gone, NO_PAIR)
            update(i, pair(i))
            if i:
                update(before[i], pair(before[i]))
        out, i = [], 0
        while i < n:
            out.append(ids[i])
            i = after[i]
        return out

    def merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many pieces of at most ``SHORT`` bytes: a row of each array is one piece with its tree.

        The first and the last place of a row are empty, so that every pair has neighbours.
        """
        length = np.array([len(p) for p in pieces])
        leaves = 1 << (int(length.max()) + 1).bit_length()
        place = np.arange(leaves)
        filled = (place > 0) & (place <= length[:, None])
        ids = np.full((len(pieces), leaves), -1)
        letters = np.zeros((len(pieces), leaves), np.int64)
        letters[filled] = np.frombuffer(b"".join(pieces), np.uint8)
        ids[filled] = self.first[letters[filled]]
        after, before = np.tile(np.minimum(place + 1, leaves - 1), (len(pieces), 1)), np.tile(place - 1, (len(pieces), 1))
        tree = np.full((len(pieces), 2 * leaves), NO_PAIR)

        def pair(rows: np.ndarray, i: np.ndarray) -> np.ndarray:
            left, right = ids[rows, i], ids[rows, after[rows, i]]
            key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            return np.where(self.pairs[at] == key, self.ranks[at] << PLACE | i, NO_PAIR)

        def update(rows: np.ndarray, i: np.ndarray, value: np.ndarray | int) -> None:
            at = leaves + i
            tree[rows, at] = value
            while at[0] > 1:
                at = at >> 1
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])

        rows = np.arange(len(pieces))
        ranks = np.where(filled[:, :-1] & filled[:, 1:], self.of_bytes[letters[:, :-1] << 8 | letters[:, 1:]], -1)
        tree[:, leaves:-1] = np.where(ranks < 0, NO_PAIR, ranks << PLACE | place[:-1])
        for at in range(leaves - 1, 0, -1):
            tree[:, at] = np.minimum(tree[:, 2 * at], tree[:, 2 * at + 1])
        while len(rows := rows[tree[rows, 1] != NO_PAIR]):
            least = tree[rows, 1]
            i = least & (1 << PLACE) - 1
            gone = after[rows, i]
            ids[rows, i], ids[rows, gone] = self.merged[least >> PLACE], -1
            after[rows, i] = after[rows, gone]
            before[rows, after[rows, i]] = i
            update(rows, gone, NO_PAIR)
            update(rows, i, pair(rows, i))
            update(rows, before[rows, i], pair(rows, before[rows, i]))
        left = ids >= 0
        joined, end = ids[left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(axis=1))
        return [joined[a:b] for a, b in zip([0, *end[:-1].tolist()], end.tolist())]

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return [piece for piece, _ in self.unicode.pre_tokenize_str(text)]
        return self.latin.findall(text)

    def ids_of(self, pieces: list[list[str]]) -> list[bytes]:
        """The ids of each list of pieces; those not met before are merged together."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*pieces) - self.known.keys())
        coded = [piece.encode() for piece in new]
        short = sorted((i for i, piece in enumerate(coded) if len(piece) <= SHORT), key=lambda i: len(coded[i]))
        for begin in range(0, len(short), ROWS):
            some = short[begin : begin + ROWS]
            self.known.update(zip([new[i] for i in some], self.merge_short([coded[i] for i in some])))
        long = {new[i]: np.array(self.merge(piece), "<u4").tobytes() for i, piece in enumerate(coded) if len(piece) > SHORT}
        self.known |= long
        out = [b"".join(map(self.known.__getitem__, some)) for some in pieces]
        for piece in long:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]
        return out

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of whole texts."""
        out: list[list[bytes]] = []
        waiting: list[tuple[int, int, list[str]]] = []
        size = 0

        def settle() -> None:
            for (text, at, _), ids in zip(waiting, self.ids_of([pieces for _, _, pieces in waiting])):
                out[text][at] = ids
            waiting.clear()

        for text in texts:
            ids, begin = [], 0
            out.append(ids)
            for found in [*self.specials.finditer(text), None]:
                for part in _parts(text[begin : found.start() if found else None]):
                    waiting.append((len(out) - 1, len(ids), self.split(part)))
                    ids.append(b"")
                    size += len(part)
                    if size > PART:
                        settle()
                        size = 0
                if found:
                    ids.append(self.special[found[0]].to_bytes(4, "little"))
                    begin = found.end()
        settle()
        return [b"".join(ids) for ids in out]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def load_vocabulary(folder: str | None = None) -> BytePairs:
    """The vocabulary from its file in ``folder`` (default: ``TOKENIZER_DIR``), once a process."""
    return BytePairs(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_ids(text: Column | str, folder: str | None = None) -> Column:
    """The ids of each text as bytes."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(load_vocabulary(folder).encode(texts.fillna("")))

    # Spark must not encode again for every use of the column.
    return encode.asNondeterministic()(text)


def round_trip(text: Column | str, folder: str | None = None) -> Column:
    """A struct of the ``ids`` of each text and the text they are ``decoded`` to.

    Both are made in one step, which takes one Python process a task in place of two.
    """

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        vocabulary = load_vocabulary(folder)
        ids = vocabulary.encode(texts.fillna(""))
        return pd.DataFrame({"ids": ids, "decoded": [vocabulary.decode(some) for some in ids]})

    return both(text)


def decoded(ids: Column | str, folder: str | None = None) -> Column:
    """The text of each row of ids."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return rows.map(load_vocabulary(folder).decode, na_action="ignore")

    return decode(ids)
