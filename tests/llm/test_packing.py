"""Packed sequences against the tokenizer's own ids, put together again."""

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.packing import pack_documents, pack_tails


def test_every_token_lies_in_one_gapless_full_sequence(documents):
    texts = [None, "", "short", "short", "a<|endoftext|>b", "\n\n \t", "Ünïcode 日本 🙂" * 50, "word " * 9000, "x" * 50_000, " " * 2_000_000 + "b"]
    texts += [f"topic{i % 7} shares its rare words with topic{i % 7}, number {i}. " * (i % 40) for i in range(150)]
    docs = documents(texts).withColumn("sequence_id", F.col("text"))
    rows = pack_documents(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        by_document[r.doc_id].append((r.start, ids, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        got = []
        for start, ids, total in sorted(by_document[i]):
            assert start == len(got) and total == len(want)
            got += ids
        assert got == want
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 1024 or (end < 1024 and end.bit_count() == 1)
    assert pack_documents(docs.limit(0)).count() == 0


def test_window_is_filled_with_documents_that_share_rare_terms():
    related = [np.arange(100 * k, 100 * k + 30) for k in (1, 2, 1, 3, 2, 1)]
    first = next(iter(pack_tails(related, 64)))
    assert [i for i, _, _ in first] == [0, 2, 5]
    assert first[-1] == (5, 0, 4)


def test_related_documents_meet_from_all_partitions(documents):
    topics = ["zebra giraffe antelope", "violin cello trombone", "granite basalt marble", "kettle saucepan ladle"]
    docs = documents([f" {topics[i // 4 % 4]}" * 60 for i in range(64)])

    def sequences(partitions):
        found = defaultdict(set)
        for r in pack_documents(docs.repartitionByRange(partitions, "doc_id")).collect():
            found[r.sequence_id].add((r.doc_id, r.start))
        return sorted(map(sorted, found.values()))

    spread = sequences(16)
    mixed = [s for s in spread if len({i // 4 % 4 for i, _ in s}) > 1]
    assert len(mixed) <= 4 < len(spread)
    assert spread == sequences(1)


def test_short_related_documents_fill_the_window_before_others():
    tails = [np.array([7 + i % 2, 100 + i]) for i in range(400)]
    first = next(iter(pack_tails(tails, 256)))
    assert len(first) == 128 and all(i % 2 == 0 for i, _, _ in first)


def test_copies_share_a_window_only_where_nothing_else_is_left():
    tails = [np.arange(100 * (i // 2), 100 * (i // 2) + 60) for i in range(40)]
    windows = [[i // 2 for i, _, _ in w] for w in pack_tails(tails, 256, document=np.arange(40) // 2)]
    shared = [k for k, w in enumerate(windows) if len(set(w)) < len(w)]
    assert len(shared) < 3
    for k in shared:
        assert {i for w in windows[k:] for i in w} == set(windows[k])
    alone = list(pack_tails([np.arange(60)] * 8, 256, document=np.zeros(8)))
    assert sum(b - a for w in alone for _, a, b in w) == 480
