"""The stages in turn over a small made-up corpus."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from fleetlens.llm.byte_pairs import load_vocabulary


def test_documents_leave_the_pipeline_whole_and_without_copies(documents, spark, tmp_path):
    subjects = ["river", "market", "engine", "garden", "harbour", "school", "mountain", "kitchen"]
    texts = [
        " ".join(f"The {subjects[(i * k) % 8]} {i * 37 + k} was near {subjects[(i + k) % 8]}{i}{k} again." for k in range(1, 16))
        for i in range(60)
    ]
    texts += [texts[3], texts[3], "junk #$% " * 5, None, "", texts[4] + " Write to made.up@example.org soon."]
    documents([(t, "en", f"s{i % 3}") for i, t in enumerate(texts)]).write.parquet(f"{tmp_path}/documents.parquet")
    found = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found[r.doc_id].append((r.start, r.tokens, r.doc_tokens))
    assert len({60, 61, 3} & found.keys()) == 1
    assert not {62, 63, 64} & found.keys()
    assert len(found) > 50
    vocabulary = load_vocabulary()
    for doc_id, pieces in found.items():
        copies = sum(len(tokens) for _, tokens, _ in pieces) // 4 / pieces[0][2]
        assert copies in (1, 2)
        if copies == 1:
            ids = np.frombuffer(b"".join(tokens for _, tokens, _ in sorted(pieces)), "<u4")
            text = vocabulary.decode(ids[:-1].tobytes())
            assert text == texts[doc_id] or "@example.org" in texts[doc_id] and "made.up@" not in text
