"""Byte-pair ids against the tokenizer library's own, and back to the text."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import byte_pairs, jobs

TEXTS = [
    None,
    "",
    "short",
    "short",
    "a<|endoftext|> b<|endoftext|><|endoftext|>",
    "\n\n \t x    y\x1c\x85z",
    "Ünïcode 日本 🙂 don't I'LL ½ 12³" * 50,
    "word " * 9000,
    "x" * 50_000,
    " " * 300_000 + "b",
    "spaces " + " \n" * 400_000 + "and more words" * 80_000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


def test_ids_and_texts_equal_the_tokenizers(documents, tokenizer):
    docs = documents(TEXTS).withColumn("ids", F.lit("a column of that name"))
    coded = docs.select("doc_id", "text", byte_pairs.token_ids("text").alias("coded"))
    rows = coded.withColumn("back", byte_pairs.decoded("coded")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.coded, "<u4").tolist() == want
        assert r.back == (r.text or "") == tokenizer.decode(want, skip_special_tokens=False)
    assert coded.limit(0).count() == 0


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("ab 's\n 1é日"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_any_text(tokenizer, text):
    vocabulary = byte_pairs.load_vocabulary()
    ids = vocabulary.encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(ids) == text


def test_every_latin_character(tokenizer):
    texts = [form.replace("%", chr(i)) for i in range(256) for form in ("a%1%!%", "%%a%%1 %", "% %'s%")]
    coded = byte_pairs.load_vocabulary().encode(texts)
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_bytes_that_are_no_text_decode_to_replacement_characters():
    vocabulary = byte_pairs.load_vocabulary()
    first_byte = vocabulary.encode(["é"])[0]
    broken = np.array([vocabulary.first[0xE9], vocabulary.first[ord("a")]], "<u4").tobytes()
    assert vocabulary.decode(first_byte + broken) == "é�a"


def test_digests_of_a_stored_table(spark, documents, tokenizer, tmp_path):
    documents(["one text", None]).write.parquet(f"{tmp_path}/documents.parquet")
    row, empty = jobs.encoded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    ids = np.array(tokenizer.encode("one text", add_special_tokens=False).ids, "<u4")
    assert row == (0, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(b"one text").hexdigest())
    assert empty == (1, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
