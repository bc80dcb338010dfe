"""The automaton's tokens against the tokenizers library, and decoding as an exact round trip."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

import tessel.llm.bpe_automaton as B

FOLDER = os.environ["TOKENIZER_DIR"]
PATH = os.path.join(FOLDER, "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(PATH)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("ab =\n"), st.sampled_from(["<|endoftext|>", "x<|endoftext|> y  ", "a" * 99, "don't  stop\r\n"])), max_size=5))
def test_any_text(texts):
    tokens, count = B.automaton(PATH).encode(texts)
    want = [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]
    assert count.tolist() == [len(w) for w in want]
    assert tokens.tolist() == [i for w in want for i in w]


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r[0]: tuple(r[1:]) for r in B.encoded_documents(spark, sf001).collect()}
    for doc_id, text in rows:
        ids = np.array(LIBRARY.encode(text, add_special_tokens=False).ids, "<u4")
        assert got[doc_id] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_odd_rows(spark, docs):
    rows = [(1, None), (2, ""), (3, "word " * 50000), (3, "again")]
    encoded = B.encode_documents(docs(rows), PATH)
    got = sorted((r["doc_id"], r["text"]) for r in B.decode_documents(encoded, PATH).collect())
    assert got == [(1, ""), (2, ""), (3, "again"), (3, "word " * 50000)]
    assert B.encode_documents(docs([]), PATH).count() == 0
