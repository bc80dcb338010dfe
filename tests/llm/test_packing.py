"""Packing: every token lies in one piece, sequences are gapless, and little is padded."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import tessel.llm.packing as P

FOLDER = os.environ["TOKENIZER_DIR"]


def check(rows, pieces):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    got, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["doc_tokens"] == len(want[p["doc_id"]])
        ids = want[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert p["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        got[p["doc_id"]].append((p["start"], p["length"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for spans, ends in [(got[i], len(ids)) for i, ids in want.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == ends if ends else at <= 1024
    return sum(map(len, want.values())), len(sequences)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    tokens, sequences = check(rows, P.packed_documents(spark, sf001).collect())
    assert sequences * 1024 < 1.01 * tokens + 1024


def test_odd_rows(spark, docs, tmp_path):
    rows = [(1, None), (2, ""), (3, "a  b \n <|endoftext|> c"), (4, "word " * 9000), (5, "é" * 1023)]
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    check(rows, P.packed_documents(spark, str(tmp_path), FOLDER).collect())
    assert P.pack_documents(docs([]), FOLDER).count() == 0
    assert P.pack_documents(docs([(1, "a"), (1, "a")]), FOLDER).count() == 2
