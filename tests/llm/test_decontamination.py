"""Benchmark passages against a search by brute force."""

from __future__ import annotations

import hashlib
import re

import pytest

import tessel.llm.decontamination as D

FOLD = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def searched(docs, items, size=10):
    """{(doc_id, text): (words, hit positions, item ids)}, by comparing every window with every item's."""
    held = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(len(words) - size, 0) + 1) if words else []:
            held.setdefault(tuple(words[at : at + size]), set()).add(item)
    out = {}
    for doc, text in docs:
        words, hit, found = words_of(text), set(), set()
        for length in {len(w) for w in held}:
            for at in range(len(words) - length + 1):
                if (ids := held.get(tuple(words[at : at + length]))) is not None:
                    hit.update(range(at, at + length))
                    found |= ids
        out[doc, text] = (len(words), sorted(hit), sorted(str(i) for i in found if i is not None))
    return out


def test_whole_table(spark, sf001):
    rows, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    want = {doc: (n, len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit))
            for (doc, _), (n, hit, ids) in searched(rows, items).items()}
    got = D.contaminated_documents(spark, sf001).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(rows)
    assert 0 < sum(r["contaminated"] for r in got) < len(rows) / 2


TEN = "one two three four five six seven eight nine ten"
ITEMS = [(1, f"Zero {TEN}."), (2, f"{TEN} eleven"), (3, "Short ITEM"), (4, None), (5, " .,! "), (None, "no id here"), (6, "École, É!")]
DOCS = [
    (1, None), (2, ""), (3, "..."), (4, f"before; {TEN.upper()}, after"), (5, "a short-item; and SHORT, item"),
    (6, "no id here"), (7, "École é"), (8, "École É"), (8, "other text"), (8, "other text"), (None, f"x {TEN} eleven y"),
    (9, "one two three four five six seven eight nine"), (10, f"{TEN} " * 3000),
]


@pytest.mark.parametrize("limit", [D.BROADCAST_BYTES, 200])
def test_odd_rows(spark, docs, limit):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    got = D.benchmark_hits(docs(DOCS), items, broadcast_bytes=limit).collect()
    texts = {(r["doc_id"], r["n_words"], tuple(r["hit"]), tuple(r["items"]), r["copies"]) for r in got}
    want = searched(DOCS, ITEMS)
    assert texts == {(d, n, tuple(hit), tuple(ids), DOCS.count((d, t))) for (d, t), (n, hit, ids) in want.items()}


def test_removal(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    table = docs(DOCS)
    hit = {key for key, (_, positions, _) in searched(DOCS, ITEMS).items() if positions}
    kept = D.without_benchmark(table, items, "documents")
    assert kept.columns == table.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        map(str, table.where("false").sparkSession.createDataFrame([d for d in DOCS if d not in hit], "doc_id long, text string").collect())
    )
    cut = D.without_benchmark(table, items)
    assert cut.columns == table.columns and cut.count() == len(DOCS)
    texts = {r["doc_id"]: r["text"] for r in cut.where("doc_id < 8 or doc_id > 8").collect()}
    assert texts[1] is None and texts[3] == "..." and texts[4] == "before, after" and texts[5] == "a; and"
    assert texts[6] == "" and texts[9] == DOCS[-2][1] and texts[10].strip() == ""


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert D.benchmark_hits(docs([]), none).count() == 0
    assert [tuple(r["hit"]) for r in D.benchmark_hits(docs([(1, "a b")]), none).collect()] == [()]
    with pytest.raises(ValueError, match="spans"):
        D.without_benchmark(docs([]), none, "lines")
