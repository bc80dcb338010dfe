"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import tessel.llm.near_duplicates as N


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in sets:
        for j, b in sets:
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def made_up(seed, copies=60):
    """Invented texts: drifting copies, exact copies, a shared passage, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \n\t", "One", "one", "one two three", "ONE two\x0bthree", "É a b c d", "é a b c d"]
    base = rng.choices(vocabulary, k=150)
    for _ in range(copies):
        for _ in range(rng.choice([1, 1, 2, 6])):
            base[rng.randrange(len(base))] = rng.choice(vocabulary)
        texts.append(" ".join(base))
        texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 90]))) + " " + passage)
    texts += texts[9:14]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_groups_match_all_pairs(spark, docs, monkeypatch):
    rows = made_up(1)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in N.near_duplicate_groups(docs(rows)).collect()}
    assert got == brute_force(rows)


def test_small_blocks_give_the_same_groups(spark, docs, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 1000)
    rows = made_up(2, copies=40)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in N.near_duplicate_groups(docs(rows)).collect()}
    assert got == brute_force(rows)


def test_empty_table_and_repeated_rows(spark, docs):
    assert N.near_duplicate_groups(docs([])).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (1, "x y"), (2, "A b c d e f")]
    got = sorted(tuple(r)[:3] for r in N.near_duplicate_groups(docs(rows)).collect())
    assert got == [(1, 1, 1), (2, 2, 2), (3, 2, 2), (3, 2, 2)]


def test_rows_that_share_an_id_or_lack_one(spark, docs):
    # Made-up texts: two families of near copies, dealt over one repeated id and rows without an id.
    words = lambda letter, n=40: [f"{letter}{i}" for i in range(n)]
    a, b = " ".join(words("a")), " ".join(words("b"))
    rows = [(7, a), (7, b), (7, b), (8, a + " more"), (None, b + " more"), (None, "only here"), (None, None), (None, "ONLY here"), (9, None)]
    got = sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in N.near_duplicate_groups(docs(rows)).collect())
    alone = [("None", 1, "None"), ("None", 1, "None"), ("None", 0, "None"), ("9", 0, "9")]
    assert got == sorted([("7", 36, "7")] * 3 + [("8", 37, "7"), ("None", 37, "7")] + alone)
    table = docs(rows).withColumnRenamed("source", "document_")
    kept = N.first_of_each_group(table)
    assert kept.columns == table.columns
    texts = [(r["doc_id"], (r["text"] or "-").lower()) for r in kept.collect()]
    assert sorted(texts, key=str) == sorted([(7, a), (7, b), (None, "only here"), (None, "-"), (9, "-")], key=str)
