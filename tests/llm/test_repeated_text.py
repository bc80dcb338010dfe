"""Removal of repeated passages against a direct comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import tessel.llm.repeated_text as R


def brute_force(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_up(seed):
    """Invented texts that share passages of many lengths, with runs of one word and odd white space."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(50)] + ["é", "Ab", "ab"]
    passages = [rng.choices(vocabulary, k=n) for n in (19, 20, 21, 25, 60, 200)] + [["x"] * 45, ["a", "b"] * 30]
    texts = [None, "", " \t\n ", "one"]
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40])) + rng.choice(passages)
        texts.append("".join(w + rng.choice([" ", " ", "\n", " \t"]) for w in words))
    rng.shuffle(texts)
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_removal_matches_all_windows(spark, docs, tmp_path):
    rows = made_up(1)
    docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in R.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert got == brute_force(rows)


def test_clean_texts_and_columns_stay(spark, docs):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, f"kept  as\nit is {passage}"), (2, f"first\tword {passage} last  word\n"), (3, None)]
    got = {r["doc_id"]: r for r in R.without_repeats(docs(rows)).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] is None
    assert got[2]["text"] == "first\tword last  word\n"[:-1] and got[2]["n_removed"] == 30
    assert got[2]["start"] == "clash" and got[2]["lang"] == "en"


def test_empty_table_and_repeated_rows(spark, docs):
    assert R.without_repeats(docs([])).count() == 0
    text = " ".join(f"p{i}" for i in range(30))
    got = [r["n_removed"] for r in R.without_repeats(docs([(1, text), (1, text)])).collect()]
    assert got == [0, 0]


def test_repeated_ids_with_other_texts_and_columns_named_alike(spark, docs):
    passage, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "pq")
    rows = [(1, f"{passage} end"), (1, f"short {passage}"), (1, "few"), (2, other), (2, f"{other} {passage}"), (2, other), (None, passage)]
    table = docs(rows).withColumns({"keys": R.F.lit("k"), "starts": R.F.lit(1), "version_": R.F.lit("v"), "found_": R.F.lit("f")})
    got = R.without_repeats(table)
    assert got.columns == [*table.columns, "n_words", "n_removed"]
    found = got.collect()
    assert {(r["keys"], r["starts"], r["version_"], r["found_"]) for r in found} == {("k", 1, "v", "f")}
    # Of the two texts of document 1 one keeps the passage, and so does the row without an id.
    lost = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found)
    assert lost[0] == (0, 40, 0) and lost[1] == (1, 1, 0)
    assert sorted(n for i, _, n in lost if i == 1) == [0, 0, 40]
    # The texts of document 2 stand in either order; equal rows share their fate.
    assert [n for i, words, n in lost if i == 2] in ([0, 0, 80], [40, 40, 40])
