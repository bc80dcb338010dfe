"""Product-line repair and parsing, and the reports over the replayed table."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from replay_model import model_replay
from tessel.operators import changelog
from tessel.operators.cleaning import LoadError
from tessel.plans import products as P
from tessel.sources.tables import TableStore


def lines_df(spark, lines):
    rows = []
    for i, line in enumerate(lines):
        fields = line.split(";") + [None] * 7
        rows.append((i + 1, "p.csv", *fields[:7]))
    return spark.createDataFrame(
        rows, "seq long, source_file string, name string, price string, quantity string, category string, "
              "fromCity string, isAvailable string, views string")


def test_shift_repair_rules(spark):
    lines = ["nut;1.5;2;snacks;Oslo;True;7", "fan;30;4;Lima;True;9", "pen;2;1;office;Riga;true;3"]
    got = [(r["category"], r["fromCity"], r["isAvailable"], r["views"])
           for r in P.parse_lines(lines_df(spark, lines)).orderBy("seq").collect()]
    assert got == [("snacks", "Oslo", 1, 7), ("Unknown", "Lima", 1, 9), ("office", "Riga", 0, 3)]


def test_capitalised_category_is_shifted_and_then_rejected(spark):
    df = lines_df(spark, ["mop;5;1;Home;Bern;True;8"])
    assert [tuple(r) for r in P.product_problems(df).collect()] == [(1, "views", "True")]
    with pytest.raises(LoadError):
        P.numbered_products(df)


def test_numbers_ignore_surrounding_space(spark):
    got = P.parse_lines(lines_df(spark, ["a; 2.50 ; 7 ;toys;X;False; 3"])).collect()[0]
    assert (got["price"], got["quantity"], got["views"]) == (2.5, 7, 3)


def test_reports_are_consistent(spark, sf0001):
    products = P._products(spark, sf0001)
    replayed = changelog.replay(products, P._log(spark, sf0001))
    rows = replayed.collect()
    report = P.analysis_report(replayed).collect()[0]
    mean = sum(r["price"] for r in rows if r["price"] is not None) / sum(1 for r in rows if r["price"] is not None)
    assert report["avg_price_and_high_price_products"]["avg_price"] == pytest.approx(mean)
    high = [r for r in rows if r["price"] is not None and r["price"] > mean]
    high.sort(key=lambda r: (-r["update_count"], r["id"]))
    assert [(p["name"], p["updates"]) for p in report["avg_price_and_high_price_products"]["products"]] == [
        (r["name"], r["update_count"]) for r in high[:10]]
    cats = [p["category"] for p in report["price_analysis"]]
    assert cats == sorted(cats, key=lambda c: c.encode())
    assert sum(p["product_count"] for p in report["quantity_analysis"]) == len(rows)
    pairs = {}
    for r in rows:
        key = (r["name"], r["update_count"])
        pairs[key] = min(pairs.get(key, r["id"]), r["id"])
    best = sorted(pairs.items(), key=lambda kv: (-kv[0][1], kv[1]))[:10]
    assert [(t["name"], t["updates"]) for t in report["top_10_updated_products"]] == [k for k, _ in best]


def test_counts_and_diff_agree_with_the_table(spark, sf0001):
    products = P._products(spark, sf0001)
    log = P._log(spark, sf0001)
    replayed = {r["id"]: r for r in changelog.replay(products, log).collect()}
    state = {r["name"]: r for r in changelog.replay_state(products, log).collect()}
    for r in replayed.values():
        assert state[r["name"]]["n_updates"] == r["update_count"]
    removed = {r["name"] for r in state.values() if r["removed"]}
    assert all(r["name"] not in removed for r in replayed.values())
    assert len(replayed) + sum(1 for r in products.collect() if r["name"] in removed) == products.count()


def test_report_values_match_the_row_by_row_model(spark, sf0001):
    loaded = [r.asDict() for r in P._products(spark, sf0001).collect()]
    rows, _ = model_replay(loaded, [r.asDict() for r in P._log(spark, sf0001).collect()])
    groups = {c: [r for r in rows if r["category"] == c] for c in {r["category"] for r in rows}}

    def stats(column):
        out = {}
        for category, members in groups.items():
            v = [r[column] for r in members if r[column] is not None]
            out[category] = (math.fsum(v), min(v), max(v), math.fsum(v) / len(v), len(members))
        return out

    for query, column in ((P.price_by_category, "price"), (P.quantity_by_category, "quantity")):
        names = ["total", "min", "max", "avg"]
        got = {r["category"]: (*(r[f"{n}_{column}"] for n in names), r["product_count"]) for r in query(spark, sf0001).collect()}
        want = stats(column)
        assert got.keys() == want.keys()
        for category in want:
            assert got[category] == pytest.approx(want[category])
    available = {r["category"]: (r["product_count"], r["available_count"]) for r in P.category_availability(spark, sf0001).collect()}
    assert available == {c: (len(m), sum(r["isAvailable"] == 1 for r in m)) for c, m in groups.items()}

    after = {r["id"]: r for r in rows}
    diff = {r["id"]: r for r in P.product_replay_diff(spark, sf0001).collect()}
    assert diff.keys() == {r["id"] for r in loaded}
    for before in loaded:
        got, new = diff[before["id"]], after.get(before["id"])
        assert got["removed"] == (new is None)
        for name, column in (("price", "price"), ("quantity", "quantity"), ("available", "isAvailable")):
            assert got[f"{name}_before"] == before[column]
            assert got[f"{name}_after"] == (None if new is None else pytest.approx(new[column]))
        assert got["updates"] == (0 if new is None else new["update_count"])


def test_late_commands_across_blocks(spark, sf0001, monkeypatch):
    want = sorted(tuple(r) for r in P.late_update_commands(spark, sf0001).collect())
    monkeypatch.setattr(changelog, "CHUNK_WIDTH", 50)
    assert want and sorted(tuple(r) for r in P.late_update_commands(spark, sf0001).collect()) == want


def test_new_files_load_in_one_commit(spark, sf0001, tmp_path):
    # Made-up split of the table into files of 40 lines; the first lines have no file name.
    names = F.when(F.col("seq") > 40, F.concat(F.lit("f"), F.floor(F.col("seq") / 40).cast("string")))
    lines = P.raw_table(spark, sf0001, "product_rows").withColumn("source_file", names)
    store = TableStore(spark, str(tmp_path / "s"))
    P.load_product_files(store, lines.where("seq < 120"))
    version = store.current("products_data").version
    got = P.load_product_files(store, lines)
    assert store.current("products_data").version == version + 1
    P.load_product_files(store, lines)
    assert store.current("products_data").version == version + 1
    assert sorted(map(str, got.collect())) == sorted(map(str, P._products(spark, sf0001).collect()))


def test_hot_products_match_exact_shares(spark, sf0001):
    log = P._log(spark, sf0001).collect()
    counts = {}
    for r in log:
        if r["name"] is not None:
            counts[r["name"]] = counts.get(r["name"], 0) + 1
    got = {r["name"]: r["commands_estimate"] for r in P.approx_hot_products(spark, sf0001).collect()}
    n = len(log)
    assert {k for k, v in counts.items() if v > 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
