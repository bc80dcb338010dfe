"""Listings: load checks, exports, profile, duplicate clusters and the price model."""

from __future__ import annotations

import json
import random

import pytest

from tessel.operators.cleaning import LoadError
from tessel.plans import listings as L
from tessel.sources.tables import TableStore


def test_load_fails_on_null_parking_or_repeated_id(spark, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    with pytest.raises(LoadError, match="listings load failed"):
        L.load_listings(spark, odd_dir, store)
    assert not store.exists("properties")


def test_load_appends_unless_an_id_is_stored(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    raw = L.raw_table(spark, sf0001, "listings")
    first = L.load_listings_into(store, raw).count()
    later = raw.where("id % 2 = 0").withColumn("id", -L.F.col("id"))
    assert L.load_listings_into(store, later).count() == first + later.count()
    with pytest.raises(LoadError, match="stored ids"):
        L.load_listings_into(store, raw.limit(1))
    assert store.read("properties").count() == first + later.count()


def listing(i, **values):
    row = {"id": i, "name": f"n{i}", "street": None, "city": "A", "zipcode": 1, "floors": 2, "year": 2000, "parking": 1, "prob_price": 10 * i, "views": 0}
    return tuple((row | values).values())


def test_batches_with_repeated_ids_are_refused_whole(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    rows = [[1, 2], [2, 3], [4, 4, 5], [], [3, 4]]
    batches = [spark.createDataFrame([listing(i) for i in ids], L.PROPERTIES) for ids in rows]
    got = [tuple(r) for r in L.take_in_batches(store, batches).orderBy("batch").collect()]
    assert got == [(0, 2, 0, True, 2), (1, 2, 1, False, 2), (2, 3, 1, False, 2), (3, 0, 0, True, 2), (4, 2, 0, True, 4)]


def test_refresh(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    table = lambda *rows: spark.createDataFrame(list(rows), L.PROPERTIES)
    first = table(listing(1), listing(2, zipcode=None), listing(3), listing(4))
    assert {(r["id"], r["change"]) for r in L.refresh_properties(store, first).collect()} == {(i, "added") for i in (1, 2, 3, 4)}
    newer = table(listing(1), listing(2, city="a", zipcode=3), listing(3, street="x", views=None), listing(5))
    changes = {r["id"]: (r["change"], r["changed_columns"]) for r in L.refresh_properties(store, newer).collect()}
    assert changes == {2: ("changed", ["city", "zipcode"]), 3: ("changed", ["street", "views"]), 4: ("removed", []), 5: ("added", [])}
    assert sorted(store.read("properties").collect()) == sorted(newer.collect())
    version = store.current("properties").version
    assert L.refresh_properties(store, newer).count() == 0 and store.current("properties").version == version
    with pytest.raises(LoadError):
        L.refresh_properties(store, table(listing(1), listing(1)))
    assert store.current("properties").version == version


@pytest.mark.parametrize("range_prices", [6, 1 << 16])
def test_nearest_prices_across_ranges(spark, range_prices):
    choice = random.Random(3)
    rows = [listing(i, city=choice.choice("ABBBBB"), prob_price=choice.choice([None, *range(60)])) for i in range(1, 300)]
    rows += [listing(i, city="T", prob_price=7) for i in range(300, 330)] + [listing(400, city="alone"), listing(401, city=None)]
    want = set()
    for a in rows:
        others = sorted((abs(b[8] - a[8]), b[0], b[8] - a[8]) for b in rows
                        if a is not b and a[3] == b[3] and None not in (a[3], a[8], b[8]))
        want |= {(a[0], k, i, d) for k, (_, i, d) in enumerate(others[:5], 1)}
    got = L.nearest_in_price(spark.createDataFrame(rows, L.PROPERTIES), range_prices=range_prices).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_export_document_parses_to_the_rows(spark, sf0001, tmp_path):
    props = L._properties(spark, sf0001)
    doc = L.export_cheapest_listings(props, str(tmp_path / "cheap")).collect()[0]["document"]
    parsed = json.loads(doc)
    ranked = L.cheapest(props).orderBy("rank").collect()
    assert parsed == [{c: r[c] for c in L.LISTING_FIELDS} for r in ranked]
    written = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "cheap").glob("part-*"))
    assert json.loads(written) == parsed


def test_profile_agrees_with_single_reports(spark, sf0001):
    props = L._properties(spark, sf0001)
    row = L.profile_listings(props).collect()[0]
    assert row["cheapest_ids"] == [r["id"] for r in L.cheapest(props).orderBy("rank").collect()]
    assert row["least_viewed_parking_ids"] == [r["id"] for r in L.least_viewed_parking(props).orderBy("rank").collect()]
    stats = L.column_stats(props, "views").collect()[0]
    assert (row["views_sum"], row["views_min"], row["views_max"]) == (stats[0], stats[1], stats[2])
    cities = [c["city"] for c in row["city_counts"]]
    assert cities == sorted(cities, key=lambda c: (c is not None, (c or "").encode()))


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], L.PROPERTIES)
    row = L.profile_listings(empty).collect()[0]
    assert row["cheapest_ids"] == [] and row["views_sum"] is None and row["city_counts"] == []


def brute_force_clusters(rows):
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            same_name = a["name"] is not None and a["name"] == b["name"]
            same_addr = (a["street"] is not None and a["zipcode"] is not None and a["street"] == b["street"]
                         and a["zipcode"] == b["zipcode"])
            if same_name or same_addr:
                ra, rb = find(a["id"]), find(b["id"])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for r in rows:
        groups.setdefault(find(r["id"]), []).append(r["id"])
    return sorted((i, min(g)) for g in groups.values() if len(g) > 1 for i in g)


def test_clusters_on_a_chain(spark):
    # Made-up listings: 1-2 share a name, 2-3 an address, 3-4 a name; 5 stands alone; 6-7 share a name.
    rows = [
        (7, "n4", "s9", 9), (1, "n1", "s1", 1), (2, "n1", "s2", 2), (3, "n2", "s2", 2), (4, "n2", None, 5),
        (5, "n3", "s2", None), (6, "n4", None, None),
    ]
    df = spark.createDataFrame(rows, "id long, name string, street string, zipcode long")
    got = sorted(tuple(r) for r in L.duplicate_clusters(df).collect())
    assert got == [(1, 1), (2, 1), (3, 1), (4, 1), (6, 6), (7, 6)]


def test_clusters_on_a_long_chain_with_its_least_id_at_the_end(spark):
    # Made-up listings: neighbours share a name or an address in turn.
    n = 300
    rows = [(n - i, f"n{i // 2}", f"s{(i + 1) // 2}", 1) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, name string, street string, zipcode long")
    assert {r["cluster_id"] for r in L.duplicate_clusters(df).collect()} == {1}


def test_clusters_match_brute_force(spark, sf001):
    props = L._properties(spark, sf001)
    rows = [r.asDict() for r in props.select("id", "name", "street", "zipcode").collect()]
    got = sorted(tuple(r) for r in L.duplicate_clusters(props).collect())
    assert got == brute_force_clusters(rows)


def test_price_model_beats_the_mean_on_held_out_rows(spark, sf001):
    props = L._properties(spark, sf001).where("prob_price is not null")
    train, test = props.randomSplit([0.8, 0.2], seed=7)
    scored = L.price_estimate(test, train).collect()
    mean = train.agg({"prob_price": "avg"}).collect()[0][0]
    model_err = sum((r["prob_price"] - r["predicted_price"]) ** 2 for r in scored)
    mean_err = sum((r["prob_price"] - mean) ** 2 for r in scored)
    assert model_err < mean_err


def test_quantiles_are_within_rank_error(spark, sf001):
    views = sorted(r[0] for r in L._properties(spark, sf001).select("views").collect() if r[0] is not None)
    n = len(views)
    for row in L.approx_views_quantiles(spark, sf001).collect():
        q, v = row["q"], row["views"]
        assert v in views
        below = sum(1 for x in views if x < v)
        at_most = sum(1 for x in views if x <= v)
        assert below < (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_clusters_on_a_long_chain(spark):
    # Made-up listings: i and i+1 share a name when i is even, an address when i is odd.
    rows = []
    for i in range(60):
        name = f"n{i // 2}" if i % 2 == 0 else f"n{(i - 1) // 2}"
        street = f"s{(i + 1) // 2}"
        rows.append((1000 - i, name, street, 1))
    df = spark.createDataFrame(rows, "id long, name string, street string, zipcode long")
    got = sorted(tuple(r) for r in L.duplicate_clusters(df).collect())
    want = brute_force_clusters([dict(zip(["id", "name", "street", "zipcode"], r)) for r in rows])
    assert got == want and {c for _, c in got} == {941}
