"""The update-log replay against a row-by-row model, hand-worked examples and failures."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from replay_model import log_row, model_replay
from tessel.operators import changelog
from tessel.operators.cleaning import LoadError
from tessel.plans import products as P
from tessel.schemas import PRODUCTS_DATA
from tessel.sources.tables import TableStore
from tessel.streaming import replay as R

LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("param", T.StringType()),
    ]
)


def products_df(spark, rows):
    full = [
        (r["id"], r["name"], r["price"], r["quantity"], r.get("category", "c"), r.get("fromCity", "x"),
         r.get("isAvailable", 0), r.get("views", 1), r.get("update_count", 0))
        for r in rows
    ]
    return spark.createDataFrame(full, PRODUCTS_DATA)


def log_df(spark, cmds):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(c["seq"], "log.pkl", t0 + dt.timedelta(minutes=c["seq"]), c["name"], c["method"], c["param"])
            for c in cmds]
    return spark.createDataFrame(rows, LOG)


def product_row(i, name, price, qty, avail=0):
    return {"id": i, "name": name, "price": price, "quantity": qty, "category": "c", "fromCity": "x",
            "isAvailable": avail, "views": 1, "update_count": 0}


def result_rows(df):
    cols = ["id", "name", "price", "quantity", "isAvailable", "update_count"]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def model_rows(rows):
    cols = ["id", "name", "price", "quantity", "isAvailable", "update_count"]
    return sorted(tuple(r[c] for c in cols) for r in rows)


# The hand-worked example: each row starts unavailable with no updates.
WORKED_PRODUCTS = [
    product_row(1, "A", 10.0, 5), product_row(2, "A", 99.0, 50), product_row(3, "B", 20.0, 7),
    product_row(4, "C", 30.0, 3), product_row(5, "D", 8.0, 2), product_row(6, "D", 9.0, 4),
]
WORKED_LOG = [
    log_row(1, "A", "price_percent", 0.5), log_row(2, "A", "quantity_sub", 9), log_row(3, "A", "quantity_add", 3),
    log_row(4, "B", "remove", None), log_row(5, "B", "price_abs", 12), log_row(6, "C", "price_abs", -4),
    log_row(7, "C", "price_percent", 1.0), log_row(8, "C", "rename", 0), log_row(9, "D", "available", True),
    log_row(10, "Z", "price_abs", 5),
]
WORKED_RESULT = [
    (1, "A", 15.0, 4, 0, 3), (2, "A", 15.0, 4, 0, 3), (4, "C", 2.0, 3, 0, 2),
    (5, "D", 8.0, 2, 1, 1), (6, "D", 9.0, 4, 1, 1),
]


@pytest.mark.parametrize("width", [changelog.CHUNK_WIDTH, 4, 1])
def test_worked_example(spark, width):
    out = changelog.replay(products_df(spark, WORKED_PRODUCTS), log_df(spark, WORKED_LOG), width)
    assert result_rows(out) == WORKED_RESULT


def test_model_agrees_with_worked_example():
    rows, _ = model_replay(WORKED_PRODUCTS, WORKED_LOG)
    assert model_rows(rows) == WORKED_RESULT


def test_trail_of_worked_example(spark):
    trail = changelog.change_trail(products_df(spark, WORKED_PRODUCTS), log_df(spark, WORKED_LOG), 4)
    got = sorted(tuple(r) for r in trail.collect())
    _, want = model_replay(WORKED_PRODUCTS, WORKED_LOG)
    assert got == sorted(want)


# Multipliers and prices are powers of two, so every grouping of the
# multiplications is exact and chunked results must equal the model bit for bit.
PERCENTS = [-2.0, -0.75, -0.5, 0.0, 1.0, 3.0]
ABS = [-4.0, 0.5, 2.0, 12.0]
NAMES = ["a", "b", "c", "d "]


@st.composite
def scenario(draw):
    n = draw(st.integers(1, 6))
    prods = [
        product_row(i + 1, draw(st.sampled_from(NAMES[:3])), draw(st.sampled_from([0.25, 1.0, 4.0, 64.0])),
                    draw(st.integers(-3, 20)), draw(st.sampled_from([0, 1])))
        for i in range(n)
    ]
    cmds = []
    for seq in range(1, draw(st.integers(0, 25)) + 1):
        method = draw(st.sampled_from(["price_abs", "price_percent", "quantity_add", "quantity_sub", "available",
                                       "remove", "Price_abs", "rename"]))
        if method == "price_abs":
            param = draw(st.sampled_from(ABS))
        elif method == "price_percent":
            param = draw(st.sampled_from(PERCENTS))
        elif method.startswith("quantity"):
            param = draw(st.integers(-9, 9))
        elif method == "available":
            param = draw(st.sampled_from([True, False, 1, 0]))
        else:
            param = None
        cmds.append(log_row(seq * draw(st.integers(1, 3)) + seq * 3, draw(st.sampled_from(NAMES)), method, param))
    seen, unique = set(), []
    for c in cmds:
        if c["seq"] not in seen:
            seen.add(c["seq"])
            unique.append(c)
    return prods, unique


@settings(max_examples=12, deadline=None)
@given(scenario(), st.sampled_from([changelog.CHUNK_WIDTH, 5, 2]))
def test_replay_matches_model(spark, case, width):
    prods, cmds = case
    out = changelog.replay(products_df(spark, prods), log_df(spark, cmds), width)
    rows, _ = model_replay(prods, cmds)
    assert result_rows(out) == model_rows(rows)


@settings(max_examples=6, deadline=None)
@given(scenario())
def test_trail_matches_model(spark, case):
    prods, cmds = case
    trail = changelog.change_trail(products_df(spark, prods), log_df(spark, cmds), 5)
    _, want = model_replay(prods, cmds)
    assert sorted(tuple(r) for r in trail.collect()) == sorted(want)


def test_replay_of_shop_tables_matches_model(spark, sf0001):
    products = P._products(spark, sf0001)
    log = P._log(spark, sf0001)
    prods = [r.asDict() for r in products.collect()]
    cmds = [{k: r[k] for k in ("seq", "name", "method", "param")} for r in log.collect()]
    rows, trail = model_replay(prods, cmds)
    assert result_rows(changelog.replay(products, log)) == model_rows(rows)
    got_trail = sorted(tuple(r) for r in changelog.change_trail(products, log).collect())
    assert got_trail == sorted(trail)


@pytest.mark.parametrize(("width", "factors"), [(97, 512), (3, 512), (600, 2)])
def test_chunks_of_any_width_give_the_same_doubles(spark, sf0001, monkeypatch, width, factors):
    monkeypatch.setattr(changelog, "FACTORS", factors)
    products, log = P._products(spark, sf0001), P._log(spark, sf0001)
    assert result_rows(changelog.replay(products, log, width)) == result_rows(changelog.replay(products, log))


def test_prices_carried_through_chunks_equal_the_model(spark):
    choice = random.Random(8)
    log = [log_row(seq, choice.choice("ab"), "price_percent", choice.choice([0.1, -0.3, 0.07, 0.21, -1.5])) for seq in range(1, 300)]
    log[150] = log_row(151, "a", "price_abs", 71.3)
    prods = [product_row(1, "a", 913.77, 5), product_row(2, "b", 0.3, 5)]
    assert result_rows(changelog.replay(products_df(spark, prods), log_df(spark, log), 7)) == model_rows(model_replay(prods, log)[0])


def test_relative_update_on_null_price_fails(spark):
    prods = [product_row(1, "A", None, 5), product_row(2, "B", 3.0, None)]
    cmds = [log_row(1, "A", "price_percent", 0.1), log_row(2, "B", "quantity_add", 1),
            log_row(3, "B", "quantity_add", 1.5), log_row(4, "A", "price_abs", "x")]
    products, log = products_df(spark, prods), log_df(spark, cmds)
    bad = sorted(r["seq"] for r in changelog.invalid_commands(products, log).collect())
    assert bad == [1, 2, 3, 4]
    with pytest.raises(Exception, match="invalid command at seq 1"):
        changelog.replay(products, log).collect()


def test_price_set_before_relative_update_is_valid(spark):
    prods = [product_row(1, "A", None, 5)]
    cmds = [log_row(1, "A", "price_abs", 2.0), log_row(2, "A", "price_percent", 0.5)]
    out = changelog.replay(products_df(spark, prods), log_df(spark, cmds))
    assert result_rows(out) == [(1, "A", 3.0, 5, 0, 2)]


def test_failed_replay_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.append("products_data", products_df(spark, [product_row(1, "A", None, 5)]))
    before = result_rows(store.read("products_data"))
    with pytest.raises(Exception):
        P.replay_into(store, log_df(spark, [log_row(1, "A", "price_percent", 0.1)]))
    assert result_rows(store.read("products_data")) == before


def test_stream_replay_in_several_batches_equals_one_replay(spark, sf0001, tmp_path):
    log = P._log(spark, sf0001)
    one = result_rows(changelog.replay(P._products(spark, sf0001), log))
    feed = tmp_path / "feed"
    os.makedirs(feed)
    for i, (lo, hi) in enumerate([(0, 700), (700, 1400), (1400, 10**9)]):
        part = log.where(f"seq > {lo} and seq <= {hi}")
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in os.listdir(tmp_path / f"part{i}"):
            if f.endswith(".parquet"):
                os.link(tmp_path / f"part{i}" / f, feed / f"product_updates_{i}.parquet")
                # A file stream delivers files in modification-time order; make it the seq order.
                os.utime(feed / f"product_updates_{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    (feed / "product_rows.parquet").symlink_to(os.path.join(sf0001, "product_rows.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    got = R.stream_replay_product_updates(spark, str(feed), store, files_per_batch=1)
    assert result_rows(got) == one
    assert store.current("products_live").progress["last_seq"] == log.agg({"seq": "max"}).collect()[0][0]


def test_commands_in_any_order_give_the_same_table(spark, tmp_path):
    """Late, early and repeated commands, with a bad one that does no harm since its name is removed before."""
    choice = random.Random(11)
    methods = [("price_abs", 9.0), ("price_percent", 0.5), ("quantity_add", 4), ("quantity_sub", 7), ("available", True), ("odd", None)]
    log = [log_row(seq, choice.choice("abcd"), *choice.choice(methods)) for seq in range(1, 120)]
    log[50], log[80] = log_row(51, "a", "remove", None), log_row(81, "a", "quantity_add", "x")
    prods = [product_row(i, choice.choice("abcde"), 10.0, 5) for i in range(1, 12)]
    want = model_rows(model_replay(prods, [c for c in log if c["seq"] != 81])[0])
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace_buckets("live", products_df(spark, prods).withColumn("b", R.name_bucket("name", 4)), "b", range(4))
    late = log[:]
    choice.shuffle(late)
    for batch in (log[:10], late[:60], late[50:], late[:20]):
        R.apply_in_order(store, "live", log_df(spark, [c for c in batch if c["seq"] != 77]), 4)
    assert store.current("live").progress["last_seq"] == 76
    R.apply_in_order(store, "live", log_df(spark, log[76:77]), 4)
    assert store.current("live").progress["last_seq"] == 119 and R.waiting_commands(store, "live").isEmpty()
    assert result_rows(R.live_products(store, "live")) == want


@pytest.mark.parametrize(("seqs", "end"), [([], 3), ([5, 6], 3), ([4], 4), ([4, 5, 5, 6, 7, 9], 7), (range(4, 30), 29), ([*range(4, 14), 15], 13)])
def test_positions_without_a_gap(spark, seqs, end):
    waiting = spark.createDataFrame([(s,) for s in seqs], "seq long")
    assert R.complete_until(waiting, 3, width=5) == end


def test_waiting_commands_are_searched_only_once_the_next_one_is_there(spark, tmp_path, monkeypatch):
    store, searched, search = TableStore(spark, str(tmp_path / "s")), [], R.complete_until
    monkeypatch.setattr(R, "complete_until", lambda waiting, done: searched.append(done) or search(waiting, done))
    rows = products_df(spark, [product_row(1, "a", 5.0, 10)]).withColumn("b", R.name_bucket("name", 4))
    store.replace_buckets("live", rows, "b", range(4))
    log = [log_row(seq, "a", "quantity_add", 1) for seq in range(1, 10)]
    for batch in ([3, 4], [4, 2, 9], [1], [6], [5, 5]):
        R.apply_in_order(store, "live", log_df(spark, [log[seq - 1] for seq in batch]), 4)
    assert searched == [0, 4]
    assert store.current("live").progress["last_seq"] == 6 and store.read("live").first()["quantity"] == 16
    assert [r["seq"] for r in R.waiting_commands(store, "live").collect()] == [9]


def test_resumed_replay_equals_one_replay(spark, sf0001, tmp_path):
    log = P._log(spark, sf0001)
    one = result_rows(changelog.replay(P._products(spark, sf0001), log))
    store = TableStore(spark, str(tmp_path / "store"))
    P.load_products_into(store, P.raw_table(spark, sf0001, "product_rows"))
    loaded = result_rows(store.read("products_data"))
    R.resumable_replay(store, log, batches=5, stop_after=2)
    assert result_rows(store.read("products_data")) == loaded
    R.resumable_replay(store, log, batches=5, stop_after=1)
    final = R.resumable_replay(store, log, batches=5)
    assert result_rows(final) == one
    assert result_rows(R.resumable_replay(store, log, batches=5)) == one


def test_load_fails_on_bad_number(spark):
    rows = spark.createDataFrame(
        [(1, "f.csv", "nut", "1.5", "2", "snacks", "Oslo", "True", "7"),
         (2, "f.csv", "fan", "abc", "4", "toys", "Lima", "True", "9")],
        "seq long, source_file string, name string, price string, quantity string, category string, "
        "fromCity string, isAvailable string, views string",
    )
    with pytest.raises(LoadError):
        P.numbered_products(rows)


def test_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    prods = [product_row(i, f"p{i}", 10.0, 5) for i in range(1, 41)]
    table = products_df(spark, prods).withColumn("b", R.name_bucket("name", 8))
    store.replace_buckets("live", table, "b", range(8))
    before = set(store.current("live").parts)
    assert R.apply_batch_to_buckets(store, "live", log_df(spark, [log_row(1, "p7", "price_abs", 3.0)]), 8)
    after = set(store.current("live").parts)
    assert len(before - after) == 1 and len(after - before) == 1
    rows = {r["id"]: r for r in store.read("live", PRODUCTS_DATA).collect()}
    assert len(rows) == 40 and rows[7]["price"] == 3.0 and rows[7]["update_count"] == 1
    assert not R.apply_batch_to_buckets(store, "live", log_df(spark, [log_row(1, "p7", "price_abs", 9.0)]), 8)


def test_shortfalls_and_hourly_prices_match_the_model(spark, sf0001):
    loaded = [r.asDict() for r in P._products(spark, sf0001).collect()]
    log = {r["seq"]: r for r in P._log(spark, sf0001).collect()}
    _, trail = model_replay(loaded, [{k: r[k] for k in ("seq", "name", "method", "param")} for r in log.values()])
    first = {}
    for r in sorted(loaded, key=lambda r: r["id"]):
        first.setdefault(r["name"], r)
    stock = {name: r["quantity"] for name, r in first.items()}
    short, hours = {}, {}
    for seq, name, method, price, quantity, _ in trail:
        if method in ("quantity_add", "quantity_sub"):
            step = int(float(log[seq]["param"])) * (1 if method == "quantity_add" else -1)
            if stock[name] + step < 1:
                n, units, _ = short.get(name, (0, 0, 0))
                short[name] = (n + 1, units + 1 - stock[name] - step, seq)
        stock[name] = quantity
        hour = log[seq]["logged_at"].replace(minute=0, second=0, microsecond=0)
        hours.setdefault((first[name]["category"], hour), []).append(price)
    assert {r[0]: tuple(r)[1:] for r in P.stock_shortfalls(spark, sf0001).collect()} == short
    got = {(r[0], r[1]): (r[2], r[3]) for r in P.product_hourly_price_index(spark, sf0001).collect()}
    assert got.keys() == hours.keys()
    for key, prices in hours.items():
        assert got[key] == (len(prices), pytest.approx(sum(prices) / len(prices)))


def test_trail_refuses_an_invalid_log(spark):
    prods = [product_row(1, "A", None, 5)]
    with pytest.raises(LoadError, match="seq 1"):
        changelog.change_trail(products_df(spark, prods), log_df(spark, [log_row(1, "A", "price_percent", 0.1)]))


def test_replay_does_not_depend_on_partitioning(spark, sf0001):
    products = P._products(spark, sf0001)
    log = P._log(spark, sf0001)
    one = result_rows(changelog.replay(products.repartition(1), log.repartition(1)))
    many = result_rows(changelog.replay(products.repartition(5), log.repartition(9)))
    assert one == many


def test_only_busy_names_are_cut_into_chunks(spark):
    """However far apart the few commands of a name lie, they stay together."""
    products = products_df(spark, [product_row(1, "rare", 10.0, 5), product_row(2, "busy", 10.0, 5)])
    places = {"rare": [1, 40, 80], "busy": range(2, 12)}
    log = log_df(spark, [{"seq": s, "name": n, "method": "quantity_add", "param": "1"} for n, at in places.items() for s in at])
    _, _, chunks, chained = changelog._chunked(products, log, 5)
    assert sorted(tuple(r) for r in chunks.groupBy("name").count().collect()) == [("busy", 3), ("rare", 1)]
    assert {r["name"] for r in chained.collect()} == {"busy"}
    assert {(r["name"], r["chunk"]) for r in changelog.in_chunks(log, 5).collect()} == {("rare", 0), ("busy", 0), ("busy", 1), ("busy", 2)}
