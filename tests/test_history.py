"""Stock history and repeated commands against replays by the row-by-row model."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tessel.plans import products as P
from tessel.schemas import PRODUCTS_DATA

LOG = "seq long, logged_at timestamp, name string, method string, param string"
START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def shop(seed):
    """Products with repeated and missing names, and a log with late, repeated and unmatched commands."""
    choice = random.Random(seed)
    names = ["a", "b", "c", "d", "e"]
    products = [
        {"id": i, "name": choice.choice([*names, None]), "price": float(choice.randint(1, 90)), "quantity": choice.randint(1, 50),
         "category": choice.choice("XY"), "fromCity": "x", "isAvailable": 0, "views": 1, "update_count": 0}
        for i in range(1, 15)
    ]
    log, at = [], START
    for seq in range(3, 160, 2):
        at += dt.timedelta(hours=choice.choice([0, 1, 9]))
        method, param = choice.choice([("price_abs", "7.5"), ("price_percent", "0.1"), ("quantity_add", "3"), ("quantity_sub", "9"),
                                       ("available", "true"), ("odd", None), *[("remove", None)] * (seq > 100)])
        command = {"seq": seq, "logged_at": at - dt.timedelta(hours=choice.choice([0, 0, 0, 40])), "name": choice.choice([*names, "none", None]),
                   "method": method, "param": param}
        if log and choice.random() < 0.3:
            command |= {k: log[-1][k] for k in ("name", "method", "param")}
        log.append(command)
    return products, log


def frames(spark, products, log):
    rows = [tuple(r[f.name] for f in PRODUCTS_DATA) for r in products]
    return spark.createDataFrame(rows, PRODUCTS_DATA), spark.createDataFrame([tuple(c.values()) for c in log], LOG)


def test_value_classes(spark):
    choice = random.Random(11)
    rows = [(i, f"p{i % 7}", choice.choice([None, 0.0, -3.0, 2.5, 9.0, 40.0]), choice.choice([None, 1, 3, 20])) for i in range(200)]
    worth = lambda r: max(0.0, (r[2] or 0.0) * (r[3] or 0))
    total, before, want = sum(map(worth, rows)), 0.0, {}
    for r in sorted(rows, key=lambda r: (-worth(r), r[0])):
        want[r[0]] = (r[1], worth(r), before, "A" if before < 0.8 * total else "B" if before < 0.95 * total else "C")
        before += worth(r)
    table = lambda rows: spark.createDataFrame(rows, "id long, name string, price double, quantity long")
    assert {r["id"]: tuple(r)[1:] for r in P.value_classes(table(rows)).collect()} == want
    assert [r["class"] for r in P.value_classes(table([(1, "a", 0.0, 5), (2, None, None, None)])).collect()] == ["C", "C"]
    assert P.value_classes(table([])).count() == 0
