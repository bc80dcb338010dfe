"""Review loading: strict numbers, dense ids, resumable file batches, name pairing."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.operators.cleaning import LoadError
from tessel.operators.model import least_squares
from tessel.plans import reviews as V
from tessel.plans.common import raw_table
from tessel.sources.tables import TableStore


def test_load_fails_on_a_bad_number(spark, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    with pytest.raises(LoadError, match="reviews load failed"):
        V.load_reviews(spark, odd_dir, store)
    assert not store.exists("property_reviews") or store.read("property_reviews").count() == 0


def test_batches_resume_without_gaps_or_repeats(spark, sf0001, tmp_path):
    raw = raw_table(spark, sf0001, "reviews")
    # Made-up split of the one source file into three, to load them batch by batch.
    parts = raw.withColumn("source_file", F.when(F.col("seq") <= 150, "f1").when(F.col("seq") <= 300, "f2")
                             .otherwise("f3"))
    store = TableStore(spark, str(tmp_path / "s"))
    V.load_reviews_into(store, parts.where("source_file = 'f1'"), ["f1"])
    final = V.load_review_files(store, parts)
    again = V.load_review_files(store, parts)
    ids = sorted(r["id"] for r in final.collect())
    assert ids == list(range(1, raw.count() + 1))
    assert again.count() == final.count()
    one = V.load_reviews(spark, sf0001, TableStore(spark, str(tmp_path / "one")))
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in one.collect())
    assert store.current("property_reviews").high_water == raw.count()


def test_shared_name_pairs_each_review_with_each_listing(spark):
    props = spark.createDataFrame([(1, "A", "X"), (2, "A", "Y"), (3, "B", "Z")], "id long, name string, city string")
    revs = spark.createDataFrame([(10, "A", 5.0), (11, "A", 4.0), (12, None, 5.0), (13, "C", 5.0)],
                                 "id long, property_name string, rating double")
    pairs = V.pair_reviews(props, revs)
    assert pairs.count() == 4
    totals = {r["name"]: r for r in V.name_review_totals(props, revs).collect()}
    assert set(totals) == {"A"}
    assert (totals["A"]["pairs"], totals["A"]["high_rated"], totals["A"]["avg_rating"]) == (4, 2, 4.5)
    assert sorted(tuple(r) for r in V.high_rated(pairs).collect()) == [("A", "X", 5.0), ("A", "Y", 5.0)]


def test_rating_drivers_match_a_matrix_solution(spark, sf0001):
    rows = V._checked_reviews(spark, sf0001).select("rating", *V.SCORES).toPandas().astype(float)
    x = np.column_stack([np.ones(len(rows)), rows[V.SCORES]])
    want, *_ = np.linalg.lstsq(x, rows["rating"].to_numpy(), rcond=None)
    rest = rows["rating"] - x @ want
    n, *effects, r_squared = V.rating_drivers(spark, sf0001).first()
    assert n == len(rows)
    assert effects == pytest.approx(list(want), abs=1e-9)
    assert r_squared == pytest.approx(1 - (rest**2).sum() / ((rows["rating"] - rows["rating"].mean()) ** 2).sum())


def test_least_squares_without_one_solution(spark):
    schema = "y double, a long, b long"
    line = spark.createDataFrame([(1.0, 0, 0), (3.0, 1, 2), (5.0, 2, 4)], schema)
    assert least_squares(line, "y", ["a", "b"]) == (3, None, 1.0)
    assert least_squares(line, "y", ["a"]) == (3, [1.0, 2.0], 1.0)
    assert least_squares(line.where("a = 0"), "y", ["a"]) == (1, None, None)
    assert least_squares(line.where("a > 9"), "y", ["a"]) == (0, None, None)


def test_scorecard_ranks_do_not_depend_on_the_id_range(spark, sf0001):
    props, rows = V._properties(spark, sf0001), V._checked_reviews(spark, sf0001)
    ranks = [sorted((r["id"], r["city_rank"] or 0) for r in V.scored_listings(props, rows, w).collect()) for w in (7, 1 << 20)]
    assert ranks[0] == ranks[1]
