"""Physical plans: pruning and pushdown reach the scans, and no row-at-a-time Python runs."""

from __future__ import annotations

import contextlib
import io

from tessel.operators import changelog
from tessel.plans import listings as L
from tessel.plans import music as M
from tessel.plans import products as P
from tessel.plans import reviews as V


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_statistics_read_only_their_column(spark, sf0001):
    text = plan_text(L.listing_views_stats(spark, sf0001))
    assert "ReadSchema: struct<views:bigint>" in text


def test_parking_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(L.least_viewed_parking_listings(spark, sf0001))
    assert "EqualTo(parking,true)" in text
    assert "TakeOrderedAndProject" in text


def test_review_totals_aggregate_before_the_join(spark, sf0001):
    text = plan_text(V.property_review_count(spark, sf0001))
    assert "partial_count" in text
    assert "ReadSchema: struct<name:string>" in text


def test_no_row_at_a_time_python(spark, sf0001):
    products = P._products(spark, sf0001)
    log = P._log(spark, sf0001)
    for df in (
        M.catalogue(*M._inputs(spark, sf0001)),
        changelog.replay(products, log),
        V.review_join(spark, sf0001),
        L.profile_listings(L._properties(spark, sf0001)),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text


def test_replay_groups_by_name_and_chunk(spark, sf0001):
    products = P._products(spark, sf0001)
    log = P._log(spark, sf0001)
    names, ops, chunks, _ = changelog._chunked(products, log, changelog.CHUNK_WIDTH)
    text = plan_text(ops.groupBy("name", "chunk").count())
    assert "hashpartitioning(name" in text and "chunk" in text
