"""Web archives: an exact round trip of all pages, and streams cut at any place."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest
from hypothesis import given
from hypothesis import strategies as st

import tessel.llm.warc as W


def expected(rows):
    first, out = {}, []
    for page_id, html in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        lead = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        kind = ("response", None) if lead == page_id else ("revisit", lead)
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), *kind))
    return out


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "html").collect()]
    assert sorted(tuple(r) for r in W.archived_pages(spark, sf001).collect()) == expected(rows)


def test_odd_rows(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "é\r\n\r\nWARC/1.1\r\n" * 20), (4, "é\r\n\r\nWARC/1.1\r\n" * 20), (5, "x" * 3_000_000), (6, "ab"), (7, "ab")]
    pages = spark.createDataFrame([(i, None if i % 2 else "http://a/ b\r\n", h, "clash") for i, h in rows], "page_id long, url string, html string, digest string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(tuple(r) for r in W.archived_pages(spark, str(tmp_path)).collect()) == expected(rows)
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert W.archived_pages(spark, f"{tmp_path}/none").count() == 0


@given(st.lists(st.binary(max_size=50), max_size=6), st.integers(1, 60), st.booleans())
def test_any_stream(blocks, size, one_member):
    records = [W.warc_record({"WARC-Type": "response"}, b) for b in blocks]
    data = gzip.compress(b"".join(records)) if one_member else b"".join(map(gzip.compress, records))
    inflated = b"".join(W.inflated(io.BytesIO(data)))
    chunks = [inflated[i : i + size] for i in range(0, len(inflated), size)]
    assert [r for _, r in W.split_records(chunks)] == records


def test_a_cut_record_is_an_error():
    with pytest.raises(EOFError):
        list(W.split_records([W.warc_record({}, b"block")[:-6]]))


def test_archives_are_dealt_evenly(spark):
    archives = spark.range(60).select(W.F.col("id").cast("string").alias("archive"))
    tasks = lambda most: sorted(r["count"] for r in W.spread(archives, most).groupBy(W.F.spark_partition_id()).count().collect())
    assert tasks(100) == [1] * 60 and sum(tasks(7)) == 60 and min(tasks(7)) >= 5
