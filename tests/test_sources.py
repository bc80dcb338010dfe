"""Readers against the raw tables: render a table to its file format, read it back, compare."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
import pickle

import pandas as pd
import pytest

from tessel.sources import readers


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def test_json_exports_round_trip(spark, sf0001, tmp_path):
    rows = table(sf0001, "listings").drop(columns=["source_file"])
    records = [{k: none_if_nan(v) for k, v in r.items()} for r in rows.to_dict("records")]
    for r in records:
        for k in ("id", "zipcode", "floors", "year", "prob_price", "views"):
            if r[k] is not None:
                r[k] = int(r[k])
        r["parking"] = None if r["parking"] is None else bool(r["parking"])
    half = len(records) // 2
    for i, part in enumerate([records[:half], records[half:]]):
        (tmp_path / f"export_{i}.json").write_text(json.dumps(part, ensure_ascii=False), encoding="utf-8")
    got = readers.read_json_exports(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r["seq"] for r in got] == list(range(1, len(records) + 1))
    assert [{k: r[k] for k in records[0]} for r in got] == records


def test_json_record_lacking_a_field_fails(spark, tmp_path):
    (tmp_path / "x.json").write_text(json.dumps([{"id": 1, "name": "a"}]), encoding="utf-8")
    with pytest.raises(Exception, match="record lacks"):
        readers.read_json_exports(spark, str(tmp_path)).collect()


def test_named_csv_round_trip(spark, sf0001, tmp_path):
    rows = table(sf0001, "reviews")
    cols = readers.REVIEW_FIELDS
    # Columns are written in a different order than read, to check picking by name.
    order = ["comment", "security", "name", "rating", "functionality", "convenience"]
    with open(tmp_path / "reviews_a.csv", "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f, delimiter=";", quotechar='"', lineterminator="\n")
        w.writerow(order)
        for r in rows.sort_values("seq").to_dict("records"):
            w.writerow(["" if none_if_nan(r[c]) is None else r[c] for c in order])
    got = readers.read_named_csv(spark, str(tmp_path / "reviews_a.csv")).orderBy("seq").collect()
    want = rows.sort_values("seq").to_dict("records")
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for c in cols:
            expect = none_if_nan(w[c])
            assert g[c] == (None if expect == "" else expect)


def test_ragged_csv_round_trip(spark, sf0001, tmp_path):
    rows = table(sf0001, "product_rows").sort_values("seq")
    cols = readers.PRODUCT_FIELDS
    lines = [";".join(cols)]
    for r in rows.to_dict("records"):
        values = [none_if_nan(r[c]) for c in cols]
        while values and values[-1] is None:
            values.pop()
        lines.append(";".join("" if v is None else v for v in values))
    (tmp_path / "product_data.csv").write_text("\r\n".join(lines) + "\r\n", encoding="utf-8")
    got = readers.read_ragged_csv(spark, str(tmp_path / "product_data.csv")).orderBy("seq").collect()
    want = rows.to_dict("records")
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert [g[c] for c in cols] == [none_if_nan(w[c]) or None for c in cols]


def write_blocks(path, blocks):
    with open(path, "w", encoding="utf-8", newline="") as f:
        for b in blocks:
            f.write(b + "\n=====\n")


def test_kv_blocks_round_trip_across_many_splits(spark, sf0001, tmp_path):
    blocks = table(sf0001, "track_blocks").sort_values("seq")["block"].tolist()
    write_blocks(tmp_path / "tracks_0.text", blocks[:100])
    write_blocks(tmp_path / "tracks_1.text", blocks[100:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "53")
    try:
        got = readers.read_kv_blocks(spark, str(tmp_path)).orderBy("seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    kept = [b for b in blocks if b.strip()]
    assert [r["block"] for r in got] == kept
    assert [r["seq"] for r in got] == list(range(1, len(kept) + 1))


def test_four_hundred_records_each_once_in_order(spark, tmp_path):
    blocks = [f"artist::a{i}\nsong::s{i}\nyear::2001" for i in range(400)]
    write_blocks(tmp_path / "many.text", blocks)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "53")
    try:
        got = readers.read_kv_blocks(spark, str(tmp_path / "many.text")).orderBy("seq").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["block"] for r in got] == blocks


def test_names_that_spark_hides(spark, tmp_path):
    """Names with a leading underscore, brackets and spaces are read, alone and in a folder; marks of a writer aren't."""
    write_blocks(tmp_path / "_part [1] é.text", ["artist::a", "artist::b"])
    write_blocks(tmp_path / "part_2.text", ["artist::c"])
    for name in ("_SUCCESS", ".part_2.text.crc", "_temporary/part_3.text"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("artist::x")
    got = readers.read_kv_blocks(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r["block"] for r in got] == ["artist::a", "artist::b", "artist::c"]
    assert [r["source_file"] for r in got] == [f"file:{tmp_path}/{name}" for name in ("_part%20%5B1%5D%20é.text",) * 2 + ("part_2.text",)]
    (tmp_path / "_records.pkl").write_bytes(pickle.dumps([{"artist": "a"}]))
    assert readers.read_pickled_records(spark, str(tmp_path / "_rec*.pkl")).count() == 1
    with pytest.raises(FileNotFoundError):
        readers.read_kv_blocks(spark, str(tmp_path / "none.text"))


def test_csv_files_with_other_headers_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name;rating\nx;1\n")
    (tmp_path / "b.csv").write_text("rating;name\n1;x\n")
    with pytest.raises(Exception, match="header"):
        readers.read_named_csv(spark, str(tmp_path), ["name", "rating"]).collect()


def test_pickled_records_round_trip(spark, sf0001, tmp_path):
    records = [json.loads(r) for r in table(sf0001, "track_records").sort_values("seq")["record"]]
    for i, part in enumerate([records[:70], records[70:]]):
        (tmp_path / f"records_{i}.pkl").write_bytes(pickle.dumps(part))
    got = readers.read_pickled_records(spark, str(tmp_path)).orderBy("seq").collect()
    assert [json.loads(r["record"]) for r in got] == records


def test_pickled_commands_round_trip(spark, sf0001, tmp_path):
    log = table(sf0001, "product_updates").sort_values("seq")
    cmds = [
        {"name": none_if_nan(r["name"]), "method": none_if_nan(r["method"]),
         "param": None if none_if_nan(r["param"]) is None else json.loads(r["param"]),
         "logged_at": r["logged_at"].isoformat()}
        for r in log.to_dict("records")
    ]
    (tmp_path / "update_log.pkl").write_bytes(pickle.dumps(cmds))
    got = readers.read_pickled_commands(spark, str(tmp_path / "update_log.pkl")).orderBy("seq").collect()
    assert [(r["name"], r["method"]) for r in got] == [(c["name"], c["method"]) for c in cmds]
    assert [None if r["param"] is None else json.loads(r["param"]) for r in got] == [c["param"] for c in cmds]
    first = log.iloc[0]["logged_at"].tz_convert("UTC").tz_localize(None).to_pydatetime()
    assert got[0]["logged_at"] == first


def test_pickle_with_class_reference_is_refused(spark, tmp_path):
    # Made up for the test: a pickle that names a class, which plain data never does.
    (tmp_path / "bad.pkl").write_bytes(pickle.dumps([{"when": dt.date(2026, 1, 1)}]))
    with pytest.raises(Exception, match="refusing to load"):
        readers.read_pickled_records(spark, str(tmp_path / "bad.pkl")).collect()


def test_pickle_that_is_not_a_list_of_dicts_names_the_file(spark, tmp_path):
    (tmp_path / "odd.pkl").write_bytes(pickle.dumps({"not": "a list"}))
    with pytest.raises(Exception, match="odd.pkl: expected a list of dicts"):
        readers.read_pickled_records(spark, str(tmp_path / "odd.pkl")).collect()


def test_command_lacking_a_key_fails(spark, tmp_path):
    (tmp_path / "log.pkl").write_bytes(pickle.dumps([{"name": "a", "method": "remove"}]))
    with pytest.raises(Exception, match="lacks"):
        readers.read_pickled_commands(spark, str(tmp_path / "log.pkl")).collect()


def test_arrival_order_follows_file_names_then_lines(spark, tmp_path):
    # Written in reverse name order, read in name order.
    for name, first in (("part_b.csv", 10), ("part_a.csv", 0)):
        lines = ["name;price;quantity;category;fromCity;isAvailable;views"]
        lines += [f"p{first + i};1;1;toys;X;True;1" for i in range(5)]
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = readers.read_ragged_csv(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r["name"] for r in got] == [f"p{i}" for i in range(5)] + [f"p{i}" for i in range(10, 15)]
    assert [r["seq"] for r in got] == list(range(1, 11))


def test_records_end_at_four_or_more_equals_signs(spark, tmp_path):
    from tessel.sources.readers import read_kv_blocks

    (tmp_path / "songs.txt").write_text("a::1\n====\nb::2\n=====\nc::3\n========\n")
    assert [r["block"] for r in read_kv_blocks(spark, str(tmp_path / "songs.txt")).orderBy("seq").collect()] == ["a::1", "b::2", "c::3"]
