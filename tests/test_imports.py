"""Import of source files, with names that Spark hides and records that aren't loaded."""

from __future__ import annotations

import json
import pickle

import pytest

from tessel.plans.imports import import_files
from tessel.sources.tables import TableStore

LISTING = {"name": "n", "street": None, "city": "Ж", "zipcode": 1, "floors": 1, "year": 1, "parking": True, "prob_price": 1, "views": 1}


def write(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content if isinstance(content, bytes) else content.encode())


def test_import(spark, tmp_path):
    track = lambda artist, year=2000: {"artist": artist, "song": "s", "year": year, "duration_ms": 1}
    write(tmp_path / "in", {
        "listings/a.json": json.dumps([{"id": i, **LISTING} for i in (7, 3)]),
        "listings/b/_c.json": json.dumps([{"id": 5, **LISTING}]),
        "reviews/_r 1.csv": 'name;rating;convenience;security;functionality;comment\nn;4.5;1;2;3;"a;""b""\nc"\nn;4;1;2;3;\n',
        "reviews/s.csv": "name;rating;convenience;security;functionality;comment\n",
        "product_rows/_p.csv": 'name;price;quantity;category;fromCity;isAvailable;views\r\r\np;1.5;2;toys;X;True;3\r\r\nq;1;2;X;True;4\r\r\n',
        "track_blocks/_t.text": "artist::a\nsong::s\nyear::2000\n=====\n \n=====\nartist::a\nsong::s\nyear::2000\n=====\n",
        "track_blocks/u.text": " \n=====\n",
        "track_records/_x.pkl": pickle.dumps([track("a"), track("b"), track("c", 0), track("d")]),
    })
    store = TableStore(spark, str(tmp_path / "store"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in import_files(spark, str(tmp_path / "in"), store).collect()}
    assert got == {
        ("listings", "a.json"): (2, 2, 3, 7), ("listings", "b/_c.json"): (1, 1, 5, 5),
        ("reviews", "_r 1.csv"): (2, 2, 1, 2), ("reviews", "s.csv"): (0, 0, None, None),
        ("product_rows", "_p.csv"): (2, 2, 1, 2),
        ("track_blocks", "_t.text"): (2, 1, 1, 1), ("track_blocks", "u.text"): (0, 0, None, None),
        ("track_records", "_x.pkl"): (4, 2, 2, 3),
    }
    assert [r["comment"] for r in store.read("property_reviews").orderBy("id").collect()] == ['a;"b"\nc', None]
    assert [r["artist"] for r in store.read("music_data").orderBy("id").collect()] == ["a", "b", "d"]
    with pytest.raises(Exception, match="stored ids"):
        import_files(spark, str(tmp_path / "in"), store)
