"""Parsing, coercion, dedup and id assignment of the music catalogue."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessel.operators.analytics import column_stats
from tessel.operators.keys import keep_first, union_sources
from tessel.plans import music
from tessel.sources.tables import TableStore


def blocks_df(spark, blocks):
    return spark.createDataFrame([(i + 1, "t.text", b) for i, b in enumerate(blocks)],
                                 "seq long, source_file string, block string")


def records_df(spark, records, start=1):
    return spark.createDataFrame(
        [(start + i, "r.pkl", r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)],
        "seq long, source_file string, record string",
    )


def test_block_parsing_rules(spark):
    blocks = [
        "artist:: A \nsong:: a::b \nyear::1\nyear::2\njunk line\nduration_ms::10\ntempo::1.5\ngenre::set()",
        "artist::B\r\nsong::C\r\nyear:: 2001\r\n",
        "   ",
        "no keys here",
        "artist::D\nsong::E\nyear::2005",
    ]
    rows = {r["seq"]: r for r in music.parse_blocks(blocks_df(spark, blocks)).collect()}
    assert sorted(rows) == [1, 2, 5]
    assert (rows[1]["artist"], rows[1]["song"], rows[1]["year"], rows[1]["tempo"], rows[1]["genre"]) == (
        "A", "a::b", 2, 1.5, "set()")
    assert (rows[2]["song"], rows[2]["year"]) == ("C", 2001)
    assert rows[5]["tempo"] is None and rows[5]["genre"] is None


def test_block_with_bad_number_fails_and_is_reported(spark):
    df = blocks_df(spark, ["artist::A\nsong::B\nyear::soon", "artist::A\nsong::B\ntempo::fast"])
    # Either bad block may be reached first, so each message is checked on its own block.
    with pytest.raises(Exception, match="malformed year in block 1"):
        music.parse_blocks(blocks_df(spark, ["artist::A\nsong::B\nyear::soon"])).collect()
    with pytest.raises(Exception, match="malformed tempo in block 1"):
        music.parse_blocks(blocks_df(spark, ["artist::A\nsong::B\ntempo::fast"])).collect()
    with pytest.raises(Exception, match="malformed (year|tempo)"):
        music.parse_blocks(df).collect()
    problems = sorted(tuple(r) for r in music.block_problems(df).collect())
    assert problems == [(1, "year", "soon"), (2, "tempo", "fast")]


def test_record_coercion_rules(spark):
    records = [
        {"artist": "A", "song": "S", "duration_ms": 100, "year": 2001},
        {"artist": "A", "song": "S", "duration_ms": 100, "year": 2001, "tempo": None},
        {"artist": "A", "song": "S", "duration_ms": "12.5", "year": 2001},
        {"artist": "A", "song": "S", "duration_ms": 12.9, "year": " 2011 ", "tempo": "96.5", "genre": None},
        {"artist": "A", "song": "S", "duration_ms": True, "year": 2001, "tempo": False},
        {"song": "S", "duration_ms": 1},
        {"artist": "A", "song": "S", "duration_ms": "n/a", "year": 2001},
        {"artist": "A", "song": "S", "duration_ms": -7.9, "year": "MMXI"},
    ]
    rows = {r["seq"]: r for r in music.coerce_records(records_df(spark, records)).collect()}
    assert sorted(rows) == [1, 4, 5, 6]
    assert (rows[1]["tempo"], rows[1]["genre"]) == (0.0, "")
    assert (rows[4]["duration_ms"], rows[4]["year"], rows[4]["tempo"], rows[4]["genre"]) == (12, 2011, 96.5, None)
    assert (rows[5]["duration_ms"], rows[5]["tempo"]) == (1, 0.0)
    assert (rows[6]["artist"], rows[6]["year"]) == (None, 0)


def test_record_that_is_not_an_object_fails(spark):
    with pytest.raises(Exception, match="not a JSON object"):
        music.coerce_records(records_df(spark, ["[1, 2]"])).collect()


@pytest.fixture
def times_parsed(spark):
    """How often a plan parses the text of a block and of a record."""
    blocks, records = blocks_df(spark, ["artist::A\nsong::B\nyear::1"]), records_df(spark, [{"artist": "A"}])

    def count(report):
        plan = report(blocks, records)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("split(block"), plan.count("parseJson(record")

    return count


def test_tracks_are_parsed_once_for_a_load(times_parsed):
    assert times_parsed(lambda b, r: music.has_track_key(music.incoming_tracks(b, r))) == (1, 1)


def test_tracks_are_parsed_once_for_their_key_conflicts(times_parsed):
    assert times_parsed(music.key_conflicts) == (1, 1)


@pytest.fixture
def lookups(spark):
    """How often a plan looks up the artist, year and tempo of a block and of a record."""
    blocks, records = blocks_df(spark, ["artist::A\nsong::B\nyear::1"]), records_df(spark, [{"artist": "A"}])

    def count(report):
        plan = report(blocks, records)._jdf.queryExecution().optimizedPlan().toString()
        return [(plan.count(f"= {key})"), plan.count(f"$.{key}")) for key in ("artist", "year", "tempo")]

    return count


def test_each_value_of_a_track_is_found_once(lookups):
    assert lookups(lambda b, r: music.has_track_key(music.incoming_tracks(b, r))) == [(1, 1)] * 3


def test_each_value_is_found_once_for_key_conflicts(lookups):
    assert lookups(music.key_conflicts) == [(1, 1)] * 3


def test_each_value_is_found_once_for_recent_tracks(lookups):
    recent = lambda b, r: music.has_track_key(music.incoming_tracks(b, r)).where(f"year > {music.RECENT_AFTER}")
    assert lookups(recent) == [(1, 1)] * 3


def test_each_value_is_found_once_for_tempo_statistics(lookups):
    tracks = lambda b, r: keep_first(music.has_track_key(music.incoming_tracks(b, r)), music.TRACK_KEYS, ["source_rank", "seq"])
    assert lookups(lambda b, r: column_stats(tracks(b, r), "tempo")) == [(1, 1)] * 3


@pytest.mark.parametrize("parse, column, text", [
    (music.parse_blocks, "block", "concat('artist::', uuid(), '\nsong::', uuid(), '\nyear::2001')"),
    (music.coerce_records, "record", "to_json(struct(uuid() as artist, uuid() as song, 2001 as year))"),
])
def test_rows_that_are_read_by_one_task_are_parsed_by_several(spark, tmp_path, parse, column, text):
    path = str(tmp_path / "rows")
    spark.range(0, 60000, 1, 1).selectExpr("id as seq", f"{text} as {column}").write.parquet(path)
    tasks = parse(spark.read.parquet(path)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 60000 and max(r["count"] for r in tasks) <= 30000


@pytest.fixture
def busiest_share(spark, tmp_path):
    """The largest share of a report's rows in one task, where one task reads each source."""
    text = {
        "block": "concat('artist::', uuid(), '\nsong::', uuid(), '\nyear::2011\ntempo::1.5')",
        "record": "to_json(struct(uuid() as artist, uuid() as song, 2011 as year, 1.5 as tempo))",
    }
    for name, row in text.items():
        spark.range(0, 60000, 1, 1).selectExpr("id as seq", f"{row} as {name}").write.parquet(str(tmp_path / name))

    def share(report):
        rows = report(*(spark.read.parquet(str(tmp_path / name)) for name in text))
        counts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(counts) == 120000
        return max(counts) / 120000

    return share


def test_recent_tracks_are_parsed_by_several_tasks(busiest_share):
    assert busiest_share(lambda b, r: music.has_track_key(music.incoming_tracks(b, r)).where(f"year > {music.RECENT_AFTER}")) <= 0.3


def test_tempos_are_parsed_by_several_tasks(busiest_share):
    assert busiest_share(lambda b, r: music.has_track_key(music.incoming_tracks(b, r)).select("tempo")) <= 0.3


def test_text_source_wins_and_case_matters(spark):
    blocks = blocks_df(spark, ["artist::A\nsong::S\nyear::2001\ntempo::1.0",
                               "artist::A\nsong::s\nyear::2001\ntempo::2.0"])
    records = records_df(spark, [{"artist": "A", "song": "S", "year": 2001, "tempo": 9.0},
                                 {"artist": "A", "song": "T", "year": 0},
                                 {"artist": "", "song": "T", "year": 2001}])
    got = sorted((r["id"], r["song"], r["tempo"]) for r in music.catalogue(blocks, records).collect())
    assert got == [(1, "S", 1.0), (2, "s", 2.0)]


def test_second_load_continues_ids_and_skips_stored_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    first = records_df(spark, [{"artist": "x", "song": "x", "year": 1}, {"artist": "x", "song": "x", "year": 1},
                               {"artist": "y", "song": "y", "year": 1}])
    second = records_df(spark, [{"artist": "y", "song": "y", "year": 1}, {"artist": "z", "song": "z", "year": 1}], 10)
    music.insert_tracks(store, union_sources([music.coerce_records(first)]))
    added = music.insert_tracks(store, union_sources([music.coerce_records(second)])).collect()
    assert [(r["id"], r["artist"]) for r in added] == [(3, "z")]
    table = sorted((r["id"], r["artist"]) for r in store.read("music_data").collect())
    assert table == [(1, "x"), (2, "y"), (3, "z")]
    assert store.current("music_data").high_water == 3


def test_rerun_changes_nothing(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    once = sorted(tuple(r) for r in music.load_tracks(spark, sf0001, store).collect())
    again = sorted(tuple(r) for r in music.load_tracks(spark, sf0001, store).collect())
    assert once == again
    assert len({r[0] for r in once}) == len(once) == max(r[0] for r in once)


def test_exports_parse_back_to_the_rows(spark, sf0001, tmp_path):
    tracks = music.catalogue(*music._inputs(spark, sf0001))
    out = music.export_tracks(tracks, str(tmp_path / "json"))
    cols = music.MUSIC_COLUMNS
    got = sorted(tuple(json.loads(r["json"])[c] for c in cols) for r in out.collect())
    assert got == sorted(tuple(r[c] for c in cols) for r in tracks.collect())
    assert all(set(json.loads(r["json"])) == set(cols) for r in out.collect())


def test_profile_agrees_with_the_single_reports(spark, sf0001):
    tracks = music.catalogue(*music._inputs(spark, sf0001))
    prof = music.profile_tracks(tracks).collect()[0]
    assert prof["shortest_ids"] == [r["id"] for r in music.shortest(tracks).orderBy("rank").collect()]
    assert prof["shortest_recent_ids"] == [r["id"] for r in music.shortest_recent(tracks).orderBy("rank").collect()]
    genres = [(g["genre"], g["track_count"]) for g in prof["genre_counts"]]
    assert genres[0][0] is None or all(g is not None for g, _ in genres)
    assert sorted(genres, key=lambda x: (x[0] is not None, x[0] or "")) == genres


def test_approximate_distinct_artists_is_close(spark, sf001):
    tracks = music.catalogue(*music._inputs(spark, sf001))
    exact = tracks.where("artist is not null").select("artist").distinct().count()
    est = music.approx_distinct_artists(spark, sf001).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_catalogue_does_not_depend_on_partitioning(spark, sf0001):
    blocks, records = music._inputs(spark, sf0001)
    results = []
    for n in (1, 7):
        cat = music.catalogue(blocks.repartition(n), records.repartition(n))
        results.append(sorted(tuple(r) for r in cat.collect()))
    assert results[0] == results[1]


def test_a_malformed_number_fails_the_load_even_without_an_artist(spark):
    blocks = spark.createDataFrame([(1, "artist::\nsong::b\nduration_ms::abc\nyear::2001")], "seq long, block string")
    for columns in (["song"], ["artist", "tempo"]):
        with pytest.raises(Exception, match="malformed duration_ms in block 1"):
            music.has_track_key(music.parse_blocks(blocks)).select(*columns).collect()


def test_a_malformed_number_fails_the_load_even_if_keys_are_absent(spark):
    blocks = spark.createDataFrame([(1, "duration_ms::abc")], "seq long, block string")
    with pytest.raises(Exception, match="malformed duration_ms in block 1"):
        music.has_track_key(music.parse_blocks(blocks)).select("song").collect()


def test_white_space_of_any_kind_is_stripped_from_keys_and_values(spark):
    blocks = ["\u3000artist\x1f::\x85 A\u2003B \u2028\nyear\xa0:: 7\x0b\nsong:::x::\t"]
    row = music.parse_blocks(blocks_df(spark, blocks)).first()
    assert (row["artist"], row["year"], row["song"]) == ("A\u2003B", 7, ":x::")
