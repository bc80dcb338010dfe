"""Music job: merge two catalogue formats into one deduplicated ``music_data`` table.

The text source holds ``key::value`` blocks; the record source holds loosely
typed JSON objects (decoded from pickled lists).  The text source is parsed
strictly, failing the job on a malformed number; the record source is
coerced leniently, dropping records whose numbers are unusable.  Rows with
no artist, song or year are dropped, the first row of each exact
(artist, song, year) wins (text before records, then arrival order), keys
already stored are skipped, and new rows get dense ids after the table's
high-water mark.  Reports profile the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.functions.records import json_number_sql, json_row_sql, json_text_sql, kv_row
from tessel.functions.text import is_decimal_text, is_whole_text, strip_ws
from tessel.operators.analytics import column_stats, exact_avg, exact_sum, ranked_list, top_k, value_frequency
from tessel.operators.keys import absent_from, assign_ids, keep_first, union_sources
from tessel.plans.common import DECIMAL_SQL, STRIP_SQL, WHOLE_SQL, raw_table, run_store, spread_rows
from tessel.schemas import MUSIC_DATA
from tessel.sources.sinks import array_document, write_document, write_json_lines
from tessel.sources.tables import TableStore

TRACK_KEYS = ["artist", "song", "year"]
WHOLE_KEYS = ["duration_ms", "year"]
DECIMAL_KEYS = ["tempo"]
TEXT_KEYS = ["artist", "song", "genre"]
SHORTEST_K = 26
RECENT_K = 31
RECENT_AFTER = 2010
MUSIC_COLUMNS = [f.name for f in MUSIC_DATA.fields]


def _malformed(fields: Column) -> dict[str, Column]:
    """Per number's key, whether its text is there but no number of its kind."""
    return {k: ~is_whole_text(fields[k]) for k in WHOLE_KEYS} | {k: ~is_decimal_text(fields[k]) for k in DECIMAL_KEYS}


def block_problems(blocks: DataFrame) -> DataFrame:
    """(seq, key, value) for each number in a block that the parser rejects."""
    fields = F.col("fields")
    checks = [F.when(bad, F.struct(F.lit(k).alias("key"), fields[k].alias("value"))) for k, bad in _malformed(fields).items()]
    found = spread_rows(blocks).select("seq", kv_row(F.col("block"), WHOLE_KEYS + DECIMAL_KEYS).alias("fields"))
    bad = found.select("seq", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"))
    return bad.select("seq", "p.key", "p.value")


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Typed track rows from text blocks; a malformed number fails the job."""

    def track(fields: Column) -> Column:
        def refused(key: str, bad: Column) -> Column:
            msg = F.concat(F.lit(f"malformed {key} in block "), F.col("seq").cast("string"), F.lit(": "), fields[key])
            return F.when(bad, F.raise_error(msg).cast("boolean"))

        # The row depends on the checks: later filters and unused columns can't keep a block from them.
        checks = [refused(k, bad) for k, bad in _malformed(fields).items()]
        return F.when(F.coalesce(*checks, F.lit(True)), F.struct(
            fields["artist"].alias("artist"),
            fields["song"].alias("song"),
            fields["duration_ms"].cast("bigint").alias("duration_ms"),
            fields["year"].cast("bigint").alias("year"),
            fields["tempo"].cast("double").alias("tempo"),
            fields["genre"].alias("genre"),
        ))

    row = kv_row(F.col("block"), WHOLE_KEYS + DECIMAL_KEYS + TEXT_KEYS, track)
    return spread_rows(blocks).select("seq", row.alias("track")).select("seq", "track.*")


def _coerced_with_flag(records: DataFrame) -> DataFrame:
    duration, duration_ok = json_number_sql("f.duration_ms", "bigint", "0")
    year, year_ok = json_number_sql("f.year", "bigint", "0")
    tempo, tempo_ok = json_number_sql("f.tempo", "double", "0.0")
    not_object = (
        "case when f.kind is null or not startswith(f.kind, 'OBJECT') "
        "then raise_error(concat('music record is not a JSON object at seq ', cast(seq as string))) end"
    )
    columns = [
        f"{json_text_sql('f.artist')} as artist",
        f"{json_text_sql('f.song')} as song",
        f"cast({duration} as bigint) as duration_ms",
        f"cast({year} as bigint) as year",
        f"cast({tempo} as double) as tempo",
        f"{json_text_sql('f.genre', chr(39) * 2)} as genre",
        f"coalesce({not_object}, {duration_ok} and {year_ok} and {tempo_ok}) as _usable",
    ]
    row = json_row_sql("record", WHOLE_KEYS + DECIMAL_KEYS + TEXT_KEYS, columns)
    return spread_rows(records).selectExpr("seq", f"{row} as track").select("seq", "track.*")


def coerce_records(records: DataFrame) -> DataFrame:
    """Typed track rows from loose JSON records, dropping unusable numbers."""
    return _coerced_with_flag(records).where("_usable").drop("_usable")


def has_track_key(df: DataFrame) -> DataFrame:
    """Rows with a non-empty artist and song and a non-zero year."""
    return df.where(
        (F.col("artist") != "") & (F.col("song") != "") & (F.col("year") != 0)
    )


def place_tracks(store: TableStore, rows: DataFrame) -> DataFrame:
    """Add rows whose (artist, song, year) is new to ``music_data``; return them with their ``source_rank`` and ``seq``.

    The first row per key in that order wins.  Ids continue after the stored
    high-water mark, and the rows, ids and mark are committed together.
    """
    base = store.ensure("music_data", MUSIC_DATA)
    first = keep_first(has_track_key(rows), TRACK_KEYS, ["source_rank", "seq"])
    new = absent_from(first, store.read("music_data", MUSIC_DATA), TRACK_KEYS)
    numbered, n = assign_ids(new, ["source_rank", "seq"], base.high_water, materialize=True)
    if n:
        store.append("music_data", numbered.select(*MUSIC_COLUMNS), high_water=base.high_water + n, expect_version=base.version)
    return numbered


def insert_tracks(store: TableStore, rows: DataFrame) -> DataFrame:
    """Add rows whose (artist, song, year) is new to ``music_data``; return the added tracks."""
    return place_tracks(store, rows).select(*MUSIC_COLUMNS)


def incoming_tracks(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Parsed blocks followed by coerced records, tagged by source rank."""
    return union_sources([parse_blocks(blocks), coerce_records(records)])


def load_tracks_into(store: TableStore, blocks: DataFrame, records: DataFrame) -> DataFrame:
    insert_tracks(store, incoming_tracks(blocks, records))
    return store.read("music_data", MUSIC_DATA)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return raw_table(spark, data_dir, "track_blocks"), raw_table(spark, data_dir, "track_records")


def catalogue(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """The rows a fresh load produces, without writing them."""
    first = keep_first(has_track_key(incoming_tracks(blocks, records)), TRACK_KEYS, ["source_rank", "seq"])
    numbered, _ = assign_ids(first, ["source_rank", "seq"], materialize=True)
    return numbered.select(*MUSIC_COLUMNS)


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue(*_inputs(spark, data_dir))


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's rows without ids, for reports that do not show them."""
    return keep_first(has_track_key(incoming_tracks(*_inputs(spark, data_dir))), TRACK_KEYS, ["source_rank", "seq"])


def parse_track_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the text blocks."""
    return parse_blocks(raw_table(spark, data_dir, "track_blocks"))


def validate_track_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block numbers that would make the parser fail."""
    return block_problems(raw_table(spark, data_dir, "track_blocks"))


def coerce_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the loose records."""
    return coerce_records(raw_table(spark, data_dir, "track_records"))


def load_tracks(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load both sources into a fresh music_data table and return it."""
    return load_tracks_into(run_store(spark, "music", store), *_inputs(spark, data_dir))


def rerun_track_load(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the load twice over the same inputs; the second run adds nothing."""
    target = run_store(spark, "music-rerun", store)
    blocks, records = _inputs(spark, data_dir)
    load_tracks_into(target, blocks, records)
    return load_tracks_into(target, blocks, records)


def append_new_tracks(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the text source, then insert the record source; return the added rows."""
    target = run_store(spark, "music-append", store)
    blocks, records = _inputs(spark, data_dir)
    insert_tracks(target, union_sources([parse_blocks(blocks)]))
    return insert_tracks(target, union_sources([coerce_records(records)]))


def dropped_records(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """(source, seq, reason) for rows the load discards before deduplication."""
    coerced = _coerced_with_flag(records)
    bad = coerced.where(~F.col("_usable")).select(
        F.lit("record").alias("source"), "seq", F.lit("bad_value").alias("reason")
    )
    missing = ~F.coalesce((F.col("artist") != "") & (F.col("song") != "") & (F.col("year") != 0), F.lit(False))
    from_blocks = parse_blocks(blocks).where(missing).select(
        F.lit("block").alias("source"), "seq", F.lit("missing_key").alias("reason")
    )
    from_records = coerced.where(F.col("_usable") & missing).select(
        F.lit("record").alias("source"), "seq", F.lit("missing_key").alias("reason")
    )
    return bad.unionByName(from_blocks).unionByName(from_records)


def dropped_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list of discarded music records with the reason."""
    return dropped_records(*_inputs(spark, data_dir))


def key_conflicts(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Keys several incoming rows share, with how many distinct versions."""
    rows = has_track_key(incoming_tracks(blocks, records))
    counted = rows.groupBy(*TRACK_KEYS).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(F.struct("duration_ms", "tempo", "genre")).alias("versions"),
    )
    return counted.where(F.col("occurrences") > 1)


def track_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(artist, song, year) keys shared by several incoming rows."""
    return key_conflicts(*_inputs(spark, data_dir))


def shortest(tracks: DataFrame, k: int = SHORTEST_K) -> DataFrame:
    return top_k(tracks, [F.col("duration_ms").asc_nulls_first(), F.col("id").asc()], k)


def shortest_recent(tracks: DataFrame, k: int = RECENT_K) -> DataFrame:
    recent = tracks.where(F.col("year") > RECENT_AFTER)
    return top_k(recent, [F.col("duration_ms").asc_nulls_first(), F.col("id").asc()], k)


def shortest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 shortest tracks, ties by id."""
    return shortest(_catalogue(spark, data_dir))


def shortest_recent_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 31 shortest tracks released after 2010, ties by id."""
    return shortest_recent(_catalogue(spark, data_dir))


def tempo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, minimum, maximum and mean tempo."""
    return column_stats(_tracks(spark, data_dir), "tempo")


def genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per exact genre string."""
    return value_frequency(_tracks(spark, data_dir), "genre", "track_count")


def genre_tempo_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track count and tempo statistics per genre string."""
    return _tracks(spark, data_dir).groupBy("genre").agg(
        F.count(F.lit(1)).alias("track_count"),
        exact_avg(F.col("tempo")).alias("tempo_avg"),
        F.min("tempo").alias("tempo_min"),
        F.max("tempo").alias("tempo_max"),
    )


def approx_distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct artists.

    ``rsd`` 0.004 gives a standard error of at most 0.4%, so an estimate within 2% of
    the count is five standard errors wide.
    """
    return _tracks(spark, data_dir).agg(
        F.approx_count_distinct("artist", 0.004).cast("double").alias("artist_estimate")
    )


def export_tracks(tracks: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as JSON Lines; return (id, json) rows read back."""
    write_json_lines(tracks.select(*MUSIC_COLUMNS), path)
    back = tracks.sparkSession.read.text(path)
    return back.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("json"))


def export_tracks_json_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The catalogue written as JSON Lines, one (id, json) row per track."""
    target = run_store(spark, "music-export", store)
    return export_tracks(_catalogue(spark, data_dir), f"{target.root}/music_data_json")


def profile_tracks(tracks: DataFrame) -> DataFrame:
    """One summary row, built by one global aggregate over tagged sections."""
    tag = F.col("section")
    sections = (
        tracks.select(F.lit("row").alias("section"), "tempo")
        .unionByName(shortest(tracks).select(F.lit("short").alias("section"), "rank", "id"), allowMissingColumns=True)
        .unionByName(shortest_recent(tracks).select(F.lit("recent").alias("section"), "rank", "id"),
                     allowMissingColumns=True)
        .unionByName(value_frequency(tracks, "genre", "track_count").select(
            F.lit("genre").alias("section"), "genre", "track_count"), allowMissingColumns=True)
    )
    tempo = F.when(tag == "row", F.col("tempo"))
    return sections.agg(
        ranked_list("rank", F.col("id"), tag == "short").alias("shortest_ids"),
        exact_sum(tempo).alias("tempo_sum"),
        F.min(tempo).alias("tempo_min"),
        F.max(tempo).alias("tempo_max"),
        exact_avg(tempo).alias("tempo_avg"),
        F.sort_array(F.collect_list(F.when(tag == "genre", F.struct("genre", "track_count")))).alias("genre_counts"),
        ranked_list("rank", F.col("id"), tag == "recent").alias("shortest_recent_ids"),
    )


def tracks_profile(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whole music job: load, write both exports, return the summary row."""
    target = run_store(spark, "music-job", store)
    tracks = load_tracks_into(target, *_inputs(spark, data_dir))
    write_document(array_document(shortest(tracks), MUSIC_COLUMNS), f"{target.root}/shortest_tracks")
    write_document(array_document(shortest_recent(tracks), MUSIC_COLUMNS), f"{target.root}/shortest_recent_tracks")
    return profile_tracks(tracks)



# Reference SQL (DuckDB dialect) over the raw ``track_blocks`` and
# ``track_records`` tables.

BLOCK_PAIRS_SQL = f"""
SELECT seq, list_transform(ls, lambda x: {{
    'k': {STRIP_SQL.format("substr(x, 1, position('::' IN x) - 1)")},
    'v': {STRIP_SQL.format("substr(x, position('::' IN x) + 2)")}}}) AS ps
FROM (SELECT seq, list_filter(string_split(block, chr(10)), lambda x: contains(x, '::')) AS ls FROM track_blocks)
WHERE len(ls) > 0
"""


def _last(key: str) -> str:
    return f"list_filter(ps, lambda p: p.k = '{key}')[-1].v"


PARSED_BLOCKS_SQL = f"""
SELECT seq, {_last('artist')} AS artist, {_last('song')} AS song,
       CAST({_last('duration_ms')} AS BIGINT) AS duration_ms, CAST({_last('year')} AS BIGINT) AS year,
       CAST({_last('tempo')} AS DOUBLE) AS tempo, {_last('genre')} AS genre
FROM ({BLOCK_PAIRS_SQL}) b
"""

BLOCK_PROBLEMS_SQL = " UNION ALL ".join(
    f"SELECT seq, '{k}' AS key, {_last(k)} AS value FROM ({BLOCK_PAIRS_SQL}) b "
    f"WHERE {_last(k)} IS NOT NULL AND NOT regexp_full_match({_last(k)}, {pattern})"
    for k, pattern in (("duration_ms", WHOLE_SQL), ("year", WHOLE_SQL), ("tempo", DECIMAL_SQL))
)


def _record_number(key: str, target: str, absent: str) -> tuple[str, str]:
    t = f"json_type(record, '$.{key}')"
    raw = f"json_extract(record, '$.{key}')"
    text = STRIP_SQL.format(f"json_extract_string(record, '$.{key}')")
    pattern = WHOLE_SQL if target == "BIGINT" else DECIMAL_SQL
    number = (
        f"CAST(trunc(CAST({raw} AS DOUBLE)) AS BIGINT)" if target == "BIGINT" else f"CAST({raw} AS DOUBLE)"
    )
    value = (
        f"CASE WHEN {t} IS NULL THEN {absent} "
        f"WHEN {t} IN ('UBIGINT', 'BIGINT') THEN CAST({raw} AS {target}) "
        f"WHEN {t} = 'DOUBLE' THEN {number} "
        f"WHEN {t} = 'BOOLEAN' THEN CASE WHEN CAST({raw} AS BOOLEAN) THEN 1 ELSE 0 END "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({text}, {pattern}) THEN CAST({text} AS {target}) END"
    )
    usable = (
        f"({t} IS NULL OR {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') "
        f"OR ({t} = 'VARCHAR' AND coalesce(regexp_full_match({text}, {pattern}), false)))"
    )
    return value, usable


def _record_text(key: str, absent: str) -> str:
    t = f"json_type(record, '$.{key}')"
    return (
        f"CASE WHEN {t} IS NULL THEN {absent} WHEN {t} = 'NULL' THEN NULL "
        f"WHEN {t} = 'VARCHAR' THEN json_extract_string(record, '$.{key}') "
        f"ELSE CAST(json_extract(record, '$.{key}') AS VARCHAR) END"
    )


_DUR, _DUR_OK = _record_number("duration_ms", "BIGINT", "0")
_YEAR, _YEAR_OK = _record_number("year", "BIGINT", "0")
_TEMPO, _TEMPO_OK = _record_number("tempo", "DOUBLE", "0.0")

COERCED_WITH_FLAG_SQL = f"""
SELECT seq, {_record_text('artist', 'NULL')} AS artist, {_record_text('song', 'NULL')} AS song,
       CAST({_DUR} AS BIGINT) AS duration_ms, CAST({_YEAR} AS BIGINT) AS year, CAST({_TEMPO} AS DOUBLE) AS tempo,
       {_record_text('genre', "''")} AS genre, ({_DUR_OK} AND {_YEAR_OK} AND {_TEMPO_OK}) AS usable
FROM track_records
"""

COERCED_RECORDS_SQL = f"""
SELECT seq, artist, song, duration_ms, year, tempo, genre FROM ({COERCED_WITH_FLAG_SQL}) c WHERE usable
"""

_KEYED_SQL = f"""
SELECT * FROM (
  SELECT 0 AS src, * FROM ({PARSED_BLOCKS_SQL}) b
  UNION ALL
  SELECT 1 AS src, * FROM ({COERCED_RECORDS_SQL}) c
) WHERE artist <> '' AND song <> '' AND year <> 0
"""

LOADED_TRACKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY src, seq) AS BIGINT) AS id, artist, song, duration_ms, year, tempo, genre
FROM (SELECT *, row_number() OVER (PARTITION BY artist, song, year ORDER BY src, seq) AS rn FROM ({_KEYED_SQL}) k)
WHERE rn = 1
"""

APPENDED_TRACKS_SQL = f"""
SELECT * FROM ({LOADED_TRACKS_SQL}) t
WHERE id > (SELECT count(*) FROM (SELECT DISTINCT artist, song, year FROM ({_KEYED_SQL}) k WHERE src = 0))
"""

SHORTEST_TRACKS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY duration_ms ASC NULLS FIRST, id) AS INTEGER) AS rank, *
  FROM ({LOADED_TRACKS_SQL}) t
) WHERE rank <= 26
"""

SHORTEST_RECENT_TRACKS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY duration_ms ASC NULLS FIRST, id) AS INTEGER) AS rank, *
  FROM ({LOADED_TRACKS_SQL}) t WHERE year > 2010
) WHERE rank <= 31
"""

TEMPO_STATS_SQL = f"""
SELECT sum(tempo) AS tempo_sum, min(tempo) AS tempo_min, max(tempo) AS tempo_max, avg(tempo) AS tempo_avg
FROM ({LOADED_TRACKS_SQL}) t
"""

GENRE_FREQUENCY_SQL = f"SELECT genre, count(*) AS track_count FROM ({LOADED_TRACKS_SQL}) t GROUP BY genre"

GENRE_TEMPO_PROFILE_SQL = f"""
SELECT genre, count(*) AS track_count, avg(tempo) AS tempo_avg, min(tempo) AS tempo_min, max(tempo) AS tempo_max
FROM ({LOADED_TRACKS_SQL}) t GROUP BY genre
"""

TRACK_KEY_CONFLICTS_SQL = f"""
SELECT artist, song, year, count(*) AS occurrences,
       count(DISTINCT {{'d': duration_ms, 't': tempo, 'g': genre}}) AS versions
FROM ({_KEYED_SQL}) k GROUP BY artist, song, year HAVING count(*) > 1
"""

DROPPED_TRACK_RECORDS_SQL = f"""
SELECT 'record' AS source, seq, 'bad_value' AS reason FROM ({COERCED_WITH_FLAG_SQL}) c WHERE NOT usable
UNION ALL
SELECT 'block', seq, 'missing_key' FROM ({PARSED_BLOCKS_SQL}) b
WHERE NOT coalesce(artist <> '' AND song <> '' AND year <> 0, false)
UNION ALL
SELECT 'record', seq, 'missing_key' FROM ({COERCED_WITH_FLAG_SQL}) c
WHERE usable AND NOT coalesce(artist <> '' AND song <> '' AND year <> 0, false)
"""


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per release year and single genre, with their share of the year's tracks that have a genre."""
    named = F.filter(F.transform(F.split("genre", ","), strip_ws), lambda g: ~g.isin("", "set()"))
    tracks = _tracks(spark, data_dir).select("year", F.array_distinct(named).alias("genres")).where(F.size("genres") > 0)
    # Each track counts once more under no genre, which gives the year's total.
    one = tracks.select("year", F.explode(F.concat("genres", F.array(F.lit(None).cast("string")))).alias("genre"))
    counts = one.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("track_count"))
    total = F.max(F.when(F.col("genre").isNull(), F.col("track_count"))).over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("track_count") / total).where("genre is not null")


GENRE_SHARE_SQL = f"""
WITH tracks AS (
  SELECT id, year, list_distinct(list_filter(
      list_transform(string_split(genre, ','), lambda g: {STRIP_SQL.format('g')}), lambda g: g NOT IN ('', 'set()'))) AS genres
  FROM ({LOADED_TRACKS_SQL}) t WHERE genre IS NOT NULL
), totals AS (SELECT year, count(*) AS n FROM tracks WHERE len(genres) > 0 GROUP BY year)
SELECT year, genre, count(*) AS track_count, count(*) / any_value(n) AS share
FROM (SELECT year, unnest(genres) AS genre FROM tracks) JOIN totals USING (year) GROUP BY year, genre
"""


def track_spelling_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks that differ from another only by case or outer white space, with the first id of the song."""
    tracks = _catalogue(spark, data_dir).select(
        "id", "artist", "song", F.upper(strip_ws("artist")).alias("a"), F.upper(strip_ws("song")).alias("s"), "year"
    )
    songs = tracks.groupBy("a", "s", "year").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return tracks.join(songs, ["a", "s", "year"]).select("id", "artist", "song", "first_id")


TRACK_SPELLINGS_SQL = f"""
SELECT id, artist, song, first_id FROM (
  SELECT *, min(id) OVER same AS first_id, count(*) OVER same AS n FROM ({LOADED_TRACKS_SQL}) t
  WINDOW same AS (PARTITION BY upper({STRIP_SQL.format('artist')}), upper({STRIP_SQL.format('song')}), year)
) WHERE n > 1
"""
