"""Listings job: load property listings and profile them.

The raw table holds one record per listing as the JSON export delivered it.
Loading turns the parking flag into 0/1 and refuses the whole batch when a
parking flag is missing or an id repeats.  The reports are the cheapest
listings, view statistics, listings per city, the least viewed listings with
parking, per-city price statistics, repeated names, probable duplicate
clusters and an approximate view distribution.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.operators.analytics import column_stats, grouped_stats, ranked_list, top_k, value_frequency
from tessel.operators.cleaning import bool_to_int, ensure_empty
from tessel.operators.keys import repeated_keys, with_positions
from tessel.plans.common import STRIP_SQL, raw_table, run_store
from tessel.schemas import LISTING_FIELDS, PROPERTIES
from tessel.session import new_run_dir
from tessel.sources.sinks import array_document, write_document
from tessel.sources.tables import TableStore

TOP_K = 26


def listing_problems(listings: DataFrame) -> DataFrame:
    """Records that make the load fail: (id, reason) for a null parking flag
    and for every copy of a repeated id."""
    null_parking = listings.where(F.col("parking").isNull()).select(
        "id", F.lit("null_parking").alias("reason")
    )
    repeated = repeated_keys(listings, ["id"]).select("id")
    copies = listings.select("id").join(repeated, "id").select("id", F.lit("repeated_id").alias("reason"))
    return null_parking.unionByName(copies)


def to_properties(listings: DataFrame) -> DataFrame:
    """Listing records as rows of the properties table."""
    cols = [F.col(c) for c in LISTING_FIELDS if c != "parking"]
    out = listings.select(*cols, bool_to_int("parking").alias("parking"))
    return out.select(*LISTING_FIELDS)


def loaded_properties(listings: DataFrame) -> DataFrame:
    """The rows a successful load produces; raises if the load would fail."""
    ensure_empty(listing_problems(listings), "listings load")
    return to_properties(listings)


def load_listings_into(store: TableStore, listings: DataFrame) -> DataFrame:
    """Append the listings to the ``properties`` table, created if absent.

    The load fails if an id is stored already, as it does on an id that occurs twice.
    """
    rows = loaded_properties(listings)
    base = store.ensure("properties", PROPERTIES)
    stored = store.read("properties", PROPERTIES).select("id")
    ensure_empty(rows.select("id").join(stored, "id", "left_semi"), "listings load of stored ids")
    store.append("properties", rows, expect_version=base.version)
    return store.read("properties", PROPERTIES)


OFFER = "batch int, records long, repeated_ids long, accepted boolean, stored_after long"


def take_in_batches(store: TableStore, batches: Iterable[DataFrame]) -> DataFrame:
    """Offer batches of properties rows to the ``properties`` table, one after the other; tell what became of each.

    A batch with an id that is stored already or occurs twice in it is refused as a
    whole, and the next one follows.  ``repeated_ids`` counts those ids.
    """
    outcome = []
    for number, batch in enumerate(batches):
        base = store.ensure("properties", PROPERTIES)
        stored = store.read("properties", PROPERTIES).select("id", F.lit(True).alias("known"))
        ids = batch.groupBy("id").agg(F.count(F.lit(1)).alias("n")).join(stored, "id", "left")
        repeated = F.count_if((F.col("n") > 1) | F.col("known"))
        records, against = ids.agg(F.coalesce(F.sum("n"), F.lit(0)), repeated).first()
        if not against:
            store.append("properties", batch.select(*LISTING_FIELDS), expect_version=base.version)
        outcome.append((number, records, against, not against, store.read("properties", PROPERTIES).count()))
    return store.spark.createDataFrame(outcome, OFFER)


def refresh_properties(store: TableStore, export: DataFrame) -> DataFrame:
    """Bring the ``properties`` table up to a newer export of all listings; return what changed.

    The result has one row per id that was added, changed or removed, with the names of
    the changed columns in table order; null equals null.  The table switches to the
    export in one commit, and stays as it is if nothing changed.  An id that occurs
    twice in the export refuses it.
    """
    ensure_empty(repeated_keys(export, ["id"]), "listings refresh")
    base = store.ensure("properties", PROPERTIES)
    fields = [c for c in LISTING_FIELDS if c != "id"]
    old, new = (df.select("id", F.struct(*fields).alias(side)) for df, side in ((store.read("properties", PROPERTIES), "old"), (export, "new")))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in fields)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    path = new_run_dir(store.spark, "listing-changes")
    old.join(new, "id", "full").select(
        "id", change.alias("change"), F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).write.parquet(path)
    changes = store.spark.read.parquet(path)
    if not changes.isEmpty():
        store.replace("properties", export.select(*LISTING_FIELDS), expect_version=base.version)
    return changes


NEIGHBOURS = 5
# Distinct prices that meet in one task when neighbours are searched for.
RANGE_PRICES = 1 << 16


def nearest_in_price(props: DataFrame, k: int = NEIGHBOURS, range_prices: int = RANGE_PRICES) -> DataFrame:
    """For each listing, the ``k`` others of its city closest in ``prob_price``, ties by ascending id.

    The closest are among the first ids of the ``k`` distinct prices on either side and of
    the listing's own.  A city's prices are cut into ranges, and each price within ``k``
    places of a border also goes to the range beyond, so that a large city is spread over
    many tasks.
    """
    rows = props.where("city is not null and prob_price is not null").select("city", F.col("prob_price").alias("price"), "id")
    tie = F.row_number().over(Window.partitionBy("city", "price").orderBy("id"))
    prices = rows.withColumn("tie", tie).where(F.col("tie") <= k + 1).groupBy("city", "price").agg(F.collect_list("id").alias("ids"))
    placed = with_positions(prices, ["city"], ["price"])
    in_range = lambda shift: F.floor((F.col("position") + shift) / range_prices)
    dealt = placed.withColumn("range", F.explode(F.array_distinct(F.array(in_range(-k), in_range(0), in_range(k)))))
    around = Window.partitionBy("city", "range").orderBy("position").rowsBetween(-k, k)
    near = dealt.withColumn("near", F.collect_list(F.struct("price", "ids")).over(around)).where(F.col("range") == in_range(0))
    apart = lambda group: F.transform(group["ids"], lambda other: F.struct(
        F.abs(group["price"] - F.col("price")).alias("distance"), other.alias("id"), (group["price"] - F.col("price")).alias("difference")
    ))
    closest = F.slice(F.sort_array(F.flatten(F.transform("near", apart))), 1, k + 1)
    found = rows.join(near.select("city", "price", closest.alias("closest")), ["city", "price"])
    others = F.slice(F.filter("closest", lambda c: c["id"] != F.col("id")), 1, k)
    return found.select("id", F.posexplode(others).alias("place", "other")).select(
        "id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias("comparable_id"), F.col("other.difference").alias("price_difference")
    )


def _properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_properties(raw_table(spark, data_dir, "listings"))


def load_listings(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the listings export into a fresh properties table and return it."""
    return load_listings_into(run_store(spark, "listings", store), raw_table(spark, data_dir, "listings"))


def validate_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing records that would make the load fail, with the reason."""
    return listing_problems(raw_table(spark, data_dir, "listings"))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listing, the five of its city closest to it in estimated price."""
    return nearest_in_price(_properties(spark, data_dir))


def cheapest(props: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_k(props, [F.col("prob_price").asc_nulls_first(), F.col("id").asc()], k)


def least_viewed_parking(props: DataFrame, k: int = TOP_K) -> DataFrame:
    with_parking = props.where(F.col("parking") == 1)
    return top_k(with_parking, [F.col("views").asc_nulls_first(), F.col("id").asc()], k)


def cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 listings with the lowest estimated price, ties by id."""
    return cheapest(_properties(spark, data_dir))


def least_viewed_parking_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 26 least viewed listings that have parking, ties by id."""
    return least_viewed_parking(_properties(spark, data_dir))


def listing_views_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, minimum, maximum and mean of the views."""
    return column_stats(_properties(spark, data_dir), "views")


def listings_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per exact city value."""
    return value_frequency(_properties(spark, data_dir), "city", "listing_count")


def city_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count and estimated-price statistics per city."""
    stats = grouped_stats(
        _properties(spark, data_dir),
        "city",
        "prob_price",
        ["price_sum", "price_min", "price_max", "price_avg"],
        "listing_count",
    )
    return stats.select("city", "listing_count", "price_sum", "price_min", "price_max", "price_avg")


def duplicate_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several listings, with how many and their ids."""
    props = _properties(spark, data_dir)
    shared = repeated_keys(props, ["name"], "listing_count")
    ids = props.select("name", "id").join(shared.select("name"), "name")
    id_lists = ids.groupBy("name").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return shared.join(id_lists, "name").select("name", "listing_count", "ids")


def export_cheapest_listings(props: DataFrame, path: str) -> DataFrame:
    """Write the cheapest listings as one JSON array document; return it."""
    doc = array_document(cheapest(props), LISTING_FIELDS)
    write_document(doc, path)
    return doc.sparkSession.read.text(path, wholetext=True).select(F.col("value").alias("document"))


def export_cheapest_listings_json(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The 26 cheapest listings as one JSON array document, written to one file."""
    target = run_store(spark, "listing-export", store)
    return export_cheapest_listings(_properties(spark, data_dir), f"{target.root}/cheapest_listings")


def profile_listings(props: DataFrame, k: int = TOP_K) -> DataFrame:
    """One summary row: cheapest ids, view statistics, per-city counts and the
    least viewed listings with parking.

    The rows and the small sections are tagged and unioned, then folded by a
    single global aggregate, so no join is needed to put them in one row.
    """
    tag = F.col("section")
    sections = (
        props.select(F.lit("row").alias("section"), "views")
        .unionByName(cheapest(props, k).select(F.lit("cheapest").alias("section"), "rank", "id"), allowMissingColumns=True)
        .unionByName(
            least_viewed_parking(props, k).select(F.lit("parking").alias("section"), "rank", "id"),
            allowMissingColumns=True,
        )
        .unionByName(
            value_frequency(props, "city", "listing_count").select(
                F.lit("city").alias("section"), "city", "listing_count"
            ),
            allowMissingColumns=True,
        )
    )
    views = F.when(tag == "row", F.col("views"))
    return sections.agg(
        ranked_list("rank", F.col("id"), tag == "cheapest").alias("cheapest_ids"),
        F.sum(views).alias("views_sum"),
        F.min(views).alias("views_min"),
        F.max(views).alias("views_max"),
        F.avg(views).alias("views_avg"),
        F.sort_array(
            F.collect_list(F.when(tag == "city", F.struct(F.col("city"), F.col("listing_count"))))
        ).alias("city_counts"),
        ranked_list("rank", F.col("id"), tag == "parking").alias("least_viewed_parking_ids"),
    )


def listings_profile(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whole listings job: load, write both top-k exports and return the summary row."""
    target = run_store(spark, "listings-job", store)
    props = load_listings_into(target, raw_table(spark, data_dir, "listings"))
    write_document(array_document(cheapest(props), LISTING_FIELDS), f"{target.root}/cheapest_listings")
    write_document(
        array_document(least_viewed_parking(props), LISTING_FIELDS), f"{target.root}/least_viewed_parking_listings"
    )
    return profile_listings(props)


QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
ADDRESS_KEYS = [["name"], ["street", "zipcode"]]
PRICE_FEATURES = {"numeric": ["floors", "year", "parking"], "categorical": ["city"]}


def views_quantiles(props: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of views (Greenwald-Khanna, rank error 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = props.agg(F.percentile_approx("views", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "views")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("views").cast("bigint").alias("views")
    )


def approx_views_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and upper percentiles of listing views."""
    return views_quantiles(_properties(spark, data_dir))


def duplicate_clusters(props: DataFrame) -> DataFrame:
    """Listings linked through a shared name or a shared street and zipcode."""
    from tessel.operators.clusters import connected_groups

    return connected_groups(props, "id", ADDRESS_KEYS)


def listing_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, cluster_id) for listings that are probably the same property."""
    return duplicate_clusters(_properties(spark, data_dir))


def price_estimate(props: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Fit the estimated price on floors, year, city and parking; score every row."""
    from tessel.operators.model import fit_regressor, predict

    model = fit_regressor(props if train is None else train, "prob_price", **PRICE_FEATURES)
    scored = predict(model, props, ["id", "prob_price"], **PRICE_FEATURES)
    return scored.select("id", "prob_price", F.col("prediction").alias("predicted_price"))


def listing_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned estimate of each listing's price from its features."""
    return price_estimate(_properties(spark, data_dir))


# Reference SQL (DuckDB dialect) over the raw ``listings`` table, as an
# independent statement of what each query returns.
def price_per_floor_by_decade(
    spark: SparkSession,
    data_dir: str,
    where: str = "floors > 0",
    group: str = "year - pmod(year, 10)",
    field: str = "prob_price / floors",
) -> DataFrame:
    """Statistics of a computed field per computed group, all given as SQL text.

    By default the estimated price per floor, by decade of construction.
    """
    names = ["field_sum", "field_min", "field_max", "field_avg"]
    kept = _properties(spark, data_dir).where(where)
    stats = grouped_stats(kept, F.expr(group).alias("decade"), field, names, "listing_count")
    return stats.select("decade", "listing_count", *names)


PROPERTIES_SQL = """
SELECT id, name, street, city, zipcode, floors, year, CAST(parking AS INTEGER) AS parking, prob_price, views
FROM listings
"""

CHEAPEST_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY prob_price ASC NULLS FIRST, id) AS INTEGER) AS rank, *
  FROM ({PROPERTIES_SQL}) p
) WHERE rank <= 26
"""

LEAST_VIEWED_PARKING_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY views ASC NULLS FIRST, id) AS INTEGER) AS rank, *
  FROM ({PROPERTIES_SQL}) p WHERE parking = 1
) WHERE rank <= 26
"""

VIEWS_STATS_SQL = f"""
SELECT CAST(sum(views) AS BIGINT) AS views_sum, min(views) AS views_min, max(views) AS views_max,
       avg(views) AS views_avg
FROM ({PROPERTIES_SQL}) p
"""

LISTINGS_PER_CITY_SQL = f"""
SELECT city, count(*) AS listing_count FROM ({PROPERTIES_SQL}) p GROUP BY city
"""

CITY_PRICE_STATS_SQL = f"""
SELECT city, count(*) AS listing_count, CAST(sum(prob_price) AS BIGINT) AS price_sum,
       min(prob_price) AS price_min, max(prob_price) AS price_max, avg(prob_price) AS price_avg
FROM ({PROPERTIES_SQL}) p GROUP BY city
"""

DUPLICATE_LISTING_NAMES_SQL = f"""
SELECT name, count(*) AS listing_count, list_sort(list(id)) AS ids
FROM ({PROPERTIES_SQL}) p WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
"""

LISTING_PROBLEMS_SQL = """
SELECT id, 'null_parking' AS reason FROM listings WHERE parking IS NULL
UNION ALL
SELECT id, 'repeated_id' AS reason FROM listings
WHERE id IN (SELECT id FROM listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
"""


def spelling_key(col: str):
    """Case-folded text without surrounding white space, to group spellings."""
    from tessel.functions.text import strip_ws

    return F.lower(strip_ws(col))


def city_spellings(props: DataFrame) -> DataFrame:
    """Cities written in several ways that differ only by case or surrounding spaces."""
    per_spelling = props.where(F.col("city").isNotNull()).groupBy(
        spelling_key("city").alias("city_key"), "city"
    ).agg(F.count(F.lit(1)).alias("listing_count"))
    keys = per_spelling.groupBy("city_key").agg(F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return per_spelling.join(keys.select("city_key"), "city_key").select("city_key", "city", "listing_count")


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of city values that differ only by case or surrounding spaces."""
    return city_spellings(_properties(spark, data_dir))


CITY_SPELLING_VARIANTS_SQL = f"""
SELECT city_key, city, listing_count FROM (
  SELECT lower({STRIP_SQL.format('city')}) AS city_key, city, count(*) AS listing_count,
         count(*) OVER (PARTITION BY lower({STRIP_SQL.format('city')})) AS spellings
  FROM ({PROPERTIES_SQL}) p WHERE city IS NOT NULL GROUP BY city
) WHERE spellings > 1
"""

PRICE_PER_FLOOR_SQL = """
SELECT year - ((year % 10) + 10) % 10 AS decade, count(*) AS listing_count, sum(prob_price / floors) AS field_sum,
       min(prob_price / floors) AS field_min, max(prob_price / floors) AS field_max, avg(prob_price / floors) AS field_avg
FROM listings WHERE floors > 0 GROUP BY ALL
"""

COMPARABLE_LISTINGS_SQL = """
SELECT id, CAST(rank AS INTEGER) AS rank, comparable_id, price_difference FROM (
  SELECT a.id, b.id AS comparable_id, b.prob_price - a.prob_price AS price_difference,
         row_number() OVER (PARTITION BY a.id ORDER BY abs(b.prob_price - a.prob_price), b.id) AS rank
  FROM listings a JOIN listings b ON a.city = b.city AND a.id <> b.id
  WHERE a.prob_price IS NOT NULL AND b.prob_price IS NOT NULL
) WHERE rank <= 5
"""
