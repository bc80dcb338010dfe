"""Reviews job: load property reviews and relate them to the listings.

Review lines arrive as text fields of a ``;`` CSV.  Loading parses the four
numbers strictly (one bad value refuses the whole batch), numbers the rows
densely in arrival order, continuing from the table's stored high-water
mark, and appends them to ``property_reviews``.  Reviews relate to listings
by exact property name; a name held by several listings pairs each review
with each of them.  Per-name reports are computed from per-name review
aggregates joined to per-name listing counts, so the skew of reviews per
property never reaches a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.functions.text import is_decimal_text, is_whole_text, strip_ws
from tessel.operators.cleaning import ensure_empty
from tessel.operators.analytics import exact_avg, exact_sum
from tessel.operators.keys import assign_ids, orphans
from tessel.operators.model import least_squares
from tessel.plans.common import DECIMAL_SQL, STRIP_SQL, WHOLE_SQL, raw_table, run_store, unloaded_files
from tessel.plans.listings import loaded_properties
from tessel.schemas import PROPERTY_REVIEWS
from tessel.sources.tables import TableStore

NUMBER_FIELDS = {"rating": "decimal", "convenience": "whole", "security": "whole", "functionality": "whole"}
REVIEW_COLUMNS = [f.name for f in PROPERTY_REVIEWS.fields]


def review_problems(reviews: DataFrame) -> DataFrame:
    """(seq, field, value) for each number field that is null or unparsable."""
    checks = [
        F.when(
            F.col(field).isNull()
            | ~(is_decimal_text(field) if kind == "decimal" else is_whole_text(field)),
            F.struct(F.lit(field).alias("field"), F.col(field).alias("value")),
        )
        for field, kind in NUMBER_FIELDS.items()
    ]
    bad = reviews.select("seq", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"))
    return bad.select("seq", "p.field", "p.value")


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Typed review rows with their ``seq`` and ``source_file`` (no ids yet)."""
    return reviews.select(
        "seq",
        "source_file",
        F.col("name").alias("property_name"),
        strip_ws("rating").cast("double").alias("rating"),
        strip_ws("convenience").cast("bigint").alias("convenience"),
        strip_ws("security").cast("bigint").alias("security"),
        strip_ws("functionality").cast("bigint").alias("functionality"),
        "comment",
    )


def numbered_reviews(reviews: DataFrame, start: int = 0) -> tuple[DataFrame, int]:
    """Check, parse and number a batch of review lines from ``start + 1``."""
    ensure_empty(review_problems(reviews), "reviews load")
    rows, n = assign_ids(parse_reviews(reviews), ["seq"], start)
    return rows.select(*REVIEW_COLUMNS), n


def load_reviews_into(
    store: TableStore, reviews: DataFrame, files: list[str] | None = None, progress: dict | None = None
) -> DataFrame:
    """Append a batch to ``property_reviews`` with ids after the high-water mark."""
    base = store.ensure("property_reviews", PROPERTY_REVIEWS)
    rows, n = numbered_reviews(reviews, base.high_water)
    store.append("property_reviews", rows, high_water=base.high_water + n, loaded_files=files or [], progress=progress,
                 expect_version=base.version)
    return store.read("property_reviews", PROPERTY_REVIEWS)


def load_review_files(store: TableStore, reviews: DataFrame) -> DataFrame:
    """Load the source files that are new to the table, all in one batch.

    The batch commits its rows, the file names and the new high-water mark
    together, so a later run, also after a stop, goes on where the table ends.
    """
    rows, files = unloaded_files(reviews, store.current("property_reviews").loaded_files)
    if files:
        load_reviews_into(store, rows, files)
    return store.read("property_reviews", PROPERTY_REVIEWS)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = numbered_reviews(raw_table(spark, data_dir, "reviews"))
    return rows


def _checked_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and parsed reviews without ids, for reports that do not show them."""
    raw = raw_table(spark, data_dir, "reviews")
    ensure_empty(review_problems(raw), "reviews load")
    return parse_reviews(raw)


def _properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_properties(raw_table(spark, data_dir, "listings"))


def load_reviews(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the review lines into a fresh property_reviews table and return it."""
    return load_reviews_into(run_store(spark, "reviews", store), raw_table(spark, data_dir, "reviews"))


def append_review_batches(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the files of reviews that the table lacks and return the final table."""
    return load_review_files(run_store(spark, "review-batches", store), raw_table(spark, data_dir, "reviews"))


def validate_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review fields that would make the load fail."""
    return review_problems(raw_table(spark, data_dir, "reviews"))


def pair_reviews(props: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every (property, review) pair with equal names."""
    p = props.select(F.col("id").alias("property_id"), "name", "city")
    r = reviews.select(F.col("id").alias("review_id"), "property_name", "rating")
    return p.join(r, p["name"] == r["property_name"]).select("property_id", "name", "city", "review_id", "rating")


def name_review_totals(props: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per name with pairs: pairs, rating sum over pairs and pairs above 4.

    Reviews are aggregated per name and listings counted per name before
    the two meet, so each side sends one row per name into the join.
    """
    per_review_name = reviews.where(F.col("property_name").isNotNull()).groupBy(
        F.col("property_name").alias("name")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("rating")).alias("s"),
        F.count_if(F.col("rating") > 4).alias("hi"),
    )
    per_name = props.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("k"))
    joined = per_review_name.join(per_name, "name")
    return joined.select(
        "name",
        (F.col("n") * F.col("k")).alias("pairs"),
        (F.col("s") * F.col("k")).alias("rating_sum"),
        (F.col("hi") * F.col("k")).alias("high_rated"),
        (F.col("s") / F.col("n")).alias("avg_rating"),
    )


def review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings paired with their reviews by exact property name."""
    return pair_reviews(_properties(spark, data_dir), _reviews(spark, data_dir))


def property_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per reviewed property name."""
    totals = name_review_totals(_properties(spark, data_dir), _checked_reviews(spark, data_dir))
    return totals.select("name", "avg_rating")


def property_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property-review pairs per name."""
    totals = name_review_totals(_properties(spark, data_dir), _checked_reviews(spark, data_dir))
    return totals.select("name", F.col("pairs").alias("review_count"))


def high_rated(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("rating") > 4).select("name", "city", "rating")


def high_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair rated above 4, with the property's city."""
    props = _properties(spark, data_dir).select("name", "city")
    rated = _checked_reviews(spark, data_dir).where(F.col("rating") > 4).select("property_name", "rating")
    return props.join(rated, props["name"] == rated["property_name"]).select("name", "city", "rating")


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose property name matches no listing."""
    found = orphans(_reviews(spark, data_dir), _properties(spark, data_dir), "property_name", "name")
    return found.select(F.col("id").alias("review_id"), "property_name")


def city_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean rating per city of the reviewed properties.

    Each listing takes its name's review count and rating sum, so reviews
    are never repeated per listing before the per-city aggregate.
    """
    props = _properties(spark, data_dir)
    reviews = _checked_reviews(spark, data_dir)
    per_name = reviews.where(F.col("property_name").isNotNull()).groupBy(
        F.col("property_name").alias("name")
    ).agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("rating")).alias("s"))
    per_listing = props.select("name", "city").join(per_name, "name")
    return per_listing.groupBy("city").agg(
        F.sum("n").alias("review_count"), (exact_sum(F.col("s")) / F.sum("n")).alias("avg_rating")
    )


def review_relations_report(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whole reviews job: load, write the three result sets, return per-name totals."""
    target = run_store(spark, "reviews-job", store)
    props = _properties(spark, data_dir)
    reviews = load_reviews_into(target, raw_table(spark, data_dir, "reviews"))
    name_review_totals(props, reviews).write.parquet(f"{target.root}/name_review_totals")
    totals = spark.read.parquet(f"{target.root}/name_review_totals")
    totals.select("name", "avg_rating").write.parquet(f"{target.root}/property_avg_rating")
    high_rated(pair_reviews(props, reviews)).write.parquet(f"{target.root}/high_rated_reviews")
    totals.select("name", F.col("pairs").alias("review_count")).write.parquet(f"{target.root}/property_review_count")
    return totals.select("name", "avg_rating", "high_rated", F.col("pairs").alias("review_count"))


# Reference SQL (DuckDB dialect) over the raw ``listings`` and ``reviews`` tables.

LOADED_REVIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS id, name AS property_name,
       CAST({STRIP_SQL.format('rating')} AS DOUBLE) AS rating,
       CAST({STRIP_SQL.format('convenience')} AS BIGINT) AS convenience,
       CAST({STRIP_SQL.format('security')} AS BIGINT) AS security,
       CAST({STRIP_SQL.format('functionality')} AS BIGINT) AS functionality,
       comment
FROM reviews
"""

REVIEW_PAIRS_SQL = f"""
SELECT l.id AS property_id, l.name, l.city, r.id AS review_id, r.rating
FROM listings l JOIN ({LOADED_REVIEWS_SQL}) r ON l.name = r.property_name
"""

PROPERTY_AVG_RATING_SQL = f"SELECT name, avg(rating) AS avg_rating FROM ({REVIEW_PAIRS_SQL}) GROUP BY name"

PROPERTY_REVIEW_COUNT_SQL = f"SELECT name, count(*) AS review_count FROM ({REVIEW_PAIRS_SQL}) GROUP BY name"

HIGH_RATED_REVIEWS_SQL = f"SELECT name, city, rating FROM ({REVIEW_PAIRS_SQL}) WHERE rating > 4"

CITY_REVIEW_SUMMARY_SQL = f"""
SELECT city, count(*) AS review_count, avg(rating) AS avg_rating FROM ({REVIEW_PAIRS_SQL}) GROUP BY city
"""

REVIEW_RELATIONS_SQL = f"""
SELECT name, avg(rating) AS avg_rating, count(*) FILTER (WHERE rating > 4) AS high_rated, count(*) AS review_count
FROM ({REVIEW_PAIRS_SQL}) GROUP BY name
"""

ORPHAN_REVIEWS_SQL = f"""
SELECT id AS review_id, property_name FROM ({LOADED_REVIEWS_SQL}) r
WHERE property_name IS NOT NULL AND property_name NOT IN (SELECT name FROM listings WHERE name IS NOT NULL)
"""

REVIEW_PROBLEMS_SQL = " UNION ALL ".join(
    f"SELECT seq, '{field}' AS field, {field} AS value FROM reviews WHERE {field} IS NULL OR NOT "
    f"regexp_full_match({STRIP_SQL.format(field)}, "
    + (DECIMAL_SQL if kind == "decimal" else WHOLE_SQL) + ")"
    for field, kind in NUMBER_FIELDS.items()
)


def near_matches(orphan_rows: DataFrame, names: DataFrame, name_col: str) -> DataFrame:
    """Rows whose name matches no name exactly but does after case folding and trimming.

    ``names`` is reduced to its distinct spellings per key before the join,
    so a popular key adds one row per spelling, not one per listing.
    """
    from tessel.plans.listings import spelling_key

    spellings = names.where(F.col("name").isNotNull()).select(
        spelling_key("name").alias("_key"), F.col("name").alias("matched_name")
    ).distinct()
    keyed = orphan_rows.withColumn("_key", spelling_key(name_col))
    return keyed.join(spellings, "_key").drop("_key")


def review_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan reviews whose property name matches a listing after case folding and trimming."""
    props = _properties(spark, data_dir)
    found = orphans(_reviews(spark, data_dir), props, "property_name", "name")
    rows = found.select(F.col("id").alias("review_id"), "property_name")
    return near_matches(rows, props.select("name"), "property_name")


REVIEW_NAME_NEAR_MATCHES_SQL = f"""
SELECT o.review_id, o.property_name, l.matched_name
FROM ({ORPHAN_REVIEWS_SQL}) o
JOIN (SELECT DISTINCT lower({STRIP_SQL.format('name')}) AS k, name AS matched_name FROM listings
      WHERE name IS NOT NULL) l
  ON lower({STRIP_SQL.format('o.property_name')}) = l.k
"""


def rating_distribution(props: DataFrame, reviews: DataFrame) -> DataFrame:
    """Property-review pairs per (city, rating), counted without forming the pairs.

    Reviews are counted per (name, rating) and listings per (name, city);
    the join multiplies the two counts, one row per name and value each.
    """
    per_rating = reviews.where(F.col("property_name").isNotNull()).groupBy(
        F.col("property_name").alias("name"), "rating"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_city = props.where(F.col("name").isNotNull()).groupBy("name", "city").agg(F.count(F.lit(1)).alias("k"))
    joined = per_rating.join(per_city, "name")
    return joined.groupBy("city", "rating").agg(F.sum(F.col("n") * F.col("k")).alias("review_count"))


def review_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rating occurs among the review pairs of each city."""
    return rating_distribution(_properties(spark, data_dir), _checked_reviews(spark, data_dir))


REVIEW_RATING_DISTRIBUTION_SQL = f"""
SELECT city, rating, count(*) AS review_count FROM ({REVIEW_PAIRS_SQL}) GROUP BY city, rating
"""


def comment_words_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the review comments, with the reviews that use each and their mean rating."""
    words = F.transform(F.regexp_extract_all("comment", F.lit(r"([\p{L}\p{M}]+)")), F.lower)
    used = _checked_reviews(spark, data_dir).select("rating", F.explode(F.array_distinct(words)).alias("word"))
    return used.groupBy("word").agg(F.count(F.lit(1)).alias("review_count"), exact_avg(F.col("rating")).alias("avg_rating"))


COMMENT_WORDS_SQL = f"""
SELECT word, count(*) AS review_count, avg(rating) AS avg_rating
FROM (SELECT DISTINCT id, rating, lower(unnest(regexp_extract_all(comment, '[\\p{{L}}\\p{{M}}]+'))) AS word
      FROM ({LOADED_REVIEWS_SQL}) r)
GROUP BY word
"""


def repeated_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews delivered again, each with the id of its first copy.

    Long comments are compared by their SHA-256, so they aren't shuffled.
    """
    rows = _reviews(spark, data_dir).withColumn("comment", F.sha2("comment", 256))
    fields = [c for c in REVIEW_COLUMNS if c != "id"]
    firsts = rows.groupBy(*fields).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    r, f = rows.alias("r"), firsts.alias("f")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in fields]
    return r.join(f, same).where("id > first_id").select(F.col("id").alias("review_id"), "first_id")


REPEATED_REVIEWS_SQL = f"""
SELECT * FROM (
  SELECT id AS review_id,
         min(id) OVER (PARTITION BY property_name, rating, convenience, security, functionality, comment) AS first_id
  FROM ({LOADED_REVIEWS_SQL}) r
) WHERE review_id > first_id
"""

SCORES = ["convenience", "security", "functionality"]


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each score moves the overall rating: one row of least-squares effects."""
    n, effects, r_squared = least_squares(_checked_reviews(spark, data_dir), "rating", SCORES)
    columns = ["intercept", *(f"{c}_effect" for c in SCORES)]
    schema = ", ".join(["review_count long", *(f"{c} double" for c in columns), "r_squared double"])
    return spark.createDataFrame([(n, *(effects or [None] * len(columns)), r_squared)], schema)


# Ids are cut into ranges of this width, so that no window holds more rows.
RANK_RANGE = 1 << 20


def scored_listings(props: DataFrame, reviews: DataFrame, rank_range: int = RANK_RANGE) -> DataFrame:
    """Every listing with its reviews' mean scores and its position among the reviewed ones of its city.

    A position is the number of listings in better groups of equal mean, count and
    id range, plus the place in its own group, so a large city is ranked by many tasks.
    Means are compared to ten decimal places of the ratings.
    """
    rating = F.sum(F.col("rating").cast("decimal(38,10)"))
    per_name = reviews.where("property_name is not null").groupBy(F.col("property_name").alias("name")).agg(
        F.count(F.lit(1)).alias("review_count"),
        exact_avg(F.col("rating")).alias("avg_rating"),
        *(F.avg(c).alias(f"avg_{c}") for c in SCORES),
        # Whole numbers divide to equal doubles when the quotients are equal.
        ((rating * F.lit(10**10)).cast("double") / F.count(F.lit(1))).alias("mean"),
    )
    listed = props.select("id", "name", "city").join(per_name, "name", "left").withColumn("ids", F.floor(F.col("id") / rank_range))
    group = ["city", "mean", "review_count", "ids"]
    better = Window.partitionBy("city").orderBy(F.desc("mean"), F.desc("review_count"), "ids").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = listed.where("mean is not null").groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select(*group, F.coalesce(F.sum("n").over(better), F.lit(0)).alias("before")).alias("b")
    placed = listed.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("id"))).alias("l")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"b.{c}")) for c in group]
    return placed.join(before, same, "left").select(
        "id", "name", "l.city", F.coalesce("l.review_count", F.lit(0)).cast("long").alias("review_count"),
        "avg_rating", *(f"avg_{c}" for c in SCORES), (F.col("before") + F.col("place")).alias("city_rank"),
    )


def listing_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's review scores and its rank within its city."""
    return scored_listings(_properties(spark, data_dir), _checked_reviews(spark, data_dir))


LISTING_SCORECARD_SQL = f"""
SELECT *, CASE WHEN review_count > 0 THEN row_number() OVER (
    PARTITION BY city, review_count > 0 ORDER BY round(avg_rating, 9) DESC, review_count DESC, id) END AS city_rank
FROM (
  SELECT l.id, l.name, l.city, count(r.id) AS review_count, avg(r.rating) AS avg_rating,
         avg(r.convenience) AS avg_convenience, avg(r.security) AS avg_security, avg(r.functionality) AS avg_functionality
  FROM listings l LEFT JOIN ({LOADED_REVIEWS_SQL}) r ON l.name = r.property_name GROUP BY l.id, l.name, l.city
)
"""
