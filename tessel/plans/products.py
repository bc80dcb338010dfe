"""Inventory job: load ragged product lines, replay the update log, report.

Product lines arrive as the text fields of a ``;`` CSV read by position.
A line missing its category has every later field one column to the left,
so loading first repairs such lines, then parses the numbers strictly,
turns the availability text into 0/1, fills the missing category with
``Unknown`` and numbers the lines densely in arrival order.  The update log
(see ``tessel.operators.changelog``) is then replayed against the table as
one all-or-nothing batch, and the reports summarise the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.functions.text import is_decimal_text, is_whole_text
from tessel.operators import changelog
from tessel.operators.analytics import exact_avg, grouped_stats, top_k, top_k_distinct
from tessel.operators.cleaning import (
    apply_defaults,
    category_in_place,
    ensure_empty,
    fill_missing,
    flag_to_int,
    repair_shifted,
    strict_decimal,
    strict_whole,
)
from tessel.operators.keys import assign_ids, repeated_keys
from tessel.plans.common import DECIMAL_SQL, STRIP_SQL, WHOLE_SQL, raw_table, run_store, unloaded_files
from tessel.schemas import PRODUCT_FIELDS, PRODUCTS_DATA
from tessel.session import checkpoint_root
from tessel.sources.tables import TableStore

LINE_FIELDS = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]
TOP_UPDATED = 10


def repaired_lines(rows: DataFrame) -> DataFrame:
    """Product lines with shifted fields moved back into place (still text)."""
    return repair_shifted(rows.select("seq", "source_file", *LINE_FIELDS))


def product_problems(rows: DataFrame) -> DataFrame:
    """(seq, field, value) for each number that the load cannot parse."""
    fixed = repaired_lines(rows)
    checks = [
        F.when(F.col("price").isNotNull() & ~is_decimal_text("price"),
               F.struct(F.lit("price").alias("field"), F.col("price").alias("value"))),
        F.when(F.col("quantity").isNotNull() & ~is_whole_text("quantity"),
               F.struct(F.lit("quantity").alias("field"), F.col("quantity").alias("value"))),
        F.when(F.col("views").isNotNull() & ~is_whole_text("views"),
               F.struct(F.lit("views").alias("field"), F.col("views").alias("value"))),
    ]
    bad = fixed.select("seq", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("p"))
    return bad.select("seq", "p.field", "p.value")


def parse_lines(rows: DataFrame) -> DataFrame:
    """Typed product rows with ``seq`` (no ids yet); a bad number fails the job."""
    fixed = fill_missing(repaired_lines(rows), {"category": "Unknown"})
    at = F.col("seq")
    typed = fixed.select(
        "seq",
        "source_file",
        "name",
        strict_decimal("price", at).alias("price"),
        strict_whole("quantity", at).alias("quantity"),
        "category",
        "fromCity",
        flag_to_int("isAvailable").alias("isAvailable"),
        strict_whole("views", at).alias("views"),
    )
    return apply_defaults(typed, {"update_count": F.lit(0).cast("bigint")})


def numbered_products(rows: DataFrame, start: int = 0) -> tuple[DataFrame, int]:
    ensure_empty(product_problems(rows), "products load")
    numbered, n = assign_ids(parse_lines(rows), ["seq"], start)
    return numbered.select(*PRODUCT_FIELDS), n


def load_products_into(store: TableStore, rows: DataFrame, files: list[str] | None = None) -> DataFrame:
    """Append product lines to ``products_data`` with ids after the high-water mark."""
    base = store.ensure("products_data", PRODUCTS_DATA)
    numbered, n = numbered_products(rows, base.high_water)
    store.append("products_data", numbered, high_water=base.high_water + n, loaded_files=files or [],
                 expect_version=base.version)
    return store.read("products_data", PRODUCTS_DATA)


def load_product_files(store: TableStore, rows: DataFrame) -> DataFrame:
    """Load the source files that are new to the table, all in one commit with their names."""
    new, files = unloaded_files(rows, store.current("products_data").loaded_files)
    if files:
        load_products_into(store, new, files)
    return store.read("products_data", PRODUCTS_DATA)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = numbered_products(raw_table(spark, data_dir, "product_rows"))
    return rows


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "product_updates")


def _replayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.replay(_products(spark, data_dir), _log(spark, data_dir))


def load_products(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the product lines into a fresh products_data table and return it."""
    return load_products_into(run_store(spark, "products", store), raw_table(spark, data_dir, "product_rows"))


def append_product_batch(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the product files that the table lacks; return the final table."""
    return load_product_files(run_store(spark, "product-batches", store), raw_table(spark, data_dir, "product_rows"))


def shifted_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the load treats as missing their category."""
    rows = raw_table(spark, data_dir, "product_rows")
    return rows.where(~category_in_place("category")).select("seq", "name", "category")


def validate_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that would make the load fail after the shift repair."""
    return product_problems(raw_table(spark, data_dir, "product_rows"))


def duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by several product rows, with their ids."""
    products = _products(spark, data_dir)
    shared = repeated_keys(products, ["name"], "row_count")
    ids = products.select("name", "id").join(shared.select("name"), "name")
    lists = ids.groupBy("name").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return shared.join(lists, "name").select("name", "row_count", "ids")


def replay_into(store: TableStore, log: DataFrame) -> DataFrame:
    """Replay the log against the stored table as one new snapshot.

    The snapshot is written first and becomes current only when the write
    succeeds, so a failing command leaves the table as it was.
    """
    base = store.current("products_data")
    products = store.read("products_data", PRODUCTS_DATA)
    replayed = changelog.replay(products, log)
    store.replace("products_data", replayed, high_water=base.high_water)
    return store.read("products_data", PRODUCTS_DATA)


def replay_product_updates(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the products, replay the whole update log, return the new snapshot."""
    target = run_store(spark, "replay", store)
    load_products_into(target, raw_table(spark, data_dir, "product_rows"))
    return replay_into(target, _log(spark, data_dir))


def match_update_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each command paired with the lowest-id product row of its name."""
    products = _products(spark, data_dir)
    first = products.groupBy("name").agg(
        F.min_by(F.struct("id", "price", "quantity"), F.col("id")).alias("_f")
    )
    log = _log(spark, data_dir)
    return log.join(first, "name").select(
        "seq", "name", "method", F.col("_f.id").alias("matched_id"), F.col("_f.price").alias("price"),
        F.col("_f.quantity").alias("quantity"),
    )


def count_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied commands per surviving product name."""
    state = changelog.replay_state(_products(spark, data_dir), _log(spark, data_dir))
    return state.where(~F.col("removed")).select("name", F.col("n_updates").alias("updates"))


def removed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rows whose name has a remove command, with its first seq."""
    removes = _log(spark, data_dir).where(F.col("method") == "remove").groupBy("name").agg(
        F.min("seq").alias("removed_seq")
    )
    return _products(spark, data_dir).join(removes, "name").select("id", "name", "removed_seq")


def product_change_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state of each name right after every applied command."""
    return changelog.change_trail(_products(spark, data_dir), _log(spark, data_dir))


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose stock the log drew below 1, with the units that the replay's floor hides."""
    short = changelog.command_steps(_products(spark, data_dir), _log(spark, data_dir)).where("missing > 0")
    return short.groupBy("name").agg(
        F.count(F.lit(1)).alias("shortfalls"), F.sum("missing").alias("missing_units"), F.max("seq").alias("last_seq")
    )


def product_hourly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price right after a command, per category and UTC hour of the command's capture."""
    loaded, log = _products(spark, data_dir), _log(spark, data_dir)
    categories = loaded.groupBy("name").agg(F.min_by("category", "id").alias("category"))
    timed = changelog.command_steps(loaded, log, keep=["logged_at"]).join(categories, "name")
    return timed.groupBy("category", F.window("logged_at", "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("commands"), exact_avg(F.col("price")).alias("avg_price")
    ).select("category", F.col("hour.start").alias("hour_start"), "commands", "avg_price")


def invalid_update_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands that would make the replay fail."""
    return changelog.invalid_commands(_products(spark, data_dir), _log(spark, data_dir))


def product_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded row: values before and after the replay, or its deletion."""
    before = _products(spark, data_dir)
    after = changelog.replay(before, _log(spark, data_dir)).select(
        "id",
        F.col("price").alias("price_after"),
        F.col("quantity").alias("quantity_after"),
        F.col("isAvailable").alias("available_after"),
        F.col("update_count").alias("updates"),
    )
    joined = before.join(after, "id", "left")
    removed = F.col("updates").isNull()
    return joined.select(
        "id",
        "name",
        F.col("price").alias("price_before"),
        "price_after",
        F.col("quantity").alias("quantity_before"),
        "quantity_after",
        F.col("isAvailable").alias("available_before"),
        "available_after",
        F.coalesce(F.col("updates"), F.lit(0)).cast("bigint").alias("updates"),
        removed.alias("removed"),
    )


def top_updated(products: DataFrame, k: int = TOP_UPDATED) -> DataFrame:
    ranked = top_k_distinct(products, ["name", "update_count"], "update_count", "id", k)
    return ranked.select("rank", "name", F.col("update_count").alias("updates"))


def price_stats(products: DataFrame) -> DataFrame:
    return grouped_stats(products, "category", "price", ["total_price", "min_price", "max_price", "avg_price"],
                         "product_count")


def quantity_stats(products: DataFrame) -> DataFrame:
    return grouped_stats(
        products, "category", "quantity", ["total_quantity", "min_quantity", "max_quantity", "avg_quantity"],
        "product_count",
    )


def above_average(products: DataFrame, k: int = TOP_UPDATED) -> DataFrame:
    """The ``k`` most updated rows priced above the mean price, with the mean.

    The mean is a scalar subquery of the same plan, so no value passes
    through the driver.
    """
    mean = products.agg(exact_avg(F.col("price"))).scalar()
    rows = products.where(F.col("price") > mean).withColumn("avg_price", mean)
    best = top_k(rows, [F.col("update_count").desc(), F.col("id").asc()], k)
    return best.select("rank", "id", "name", F.col("update_count").alias("updates"), "price", "avg_price")


def top_updated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten distinct (name, update count) pairs with the most updates."""
    return top_updated(_replayed(spark, data_dir))


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per category after the replay."""
    return price_stats(_replayed(spark, data_dir))


def quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity statistics per category after the replay."""
    return quantity_stats(_replayed(spark, data_dir))


def average_product_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price over all rows after the replay."""
    return _replayed(spark, data_dir).agg(exact_avg(F.col("price")).alias("avg_price"))


def top_updated_above_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most updated rows priced above the mean, with the mean."""
    return above_average(_replayed(spark, data_dir))


def category_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and available rows per category after the replay."""
    return _replayed(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.count_if(F.col("isAvailable") == 1).alias("available_count"),
    )


def value_classes(products: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products by falling stock value, with the value of all before them and a class by its share of the total.

    Rows are dealt to ranges of the order, and the ranges' totals added up, so that no task
    sees all products.
    """
    checkpoint_root(products.sparkSession)
    value = F.greatest(F.coalesce(F.col("price") * F.col("quantity"), F.lit(0.0)), F.lit(0.0))
    ranged = (
        products.select("id", "name", value.alias("stock_value"))
        .repartitionByRange(F.desc("stock_value"), F.asc("id"))
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    # One row per range.
    totals = ranged.groupBy("range").agg(F.sum("stock_value").alias("held"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select("range", F.coalesce(F.sum("held").over(earlier), F.lit(0.0)).alias("start"), F.sum("held").over(every).alias("total"))
    above = Window.partitionBy("range").orderBy(F.desc("stock_value"), "id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("stock_value").over(above), F.lit(0.0))
    placed = ranged.join(starts, "range").withColumn("value_before", before)
    share = F.when(F.col("value_before") < a_share * F.col("total"), "A").when(F.col("value_before") < b_share * F.col("total"), "B")
    return placed.select("id", "name", "stock_value", "value_before", share.otherwise("C").alias("class"))


def stock_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products hold the first 80%, the next 15% and the last 5% of the stock's value after the replay."""
    return value_classes(_replayed(spark, data_dir))


def analysis_report(products: DataFrame) -> DataFrame:
    """The nested report as one row, from one global aggregate over sections."""
    tag = F.col("section")
    top = top_updated(products).select(F.lit("top").alias("section"), "rank", "name", "updates")
    prices = price_stats(products).select(F.lit("price").alias("section"), "category", "total_price", "min_price",
                                          "max_price", "avg_price", "product_count")
    qty = quantity_stats(products).select(
        F.lit("qty").alias("section"), "category", "total_quantity", "min_quantity", "max_quantity", "avg_quantity",
        F.col("product_count").alias("q_count"),
    )
    high = above_average(products).select(
        F.lit("high").alias("section"), F.col("rank").alias("h_rank"), F.col("name").alias("h_name"),
        F.col("updates").alias("h_updates"), "price", F.col("avg_price").alias("h_avg"),
    )
    rows = products.select(F.lit("row").alias("section"), F.col("price").alias("row_price"))
    sections = rows
    for part in (top, prices, qty, high):
        sections = sections.unionByName(part, allowMissingColumns=True)

    def ordered(keep: Column, key: Column, value: Column) -> Column:
        pairs = F.sort_array(F.collect_list(F.when(keep, F.struct(key.alias("k"), value.alias("v")))))
        return F.transform(pairs, lambda x: x["v"])

    return sections.agg(
        ordered(tag == "top", F.col("rank"), F.struct("name", "updates")).alias("top_10_updated_products"),
        ordered(tag == "price", F.col("category"), F.struct(
            "category", "total_price", "min_price", "max_price", "avg_price", "product_count")).alias("price_analysis"),
        ordered(tag == "qty", F.col("category"), F.struct(
            "category", "total_quantity", "min_quantity", "max_quantity", "avg_quantity",
            F.col("q_count").alias("product_count"))).alias("quantity_analysis"),
        F.struct(
            exact_avg(F.when(tag == "row", F.col("row_price"))).alias("avg_price"),
            ordered(tag == "high", F.col("h_rank"), F.struct(
                F.col("h_name").alias("name"), F.col("h_updates").alias("updates"), "price")).alias("products"),
        ).alias("avg_price_and_high_price_products"),
    )


def product_analysis_report(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Whole inventory job: load, replay, persist, and write the report as JSON."""
    target = run_store(spark, "inventory-job", store)
    load_products_into(target, raw_table(spark, data_dir, "product_rows"))
    products = replay_into(target, _log(spark, data_dir))
    checkpoint_root(spark)
    report = analysis_report(products).checkpoint()
    path = f"{target.root}/product_analysis_report"
    report.select(F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"})).coalesce(1).write.text(path)
    return report


# ---------------------------------------------------------------------------
# Update-log queries


def load_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update commands with the polymorphic param normalised to a number."""
    return changelog.normalize_log(_log(spark, data_dir))


def list_update_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct command names in code-point order."""
    from tessel.operators.analytics import distinct_values

    return distinct_values(_log(spark, data_dir), "method")


def unmatched_update_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands naming no loaded product."""
    names = _products(spark, data_dir).select("name").where(F.col("name").isNotNull()).distinct()
    log = _log(spark, data_dir)
    return log.join(names, "name", "left_anti").select("seq", "name", "method")


def update_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per command name: commands, matched commands and distinct names."""
    names = _products(spark, data_dir).select("name").where(F.col("name").isNotNull()).distinct()
    names = names.withColumn("_m", F.lit(True))
    log = _log(spark, data_dir).join(names, "name", "left")
    return log.groupBy("method").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if(F.coalesce(F.col("_m"), F.lit(False))).alias("matched"),
        F.count_distinct("name").alias("names"),
    )


def late_commands(log: DataFrame) -> DataFrame:
    """Commands captured before the latest capture time of earlier commands.

    The running maximum over all earlier commands is a global ordered scan;
    it is computed per block of ``seq`` values in parallel, and each block
    then takes the maximum of the earlier blocks from a small table of
    per-block maxima.
    """
    width = changelog.CHUNK_WIDTH
    logged = log.where(F.col("logged_at").isNotNull()).withColumn("_b", F.floor(F.col("seq") / F.lit(width)))
    block_max = logged.groupBy("_b").agg(F.max("logged_at").alias("_bm"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = block_max.select("_b", F.max("_bm").over(before).alias("_prior"))
    within = Window.partitionBy("_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    running = logged.join(F.broadcast(prior), "_b").withColumn(
        "_latest", F.greatest(F.max("logged_at").over(within), F.col("_prior"))
    )
    late = running.where(F.col("logged_at") < F.col("_latest"))
    lateness = (F.unix_micros(F.col("_latest")) - F.unix_micros(F.col("logged_at"))).cast("bigint")
    return late.select("seq", "name", "logged_at", lateness.alias("lateness_us"))


def late_update_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands logged out of capture-time order, with how late they are."""
    return late_commands(_log(spark, data_dir))


def approx_hot_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Names receiving more than ``share`` of all commands, with their counts.

    Counts come from one hash aggregate with map-side combining, so a hot
    name is pre-counted in every partition before the shuffle; they are
    exact, which meets any error bound.
    """
    log = _log(spark, data_dir)
    total = log.agg(F.count(F.lit(1))).scalar()
    counts = log.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("c"))
    hot = counts.where(F.col("c") > total * F.lit(share))
    return hot.select("name", F.col("c").cast("double").alias("commands_estimate"))


# Reference SQL (DuckDB dialect) over the raw ``product_rows`` and
# ``product_updates`` tables.
_IN_PLACE = (
    "(category IS NOT NULL AND regexp_full_match(category, '\\p{L}+') AND regexp_matches(category, '\\p{Ll}') "
    "AND NOT regexp_matches(category, '[\\p{Lu}\\p{Lt}]'))"
)

REPAIRED_LINES_SQL = f"""
SELECT seq, name, price, quantity,
       CASE WHEN ok THEN category END AS category,
       CASE WHEN ok THEN fromCity ELSE category END AS fromCity,
       CASE WHEN ok THEN isAvailable ELSE fromCity END AS isAvailable,
       CASE WHEN ok THEN views ELSE isAvailable END AS views
FROM (SELECT *, coalesce({_IN_PLACE}, false) AS ok FROM product_rows) r
"""

LOADED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS id, name,
       CAST({STRIP_SQL.format('price')} AS DOUBLE) AS price,
       CAST({STRIP_SQL.format('quantity')} AS BIGINT) AS quantity,
       coalesce(category, 'Unknown') AS category, fromCity,
       CASE WHEN isAvailable = 'True' THEN 1 ELSE 0 END AS isAvailable,
       CAST({STRIP_SQL.format('views')} AS BIGINT) AS views, CAST(0 AS BIGINT) AS update_count
FROM ({REPAIRED_LINES_SQL}) s
"""

SHIFTED_PRODUCT_ROWS_SQL = f"SELECT seq, name, category FROM product_rows WHERE NOT coalesce({_IN_PLACE}, false)"

PRODUCT_PROBLEMS_SQL = f"""
SELECT seq, 'price' AS field, price AS value FROM ({REPAIRED_LINES_SQL}) s
WHERE price IS NOT NULL AND NOT regexp_full_match({STRIP_SQL.format('price')}, {DECIMAL_SQL})
UNION ALL
SELECT seq, 'quantity', quantity FROM ({REPAIRED_LINES_SQL}) s
WHERE quantity IS NOT NULL AND NOT regexp_full_match({STRIP_SQL.format('quantity')}, {WHOLE_SQL})
UNION ALL
SELECT seq, 'views', views FROM ({REPAIRED_LINES_SQL}) s
WHERE views IS NOT NULL AND NOT regexp_full_match({STRIP_SQL.format('views')}, {WHOLE_SQL})
"""

DUPLICATE_PRODUCT_NAMES_SQL = f"""
SELECT name, count(*) AS row_count, list_sort(list(id)) AS ids
FROM ({LOADED_PRODUCTS_SQL}) p WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
"""

MATCH_UPDATE_COMMANDS_SQL = f"""
SELECT u.seq, u.name, u.method, f.id AS matched_id, f.price, f.quantity
FROM product_updates u JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS rn FROM ({LOADED_PRODUCTS_SQL}) p)
  WHERE rn = 1
) f ON u.name = f.name
"""

REMOVED_PRODUCTS_SQL = f"""
SELECT p.id, p.name, r.removed_seq FROM ({LOADED_PRODUCTS_SQL}) p
JOIN (SELECT name, min(seq) AS removed_seq FROM product_updates WHERE method = 'remove' GROUP BY name) r
ON p.name = r.name
"""

UNMATCHED_UPDATE_COMMANDS_SQL = f"""
SELECT seq, name, method FROM product_updates
WHERE name IS NULL OR name NOT IN (SELECT name FROM ({LOADED_PRODUCTS_SQL}) p WHERE name IS NOT NULL)
"""

UPDATE_LOG_SUMMARY_SQL = f"""
SELECT method, count(*) AS commands,
       count(*) FILTER (WHERE name IN (SELECT name FROM ({LOADED_PRODUCTS_SQL}) p WHERE name IS NOT NULL)) AS matched,
       count(DISTINCT name) AS names
FROM product_updates GROUP BY method
"""

LIST_UPDATE_METHODS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY method) AS INTEGER) AS rank, method
FROM (SELECT DISTINCT method FROM product_updates WHERE method IS NOT NULL)
"""

LOAD_UPDATE_LOG_SQL = """
SELECT seq, name, method, param AS param_text,
       CASE WHEN regexp_full_match(param, '[ \\t\\n\\r]*-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?[ \\t\\n\\r]*')
                 THEN CAST(trim(param) AS DOUBLE)
            WHEN trim(param) = 'true' THEN 1.0 WHEN trim(param) = 'false' THEN 0.0 END AS param_value
FROM product_updates
"""

LATE_UPDATE_COMMANDS_SQL = """
SELECT seq, name, logged_at, epoch_us(latest) - epoch_us(logged_at) AS lateness_us FROM (
  SELECT *, max(logged_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM product_updates WHERE logged_at IS NOT NULL
) WHERE logged_at < latest
"""


def update_name_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched update commands whose name matches a product after case folding and trimming."""
    from tessel.plans.reviews import near_matches

    unmatched = unmatched_update_commands(spark, data_dir).where(F.col("name").isNotNull())
    return near_matches(unmatched, _products(spark, data_dir).select("name"), "name")


UPDATE_NAME_NEAR_MATCHES_SQL = f"""
SELECT u.seq, u.name, u.method, p.matched_name
FROM ({UNMATCHED_UPDATE_COMMANDS_SQL}) u
JOIN (SELECT DISTINCT lower({STRIP_SQL.format('name')}) AS k, name AS matched_name
      FROM ({LOADED_PRODUCTS_SQL}) x WHERE name IS NOT NULL) p
  ON lower({STRIP_SQL.format('u.name')}) = p.k
WHERE u.name IS NOT NULL
"""
