"""Ordered change-log replay against a table keyed by name.

Each command ``(seq, name, method, param)`` acts on every row whose name
equals its name.  Prices are set (``price_abs``) or scaled
(``price_percent``, ``param`` a fraction), quantities are raised or lowered
(``quantity_add`` / ``quantity_sub``), availability is set (``available``),
and ``remove`` deletes the name for good.  Every step keeps the value at
least 1.  Each applied command except ``remove`` adds 1 to the name's
``update_count``; unknown methods do nothing.  Folds start from the
lowest-id row of the name, and a column some command set takes its final
value on all rows of the name, while untouched columns keep each row's own.

Names are independent, so the replay parallelises across names.  A single
name may still hold a large share of the log, so the commands of a name with more
than ``CHUNK_WIDTH`` of them are cut into chunks of as many consecutive ``seq`` values
(``seq`` is unique, so a chunk holds at most that many commands).  Any other name is
one chunk, however long the log is:

1. every chunk is folded in parallel into a small summary: for the price its
   final value if a command in the chunk sets it, for the quantity the sum of its
   steps and the lowest running sum, for availability its last value;
2. the summaries of a name are chained in chunk order to give each chunk's
   input state; only names spanning several chunks need this step;
3. every chunk is replayed exactly, in ``seq`` order, from its input state.

A price that is set owes nothing to earlier steps.  Only through chunks that never set
it are prices carried step by step, one chunk at a time.  So the result has the same
doubles as a fold of all commands in a row, however the log is cut.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.operators.cleaning import LoadError
from tessel.session import checkpoint_root

APPLIED = ("available", "price_abs", "price_percent", "quantity_add", "quantity_sub")
PRICE_METHODS = ("price_abs", "price_percent")
QUANTITY_METHODS = ("quantity_add", "quantity_sub")
CHUNK_WIDTH = 1 << 20
# Price factors in one row when a price is carried through a chunk.
FACTORS = 512

# The grouped pandas functions below travel to the Python workers by value,
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A JSON number literal, surrounded by optional JSON white space.
JSON_NUMBER = "^[ \\t\\n\\r]*-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?[ \\t\\n\\r]*\\z"


def normalize_log(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(seq, name, method, param_text, param_value): the param's number, 1.0
    for true, 0.0 for false, null for null or anything else; and the columns ``keep``."""
    text = F.col("param")
    trimmed = F.regexp_replace(text, "^[ \\t\\n\\r]+|[ \\t\\n\\r]+\\z", "")
    value = (
        F.when(text.rlike(JSON_NUMBER), trimmed.cast("double"))
        .when(trimmed == "true", F.lit(1.0))
        .when(trimmed == "false", F.lit(0.0))
    )
    return log.select("seq", "name", "method", text.alias("param_text"), value.alias("param_value"), *keep)


def name_bases(products: DataFrame) -> DataFrame:
    """Per name, the lowest-id row's price, quantity and availability."""
    first = F.min_by(F.struct("price", "quantity", "isAvailable"), F.col("id"))
    return products.groupBy("name").agg(first.alias("_b")).select(
        "name",
        F.col("_b.price").alias("base_price"),
        F.col("_b.quantity").alias("base_qty"),
        F.col("_b.isAvailable").alias("base_avail"),
    )


def log_marks(log: DataFrame) -> DataFrame:
    """Per name in the log: its commands, the first remove and the first usable price_abs."""
    is_number = F.col("param_text").rlike(JSON_NUMBER)
    return log.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n_commands"),
        F.min(F.when(F.col("method") == "remove", F.col("seq"))).alias("removed_seq"),
        F.min(F.when((F.col("method") == "price_abs") & is_number, F.col("seq"))).alias("first_abs_seq"),
    )


def _names(products: DataFrame, norm: DataFrame) -> DataFrame:
    """Per product name: the lowest-id row's values and the log's marks."""
    return name_bases(products).join(log_marks(norm), "name", "left")


def _flag(cmds: DataFrame) -> DataFrame:
    method = F.col("method")
    applied = method.isin(*APPLIED) & (F.col("removed_seq").isNull() | (F.col("seq") < F.col("removed_seq")))
    is_number = F.col("param_text").rlike(JSON_NUMBER)
    p = F.col("param_value")
    invalid = applied & (
        (method.isin(*PRICE_METHODS, *QUANTITY_METHODS) & ~F.coalesce(is_number, F.lit(False)))
        | (method.isin(*QUANTITY_METHODS) & is_number & (p != F.floor(p)))
        | (
            (method == "price_percent")
            & F.col("base_price").isNull()
            & (F.col("first_abs_seq").isNull() | (F.col("first_abs_seq") > F.col("seq")))
        )
        | (method.isin(*QUANTITY_METHODS) & F.col("base_qty").isNull())
    )
    return cmds.withColumn("applied", applied).withColumn("invalid", F.coalesce(invalid, F.lit(False)))


def matched_commands(products: DataFrame, log: DataFrame, names: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Commands whose name has rows, with the name's bases and marks.

    Adds ``applied`` (a known method before the name's first remove) and
    ``invalid`` (an applied command the replay cannot carry out: a price or
    quantity command whose param is not a JSON number, a fractional
    quantity step, or a relative step with no value to build on).
    """
    norm = normalize_log(log, keep)
    if names is None:
        names = _names(products, norm)
    return _flag(norm.join(names, "name"))


def invalid_commands(products: DataFrame, log: DataFrame) -> DataFrame:
    """Applied commands that would make the replay fail."""
    cmds = matched_commands(products, log)
    return cmds.where("invalid").select("seq", "name", "method", F.col("param_text").alias("param"))


# ---------------------------------------------------------------------------
# Chunk folds


def chunk_of(busy: Column, chunk_width: int) -> Column:
    """The chunk of a row: its range of ``seq`` if its name is ``busy``, else the only one."""
    return F.when(busy, F.floor(F.col("seq") / F.lit(chunk_width))).otherwise(F.lit(0).cast("bigint"))


def in_chunks(rows: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """``rows`` with their ``chunk``; names with more than ``chunk_width`` rows have several."""
    # There is at most one busy name per ``chunk_width`` rows.
    busy = rows.groupBy("name").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk_width)
    return rows.join(F.broadcast(busy), "name", "left").withColumn("chunk", chunk_of(F.col("_n").isNotNull(), chunk_width)).drop("_n")


def _op_struct() -> Column:
    method = F.col("method")
    p = F.col("param_value")
    return F.struct(
        F.col("seq").alias("seq"),
        F.when(method == "price_abs", 0).when(method == "price_percent", 1)
        .when(method == "quantity_add", 2).when(method == "quantity_sub", 3).otherwise(4).alias("kind"),
        p.alias("p"),
        F.when(method.isin(*QUANTITY_METHODS), F.when(method == "quantity_add", p).otherwise(-p).cast("bigint"))
        .alias("d"),
        F.when(method == "available", p.cast("int")).alias("a"),
    )


def _summary(ops: Column) -> Column:
    """What a chunk's steps do: ``hp`` and ``hq`` tell if it has any for the price and the quantity.

    ``r`` is the price after the chunk if that doesn't depend on the one before it
    (``reset``), ``S`` the sum of the quantity steps and ``M`` their lowest running sum.
    """
    init = F.struct(
        F.lit(False).alias("hp"), F.lit(False).alias("reset"), F.lit(None).cast("double").alias("r"),
        F.lit(False).alias("hq"), F.lit(0).cast("bigint").alias("S"), F.lit(None).cast("bigint").alias("M"),
    )

    def step(acc: Column, op: Column) -> Column:
        kind = op["kind"]
        m = F.lit(1.0) + op["p"]
        # After a step a price is at least 1, so that a negative factor always gives 1.
        to_one = (kind == 1) & acc["hp"] & (m < 0)
        r = (
            F.when(kind == 0, F.greatest(F.lit(1.0), op["p"]))
            .when((kind == 1) & acc["reset"], F.greatest(F.lit(1.0), acc["r"] * m))
            .when(to_one, F.lit(1.0))
            .otherwise(acc["r"])
        )
        qty_op = kind.isin(2, 3)
        s_new = F.when(qty_op, acc["S"] + op["d"]).otherwise(acc["S"])
        m_new = F.when(qty_op, F.when(acc["hq"], F.least(acc["M"], s_new)).otherwise(s_new)).otherwise(acc["M"])
        return F.struct(
            (acc["hp"] | (kind <= 1)).alias("hp"), (acc["reset"] | (kind == 0) | to_one).alias("reset"), r.alias("r"),
            (acc["hq"] | qty_op).alias("hq"), s_new.alias("S"), m_new.alias("M"),
        )

    return F.aggregate(ops, init, step)


def _replay(ops: Column, price0: Column, qty0: Column) -> Column:
    """Exact sequential fold of a chunk's price and quantity steps."""
    init = F.struct(price0.cast("double").alias("price"), qty0.cast("bigint").alias("qty"))

    def step(acc: Column, op: Column) -> Column:
        kind = op["kind"]
        price = (
            F.when(kind == 0, F.greatest(F.lit(1.0), op["p"]))
            .when(kind == 1, F.greatest(F.lit(1.0), acc["price"] * (F.lit(1.0) + op["p"])))
            .otherwise(acc["price"])
        )
        qty = F.when(kind.isin(2, 3), F.greatest(F.lit(1).cast("bigint"), acc["qty"] + op["d"])).otherwise(acc["qty"])
        return F.struct(price.alias("price"), qty.alias("qty"))

    return F.aggregate(ops, init, step)


CHAIN_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("in_hp", T.BooleanType()),
        T.StructField("in_price", T.DoubleType()),
        T.StructField("in_hq", T.BooleanType()),
        T.StructField("in_qty", T.LongType()),
        T.StructField("in_ha", T.BooleanType()),
        T.StructField("in_avail", T.IntegerType()),
    ]
)


def _chain(batches):
    """Input state of each chunk, from the summaries of names that span several, sorted by name, chunk and part.

    A chunk that never sets the price has a part for every few of its price factors.
    """
    name = None
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            if row.name != name:
                name = row.name
                price, qty, avail = (None if pd.isna(v) else v for v in (row.base_price, row.base_qty, row.base_avail))
                hp = hq = ha = False
            if row.part == 0:
                out.append((name, row.chunk, hp, price, hq, qty, ha, avail))
                if row.hq and qty is not None:
                    qty = int(row.S) + max(int(qty), 1 - int(row.M))
                if row.has_a:
                    avail = None if pd.isna(row.last_avail) else row.last_avail
                hp, hq, ha = hp or row.hp, hq or row.hq, ha or row.has_a
            if row.reset:
                price = row.r
            elif price is not None:
                for factor in row.factors:
                    price = max(1.0, price * factor)
        table = pd.DataFrame(out, columns=[f.name for f in CHAIN_SCHEMA.fields])
        yield table.astype({"in_price": "float64", "in_qty": "Int64", "in_avail": "Int32"})


def _chunked(products: DataFrame, log: DataFrame, chunk_width: int, keep: Sequence[str] = ()):
    """Per-name marks, applied ops with their chunk, per-chunk folds and the
    chained input state of every chunk of a multi-chunk name.

    The per-name table and the per-chunk folds are checkpointed: each feeds
    several later steps, and the log is scanned only to build them.
    """
    checkpoint_root(products.sparkSession)
    names = _names(products, normalize_log(log)).checkpoint()
    cmds = matched_commands(products, log, names, keep)
    # Dealt by chunk as well, so that the chunks of one busy name go to several tasks.
    ops = cmds.where("applied").withColumn("chunk", chunk_of(F.col("n_commands") > chunk_width, chunk_width)).repartition("name", "chunk")
    valid = ~F.col("invalid")
    chunks = ops.groupBy("name", "chunk").agg(
        F.first("base_price").alias("base_price"),
        F.first("base_qty").alias("base_qty"),
        F.first("base_avail").alias("base_avail"),
        F.array_sort(F.collect_list(F.when(valid & (F.col("method") != "available"), _op_struct()))).alias("ops"),
        F.max(F.when(valid & (F.col("method") == "available"), F.struct("seq", _op_struct()["a"].alias("a"))))
        .alias("last_a"),
        F.count_if(valid).alias("n"),
        F.min(F.when(F.col("invalid"), F.col("seq"))).alias("bad_seq"),
    ).checkpoint()
    spans = chunks.groupBy("name").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    summaries = chunks.join(F.broadcast(spans), "name").select(
        "name", "chunk", "base_price", "base_qty", "base_avail", _summary(F.col("ops")).alias("s"),
        F.col("last_a").isNotNull().alias("has_a"), F.col("last_a.a").alias("last_avail"), "ops",
    )
    factors = F.transform(F.filter("ops", lambda o: o["kind"] == 1), lambda o: F.lit(1.0) + o["p"])
    starts = F.sequence(F.lit(1), F.greatest(F.size(factors), F.lit(1)), F.lit(FACTORS))
    parts = F.when(F.col("s.reset"), F.array(F.array().cast("array<double>"))).otherwise(
        F.transform(starts, lambda at: F.slice(factors, at, FACTORS))
    )
    multi = summaries.select(
        "name", "chunk", "base_price", "base_qty", "base_avail", "s.*", "has_a", "last_avail", F.posexplode(parts).alias("part", "factors")
    )
    chained = multi.repartition("name").sortWithinPartitions("name", "chunk", "part").mapInPandas(_chain, CHAIN_SCHEMA)
    return names, ops.where(valid), chunks, chained


def _ensure_valid(chunks: DataFrame) -> None:
    """Refuse the whole log when any applied command is invalid (one small job)."""
    bad = chunks.agg(F.min("bad_seq")).collect()[0][0]
    if bad is not None:
        raise LoadError(f"update log cannot be applied: invalid command at seq {bad}")


def replay_state(products: DataFrame, log: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Per product name: removed flag, final values, touched flags and count.

    Columns: name, removed, n_updates, set_price, price, set_qty, qty,
    set_avail, avail.  Raises when an applied command is invalid.
    """
    names, _, chunks, chained = _chunked(products, log, chunk_width)
    _ensure_valid(chunks)
    replayed = chunks.join(chained, ["name", "chunk"], "left").select(
        "name",
        "chunk",
        "n",
        "last_a",
        F.exists("ops", lambda o: o["kind"] <= 1).alias("chunk_hp"),
        F.exists("ops", lambda o: o["kind"].isin(2, 3)).alias("chunk_hq"),
        F.coalesce(F.col("in_hp"), F.lit(False)).alias("in_hp"),
        F.coalesce(F.col("in_hq"), F.lit(False)).alias("in_hq"),
        _replay(
            F.col("ops"),
            F.when(F.col("in_hp").isNotNull(), F.col("in_price")).otherwise(F.col("base_price")),
            F.when(F.col("in_hq").isNotNull(), F.col("in_qty")).otherwise(F.col("base_qty")),
        ).alias("out"),
    )
    final = replayed.groupBy("name").agg(
        F.sum("n").alias("n_updates"),
        F.max_by(F.col("out"), F.col("chunk")).alias("out"),
        F.max(F.col("chunk_hp") | F.col("in_hp")).alias("set_price"),
        F.max(F.col("chunk_hq") | F.col("in_hq")).alias("set_qty"),
        F.max("last_a").alias("last_a"),
    )
    state = names.select("name", "removed_seq").join(final, "name", "left")
    return state.select(
        "name",
        F.col("removed_seq").isNotNull().alias("removed"),
        F.coalesce(F.col("n_updates"), F.lit(0)).cast("bigint").alias("n_updates"),
        F.coalesce(F.col("set_price"), F.lit(False)).alias("set_price"),
        F.col("out.price").alias("price"),
        F.coalesce(F.col("set_qty"), F.lit(False)).alias("set_qty"),
        F.col("out.qty").alias("qty"),
        F.col("last_a").isNotNull().alias("set_avail"),
        F.col("last_a.a").alias("avail"),
    )


def apply_state(products: DataFrame, state: DataFrame) -> DataFrame:
    """Rows that survive the replay, with the replayed values applied."""
    s = state.select(
        "name", "removed", "n_updates", "set_price", F.col("price").alias("_price"),
        "set_qty", F.col("qty").alias("_qty"), "set_avail", F.col("avail").alias("_avail"),
    )
    joined = products.join(s, "name", "left").where(~F.coalesce(F.col("removed"), F.lit(False)))
    out = {
        "price": F.when(F.col("set_price"), F.col("_price")).otherwise(F.col("price")),
        "quantity": F.when(F.col("set_qty"), F.col("_qty")).otherwise(F.col("quantity")),
        "isAvailable": F.when(F.col("set_avail"), F.col("_avail")).otherwise(F.col("isAvailable")),
        "update_count": F.col("update_count") + F.coalesce(F.col("n_updates"), F.lit(0)),
    }
    return joined.select(*[out.get(c, F.col(c)).alias(c) for c in products.columns])


def replay(products: DataFrame, log: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """The table after applying the whole log; fails if any command is invalid."""
    return apply_state(products, replay_state(products, log, chunk_width))


TRAIL = "seq long, name string, method string, price double, quantity long, isAvailable int, missing long"


def _price_steps(columns: list[str]):
    """A function that adds the price after each command to rows sorted by (name, chunk, seq), and keeps ``columns``.

    Only price commands and the first row of a chunk are visited one by one;
    the other rows keep the price before them.
    """

    def with_prices(batches):
        price = np.nan
        for pdf in batches:
            opens, start, value = (pdf[c].to_numpy() for c in ("opens", "start_price", "param_value"))
            fixed, scaled = ((pdf["method"] == m).to_numpy() for m in PRICE_METHODS)
            steps = np.flatnonzero(opens | fixed | scaled)
            prices = np.full(len(steps) + 1, price)
            for i, at in enumerate(steps, 1):
                if opens[at]:
                    price = start[at]
                if fixed[at]:
                    price = max(1.0, value[at])
                elif scaled[at] and not np.isnan(price):
                    price = max(1.0, price * (1.0 + value[at]))
                prices[i] = price
            pdf["price"] = prices[np.searchsorted(steps, np.arange(len(pdf)), "right")]
            yield pdf[columns]

    return with_prices


def command_steps(
    products: DataFrame, log: DataFrame, chunk_width: int = CHUNK_WIDTH, keep: Sequence[str] = ()
) -> DataFrame:
    """State of a name right after each applied command, and the units that a floor added.

    The columns ``keep`` of the log stay with their commands.

    ``missing`` is what a quantity command lacked to leave 1 unit, 0 if it left
    as many; it is null for other commands.  Quantity and availability are
    running windows over a chunk, from its chained input state; the price, a
    sequential fold, follows in the same order.  A hot name is spread over
    many tasks, one chunk each.
    """
    _, ops, chunks, chained = _chunked(products, log, chunk_width, keep)
    _ensure_valid(chunks)
    starts = chunks.join(chained, ["name", "chunk"], "left").select(
        "name",
        "chunk",
        F.when(F.col("in_hp").isNotNull(), F.col("in_price")).otherwise(F.col("base_price")).alias("start_price"),
        F.when(F.col("in_hq").isNotNull(), F.col("in_qty")).otherwise(F.col("base_qty")).alias("start_qty"),
        F.when(F.col("in_ha").isNotNull(), F.col("in_avail")).otherwise(F.col("base_avail")).alias("start_avail"),
    )
    rows = ops.select("seq", "name", "method", "param_value", "chunk", *keep).join(starts, ["name", "chunk"])
    in_order = Window.partitionBy("name", "chunk").orderBy("seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    units = F.col("param_value").cast("long")
    moved = F.when(F.col("method") == "quantity_add", units).when(F.col("method") == "quantity_sub", -units)
    set_to = F.when(F.col("method") == "available", F.struct(F.col("param_value").cast("int").alias("value")))
    running = (
        rows.repartition("name", "chunk")
        .withColumn("moved", moved)
        .withColumn("total", F.coalesce(F.sum("moved").over(so_far), F.lit(0)))
        .withColumn("lowest", F.min(F.when(F.col("moved").isNotNull(), F.col("total"))).over(so_far))
        # Each step keeps at least 1 unit, so the lowest running total tells how much was added on the way.
        .withColumn("quantity", F.when(F.col("start_qty").isNotNull(),
                                       F.col("total") + F.greatest("start_qty", 1 - F.col("lowest"))))
        .withColumn("before", F.coalesce(F.lag("quantity").over(in_order), "start_qty"))
        .withColumn("set_to", F.last(set_to, ignorenulls=True).over(so_far))
        .withColumn("opens", F.row_number().over(in_order) == 1)
    )
    ordered = running.sortWithinPartitions("name", "chunk", "seq").select(
        "seq", "name", "method", "param_value", "opens", "start_price", "quantity",
        F.when(F.col("set_to").isNotNull(), F.col("set_to.value")).otherwise(F.col("start_avail")).cast("int").alias("isAvailable"),
        F.when(F.col("moved").isNotNull(), F.greatest(F.lit(0), 1 - F.col("before") - F.col("moved"))).alias("missing"),
        *keep,
    )
    schema = ", ".join([TRAIL, *(f"{c} {log.schema[c].dataType.simpleString()}" for c in keep)])
    return ordered.mapInPandas(_price_steps([c.split()[0] for c in schema.split(", ")]), schema)


def change_trail(products: DataFrame, log: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Price, quantity and availability of a name right after each applied command."""
    return command_steps(products, log, chunk_width).drop("missing")
