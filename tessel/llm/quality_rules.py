"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects documents in which a share is above a cutoff.  Cutoffs are learned
per stratum (by default the language) from labelled documents.  A fifth of the good ones
lays out a path of joint cutoffs for all rules, from loose to tight; the others, held
out, tell how many good documents each step would reject.  A step is safe if, by the
exact binomial distribution, so few rejections had hardly occurred at the allowed rate.
The path ends before its first step that isn't safe, so that one error level serves all
its steps (fixed-sequence testing) and is divided among the strata only.

All rules together thus reject at most ``risk`` of a stratum's good documents, in all
strata at once with probability 1 - ``error``.  That takes about 220 held-out good
documents in a stratum; one with too few has no cutoffs and rejects nothing by them.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessel.llm.text import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
POSITION_BITS = 24
RISK = 0.02
ERROR = 0.05
# The path's steps: multiples of the greatest share among good documents, then quantiles of it.
MULTIPLES = [64.0, 32.0, 16.0, 8.0, 4.0, 3.0, 2.0, 1.5, 1.25, 1.1, 1.0]
QUANTILES = [0.999, 0.998, 0.997, 0.996, 0.995, 0.99, 0.985, 0.98]
LEAST_SHARE = 0.01
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
    "word_length": ("word_chars", "n_words"),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of each whole ``text`` in place of the text; a null text has none.

    ``n_repeat_words`` counts the words in 3-word windows that stand in the text
    at least twice, and ``n_dup_lines`` the lines with a word that repeat an
    earlier line.
    """
    low = (1 << POSITION_BITS) - 1
    held = docs.drop(*COUNTS, "_text", "_words", "_lines").withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit(""))).drop("text")
    chars = F.length("_text")
    held = held.select(
        *[c for c in held.columns if c != "_text"],
        F.length(F.translate("_text", SPACES, "")).cast("long").alias("word_chars"),
        (chars - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.transform(F.filter(F.split("_text", r"[ \t-\r]+"), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
    )
    words = F.col("_words")
    held = (
        held.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("_lines")
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn(
            "_words",
            F.when(
                F.size("_words") >= 3,
                F.transform(F.slice(words, F.lit(1), F.size("_words") - 2), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
            ).otherwise(F.array().cast("array<bigint>")),
        )
    )
    # Sorting a window's hash with its place in the low bits brings equal windows together.
    windows, placed = F.col("_words"), F.col("_placed")
    place = lambda k: k.bitwiseAND(F.lit(low)).cast("int")
    same = lambda k, other: F.coalesce(F.get(windows, place(k)) == F.get(windows, place(other)), F.lit(False))
    held = held.withColumn(
        "_placed", F.sort_array(F.transform("_words", lambda w, i: w.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    )
    repeated = F.filter(placed, lambda k, i: same(k, F.get(placed, i - 1)) | same(k, F.get(placed, i + 1)))
    covered = F.flatten(F.transform(repeated, lambda k: F.array(place(k), place(k) + 1, place(k) + 2)))
    held = held.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
    return held.select(*[c for c in held.columns if c[0] != "_" and c not in COUNTS], *COUNTS)


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """P(X <= k) for n trials at ``rate``, or 1 if k is above the mean."""
    odds = rate / (1 - rate)
    steps = F.when(k > 0, F.sequence(F.lit(1), k.cast("int"))).otherwise(F.array().cast("array<int>"))
    last = F.aggregate(steps, n * math.log(1 - rate), lambda s, i: s + F.log((n - i + 1) / i * odds))
    # The terms below k, each from the one above it.
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] * (k - i + 1) / (n - k + i) / odds
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

    return F.when(k > n * rate, F.lit(1.0)).otherwise(F.exp(last) * F.aggregate(steps, start, add, lambda s: s["sum"]))


def safe_cutoffs(counts: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(stratum, rule, cutoff) for the strata that have safe cutoffs.

    ``labels`` holds (doc_id, quality, toxic); good documents have quality 1 and
    aren't toxic.  Of labels that repeat a ``doc_id`` all must agree.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.min(good.cast("int")).alias("good")).where("good = 1")
    rows = counts.join(labelled, "doc_id").select(
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("proposes"),
        *[F.try_divide(F.col(a), F.col(b)).alias(rule) for rule, (a, b) in SHARES.items()],
    )

    def path(rule: str) -> Column:
        greatest = F.greatest(F.max(rule), F.lit(LEAST_SHARE))
        return F.concat(F.array(*[greatest * m for m in MULTIPLES]), F.percentile_approx(rule, QUANTILES, 10000)).alias(rule)

    # Stored, the few steps are known to be small and needn't be dealt by stratum.
    steps = stored(
        rows.where("proposes")
        .groupBy("stratum")
        .agg(*[path(rule) for rule in SHARES])
        .select("stratum", F.posexplode(F.arrays_zip(*SHARES)).alias("step", "cutoffs")),
        "cutoff-steps",
    )
    rejected = F.lit(False)
    for rule in SHARES:
        rejected = rejected | F.coalesce(F.col(rule) > F.col("cutoffs")[rule], F.lit(False))
    tried = stored(
        rows.where("not proposes")
        .join(steps, "stratum")
        .groupBy("stratum", "step", "cutoffs")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(rejected).alias("k")),
        "tried-cutoffs",
    )
    # Strata too small for any cutoff are known by their size alone and take no part of the error.
    large = (F.col("step") == 0) & (F.pow(F.lit(1 - risk), F.col("n")) <= error)
    level = tried.agg((F.lit(error) / F.greatest(F.count_if(large), F.lit(1))).alias("level"))
    unsafe = F.when(binomial_tail(F.col("n"), F.col("k"), risk) > F.col("level"), F.col("step"))
    return (
        tried.join(F.broadcast(level))
        .withColumn("end", F.min(unsafe).over(Window.partitionBy("stratum")))
        .where("end is null or step < end")
        .groupBy("stratum")
        .agg(F.max_by("cutoffs", "step").alias("cutoffs"))
        .select("stratum", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col("cutoffs")[r].alias("cutoff")) for r in SHARES])).alias("c"))
        .select("stratum", "c.rule", "c.cutoff")
        .where("cutoff is not null")
    )


def apply_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """(doc_id, counts, base_failed, kept) for every row of ``docs`` (doc_id, text and the stratum's column).

    Documents of fewer than 50 words, or with more than half of them in repeated
    windows, fail whatever their stratum.
    """
    counts = stored(text_counts(docs.select("doc_id", F.col(stratum).alias("stratum"), "text")), "text-counts")
    found = safe_cutoffs(counts, labels, "stratum").groupBy("stratum")
    cutoffs = stored(found.agg(*[F.min(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"_{r}") for r in SHARES]), "safe-cutoffs")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passes = F.lit(True)
    for rule, (a, b) in SHARES.items():
        passes = passes & F.coalesce(F.try_divide(F.col(a), F.col(b)) <= F.col(f"_{rule}"), F.lit(True))
    return (
        counts.withColumn("stratum", F.coalesce(F.col("stratum").cast("string"), F.lit("")))
        .join(cutoffs, "stratum", "left")
        .select("doc_id", *COUNTS, base_failed.alias("base_failed"), (~base_failed & passes).alias("kept"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every row of the ``documents`` table, with cutoffs learned from ``labels``."""
    return apply_rules(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
