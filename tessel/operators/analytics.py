"""Reports: column statistics, frequencies, grouped statistics and top-k lists.

Every top-k carries a ``rank`` column and a total order (the sort key, then
the row id), so its result is well defined even with ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Doubles are summed as decimals, whole and fractional parts apart, so a sum does
# not depend on how rows are split into partitions.  Only values that no decimal
# holds (from 10^30 on, infinite or not a number) leave a plain double sum.
LARGEST_EXACT = 1e30


def exact_sum(c: Column) -> Column:
    """Sum of a double column, independent of the rows' order."""
    held = F.when(F.abs(c) < F.lit(LARGEST_EXACT), c.cast("double"))
    whole = held.cast("decimal(38,0)")
    rest = (held - whole.cast("double")).cast("decimal(38,18)")
    total = F.sum(whole).cast("double") + F.sum(rest).cast("double")
    return F.when(F.max(F.abs(c)) < F.lit(LARGEST_EXACT), total).otherwise(F.sum(c))


def exact_avg(c: Column) -> Column:
    """Mean of a double column from its order-independent sum; null when empty."""
    n = F.count(c)
    return F.when(n > 0, exact_sum(c) / n)


def _expression(value: Column | str) -> Column:
    """A column as it is; text is a Spark SQL expression, such as a column's name."""
    return F.expr(value) if isinstance(value, str) else value


def _is_double(df: DataFrame, field: Column) -> bool:
    return df.select(field).schema[0].dataType.typeName() in ("double", "float")


def column_stats(df: DataFrame, field: str, prefix: str | None = None) -> DataFrame:
    """One row: sum, min, max and mean of the non-null values of ``field``, a SQL expression."""
    p = prefix or field
    c = _expression(field)
    exact = _is_double(df, c)
    return df.agg(
        (exact_sum(c) if exact else F.sum(c)).alias(f"{p}_sum"),
        F.min(c).alias(f"{p}_min"),
        F.max(c).alias(f"{p}_max"),
        (exact_avg(c) if exact else F.avg(c)).alias(f"{p}_avg"),
    )


def value_frequency(df: DataFrame, field: Column | str, count_col: str = "count") -> DataFrame:
    """Rows per exact value of ``field``, a column or SQL expression; null is a value of its own."""
    return df.groupBy(_expression(field)).agg(F.count(F.lit(1)).alias(count_col))


def grouped_stats(
    df: DataFrame, key: Column | str, field: Column | str, names: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Per ``key``: total, min, max and mean of ``field`` and the row count.

    Key and field are columns or SQL expressions.  ``names`` gives the four
    output names in that order.
    """
    c = _expression(field)
    total, low, high, mean = names
    exact = _is_double(df, c)
    return df.groupBy(_expression(key)).agg(
        (exact_sum(c) if exact else F.sum(c)).alias(total),
        F.min(c).alias(low),
        F.max(c).alias(high),
        (exact_avg(c) if exact else F.avg(c)).alias(mean),
        F.count(F.lit(1)).alias(count_col),
    )


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position.

    Plans as a per-partition top-k and a merge of ``k`` rows per partition,
    so only the winners leave the executors.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *df.columns)


def ranked_list(rank_col: str, value: Column, keep: Column | None = None) -> Column:
    """Aggregate expression: ``value`` of the rows where ``keep`` holds, as an
    array in ``rank_col`` order."""
    pair = F.struct(F.col(rank_col).alias("r"), value.alias("v"))
    if keep is not None:
        pair = F.when(keep, pair)
    return F.transform(F.sort_array(F.collect_list(pair)), lambda x: x["v"])


def top_k_distinct(
    df: DataFrame, keys: Sequence[str], score: str, tie: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` distinct ``keys`` combinations with the highest ``score``.

    Ties go to the combination whose smallest ``tie`` value is lowest.
    """
    pairs = df.groupBy(*keys).agg(F.min(tie).alias("_tie"))
    order = [F.col(score).desc(), F.col("_tie").asc()]
    return top_k(pairs, order, k, rank_col).drop("_tie")


def distinct_values(df: DataFrame, field: str, rank_col: str = "rank") -> DataFrame:
    """Sorted distinct non-null values of ``field``, numbered from 1."""
    values = df.where(F.col(field).isNotNull()).select(field).distinct()
    return values.select(
        F.row_number().over(Window.orderBy(field)).cast("int").alias(rank_col), field
    )
