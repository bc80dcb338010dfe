"""Cleaning: projection, strict and lenient number parsing, flags, shift repair, defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.functions.text import is_decimal_text, is_lower_word, is_whole_text, strip_ws


class LoadError(ValueError):
    """A load that must fail as a whole, with some offending rows attached."""


def ensure_empty(problems: DataFrame, what: str, sample: int = 5) -> None:
    """Fail with examples when ``problems`` has any row; one small job."""
    rows = problems.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise LoadError(f"{what} failed: {shown}")


def project(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Pick, order and rename columns (``{new: old}`` or a list of names)."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(old).alias(new) for new, old in columns.items()])
    return df.select(*columns)


def where(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows for which a Column or Spark SQL condition is true."""
    return df.where(predicate)


def flag_to_int(col: Column | str) -> Column:
    """0/1 from a flag: a boolean casts directly, text is 1 only for exactly 'True'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.cast("string") == F.lit("True"), 1).otherwise(0).cast("int")


def bool_to_int(col: Column | str) -> Column:
    """1 for true, 0 for false, null for null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("int")


def _fail(message: Column) -> Column:
    return F.raise_error(message)


def strict_whole(col: str, label: Column | None = None, allow_null: bool = True) -> Column:
    """Whole number from text, ignoring surrounding white space; else the job fails."""
    c = F.col(col)
    where_txt = F.lit(f"unparsable whole number in {col}: ")
    msg = F.concat(where_txt, F.coalesce(c, F.lit("null")))
    if label is not None:
        msg = F.concat(msg, F.lit(" at "), label.cast("string"))
    ok = is_whole_text(c)
    bad = ~ok if allow_null else (c.isNull() | ~ok)
    return F.when(bad, _fail(msg)).otherwise(strip_ws(c).cast("bigint"))


def strict_decimal(col: str, label: Column | None = None, allow_null: bool = True) -> Column:
    """Decimal from text, ignoring surrounding white space; else the job fails."""
    c = F.col(col)
    msg = F.concat(F.lit(f"unparsable decimal in {col}: "), F.coalesce(c, F.lit("null")))
    if label is not None:
        msg = F.concat(msg, F.lit(" at "), label.cast("string"))
    ok = is_decimal_text(c)
    bad = ~ok if allow_null else (c.isNull() | ~ok)
    return F.when(bad, _fail(msg)).otherwise(strip_ws(c).cast("double"))


def category_in_place(col: Column | str = "category") -> Column:
    """A category is in place when it is one lower-case word of letters."""
    return is_lower_word(col)


def repair_shifted(
    df: DataFrame,
    test: Column | None = None,
    chain: Sequence[str] = ("category", "fromCity", "isAvailable", "views"),
) -> DataFrame:
    """Move a line's fields one column right when its category is not in place.

    All moves read the original values in one projection, so no field is
    shifted twice.  ``test`` overrides what counts as in place.
    """
    ok = category_in_place(chain[0]) if test is None else test
    moved = {chain[0]: F.when(ok, F.col(chain[0]))}
    for left, right in zip(chain, chain[1:]):
        moved[right] = F.when(ok, F.col(right)).otherwise(F.col(left))
    return df.select(*[moved.get(c, F.col(c)).alias(c) for c in df.columns])


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the given columns."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c) for c in df.columns]
    )


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column | object]) -> DataFrame:
    """Add each column the frame lacks with its default; present columns stay as they are."""
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            out = out.withColumn(name, value if isinstance(value, Column) else F.lit(value))
    return out
