"""Field extraction from the two music record formats.

``key::value`` text blocks become an array of (key, value) pairs: a line
holding ``::`` splits at its first ``::``; both sides are stripped; other
lines are ignored; a repeated key keeps its last value.

Loosely typed JSON records are read through Spark's VARIANT type, which
keeps each value's JSON type, so an absent key, a JSON null, a number, a
numeric string and a boolean can all be told apart without a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessel.functions.text import DECIMAL_PATTERN, WHITESPACE, WHOLE_PATTERN, strip_ws


def kv_pairs(block: Column) -> Column:
    """Array of struct(k, v) for the ``key::value`` lines of a text block; ``v`` is not stripped."""
    lines = F.split(block, "\n")
    with_sep = F.filter(lines, lambda line: line.contains("::"))

    def pair(line: Column) -> Column:
        key = F.substring_index(line, "::", 1)
        return F.struct(strip_ws(key).alias("k"), F.substring(line, F.length(key) + 3, F.length(line)).alias("v"))

    return F.transform(with_sep, pair)


def kv_last(pairs: Column, key: str) -> Column:
    """The last value given for ``key``, or null when the key is absent."""
    hits = F.filter(pairs, lambda p: p["k"] == F.lit(key))
    return strip_ws(F.try_element_at(hits, F.lit(-1)).getField("v"))


def kv_row(block: Column, keys: Sequence[str], row: Callable[[Column], Column] = lambda fields: fields) -> Column:
    """``row`` of the last values of ``keys``; no row for a block without ``key::value`` lines.

    Filters move below plain columns and would find a value again for each use.  They
    don't move below an explode, here of an array of at most one element.
    """
    found = F.filter(F.array(kv_pairs(block)), lambda pairs: F.size(pairs) > 0)
    fields = F.transform(found, lambda pairs: F.struct(*[kv_last(pairs, k).alias(k) for k in keys]))
    return F.explode(F.transform(fields, row))


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def json_row_sql(record: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """SQL for a row of ``columns`` from the JSON text ``record``, which is parsed once however often they are used.

    The columns see a row ``f``: ``f.kind`` is the JSON type name of the whole; each of
    ``keys`` has its VARIANT ``value`` (null when absent) and its ``kind``: BIGINT,
    DECIMAL(..), DOUBLE, STRING, BOOLEAN, VOID for null, OBJECT/ARRAY, or null when absent.
    """
    values = ", ".join(f"variant_get(v, {_sql_str('$.' + k)}) as {k}" for k in keys)
    kinds = ", ".join(f"struct(v.{k} as value, schema_of_variant(v.{k}) as kind) as {k}" for k in keys)
    row = f"transform(array(try_parse_json({record})), v -> struct(schema_of_variant(v) as kind, {values}))"
    row = f"transform({row}, v -> struct(v.kind, {kinds}))"
    return f"explode(transform({row}, f -> struct({', '.join(columns)})))"


def _stripped_sql(value: str) -> str:
    return f"btrim(cast({value} as string), {_sql_str(WHITESPACE)})"


def json_number_sql(field: str, target: str, absent: str) -> tuple[str, str]:
    """SQL pair (value, usable) for a numeric ``field`` of ``json_row_sql``.

    Absent gives ``absent``; a JSON number casts to ``target`` (truncating
    toward zero for whole numbers); true and false give 1 and 0; a string
    is used when its stripped text is a number of the target's kind.
    Anything else, JSON null included, is not usable.
    """
    raw, kind = f"{field}.value", f"{field}.kind"
    pattern = WHOLE_PATTERN if target == "bigint" else DECIMAL_PATTERN
    stripped = _stripped_sql(raw)
    is_number = f"({kind} = 'BIGINT' or {kind} = 'DOUBLE' or {kind} like 'DECIMAL%')"
    string_ok = f"({kind} = 'STRING' and {stripped} rlike {_sql_str(pattern)})"
    value = (
        f"case when {raw} is null then {absent} "
        f"when {is_number} then cast({raw} as {target}) "
        f"when {kind} = 'BOOLEAN' then case when cast({raw} as boolean) then 1 else 0 end "
        f"when {string_ok} then cast({stripped} as {target}) end"
    )
    usable = f"({raw} is null or {is_number} or {kind} = 'BOOLEAN' or {string_ok})"
    return value, usable


def json_text_sql(field: str, absent: str = "null") -> str:
    """SQL for a text ``field`` of ``json_row_sql``: absent gives ``absent``,
    JSON null stays null, a string is kept and any other value becomes its JSON text."""
    raw, kind = f"{field}.value", f"{field}.kind"
    return (
        f"case when {raw} is null then {absent} when {kind} = 'VOID' then null "
        f"when {kind} = 'STRING' then cast({raw} as string) else to_json({raw}) end"
    )
