"""Writers for JSON exports: JSON Lines for whole tables, one document for small results.

Null fields are written as JSON null instead of being dropped, and text is
written as UTF-8 without escaping non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def row_json(columns: Sequence[str]) -> Column:
    """A JSON object of the named columns, keeping nulls."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def array_document(df: DataFrame, columns: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """One row whose ``document`` is a JSON array of the rows in ``rank_col`` order.

    Meant for bounded results such as a top-k list.
    """
    ranked = F.sort_array(
        F.collect_list(F.struct(F.col(rank_col).alias("r"), F.struct(*[F.col(c) for c in columns]).alias("v")))
    )
    return df.agg(F.to_json(F.transform(ranked, lambda x: x["v"]), JSON_OPTIONS).alias("document"))


def write_document(doc: DataFrame, path: str, column: str = "document") -> str:
    """Write a one-row, one-column text result as a single UTF-8 file in ``path``."""
    doc.select(column).coalesce(1).write.mode("errorifexists").text(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write rows as UTF-8 JSON Lines files, one object per row, nulls kept."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
