"""Shared helpers for the jobs: reading the shop's raw tables and run folders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.session import new_run_dir
from tessel.sources.tables import TableStore


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the shop's raw input tables, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly over tasks, for steps that cost much more than reading their rows.

    A file is read by at most one task per row group, and one row group can hold millions of short texts.
    """
    return df.hint("rebalance")


def run_store(spark: SparkSession, label: str, store: TableStore | None = None) -> TableStore:
    """The caller's table store, or a fresh one for this run below the shared root."""
    if store is not None:
        return store
    return TableStore(spark, new_run_dir(spark, label))


def source_files_in_order(df: DataFrame) -> list[str]:
    """The input's source files, ordered by their first ``seq``; one row per file."""
    firsts = df.groupBy("source_file").agg(F.min("seq").alias("first")).collect()
    return [r["source_file"] for r in sorted(firsts, key=lambda r: r["first"])]


def without_files(df: DataFrame, files: Sequence[str | None]) -> DataFrame:
    """Rows of other source files than ``files``.  A null name is a file too."""
    if not files:
        return df
    known = df.sparkSession.createDataFrame([(name,) for name in files], "_file string")
    return df.join(known, F.col("source_file").eqNullSafe(F.col("_file")), "left_anti")


def unloaded_files(df: DataFrame, loaded: Sequence[str | None]) -> tuple[DataFrame, list[str]]:
    """Rows of the source files that ``loaded`` doesn't name, and those files in order."""
    rows = without_files(df, loaded)
    return rows, source_files_in_order(rows)


# Fragments of the reference SQL (DuckDB dialect) shared by the jobs: strip
# white space as the loaders do, and the number grammars they accept.
STRIP_SQL = "regexp_replace({}, '^[\\s\\x{{85}}\\x{{a0}}\\x{{3000}}]+|[\\s\\x{{85}}\\x{{a0}}\\x{{3000}}]+$', '', 'g')"
DECIMAL_SQL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
WHOLE_SQL = "'[+-]?[0-9]+'"
