"""Readers for the shop's raw files, each returning rows shaped like its raw table.

* JSON-array exports of listings: one record per array element, fields
  checked for presence (a record lacking a field fails the read).
* ``;`` CSV with a header, picked by column name (reviews); quoted fields may
  hold ``;`` and line breaks.
* Ragged ``;`` CSV read by position (products): short lines are padded with
  nulls on the right.
* ``key::value`` text whose records end at a line of ``=`` characters.
* Pickled lists of dicts (music records, update logs), unpickled with
  plain data only: any class reference in the file is refused.

Every reader adds ``source_file`` and a dense ``seq`` in arrival order.
JSON arrays and pickles cannot be split, so those readers scale with the
number of files; the text readers also split large files.
"""

from __future__ import annotations

import io
import json
import pickle
import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.functions.text import strip_ws
from tessel.sources.files import SourceFiles, with_arrival_order

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_TYPES = {
    "id": "bigint", "name": "string", "street": "string", "city": "string", "zipcode": "bigint",
    "floors": "bigint", "year": "bigint", "parking": "boolean", "prob_price": "bigint", "views": "bigint",
}
REVIEW_FIELDS = ["name", "rating", "convenience", "security", "functionality", "comment"]
PRODUCT_FIELDS = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]
BLOCK_END = "\n===="


def _meta(df: DataFrame, files: SourceFiles) -> DataFrame:
    return df.withColumn("source_file", files.source()).withColumn("_split", F.col("_metadata.file_block_start"))


def read_json_exports(spark: SparkSession, paths: str | Sequence[str], types: dict[str, str] = LISTING_TYPES) -> DataFrame:
    """Records of JSON-array files; every field of ``types`` must be present.

    Fields are read as VARIANT, which tells an absent field (SQL NULL) from
    a JSON null, then cast to their types.
    """
    schema = ", ".join(f"`{k}` variant" for k in types)
    files = SourceFiles(spark, paths)
    raw = files.reader.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(files.paths)
    raw = _meta(raw, files)
    missing = F.concat_ws(",", *[F.when(F.col(k).isNull(), F.lit(k)) for k in types])
    check = F.when(missing != "", F.raise_error(F.concat(F.lit("record lacks "), missing, F.lit(" in "),
                                                        F.col("source_file"))))
    typed = raw.select(
        *[F.col(k).cast(t).alias(k) for k, t in types.items()], "source_file", "_split",
        check.alias("_check"),
    ).where(F.col("_check").isNull()).drop("_check")
    return with_arrival_order(typed, "source_file", "_split").drop("_split")


def read_named_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = REVIEW_FIELDS) -> DataFrame:
    """``;`` CSV files with a header, columns picked by name, all values as text.

    Files read together have the same header; one with another header fails the read.
    """
    files = SourceFiles(spark, paths)
    raw = (
        files.reader.option("header", "true").option("sep", ";").option("quote", '"').option("escape", '"')
        .option("multiLine", "true").option("inferSchema", "false").option("enforceSchema", "false").csv(files.paths)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks {missing}")
    picked = _meta(raw, files).select(*columns, "source_file", "_split")
    return with_arrival_order(picked, "source_file", "_split").select("seq", "source_file", *columns)


def read_ragged_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = PRODUCT_FIELDS) -> DataFrame:
    """``;`` CSV files read by position as text; short lines get nulls on the right."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    files = SourceFiles(spark, paths)
    raw = (
        files.reader.schema(schema).option("header", "true").option("sep", ";").option("escape", '"')
        .option("mode", "PERMISSIVE").csv(files.paths)
    )
    picked = _meta(raw, files).select(*columns, "source_file", "_split")
    return with_arrival_order(picked, "source_file", "_split").select("seq", "source_file", *columns)


def read_kv_blocks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text records that end at a line of four or more ``=``; blank records are dropped.

    The separator includes the newline before it, so a file split across
    tasks yields each record exactly once.
    """
    files = SourceFiles(spark, paths)
    raw = files.reader.option("lineSep", BLOCK_END).text(files.paths)
    text = F.regexp_replace(F.col("value"), "^=*(\\r?\\n|$)", "")
    blocks = _meta(raw, files).select(text.alias("block"), "source_file", "_split").where(strip_ws("block") != "")
    return with_arrival_order(blocks, "source_file", "_split").select("seq", "source_file", "block")


class _PlainUnpickler(pickle.Unpickler):
    """Unpickles built-in data only; any class or function reference is refused."""

    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"refusing to load {module}.{name}")


def _records_of(path: str, content: bytes) -> list[dict]:
    data = _PlainUnpickler(io.BytesIO(content)).load()
    if not isinstance(data, list) or not all(isinstance(x, dict) for x in data):
        raise ValueError(f"{path}: expected a list of dicts")
    return data


def _unpickle_records(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for pos, rec in enumerate(_records_of(path, content)):
                out.append((path, 0, pos, json.dumps(rec, ensure_ascii=False)))
        yield pd.DataFrame(out, columns=["source_file", "_split", "_pos", "record"])


def _unpickle_commands(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for pos, rec in enumerate(_records_of(path, content)):
                lacking = [k for k in ("name", "method", "param") if k not in rec]
                if lacking:
                    raise ValueError(f"{path}: command {pos} lacks {lacking}")
                param = None if rec["param"] is None else json.dumps(rec["param"])
                out.append((path, 0, pos, rec.get("logged_at"), rec["name"], rec["method"], param))
        yield pd.DataFrame(out, columns=["source_file", "_split", "_pos", "logged_at", "name", "method", "param"])


def _binary(spark: SparkSession, paths) -> DataFrame:
    files = SourceFiles(spark, paths)
    return files.reader.format("binaryFile").load(files.paths).select(files.source().alias("path"), "content")


def read_pickled_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(seq, source_file, record) with each dict of the pickled lists as JSON text."""
    schema = "source_file string, _split long, _pos long, record string"
    rows = _binary(spark, paths).mapInPandas(_unpickle_records, schema)
    return with_arrival_order(rows, "source_file", "_split", "_pos").select("seq", "source_file", "record")


def read_pickled_commands(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The update log: (seq, source_file, logged_at, name, method, param JSON text).

    ``logged_at`` is taken from an ISO-8601 text field when the dicts carry one.
    """
    schema = "source_file string, _split long, _pos long, logged_at string, name string, method string, param string"
    rows = _binary(spark, paths).mapInPandas(_unpickle_commands, schema)
    ordered = with_arrival_order(rows, "source_file", "_split", "_pos")
    return ordered.select("seq", "source_file", F.to_timestamp("logged_at").alias("logged_at"), "name", "method",
                          "param")
