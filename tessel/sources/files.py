"""Arrival order for rows read from files.

Row order matters to the loads (first record wins, ids follow arrival), but
a DataFrame has none.  ``with_arrival_order`` numbers rows 1, 2, 3, ... by
file name, then position in the file.  Inside one read split the rows come
out in file order with consecutive ``monotonically_increasing_id`` values,
so a row's position is its id minus the smallest id of its split.  Only one
count per split reaches the driver, which turns them into offsets; the
offsets table has one small row per split and is broadcast, so that the rows
of the files stay where they are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SourceFiles:
    """The files at some paths, folders and patterns, ready for Spark's readers.

    Spark skips files whose names start with ``_`` and takes brackets and the like
    in a name for a pattern.  Such a file is read through a link with a plain
    name, which exists only in the reader's options: a mount point of Hadoop's
    view file system.  Files whose names start with ``.``, folders whose names start with
    either sign and Spark's ``_SUCCESS`` marks hold no data and are left out.
    """

    def __init__(self, spark: SparkSession, paths: str | Sequence[str]):
        self._root, self._links, self.paths = f"viewfs://files{uuid.uuid4().hex}/", {}, []
        self._spark = spark
        # Looking the class up takes several calls, so it is done once and not per file.
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        # Each file's path below the one that was given, by what ``source`` calls it.
        self.names: dict[str, str] = {}
        for path, name in sorted(_listed(spark, [paths] if isinstance(paths, str) else paths)):
            uri = path_class(path).toUri().toString()
            self.names[uri] = name
            name = name.rsplit("/", 1)[-1]
            if not name.startswith("_") and not set(name) & set("[]{}*?\\"):
                self.paths.append(path)
                continue
            link = uri.encode().hex()
            self._links[f"fs.viewfs.mounttable.{self._root[9:-1]}.link./{link}"] = uri
            self.paths.append(self._root + link)

    @property
    def reader(self) -> DataFrameReader:
        """A reader for ``paths``."""
        return self._spark.read.options(**self._links)

    def source(self) -> Column:
        """The true path of the file that a row comes from."""
        path = F.col("_metadata.file_path")
        true = F.decode(F.unhex(F.substring_index(path, "/", -1)), "UTF-8")
        return F.when(path.startswith(self._root), true).otherwise(path)


def _listed(spark: SparkSession, paths: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Every data file at or below the paths, also those that Spark hides, with its path from there."""
    settings = spark._jsc.hadoopConfiguration()
    for path in paths:
        path = spark._jvm.org.apache.hadoop.fs.Path(path)
        system = path.getFileSystem(settings)
        found = system.globStatus(path)
        if not found:
            raise FileNotFoundError(f"no file at {path}")
        for status in found:
            if status.isFile():
                yield status.getPath().toString(), status.getPath().getName()
                continue
            top = status.getPath().toString().rstrip("/")
            below = system.listFiles(status.getPath(), True)
            while below.hasNext():
                file = below.next().getPath().toString()
                *folders, last = file[len(top) + 1 :].split("/")
                if last != "_SUCCESS" and not last.startswith(".") and not any(f.startswith(("_", ".")) for f in folders):
                    yield file, file[len(top) + 1 :]


def with_arrival_order(df: DataFrame, file_col: str, split_col: str, pos_col: str | None = None) -> DataFrame:
    """Add ``seq``: 1, 2, 3, ... in (file name, split start, position) order.

    ``pos_col`` is a position within the split; when absent the split's
    consecutive row ids are used.  ``file_col`` and ``split_col`` identify
    the split (for whole-file readers the split start is 0).
    """
    data = df if pos_col else df.withColumn("_rowid", F.monotonically_increasing_id())
    pos = F.col(pos_col) if pos_col else F.col("_rowid")
    counts = data.groupBy(file_col, split_col).agg(F.min(pos).alias("_first"), F.count(F.lit(1)).alias("_n"))
    rows = sorted(counts.collect(), key=lambda r: (r[file_col], r[split_col]))
    offsets, total = [], 0
    for r in rows:
        offsets.append((r[file_col], r[split_col], r["_first"], total))
        total += r["_n"]
    schema = T.StructType(
        [
            data.schema[file_col],
            data.schema[split_col],
            T.StructField("_first", T.LongType()),
            T.StructField("_offset", T.LongType()),
        ]
    )
    table = df.sparkSession.createDataFrame(offsets, schema)
    out = data.join(F.broadcast(table), [file_col, split_col]).withColumn(
        "seq", (F.col("_offset") + pos - F.col("_first") + 1).cast("bigint")
    )
    return out.drop("_rowid", "_first", "_offset")
