"""Versioned Parquet tables with a commit log.

A table is a folder of immutable Parquet parts plus ``_log/``, one small JSON
commit record per version.  A commit names the parts that make up the table
at that version, the id high-water mark, the source files loaded so far and
an optional progress note.  Data is written first and the commit record
last, so a job that stops half way leaves the table at its previous version:
appends and replacements are all or nothing, and readers never see a partial
state.  Two writers racing for the same version collide on the record's
folder name, and the loser fails instead of overwriting.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("high_water", T.LongType()),
        T.StructField("loaded_files", T.ArrayType(T.StringType())),
        T.StructField("progress", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Commit:
    """One version of a table."""

    version: int = 0
    parts: tuple[str, ...] = ()
    high_water: int = 0
    loaded_files: tuple[str, ...] = ()
    progress: dict = field(default_factory=dict)


def _bucket_of(part: str) -> int | None:
    """The bucket number of a part folder named ``.../<column>=<n>``, else None."""
    last = part.rstrip("/").rsplit("/", 1)[-1]
    key, sep, value = last.partition("=")
    return int(value) if sep and value.lstrip("-").isdigit() else None


class TableStore:
    """Tables below one root folder, each with its own commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The latest commit this store wrote or read, per table.  A commit by
        # another writer in the meantime makes our next record collide with
        # its version folder, so a stale entry fails loudly instead of
        # overwriting.
        self._latest: dict[str, Commit] = {}

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current(self, name: str) -> Commit:
        """The latest committed version, or an empty version 0."""
        if name in self._latest:
            return self._latest[name]
        commit = self._read_latest(name)
        if commit.version > 0:
            self._latest[name] = commit
        return commit

    def refresh(self, name: str) -> Commit:
        """Forget what this store knows of ``name`` and read its log again."""
        self._latest.pop(name, None)
        return self.current(name)

    def _read_latest(self, name: str) -> Commit:
        try:
            log = (
                self.spark.read.schema(LOG_SCHEMA)
                .option("recursiveFileLookup", "true")
                .json(f"{self._table_dir(name)}/_log")
            )
            rows = log.orderBy(F.desc("version")).limit(1).collect()
        except AnalysisException:
            return Commit()
        if not rows:
            return Commit()
        r = rows[0]
        return Commit(
            version=r["version"],
            parts=tuple(r["parts"] or ()),
            high_water=r["high_water"] or 0,
            loaded_files=tuple(r["loaded_files"] or ()),
            progress=json.loads(r["progress"]) if r["progress"] else {},
        )

    def exists(self, name: str) -> bool:
        return self.current(name).version > 0

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table at its latest version; empty with ``schema`` if never written."""
        commit = self.current(name)
        if not commit.parts:
            if schema is None:
                raise ValueError(f"table {name} has no committed data")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*commit.parts)

    def ensure(self, name: str, schema: T.StructType) -> Commit:
        """Create an empty table if none exists; a no-op otherwise."""
        commit = self.current(name)
        if commit.version > 0:
            return commit
        return self._commit(name, Commit(), self.spark.createDataFrame([], schema), replace=True)

    def append(
        self,
        name: str,
        df: DataFrame,
        high_water: int | None = None,
        loaded_files: tuple[str, ...] | list[str] = (),
        progress: dict | None = None,
        expect_version: int | None = None,
    ) -> Commit:
        """Add ``df`` as a new part, together with the bookkeeping."""
        base = self._expected(name, expect_version)
        return self._commit(name, base, df, False, high_water, loaded_files, progress)

    def _expected(self, name: str, version: int | None) -> Commit:
        """The latest commit, which must be of ``version`` if one is given."""
        base = self.current(name)
        if version is not None and base.version != version:
            raise RuntimeError(f"table {name} moved from version {version} to {base.version}")
        return base

    def replace(
        self,
        name: str,
        df: DataFrame,
        high_water: int | None = None,
        loaded_files: tuple[str, ...] | list[str] = (),
        progress: dict | None = None,
        expect_version: int | None = None,
    ) -> Commit:
        """Write ``df`` as a new snapshot that replaces every part."""
        base = self._expected(name, expect_version)
        return self._commit(name, base, df, True, high_water, loaded_files, progress)

    def read_buckets(self, name: str, buckets, schema: T.StructType | None = None) -> DataFrame:
        """Only the given buckets of a bucketed table (see ``replace_buckets``)."""
        wanted = {int(b) for b in buckets}
        parts = [p for p in self.current(name).parts if _bucket_of(p) in wanted]
        if not parts:
            if schema is None:
                raise ValueError(f"table {name} has none of buckets {sorted(wanted)}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*parts)

    def replace_buckets(
        self,
        name: str,
        df: DataFrame,
        bucket_col: str,
        touched,
        high_water: int | None = None,
        progress: dict | None = None,
    ) -> Commit:
        """Rewrite only the ``touched`` buckets of a table kept as one folder per bucket.

        ``df`` holds the new rows of exactly those buckets, with their bucket
        number in ``bucket_col``; every other bucket keeps its files, so a
        change costs the size of the buckets it touches.
        """
        base = self.current(name)
        touched = {int(b) for b in touched}
        folder = f"{self._table_dir(name)}/data/v{base.version + 1:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").partitionBy(bucket_col).parquet(folder)
        written = sorted(
            r[0] for r in self.spark.read.schema(df.schema).parquet(folder).select(bucket_col).distinct().collect()
        )
        kept = tuple(p for p in base.parts if _bucket_of(p) not in touched)
        new = Commit(
            version=base.version + 1,
            parts=kept + tuple(f"{folder}/{bucket_col}={b}" for b in written),
            high_water=base.high_water if high_water is None else int(high_water),
            loaded_files=base.loaded_files,
            progress=base.progress if progress is None else progress,
        )
        self._write_record(name, new)
        return new

    def set_progress(self, name: str, progress: dict) -> Commit:
        """Record progress without changing the data."""
        base = self.current(name)
        new = Commit(base.version + 1, base.parts, base.high_water, base.loaded_files, progress)
        self._write_record(name, new)
        return new

    def _commit(self, name, base, df, replace, high_water=None, loaded_files=(), progress=None) -> Commit:
        part = f"{self._table_dir(name)}/data/v{base.version + 1:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(part)
        parts = (part,) if replace else base.parts + (part,)
        new = Commit(
            version=base.version + 1,
            parts=parts,
            high_water=base.high_water if high_water is None else int(high_water),
            loaded_files=tuple(dict.fromkeys(base.loaded_files + tuple(loaded_files))),
            progress=base.progress if progress is None else progress,
        )
        self._write_record(name, new)
        return new

    def _write_record(self, name: str, commit: Commit) -> None:
        """Add the record under its version's name, complete or not at all.

        The record is written beside its place and renamed, which fails if
        another writer has taken the version.  A stopped writer leaves at most a
        hidden file that no reader sees.
        """
        row = {
            "version": commit.version,
            "parts": list(commit.parts),
            "high_water": commit.high_water,
            "loaded_files": list(commit.loaded_files),
            "progress": json.dumps(commit.progress, sort_keys=True),
        }
        hadoop, log = self.spark._jvm.org.apache.hadoop.fs, f"{self._table_dir(name)}/_log"
        new, place = hadoop.Path(f"{log}/.{uuid.uuid4().hex}"), hadoop.Path(f"{log}/v{commit.version:09d}.json")
        settings = self.spark._jsc.hadoopConfiguration()
        try:
            out = new.getFileSystem(settings).create(new, False)
            out.write(bytearray(json.dumps(row).encode()))
            out.close()
            no_options = self.spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
            hadoop.FileContext.getFileContext(new.getFileSystem(settings).getUri(), settings).rename(new, place, no_options)
        except Exception:
            self._latest.pop(name, None)
            raise
        self._latest[name] = commit
