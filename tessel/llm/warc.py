"""Web archives: writing pages, normalising archives gzipped as a whole, and reading records by offset.

A WARC file should hold each record as a gzip member of its own, so that readers can
seek.  Many crawls come as one gzip stream around the whole file instead.  The
normaliser inflates such a stream once, rewrites every record as its own member,
and writes an index of the records' offsets beside the new file.

All files lie in folders that driver and executors share, reached through
``pyarrow.fs`` (local, HDFS, S3 and GCS addresses).  A task names its files anew at
each attempt and reports them when they are complete, so a lost executor leaves at
most files that nothing refers to.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.text import stored
from tessel.operators.keys import with_positions
from tessel.session import new_run_dir

ARCHIVE_BYTES = 1 << 28
MOST_TASKS = 10_000
CHUNK = 1 << 20
LEAST_SHARED = 100
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "page_id long, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def warc_record(fields: dict[str, object], block: bytes) -> bytes:
    """One record; fields without a value are left out."""
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page: dict, date: str) -> bytes:
    """A response with the page's HTML, or a revisit that names the page with the same payload."""
    name = "<urn:page:{}>".format
    revisits = page["refers_to"] is not None
    known = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": "revisit" if revisits else "response",
        "WARC-Record-ID": name("" if page["page_id"] is None else page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%/:?#[]@!$&'()*+,;=~") if page["url"] else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Payload-Length": page["size"],
        "WARC-Refers-To": name(page["refers_to"]) if revisits else None,
        "WARC-Profile": known if revisits else None,
        "Content-Type": "application/http;msgtype=response",
    }
    return warc_record(fields, HTTP_HEAD + (b"" if revisits else page["html"].encode()))


def inflated(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file in chunks, however many members it has."""
    stream, data = zlib.decompressobj(31), source.read(CHUNK)
    while data:
        yield stream.decompress(data, CHUNK)
        data = stream.unconsumed_tail
        if stream.eof:
            data, stream = stream.unused_data, zlib.decompressobj(31)
        data = data or source.read(CHUNK)
    yield stream.flush()


def split_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, record) for each record of a WARC stream; ends with an error if the last is cut off."""
    held, chunks = bytearray(), iter(chunks)

    def filled(size: int | None = None) -> bool:
        while (held.find(b"\r\n\r\n") < 0) if size is None else len(held) < size:
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while filled():
        head = held.find(b"\r\n\r\n") + 4
        fields = dict(line.split(": ", 1) for line in held[: head - 4].decode().split("\r\n")[1:])
        size = head + int(fields["Content-Length"]) + 4
        if not filled(size):
            break
        yield fields, bytes(held[:size])
        del held[:size]
    if held:
        raise EOFError("the archive ends inside a record")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html, digest, size, refers_to); returns (archive).

    Each partition writes files that are gzipped as a whole.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows = (page for batch in batches for part in range(0, batch.num_rows, 64) for page in batch.slice(part, 64).to_pylist())
        page = next(rows, None)
        while page:
            name = f"{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as packed:
                size = 0
                while page and size < ARCHIVE_BYTES:
                    size += packed.write(page_record(page, date))
                    page = next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return stored(pages.select("page_id", "url", "html", "digest", "size", "refers_to").mapInArrow(write, "archive string"), "archives")


def spread(archives: DataFrame, most: int = MOST_TASKS) -> DataFrame:
    """``archives`` dealt evenly over tasks, one for each file up to ``most`` tasks.

    The rows are names only, so without a number Spark would put them all in one task.
    Dealt without their positions, some tasks would get several and others none.
    """
    tasks = min(max(archives.count(), 1), most)
    placed = with_positions(archives.withColumn("_all", F.lit(0)), ["_all"], ["archive"])
    return placed.repartitionById(tasks, (F.col("position") % tasks).cast("int")).select(*archives.columns)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each gzipped WARC file of ``archives`` (archive) with a member for each record.

    Returns (archive, index): the new files and the indexes beside them.  An
    index has one JSON line for each record, with its offset, length, type and id.
    """

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        for source in (x.as_py() for batch in batches for x in batch.column(0)):
            held, old = fs.FileSystem.from_uri(source)
            name = f"{uuid.uuid4().hex}.warc.gz"
            with (
                held.open_input_stream(old, compression=None) as packed,
                store.open_output_stream(f"{path}/{name}", compression=None) as out,
                store.open_output_stream(f"{path}/{name}.index", compression=None) as index,
            ):
                offset = 0
                for fields, record in split_records(inflated(packed)):
                    member = gzip.compress(record, 4, mtime=0)
                    out.write(member)
                    entry = {"offset": offset, "length": len(member), "type": fields["WARC-Type"], "id": fields["WARC-Record-ID"]}
                    index.write(json.dumps(entry).encode() + b"\n")
                    offset += len(member)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "index": [f"{folder}/{name}.index"]})

    return stored(spread(archives).mapInArrow(rewrite, "archive string, index string"), "normalised-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The page records of normalised ``archives`` (archive, index), found by their offsets.

    The payload of a revisit is null; its size and digest are those of the page it refers to.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda name: int(found[0]) if name and (found := re.findall(r"-?\d+", name)) else None
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, index = fs.FileSystem.from_uri(row["index"])
            with store.open_input_stream(index, compression=None) as lines:
                entries = [json.loads(x) for x in lines.read().splitlines()]
            with store.open_input_file(fs.FileSystem.from_uri(row["archive"])[1]) as archive:
                rows, size = [], 0
                for entry in entries:
                    archive.seek(entry["offset"])
                    ((fields, record),) = split_records([gzip.decompress(archive.read(entry["length"]))])
                    payload = record.split(b"\r\n\r\n", 2)[2][:-4] if entry["type"] == "response" else None
                    rows.append((
                        number(fields["WARC-Record-ID"]), entry["type"], payload, int(fields["WARC-Payload-Length"]),
                        fields["WARC-Payload-Digest"].removeprefix("sha256:"), number(fields.get("WARC-Refers-To")),
                    ))
                    size += len(payload or b"")
                    if size > CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in RECORD.split(", "))])
    return spread(archives).mapInArrow(read, RECORD)


def with_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``pages`` (page_id, url, html) with ``digest``, ``size`` and, for repeated payloads, ``refers_to``.

    A payload of at least ``least`` bytes is kept by the page with the smallest
    ``page_id``; the others refer to it.  A null HTML is empty.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    held = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html")).withColumns(
        {"digest": F.sha2("html", 256), "size": F.octet_length("html").cast("long")}
    )
    names = held.where(F.col("size") >= least).select("page_id", "digest")
    first = names.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = names.join(first, "digest").where(F.col("page_id") != F.col("refers_to")).distinct()
    return held.join(revisits, ["page_id", "digest"], "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table to archives, normalise them, and read every record back."""
    folder = new_run_dir(spark, "warc")
    written = write_archives(with_revisits(spark.read.parquet(f"{data_dir}/pages.parquet")), f"{folder}/whole")
    records = read_archives(normalise_archives(written, f"{folder}/records"))
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
