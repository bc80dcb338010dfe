"""Packing of tokenised documents into training sequences of one length.

Documents fill windows on-line, in bounded memory.  Each partition keeps a fixed
number of open windows; a document's tail goes where it leaves the least room, and
when it fits nowhere the fullest window is closed.  If that window still has room
for a useful piece, the tail's head fills it.  Whole windows' worth of a long
document are sequences of their own.  The windows left open at the end of each
partition are merged in groups by the same rule.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.text import stored, text_runs

LENGTH = 1024
OPEN_WINDOWS = 64
LEAST_PIECE = 16
MERGED_PARTITIONS = 16
END_ID = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=1)
def byte_tokenizer(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary ``byte_bpe_50k`` of ``folder``; its end mark in a text is one token."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


class Packer:
    """Open windows in order of their room; ``closed`` collects the pieces of closed ones."""

    def __init__(self, first_id: int, length: int = LENGTH, windows: int = OPEN_WINDOWS, least_piece: int = LEAST_PIECE):
        self.length, self.least_piece, self.next_id = length, least_piece, first_id
        self.open: list[tuple[int, int]] = [(length, self._new_id()) for _ in range(windows)]
        self.held: dict[int, list[tuple]] = {}
        self.closed: list[tuple] = []

    def _new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _put(self, at: int, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        room, window = self.open.pop(at)
        self.held.setdefault(window, []).append((doc_id, start, len(ids), doc_tokens, window, self.length - room, ids.tobytes()))
        if room > len(ids):
            insort(self.open, (room - len(ids), window))
        else:
            self._close(window)

    def _close(self, window: int) -> None:
        self.closed += self.held.pop(window)
        insort(self.open, (self.length, self._new_id()))

    def add(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        """Place the tokens ``ids`` (32-bit) that stand at ``start`` in their document."""
        while len(ids) >= self.length:
            self.closed.append((doc_id, start, self.length, doc_tokens, self._new_id(), 0, ids[: self.length].tobytes()))
            start, ids = start + self.length, ids[self.length :]
        while len(ids):
            at = bisect_left(self.open, (len(ids), -1))
            if at < len(self.open):
                self._put(at, doc_id, start, ids, doc_tokens)
                return
            room, window = self.open[0]
            if room < self.least_piece:
                self.open.pop(0)
                self._close(window)
                continue
            self._put(0, doc_id, start, ids[:room], doc_tokens)
            start, ids = start + room, ids[room:]


def _batch(pieces: list[tuple], *more: pa.Array) -> pa.RecordBatch:
    columns = list(zip(*pieces, strict=True)) or [()] * 7
    names = [c.split()[0] for c in PIECE.split(", ")]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary()), *more], names=names + ["group"] * len(more)
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str, length: int = LENGTH) -> DataFrame:
    """Pieces of every row of ``docs`` (doc_id, text), each in its place in a sequence of at most ``length`` tokens.

    A document is its text's tokens and an end token, so a null or empty text has
    one.  ``start`` counts the document's tokens before a piece, ``offset`` those
    before it in its sequence, and ``ids`` holds the tokens as little-endian
    unsigned 32-bit numbers.  Rows that repeat a ``doc_id`` are packed each.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = byte_tokenizer(tokenizer_dir), TaskContext.get().partitionId()
        packer = Packer(task << 32, length)
        for rows, texts in text_runs(batches):
            for doc_id, text in zip(rows.column(0).to_pylist(), texts.to_pylist(), strict=True):
                ids = np.append(tokenizer.encode_to_numpy(text, allowed_special="all"), END_ID).astype("<u4")
                packer.add(doc_id, 0, ids, len(ids))
            yield _batch(packer.closed, pa.nulls(len(packer.closed), pa.int64()))
            packer.closed = []
        left = [piece for window in packer.held.values() for piece in window]
        yield _batch(left, pa.array([task // MERGED_PARTITIONS] * len(left), pa.int64()))

    def merge(left: pa.Table) -> pa.Table:
        packer = Packer((1 << 62) + (left.column("group")[0].as_py() << 32), length, windows=1)
        order = [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        for p in left.sort_by(order).to_pylist():
            packer.add(p["doc_id"], p["start"], np.frombuffer(p["ids"], "<u4"), p["doc_tokens"])
        return pa.Table.from_batches([_batch(packer.closed + [piece for window in packer.held.values() for piece in window])])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(texts.mapInArrow(fill, f"{PIECE}, group long"), "packed-pieces")
    merged = pieces.where("group is not null").groupBy("group").applyInArrow(merge, PIECE)
    return pieces.where("group is null").drop("group").unionByName(merged)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the ``documents`` table stands in the training sequences, with a checksum of its tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
