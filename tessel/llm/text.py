"""Words of whole texts as numpy arrays, read straight from Arrow's string buffers.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
Words and runs of words are named by 64-bit content hashes, so that tasks
agree on names without exchanging tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessel.session import new_run_dir

RUN_BYTES = 1 << 21
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, whatever stands around it."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(values) + 1)[starts])


def text_runs(batches: Iterable[pa.RecordBatch], run_bytes: int = RUN_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with about ``run_bytes`` of text each.

    Yields the rows and their texts, a null text being empty.  A longer text
    is a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")), "").cast(pa.large_string())
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + run_bytes, "right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first)
            first = last


def text_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, data, start, end): row i's words are first[i] to first[i + 1].

    ``start`` and ``end`` are byte positions of each word in ``data``.
    ``fold_case`` gives words that differ only in A-Z against a-z one hash.
    """
    _, at, held = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(held or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    stops[:-1] &= ~word[1:] | edge[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values = (_FOLDED if fold_case else _VALUES)[data]
    return span_hashes(values, start, end), np.searchsorted(start, offsets), data, start, end


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Several readers then share one computation, and a lost executor costs
    nothing that was computed before.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
