"""Byte-pair encoding and decoding with an automaton.

The acceptor of a set of words is a tree of byte arcs: one state for each
beginning of a word.  Merges turn it into the automaton of their token sequences.
The gadget of a merge (u, v) looks at a state r that an arc v enters from a state q
which an arc u enters from p: the arc v is replaced by an arc uv from p to r, while q
keeps its other ways out.  Gadgets are built in the order of the merges, for all words
at once: a round builds each gadget that comes first in every word through its state.
Every state then has one way back to the start, and its labels are the tokens of the
word that ends there.

Encoding pre-split words is thus a walk along a table of arcs, and decoding emits
the bytes that the arcs' labels stand for.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.text import text_runs

PRE_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NEVER = np.iinfo(np.int64).max
LONG_WORD = 64


def printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    A printable byte of Latin-1 stands for itself, the others for the characters
    from 256 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """The merges and labels of a byte-level BPE vocabulary in the ``tokenizers`` format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            held = json.load(f)
        byte_of, ids = printable_bytes(), held["model"]["vocab"]
        self.labels = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.byte_ids = np.array([ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in held["model"]["merges"]]
        self.width = max(self.labels) + 1
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges])
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place of each pair of tokens among the merges, ``NEVER`` if it isn't one."""
        pair = first * self.width + second
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((first >= 0) & (self.pairs[at] == pair), self.ranks[at], NEVER)

    def accept(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        """(final, back, label, levels): the state where each word ends, and each state's arc from the state before.

        States stand by the length of the beginnings that they are for; ``levels``
        has the first state of each length.
        """
        size = np.array([len(w) for w in words], np.int64)
        data, begin = np.frombuffer(b"".join(words), np.uint8).astype(np.int64), np.cumsum(size) - size
        state, back, label, levels = np.zeros(len(words), np.int64), [np.array([0])], [np.array([-1])], [0, 1]
        going = np.flatnonzero(size > 0)
        while len(going):
            arcs, to = np.unique(state[going] * 256 + data[begin[going] + len(levels) - 2], return_inverse=True)
            back.append(arcs >> 8)
            label.append(self.byte_ids[arcs & 255])
            state[going] = levels[-1] + to
            levels.append(levels[-1] + len(arcs))
            going = going[size[going] > len(levels) - 2]
        return state, np.concatenate(back), np.concatenate(label), levels

    def build_gadgets(self, back: np.ndarray, label: np.ndarray, levels: list[int]) -> None:
        """Put every merge into the automaton, in place."""
        before, rank = back.copy(), self.rank(label[back], label)
        stretches = list(zip(levels[1:], levels[2:], strict=False))
        families = [np.flatnonzero(np.diff(before[a:b], prepend=-1)) for a, b in stretches]
        while (rank < NEVER).any():
            # The first merge still open in any word through a state: among its beginnings, and in what follows.
            first, after = rank.copy(), rank.copy()
            for a, b in stretches:
                np.minimum(rank[a:b], first[before[a:b]], out=first[a:b])
            for (a, b), starts in zip(reversed(stretches), reversed(families), strict=True):
                at = before[a:b][starts]
                after[at] = np.minimum(after[at], np.minimum.reduceat(after[a:b], starts))
            # Of equal merges that share an arc the left one goes first.
            now = np.flatnonzero((rank < NEVER) & (rank <= first) & (rank <= after) & (rank != rank[back]))
            label[now] = self.merged[rank[now]]
            back[now] = back[back[now]]
            touched = np.zeros(len(back), bool)
            touched[now] = True
            changed = np.flatnonzero(touched | touched[back])
            rank[changed] = self.rank(label[back[changed]], label[changed])

    def encode_long(self, word: bytes) -> np.ndarray:
        """The tokens of one word, whose acceptor is a line of states: every merge is put in wherever it applies."""
        tokens = self.byte_ids[np.frombuffer(word, np.uint8)]
        while len(tokens) > 1:
            rank = self.rank(tokens[:-1], tokens[1:])
            if (least := rank.min()) == NEVER:
                break
            at = np.flatnonzero(rank == least)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            tokens[at] = self.merged[least]
            tokens = np.delete(tokens, at + 1)
        return tokens

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, count): the words' tokens one after another, and how many each word has."""
        long = [(i, self.encode_long(w)) for i, w in enumerate(words) if len(w) > LONG_WORD]
        at, back, label, levels = self.accept([w if len(w) <= LONG_WORD else b"" for w in words])
        self.build_gadgets(back, label, levels)
        word = np.arange(len(words))
        walked = [(np.full(len(t), i), t[::-1]) for i, t in long]
        while len(word := word[at > 0]):
            at = at[at > 0]
            walked.append((word, label[at]))
            at = back[at]
        if not walked:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        # The walks lead from the words' ends to their starts.
        owner, tokens = (np.concatenate(x)[::-1] for x in zip(*walked, strict=True))
        return tokens[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, count): the texts' tokens one after another, and how many each text has."""
        words: list[str] = []
        ends = []
        for text in texts:
            at = 0
            for mark in self.marks.finditer(text):
                words += PRE_SPLIT.findall(text, at, mark.start())
                words.append(mark[0])
                at = mark.end()
            words += PRE_SPLIT.findall(text, at) if at else PRE_SPLIT.findall(text)
            ends.append(len(words))
        held = pa.array(words, pa.string()).dictionary_encode()
        kinds = held.dictionary.to_pylist()
        tokens, count = self.encode_words([b"" if w in self.special else w.encode() for w in kinds])
        for i in [i for i, w in enumerate(kinds) if w in self.special]:
            tokens = np.insert(tokens, count[:i].sum(), self.special[kinds[i]])
            count[i] = 1
        tokens, sizes = gathered(tokens, count, held.indices.to_numpy(zero_copy_only=False))
        return tokens, np.diff(np.concatenate([[0], np.cumsum(sizes)])[[0, *ends]])


def gathered(values: np.ndarray, count: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each of ``kinds`` one after another, where kind i has the next count[i] of ``values``."""
    sizes = count[kinds]
    done = np.cumsum(sizes)
    first = (np.cumsum(count) - count)[kinds]
    return values[np.arange(done[-1] if len(done) else 0) + np.repeat(first - done + sizes, sizes)], sizes


@lru_cache(maxsize=1)
def automaton(path: str) -> TokenAutomaton:
    return TokenAutomaton(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, ids) for every row of ``docs`` (doc_id, text), a null text being empty.

    ``ids`` holds the tokens as little-endian unsigned 32-bit numbers.
    ``vocabulary`` is the path of a byte-level BPE file.  A special token's string
    in a text is that token.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = automaton(vocabulary)
        for rows, texts in text_runs(batches):
            tokens, count = table.encode(texts.to_pylist())
            data, ends = tokens.astype("<u4"), np.cumsum(count)
            ids = pa.array([data[e - n : e].tobytes() for e, n in zip(ends, count, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(count), ids], names=["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the ``text`` that its tokens stand for.

    Bytes that aren't UTF-8 become replacement characters, as do those of unknown tokens.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = automaton(vocabulary)
        labels = [table.labels.get(i, b"\xff") for i in range(table.width)]
        size, data = np.array([len(x) for x in labels]), np.frombuffer(b"".join(labels), np.uint8)
        for batch in batches:
            texts = []
            for ids in batch.column(2):
                held = np.minimum(np.frombuffer(ids.as_py() or b"", "<u4"), table.width - 1)
                texts.append(gathered(data, size, held)[0].tobytes().decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "n_tokens", "ids", "text"])

    columns = encoded.select("doc_id", "n_tokens", "ids")
    return columns.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table, with digests of the tokens and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
