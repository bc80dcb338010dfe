"""Scores of texts under a small language model with causal self-attention.

The model predicts the next subword from the ones before it, as far as a window
reaches.  Windows overlap: their first quarter is context only and the rest is scored,
so every subword is scored once, and a text's score doesn't depend on the texts that it
is batched with.  The next subword is predicted in two steps, its class and then
the subword within the class, so that a step over thousands of subwords costs little.

Word counts of the whole training corpus complete the model: a word's probability is a
weighted mean of its share in the corpus and of the probability under attention.  The latter
is that of the whole word, its end included: of its first subword among those that open
a word, of the others, and of a next word's opening.  So the chances of all words sum to
at most 1 at every place, and those of all texts do too.  A text's probability is the mean
over several weights of the counts, which leaves the choice of the weight to the text.
The attention weights learn from all of the corpus too: a sample gives them a start, and
then every partition trains on its own whole texts, in rounds that each end with the mean
of all partitions' weights.

Words are runs of other characters than ASCII white space, in which A-Z count as a-z.
A text ends with an end token, which counts as a word.
"""

from __future__ import annotations

import copy
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm.packing import byte_tokenizer
from tessel.llm.text import stored, text_runs, text_words

WINDOW = 16
CONTEXT = WINDOW // 4
SCORED = WINDOW - CONTEXT
WIDTH = 32
CLASSES = 48
SAMPLE_TEXTS = 1000
SAMPLE_CHARS = 2000
STEPS = 1000
ROUNDS = 4
ROUND_BATCH = 512
ROUND_RATE = 0.003
PIECES = 64
SUBWORDS = 1 << 16
COUNTS_WEIGHTS = (0.1, 0.5, 0.9)
FREQUENT_WORDS = 1 << 18
COUNTED_WORDS = 1 << 22
SCORED_BYTES = 1 << 18
NONE = np.float32(-1e9)


def windows(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(at, scored): token positions by window, -1 where there is none, for texts of ``count`` tokens.

    The first token of a text is context only.  ``scored`` marks the positions
    among those after the windows' context that predict a next token of their text.
    """
    held = count - 1
    of_text = -(-held // SCORED)
    text = np.repeat(np.arange(len(count)), of_text)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(of_text) - of_text, of_text)) * SCORED - CONTEXT
    place = first[:, None] + np.arange(WINDOW)
    inside = (place >= 0) & (place < held[text][:, None])
    return np.where(inside, place + (np.cumsum(count) - count)[text][:, None], -1), inside[:, CONTEXT:]


def softmax(x: np.ndarray) -> np.ndarray:
    odds = np.exp(x - x.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


class AttentionModel:
    """One attention layer over subword embeddings, with manual gradients."""

    def __init__(self, kinds: np.ndarray, often: np.ndarray | None = None, opens: np.ndarray | None = None, seed: int = 0):
        """``kinds`` are the subwords to tell apart, the most frequent first.

        All others are two kinds: those that open a word, by ``opens``, and the rest.
        Within its kind such a subword has its share of the counts ``often``, each one
        higher, or an equal share if there are none.  No class has subwords of both
        sorts, so the classes alone tell how likely a word opens.
        """
        rng = np.random.default_rng(seed)
        draw = lambda *shape, size=0.3: (rng.standard_normal(shape) * size).astype(np.float32)
        opens = np.zeros(SUBWORDS, bool) if opens is None else opens
        self.inner = max(1, -(-len(kinds) // (CLASSES - 2)))
        self.opening = -(-(int(opens[kinds].sum()) + 1) // self.inner)
        self.kind_of = np.where(opens, 0, self.opening * self.inner)
        rare = np.ones(SUBWORDS) if often is None else 1.0 + often
        rare[kinds] = 0
        self.other_logs = np.zeros(SUBWORDS)
        for side in (opens, ~opens):
            others = side & (rare > 0)
            self.other_logs[others] = np.log(rare[others] / rare[others].sum())
            named = kinds[side[kinds]]
            self.kind_of[named] += np.arange(1, len(named) + 1)
        d = WIDTH
        self.weights = {
            "embed": draw(CLASSES * self.inner, d), "query": draw(d, d), "key": draw(d, d), "value": draw(d, d, size=0.1),
            "near": np.zeros(WINDOW, np.float32), "hidden": draw(d, d), "shift": np.zeros(d, np.float32),
            "to_class": draw(d, CLASSES, size=0.1), "class_bias": np.zeros(CLASSES, np.float32),
            "to_kind": draw(CLASSES, d, self.inner, size=0.1), "kind_bias": np.zeros((CLASSES, self.inner), np.float32),
        }

    def attend(self, kinds: np.ndarray, missing: np.ndarray, tables: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, ...]:
        """States of the windows' scored places, and what their gradients need.

        ``tables`` has every kind's projections, with the hidden layer's in them.
        """
        w = self.weights
        embed, query, key, value = tables or self.projected()
        late = kinds[:, CONTEXT:]
        q, k, v = query[late], key[kinds], value[kinds]
        ahead = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
        share = q @ k.transpose(0, 2, 1)
        share += np.where(ahead >= 0, w["near"][np.maximum(ahead, 0)], NONE)
        if missing.any():
            share += np.where(missing, NONE, np.float32(0))[:, None, :]
        np.exp(share, out=share)
        share /= share.sum(axis=-1, keepdims=True) + np.float32(1e-30)
        mixed = share @ v
        mixed += embed[late]
        state = mixed if tables else mixed @ w["hidden"]
        state += w["shift"]
        state /= 1 + np.abs(state)
        return state, mixed, share, q, k, v

    def projected(self) -> tuple[np.ndarray, ...]:
        """Embedding, query, key and value of every kind."""
        w = self.weights
        return w["embed"], w["embed"] @ w["query"] / np.float32(WIDTH**0.5), w["embed"] @ w["key"], w["embed"] @ w["value"]

    def log_probabilities(self, tokens: np.ndarray, count: np.ndarray, batch: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Natural logs for each place after a text's first, in order: of its token's probability, and of a word's opening there."""
        at, scored = windows(count)
        w, out = self.weights, [np.empty((2, 0))]
        embed, query, key, value = self.projected()
        tables = (embed @ w["hidden"], query, key, value @ w["hidden"])
        kinds = self.kind_of[tokens]
        for i in range(0, len(at), batch):
            here, keep = at[i : i + batch], scored[i : i + batch]
            state = self.attend(kinds[here], here < 0, tables)[0].reshape(-1, WIDTH)
            following = here[:, CONTEXT:][keep] + 1
            kind = kinds[following]
            order = np.argsort((kind // self.inner).astype(np.int16), kind="stable")
            state, of, inner = state[np.flatnonzero(keep)[order]], kind[order] // self.inner, kind[order] % self.inner
            odds = np.exp(state @ w["to_class"] + w["class_bias"])
            total = odds.sum(axis=1)
            chances, opening = odds[np.arange(len(of)), of] / total, odds[:, : self.opening].sum(axis=1) / total
            ends = np.searchsorted(of, np.arange(CLASSES + 1))
            for c, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
                if b > a:
                    odds = np.exp(state[a:b] @ w["to_kind"][c] + w["kind_bias"][c])
                    chances[a:b] *= odds[np.arange(b - a), inner[a:b]] / odds.sum(axis=1)
            logs = np.empty((2, len(of)))
            logs[:, order] = np.log(np.maximum([chances, opening], 1e-30))
            logs[0] += self.other_logs[tokens[following]]
            out.append(logs)
        return tuple(np.concatenate(out, axis=1))

    def gradients(self, tokens: np.ndarray, here: np.ndarray, keep: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over some windows."""
        w, g = self.weights, {}
        kinds = self.kind_of[tokens[here]]
        x = w["embed"][kinds]
        state, mixed, share, q, k, v = self.attend(kinds, here < 0)
        flat = state[keep]
        kind = self.kind_of[tokens[here[:, CONTEXT:][keep] + 1]]
        of, inner, rows = kind // self.inner, kind % self.inner, np.arange(len(kind))
        error = softmax(flat @ w["to_class"] + w["class_bias"])
        error[rows, of] -= 1
        error /= len(kind)
        g["to_class"], g["class_bias"], d_flat = flat.T @ error, error.sum(axis=0), error @ w["to_class"].T
        g["to_kind"], g["kind_bias"] = np.zeros_like(w["to_kind"]), np.zeros_like(w["kind_bias"])
        for c in np.unique(of):
            mine = np.flatnonzero(of == c)
            error = softmax(flat[mine] @ w["to_kind"][c] + w["kind_bias"][c])
            error[np.arange(len(mine)), inner[mine]] -= 1
            error /= len(kind)
            g["to_kind"][c], g["kind_bias"][c] = flat[mine].T @ error, error.sum(axis=0)
            d_flat[mine] += error @ w["to_kind"][c].T
        d_state = np.zeros_like(state)
        d_state[keep] = d_flat
        d_state *= (1 - np.abs(state)) ** 2
        wide = d_state.reshape(-1, WIDTH)
        g["hidden"], g["shift"] = mixed.reshape(-1, WIDTH).T @ wide, wide.sum(axis=0)
        d_mixed = d_state @ w["hidden"].T
        d_share, d_v = d_mixed @ v.transpose(0, 2, 1), share.transpose(0, 2, 1) @ d_mixed
        d_scores = share * (d_share - (d_share * share).sum(axis=-1, keepdims=True))
        ahead = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
        g["near"] = np.bincount(ahead[ahead >= 0], d_scores.sum(axis=0)[ahead >= 0], WINDOW).astype(np.float32)
        d_q, d_k = d_scores @ k / np.float32(WIDTH**0.5), d_scores.transpose(0, 2, 1) @ q
        late, every = x[:, CONTEXT:].reshape(-1, WIDTH), x.reshape(-1, WIDTH)
        g["query"], g["key"], g["value"] = late.T @ d_q.reshape(-1, WIDTH), every.T @ d_k.reshape(-1, WIDTH), every.T @ d_v.reshape(-1, WIDTH)
        d_x = d_k @ w["key"].T + d_v @ w["value"].T
        d_x[:, CONTEXT:] += d_mixed + d_q @ w["query"].T
        g["embed"] = np.zeros_like(w["embed"])
        order = np.argsort(kinds.ravel().astype(np.int16), kind="stable")
        found, first = np.unique(kinds.ravel()[order], return_index=True)
        g["embed"][found] = np.add.reduceat(np.where((here < 0)[:, :, None], 0, d_x).reshape(-1, WIDTH)[order], first, axis=0)
        return g

    def train(self, tokens: np.ndarray, count: np.ndarray, steps: int = STEPS, batch: int = 128, rate: float = 0.01, seed: int = 0) -> None:
        """Fit the weights to windows drawn from the texts, with a falling rate."""
        at, scored = windows(count)
        rng = np.random.default_rng(seed)
        adam = Adam(self)
        for step in range(1, steps + 1 if len(at) else 0):
            chosen = rng.integers(len(at), size=batch)
            adam.step(tokens, at[chosen], scored[chosen], rate * min(1, 2 * (1 - step / (steps + 1))))


class Adam:
    """Steps down the gradient of a model, each weight at its own pace."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.mean, self.square = ({n: np.zeros_like(w) for n, w in model.weights.items()} for _ in range(2))

    def step(self, tokens: np.ndarray, here: np.ndarray, keep: np.ndarray, pace: float) -> None:
        self.steps += 1
        for name, g in self.model.gradients(tokens, here, keep).items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            change = pace * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)
            self.model.weights[name] -= change.astype(np.float32)

    def step_through(self, tokens: np.ndarray, count: np.ndarray, pace: float) -> int:
        """Use every window of the texts once, in mixed order; returns their number."""
        at, scored = windows(count)
        order = np.random.default_rng(len(at)).permutation(len(at))
        for i in range(0, len(at), ROUND_BATCH):
            chosen = order[i : i + ROUND_BATCH]
            self.step(tokens, at[chosen], scored[chosen], pace)
        return len(at)


class Subwords:
    """Texts as subwords that keep to word limits: an end token, the words' subwords, and an end token."""

    def __init__(self, tokenizer_dir: str):
        self.tokenizer = byte_tokenizer(tokenizer_dir)
        self.end = self.tokenizer.n_vocab - 1
        self.opens = np.zeros(1 << 16, bool)
        self.opens[[i for i in range(self.end) if self.tokenizer.decode_single_token_bytes(i)[:1] == b" "]] = True
        self.opens[self.end] = True

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(tokens, count, word_start): all tokens, how many each text has, and where words start among those after the first."""
        tokens, starts = [], []
        for text in texts:
            words = text.encode().lower().split()
            ids = self.tokenizer.encode_to_numpy(b"".join(b" " + w for w in words).decode(), disallowed_special=()).astype(np.int64)
            opens = self.opens[ids]
            if opens.sum() != len(words):  # white space outside ASCII can hide a word's start
                parts = [self.tokenizer.encode_to_numpy(" " + w.decode(), disallowed_special=()).astype(np.int64) for w in words]
                ids = np.concatenate(parts)
                opens = np.zeros(len(ids), bool)
                opens[np.cumsum([0, *map(len, parts[:-1])])] = True
            tokens.append(np.concatenate([[self.end], ids, [self.end]]))
            starts.append(np.append(opens, True))
        return np.concatenate(tokens), np.array([len(t) for t in tokens]), np.flatnonzero(np.concatenate(starts))


@dataclass
class TextModel:
    """What scoring needs: the attention model, and the most frequent words' counts by the hash of the word."""

    attention: AttentionModel
    tokenizer_dir: str
    words: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_kinds: int
    n_texts: int


def word_logs(attention: AttentionModel, tokens: np.ndarray, count: np.ndarray, start: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The natural log of each word's probability under attention, given that a word opens there.

    Words start at ``start``; ``ends`` are the places of the texts' end tokens among them, after which nothing opens.
    """
    logs, opening = attention.log_probabilities(tokens, count)
    opens = opening[start]
    after = np.append(opens[1:], 0.0)
    after[ends] = 0
    return np.add.reduceat(logs, start) - opens + after


def count_words(texts: DataFrame) -> DataFrame:
    """(word, count) over all of ``texts``, a word being named by its hash.

    Tasks send their words' counts on as they are: the words of a task are distinct already, and
    another table of them all would only take memory.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> pa.RecordBatch:
            words, at = np.unique(np.concatenate(held[0]), return_inverse=True)
            counts = np.bincount(at, np.concatenate(held[1]), len(words)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])

        held: tuple[list, list] = ([], [])
        for _, run in text_runs(batches):
            for side, values in zip(held, np.unique(text_words(run, fold_case=True)[0], return_counts=True), strict=True):
                side.append(values)
            if sum(map(len, held[0])) > COUNTED_WORDS:
                yield merged()
                held = ([], [])
        if held[0]:
            yield merged()

    counted = texts.select("text").mapInArrow(count, "word long, count long")
    return counted.repartition("word").groupBy("word").agg(F.sum("count").alias("count"))


def encode_texts(texts: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(round, tokens, count): the subwords of all of ``texts``, many texts to a row, dealt evenly to the rounds."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(tokenizer_dir)
        first = TaskContext.get().partitionId()
        for _, run in text_runs(batches):
            held = run.to_pylist()
            for i in range(min(ROUNDS, len(held))):
                tokens, count, _ = subwords.encode(held[i::ROUNDS])
                columns = [pa.array([(first + i) % ROUNDS], pa.int32()), *(pa.array([x.tobytes()]) for x in (tokens.astype(np.uint16), count.astype(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, names=["round", "tokens", "count"])
            first += len(held)

    return texts.where("text is not null").select("text").mapInArrow(encode, "round int, tokens binary, count binary")


def count_subwords(encoded: DataFrame) -> np.ndarray:
    """How often each subword stands in all of the texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.zeros(SUBWORDS, np.int64)
        for batch in batches:
            for tokens in batch.column(0):
                often += np.bincount(np.frombuffer(tokens.as_buffer(), np.uint16), minlength=SUBWORDS)
        found = np.flatnonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(often[found])], names=["subword", "count"])

    found = encoded.select("tokens").mapInArrow(count, "subword long, count long").groupBy("subword").agg(F.sum("count").alias("count")).toArrow()
    often = np.zeros(SUBWORDS, np.int64)
    often[found.column("subword").to_numpy()] = found.column("count").to_numpy()
    return often


def train_on_partitions(model: AttentionModel, encoded: DataFrame) -> None:
    """Train on all of the texts once.

    In a round every partition starts from the same weights and trains on its
    texts of that round; the mean, by the number of windows, starts the next.
    The weights are averaged in pieces, so that no task holds all of them.
    """
    context = encoded.sparkSession.sparkContext
    for number in range(ROUNDS):
        held = context.broadcast(model)
        pace = ROUND_RATE * (1 - number / ROUNDS)

        def train(batches: Iterable[pa.RecordBatch], held=held, pace=pace) -> Iterator[pa.RecordBatch]:
            adam, used = Adam(copy.deepcopy(held.value)), 0
            for batch in batches:
                for tokens, count in zip(batch.column(0), batch.column(1), strict=True):
                    ids = np.frombuffer(tokens.as_buffer(), np.uint16).astype(np.int64)
                    used += adam.step_through(ids, np.frombuffer(count.as_buffer(), np.int64), pace)
            if used:
                pieces = np.array_split(np.concatenate([w.ravel() for w in adam.model.weights.values()]), PIECES)
                task = TaskContext.get().partitionId()
                columns = [pa.array(range(PIECES), pa.int32()), pa.array([task] * PIECES, pa.int32()), pa.array([used] * PIECES, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([p.tobytes() for p in pieces])], names=["piece", "task", "used", "weights"])

        def average(table: pa.Table) -> pa.Table:
            total, used = 0.0, 0
            for row in table.sort_by("task").to_pylist():
                total = total + np.frombuffer(row["weights"], np.float32) * float(row["used"])
                used += row["used"]
            return pa.table({"piece": table.column("piece")[:1], "weights": [(total / used).astype(np.float32).tobytes()]})

        trained = encoded.where(F.col("round") == number).select("tokens", "count").mapInArrow(train, "piece int, task int, used long, weights binary")
        pieces = trained.groupBy("piece").applyInArrow(average, "piece int, weights binary").collect()
        if pieces:
            flat, at = np.frombuffer(b"".join(p["weights"] for p in sorted(pieces)), np.float32), 0
            for name, w in model.weights.items():
                model.weights[name] = flat[at : at + w.size].reshape(w.shape).copy()
                at += w.size


def fit_text_model(texts: DataFrame, counts: DataFrame, tokenizer_dir: str, steps: int = STEPS) -> TextModel:
    """Train on all of ``texts`` (doc_id, text), with the word ``counts`` of all of them.

    The first ``steps`` use a sample of at most 1,000 texts, of 2,000 characters each
    from a place that a hash chooses; training on all texts starts from there.
    The 262,144 most frequent words travel with the model.
    """
    encoded = stored(encode_texts(texts, tokenizer_dir), "subwords")
    often = count_subwords(encoded)
    kinds = np.argsort(-often, kind="stable")[: CLASSES * (CLASSES - 2)]
    subwords = Subwords(tokenizer_dir)
    attention = AttentionModel(kinds[often[kinds] > 0], often, subwords.opens)
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sample = (
        texts.where("text is not null")
        .select(F.xxhash64("doc_id", "text").alias("order"), F.substring(F.col("text"), place, F.lit(SAMPLE_CHARS)).alias("text"))
        .orderBy("order", "text")
        .limit(SAMPLE_TEXTS)
        .collect()
    )
    tokens, count, _ = subwords.encode([r["text"] for r in sample] or [""])
    attention.train(tokens, count, steps)
    train_on_partitions(attention, encoded)
    n_texts = texts.count()
    kinds_by_count = counts.groupBy("count").agg(F.count(F.lit(1)).alias("words")).toArrow().sort_by([("count", "descending")])
    often, kinds = (kinds_by_count.column(c).to_numpy() for c in ("count", "words"))
    total, n_kinds = int(often @ kinds), int(kinds.sum())
    # Words too rare to travel are left out first: every task would keep its own most frequent ones in memory.
    least = int(often[min(np.searchsorted(kinds.cumsum(), FREQUENT_WORDS), len(often) - 1)]) if n_kinds else 0
    top = counts.where(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    words, often = (top.column(c).to_numpy() for c in ("word", "count"))
    return TextModel(attention, tokenizer_dir, words, often, total + n_texts, n_kinds + (n_texts > 0), n_texts)


def score_texts(docs: DataFrame, model: TextModel) -> DataFrame:
    """(doc_id, n_tokens, scores, frequent_known, frequent_log, others) for every row of ``docs`` (doc_id, text).

    ``scores`` has the natural log of the text's probability for each weight of the counts.  Of the words that
    travel with the model, ``frequent_known`` is the number in the text and
    ``frequent_log`` the sum of log10(count + 1).  The others stand in ``others``
    with the natural log of their probability under attention; ``scores`` take
    them as absent from the corpus until their counts are joined.
    A null text is empty.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        subwords = Subwords(m.tokenizer_dir)
        for rows, texts in text_runs(batches, SCORED_BYTES):
            words, first, *_ = text_words(texts, fold_case=True)
            at = np.minimum(np.searchsorted(m.words, words.view(np.int64)), max(len(m.words) - 1, 0))
            known = m.words[at] == words.view(np.int64) if len(m.words) else np.zeros(len(words), bool)
            often = np.where(known, m.counts[at], 0) if len(m.words) else np.zeros(len(words))
            # One more for each text: its end.
            with_end = np.insert(often.astype(float), first[1:], m.n_texts)
            length = np.diff(first) + 1
            tokens, count, start = subwords.encode(texts.to_pylist())
            ends = first[1:] + np.arange(len(length))
            attended = word_logs(m.attention, tokens, count, start, ends)
            counted = np.log(np.maximum(with_end, 1e-300) / max(m.n_tokens, 1))
            by_word = np.delete(attended, ends)
            rare = pa.StructArray.from_arrays(
                [pa.array(words.view(np.int64)[~known]), pa.array(by_word[~known].astype(np.float32))], names=["word", "attended"]
            )
            text = np.repeat(np.arange(len(length)), length)
            scores = [np.bincount(text, np.logaddexp(counted + np.log(x), attended + np.log(1 - x)), len(length)) for x in COUNTS_WEIGHTS]
            inside = np.repeat(np.arange(len(length)), np.diff(first))
            others = np.concatenate([[0], np.cumsum(~known)])[first]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(length),
                    pa.array(list(np.transpose(scores)), pa.list_(pa.float64())),
                    pa.array(np.bincount(inside, known, len(length)).astype(np.int64)),
                    pa.array(np.bincount(inside, np.log10(often + 1), len(length)).astype(float)),
                    pa.ListArray.from_arrays(pa.array(others, pa.int32()), rare),
                ],
                names=["doc_id", "n_tokens", "scores", "frequent_known", "frequent_log", "others"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        score,
        "doc_id long, n_tokens long, scores array<double>, frequent_known long, frequent_log double, "
        "others array<struct<word: long, attended: float>>",
    )


def score_documents(docs: DataFrame, training: DataFrame, tokenizer_dir: str, steps: int = STEPS) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    ``base_score`` is the text's log10 probability by the word counts of
    ``training`` alone, each one higher, which a useful model exceeds.
    """
    counts = stored(count_words(training), "word-counts")
    model = fit_text_model(training, counts, tokenizer_dir, steps)
    scored = stored(score_texts(docs, model).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    sums = [F.count(F.lit(1)).alias("n"), F.sum(F.log10(F.col("count") + 1)).alias("log")]
    for i, weight in enumerate(COUNTS_WEIGHTS):
        # How much a word's count adds to the log of its probability under attention alone.
        odds = F.log("count") + float(np.log(weight / (1 - weight) / max(model.n_tokens, 1))) - F.col("attended")
        sums.append(F.sum(F.greatest(odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(odds)))).alias(f"gain{i}"))
    rare = scored.select("row", F.inline("others")).join(counts.hint("merge"), "word").groupBy("row").agg(*sums)
    scores = [F.col("scores")[i] + F.coalesce(f"gain{i}", F.lit(0.0)) for i in range(len(COUNTS_WEIGHTS))]
    best = F.greatest(*scores)
    mean = best + F.log(sum(F.exp(s - best) for s in scores) / len(scores))
    ends = float(np.log10(model.n_texts + 1))
    total = float(np.log10(model.n_tokens + model.n_kinds + 1))
    return scored.drop("others").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("frequent_known") + F.coalesce("n", F.lit(0)) + int(model.n_texts > 0)).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce("log", F.lit(0.0)) + ends - F.col("n_tokens") * total).alias("base_score"),
        (mean / float(np.log(10))).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Scores of the ``documents`` table under a model of six sevenths of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    scores = score_documents(docs, docs.where(~held_out), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
