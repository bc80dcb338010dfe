"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Two words are near if one inserted, deleted or replaced code point turns one into the
other.  The pairs come from composing three automata: an acceptor of the vocabulary, a
transducer that makes one edit, and the acceptor again.

An edit leaves the first or the last half of a word intact.  So the composition starts
where the acceptor stands after reading a half that both words share, from the front or
from the back, and these initial states are dealt over the tasks.  A task minimises the
acceptor of what follows its halves; endings that many halves share are one state there,
and the edits that can be made at a state are found once for all of them.

Only words with a common half meet, and each pair is found under exactly one half.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessel.llm.text import mix, stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form must be this many times as frequent as the word that it explains.
FORM_TIMES = 5
# A run of halves holds about as many letters.
RUN_LETTERS = 1 << 19
NEAR = "word string, n long, n_near long, form string, form_n long"
LETTER_BITS = 21


def letter_runs(text: str | Column) -> Column:
    """The runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) of a text, A-Z lower-cased; a null text has none."""
    folded = F.translate(F.col(text) if isinstance(text, str) else text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(F.coalesce(folded, F.lit("")), "[^a-zÀ-ÿ]+"), lambda run: run != "")


def vocabulary(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each ``word`` occurs, without short and rare ones."""
    return (
        words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )


def halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it can share with a near word.

    ``shorter`` is the length of the shorter word of a pair, so a word takes part with
    its own length and with one less.  ``rest`` is what follows the half; after a last
    half it is read from the back.
    """
    size = F.length("word")
    first = F.floor(F.col("shorter") / 2).cast("int")
    lead = F.when(F.col("forward"), first).otherwise(size - F.col("shorter") + first)
    head, tail = F.substr("word", F.lit(1), lead), F.substr("word", lead + 1)
    return (
        words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter"))
        .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("forward"))
        .select(
            "shorter", "forward", F.when(F.col("forward"), head).otherwise(tail).alias("half"),
            F.when(F.col("forward"), tail).otherwise(F.reverse(head)).alias("rest"), "word", "n",
        )
    )


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, place): for each i, counts[i] entries with places 0, 1, 2, ..."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Acceptor:
    """The minimal acceptor of sorted, distinct words in groups, each group with an initial state.

    ``begin`` and ``state`` tell for every prefix of a group's words the first word with it
    and its state.  A state's arcs lie at ``first`` up to ``first + arcs``; ``skip`` is how
    many of the words that continue from a state come before those of an arc.
    """

    def __init__(self, group: np.ndarray, letters: np.ndarray, lengths: np.ndarray):
        begin, letter, parent, final, base = [], [], [], [], [0]
        new = np.append(True, group[1:] != group[:-1])
        alive, above = np.ones(len(group), bool), np.zeros(len(group), np.int64)
        for depth in range(letters.shape[1] + 1):
            if depth:
                alive = lengths >= depth
                new = new | np.append(True, letters[1:, depth - 1] != letters[:-1, depth - 1])
            at = np.flatnonzero(new & alive)
            begin.append(at)
            final.append(lengths[at] == depth)
            letter.append(letters[at, depth - 1] if depth else np.zeros(len(at), letters.dtype))
            parent.append(above[at])
            above = base[-1] + np.cumsum(new & alive) - 1
            base.append(base[-1] + len(at))
        self.begin, ends = np.concatenate(begin), np.concatenate(final)
        letter, parent, roots = np.concatenate(letter).astype(np.int64), np.concatenate(parent), base[1]
        arcs = np.bincount(parent[roots:], minlength=len(parent))
        first = roots + np.cumsum(arcs) - arcs
        salt = 0
        while True:
            # States are equal if they end alike and equal letters lead to equal states.
            name = ends.astype(np.uint64) + np.uint64(salt)
            for level in range(len(base) - 2, 0, -1):
                here = slice(base[level], base[level + 1])
                np.add.at(name, parent[here], mix(mix(name[here]) + letter[here].astype(np.uint64)))
            _, model, self.state = np.unique(name, return_index=True, return_inverse=True)
            arc = np.arange(roots, len(parent))
            same = first[model[self.state[parent[arc]]]] + arc - first[parent[arc]]
            alike = model[self.state]
            if (arcs == arcs[alike]).all() and (ends == ends[alike]).all() and (
                (letter[arc] == letter[same]) & (self.state[arc] == self.state[same])
            ).all():
                break
            salt += 1
        self.final, self.arcs = ends[model], arcs[model]
        self.first = np.cumsum(self.arcs) - self.arcs
        self.source, place = _ranges(self.arcs)
        arc = first[model][self.source] + place
        self.letter, self.target = letter[arc], self.state[arc]
        self.skip = self.begin[arc] - self.begin[model][self.source]
        self.key = (self.source << LETTER_BITS) | self.letter

    def edits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(state, i, j): the words i and j after a state that differ first there, by one edit."""
        # Another letter: two arcs of a state.  One letter more: the state itself and an arc, whose letter mustn't follow.
        place = np.arange(len(self.source)) - self.first[self.source]
        one, other = _ranges(self.arcs[self.source] - 1 - place)
        other = one + 1 + other
        every = np.arange(len(self.source))
        origin = np.concatenate([self.source[one], self.source])
        x, y = np.concatenate([self.target[one], self.source]), np.concatenate([self.target[other], self.target])
        i, j = np.concatenate([self.skip[one], np.zeros(len(every), np.int64)]), np.concatenate([self.skip[other], self.skip])
        barred = np.concatenate([np.full(len(one), -1), self.letter])
        found = []
        while len(origin):
            both = self.final[x] & self.final[y]
            found.append((origin[both], i[both], j[both]))
            at, step = _ranges(self.arcs[x])
            step += self.first[x][at]
            key = (y[at] << LETTER_BITS) | self.letter[step]
            match = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            going = (self.key[match] == key) & (self.letter[step] != barred[at])
            at, step, match = at[going], step[going], match[going]
            origin, i, j = origin[at], i[at] + self.skip[step], j[at] + self.skip[match]
            x, y, barred = self.target[step], self.target[match], np.full(len(at), -1)
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of words of a group that are one edit apart."""
        origin, i, j = self.edits()
        order = np.argsort(origin, kind="stable")
        count = np.bincount(origin, minlength=len(self.final))
        first = np.cumsum(count) - count
        prefix, place = _ranges(count[self.state])
        edit = order[first[self.state[prefix]] + place]
        return self.begin[prefix] + i[edit], self.begin[prefix] + j[edit]


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(texts), lengths.max()), np.uint32)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    return out, lengths


def near_words(group: np.ndarray, rows: pa.Table) -> list[pa.RecordBatch]:
    """For rows of ``halves`` with one ``shorter`` and ``forward``: each word's near words under its half, counted, and the first of them."""
    letters, lengths = _letters(rows["rest"].combine_chunks())
    order = np.lexsort((*letters.T[::-1], group))
    letters, lengths, rows = letters[order], lengths[order], rows.take(pa.array(order))
    a, b = Acceptor(group[order], letters, lengths).pairs()
    shorter, forward = rows["shorter"][0].as_py(), rows["forward"][0].as_py()
    short = shorter - shorter // 2 if forward else shorter // 2
    # Two long words are a pair for the next length.
    right = lengths[a] + lengths[b] <= 2 * short + 1
    a, b = a[right], b[right]
    if not forward and letters.shape[1] > short:
        # An edit between the halves leaves both intact; it belongs to the first one.
        uneven = np.flatnonzero(lengths[a] != lengths[b])
        less, more = (np.where((lengths[a] < lengths[b]) == way, a, b)[uneven] for way in (True, False))
        twice = uneven[(letters[less, :short] == letters[more, 1 : short + 1]).all(axis=1)]
        a, b = np.delete(a, twice), np.delete(b, twice)
    a, b = np.append(a, b), np.append(b, a)
    best_first = pc.sort_indices(rows.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(rows), np.int64)
    rank[best_first] = np.arange(len(rows))
    best = np.full(len(rows), len(rows))
    np.minimum.at(best, a, rank[b])
    with_near = np.flatnonzero(best < len(rows))
    form = rows.take(pa.array(best_first[best[with_near]]))
    own = rows.take(pa.array(with_near))
    count = pa.array(np.bincount(a, minlength=len(rows))[with_near])
    columns = [own["word"], own["n"], count, form["word"], form["n"]]
    return pa.table(columns, names=["word", "n", "n_near", "form", "form_n"]).combine_chunks().to_batches()


def _near_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows sorted by length, direction and half, in runs of whole halves."""

    def runs(rows: pa.Table, last: bool) -> tuple[list[tuple[np.ndarray, pa.Table]], pa.Table]:
        """The complete halves of ``rows`` by length and direction, and what is left."""
        kind = rows["shorter"].to_numpy() * 2 + rows["forward"].to_numpy()
        half = rows["half"].combine_chunks().dictionary_encode().indices.to_numpy()
        new = np.append(True, (kind[1:] != kind[:-1]) | (half[1:] != half[:-1]))
        stop = len(rows) if last else np.flatnonzero(new)[-1]
        edges = np.minimum([0, *(np.flatnonzero(np.diff(kind)) + 1), len(rows)], stop)
        group = np.cumsum(new)
        return [(group[i:j], rows.slice(i, j - i)) for i, j in pairwise(edges) if j > i], rows.slice(stop)

    held, letters, wanted = [], 0, RUN_LETTERS
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        letters += batch.num_rows * (batch.column(0)[batch.num_rows - 1].as_py() // 2 + 1)
        if letters >= wanted:
            complete, rest = runs(pa.Table.from_batches(held), False)
            for group, rows in complete:
                yield from near_words(group, rows)
            held, letters = rest.to_batches(), 0
            # A half with more words than a run waits for all of them.
            wanted = RUN_LETTERS if complete else 2 * wanted
    if held:
        for group, rows in runs(pa.Table.from_batches(held), True)[0]:
            yield from near_words(group, rows)


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms that ``forms`` (word, form) lead to.

    Each round doubles the steps taken.  Since a form is several times as frequent as
    its word, a chain has few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots",
        )
    return roots.drop("moved")


def spelling_variants(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n).

    ``n_near`` counts the near words.  ``form`` is the most frequent one (of equals the
    first in code-point order) if it is at least 5 times as frequent as the word, else
    null; ``root`` is where following the forms ends.  Words are distinct, not null and at
    least 2 code points long.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    dealt = halves(words).repartition("shorter", "forward", "half").sortWithinPartitions("shorter", "forward", "half")
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), *(F.lit(None).cast(t).alias(c) for c, t in (("form", "string"), ("form_n", "long"))))
    best = F.min(F.when(F.col("form_n") >= FORM_TIMES * F.col("n"), F.struct(-F.col("form_n"), "form")))
    near = none.unionByName(dealt.mapInArrow(_near_rows, NEAR)).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")
    )
    near = stored(near.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n")), "spelling-forms")
    roots = with_roots(near.where("form is not null").select("word", "form"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
