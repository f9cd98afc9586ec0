"""Runs: stretches of a text in which the same words come round again and again.

A run repeats ``period`` words over and over and can't be extended either way.
Runs are found from squares, places where a stretch stands right behind a copy
of itself:

1. *Where to look.*  Within a run, every few words stand once more, at most a
   period before.  One sort of a batch's word groups shows the stretches where
   that holds long enough.  Nothing else can hold a run, and ordinary prose has
   almost none.
2. *Suffix automaton with link-cut access.*  The states on the way from a
   prefix to the root are the words' endings, longest first.  Each appended word
   colours that path with its own position.  The colours it meets are the last
   places where those endings stood before.  If one stood no further back than
   it is long, a square ends here.
3. *Runs.*  Squares of one length that end at consecutive words are one run.

Stretches are worked through in windows of a few periods, so memory depends on
the longest period, not on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.words import SPACED_CASED, Words, ngrams, words

LEAST_WORDS = 6
LEAST_PERIODS = 4
WINDOW_WORDS = 4096
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def automaton(word_ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix; state 0 is the empty text."""
    links, lengths, moves, prefixes, last = [-1], [0], [{}], [], 0
    for word in word_ids:
        new, at = len(links), last
        links.append(0)
        lengths.append(lengths[last] + 1)
        moves.append({})
        while at >= 0 and word not in moves[at]:
            moves[at][word] = new
            at = links[at]
        if at >= 0:
            known = moves[at][word]
            if lengths[known] == lengths[at] + 1:
                links[new] = known
            else:
                copy = len(links)
                links.append(links[known])
                lengths.append(lengths[at] + 1)
                moves.append(dict(moves[known]))
                while at >= 0 and moves[at].get(word) == known:
                    moves[at][word] = copy
                    at = links[at]
                links[known] = links[new] = copy
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


class Paths:
    """A link-cut tree over fixed parents, in which every path has one colour.

    Each path is a splay tree ordered by depth; its topmost node keeps the
    colour.  Node 0 is above all others and belongs to none.
    """

    def __init__(self, parents: list[int]):
        n = len(parents)
        self.up, self.upper, self.lower, self.colour = parents[:], [0] * n, [0] * n, [-1] * n
        self.up[0] = 0

    def _raise(self, x: int) -> None:
        """Turn ``x`` up to the top of its splay tree."""
        up, upper, lower = self.up, self.upper, self.lower

        def top(x: int) -> bool:
            return upper[up[x]] != x and lower[up[x]] != x

        def turn(x: int) -> None:
            p = up[x]
            if top(p):
                self.colour[x] = self.colour[p]
            elif upper[up[p]] == p:
                upper[up[p]] = x
            else:
                lower[up[p]] = x
            if upper[p] == x:
                inner = upper[p] = lower[x]
                lower[x] = p
            else:
                inner = lower[p] = upper[x]
                upper[x] = p
            if inner:
                up[inner] = p
            up[x], up[p] = up[p], x

        while not top(x):
            p = up[x]
            if not top(p):
                turn(p if (upper[up[p]] == p) == (upper[p] == x) else x)
            turn(x)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Give the way from ``node`` to the root a colour of its own; return each colour it had, with the lowest node that had it."""
        found, below, x = [], 0, node
        while x:
            self._raise(x)
            found.append((self.colour[x], x))
            if rest := self.lower[x]:
                self.colour[rest] = self.colour[x]
            self.lower[x] = below
            below, x = x, self.up[x]
        self._raise(node)
        self.colour[node] = colour
        return found


def squares(word_ids: list[int]) -> Iterator[tuple[int, int]]:
    """Last word and half length of every square that isn't itself made of a shorter one."""
    links, lengths, prefixes = automaton(word_ids)
    paths = Paths(links)
    for i, state in enumerate(prefixes):
        for before, node in paths.recolour(state, i):
            if before >= 0 and i - before <= lengths[node]:
                yield i, i - before


def _distances(chunk: Words, size: int) -> np.ndarray:
    """How many words before each group of ``size`` words the same group began in the same text; -1 if nowhere."""
    grams = ngrams(chunk.hashes, size)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    before = np.full(len(grams), -1)
    before[order[1:][same]] = order[:-1][same]
    text = np.repeat(np.arange(len(chunk.bounds) - 1), np.diff(chunk.bounds))
    first = chunk.bounds[text[: len(grams)]]
    inside = (before >= first) & (text[: len(grams)] == text[size - 1:][: len(grams)])
    return np.where(inside, np.arange(len(grams)) - before, -1)


def _stretches(chunk: Words, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """First word, end and longest possible period of the stretches that may hold runs."""
    found, longest, shortest, measured = [], int(np.diff(chunk.bounds).max(initial=0)) // least_periods, 1, {}
    while shortest <= longest:
        period = 2 * shortest - 1 if shortest > 1 else 1  # the longest of this turn
        copies = max((least_periods - 1) * shortest, least_words - period)  # words with a copy a period before
        size = min(copies, 2 if shortest < 5 else 8)
        if size not in measured:
            distances = _distances(chunk, size)
            measured[size] = (np.flatnonzero(distances > 0), distances)
        places, distances = measured[size]
        near = places[distances[places] <= period]
        breaks = np.flatnonzero(np.diff(near, prepend=-2, append=np.iinfo(np.int64).max) > 1)
        long = np.diff(breaks) >= copies - size + 1
        for a, b in zip(near[breaks[:-1][long]], near[breaks[1:][long] - 1]):
            text = int(np.searchsorted(chunk.bounds, a, "right")) - 1
            found.append((max(int(a) - period, int(chunk.bounds[text])), int(b) + size, period))
        shortest = period + 1
    merged: list[tuple[int, int, int]] = []
    for a, b, period in sorted(found):
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]), max(period, merged[-1][2]))
        else:
            merged.append((a, b, period))
    return merged


def _runs(hashes: np.ndarray, longest: int, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs in some words, with periods of ``longest`` at most."""
    word_ids = np.unique(hashes, return_inverse=True)[1].tolist()
    step, open_runs, runs = max(WINDOW_WORDS, 8 * longest), {}, []

    def close(period: int) -> None:
        first, last = open_runs.pop(period)
        start = first - 2 * period + 1
        if last + 1 - start >= max(least_words, least_periods * period):
            runs.append((start, last + 1 - start, period))

    for begin in range(0, len(word_ids), step):
        origin = max(0, begin - 2 * longest)
        for i, period in squares(word_ids[origin: begin + step]):
            i += origin
            if i < begin or period > longest:
                continue
            if period in open_runs and open_runs[period][1] < i - 1:
                close(period)
            open_runs[period] = (open_runs[period][0] if period in open_runs else i, i)
    for period in list(open_runs):
        close(period)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _joined(column: pa.Array, chunk: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text of a chunk, joined by one space."""
    texts = column.slice(chunk.first, chunk.last - chunk.first).fill_null("").cast(pa.large_binary())
    data, origin = np.frombuffer(texts.buffers()[2] or b"", np.uint8), np.frombuffer(texts.buffers()[1], np.int64)[texts.offset]
    starts, sizes = chunk.starts[kept], (chunk.ends - chunk.starts)[kept]
    word = np.repeat(np.arange(len(starts)), sizes)
    before = np.cumsum(sizes) - sizes
    letters = data[np.arange(len(word)) + (origin + starts - before)[word]]
    bounds = np.concatenate(([0], np.cumsum(kept)))[chunk.bounds]  # of each text's words among the kept
    filled = np.diff(bounds) > 0
    text = np.repeat(np.cumsum(filled) - 1, np.diff(bounds))  # each text has one space less than words
    out = np.full(len(letters) + len(starts) - int(filled.sum()), 0x20, np.uint8)
    out[np.arange(len(word)) + (np.arange(len(starts)) - text)[word]] = letters
    ends = np.append(before, len(letters))[bounds] + bounds - np.concatenate(([0], np.cumsum(filled)))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(out)]).cast(pa.string())


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``n_words``, ``runs`` and ``collapsed`` of every text.

    Words stand between white space.  ``runs`` holds start (a word's number
    from 0), length and period, in words, of every run of at least
    ``least_words`` words and ``least_periods`` periods, by start, then period.
    ``collapsed`` is the text without what a run repeats: the words that no run
    holds behind its first period, joined by a space.  Null and empty texts
    have no words, no runs and an empty ``collapsed``.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = rows.drop("text").withColumns({"n_words": F.lit(0).cast("bigint"), "runs": F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>"), "collapsed": F.lit("")}).schema

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            column = part.column(len(keep))
            for chunk in words(column, SPACED_CASED):
                kept, found = np.ones(len(chunk.hashes), bool), [[] for _ in range(chunk.first, chunk.last)]
                for a, b, longest in _stretches(chunk, least_words, least_periods):
                    place = int(np.searchsorted(chunk.bounds, a, "right")) - 1
                    for start, length, period in _runs(chunk.hashes[a:b], longest, least_words, least_periods):
                        kept[a + start + period: a + start + length] = False
                        found[place].append({"start": a + start - int(chunk.bounds[place]), "length": length, "period": period})
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(chunk.first, chunk.last - chunk.first) for c in part.columns[: len(keep)]], pa.array(np.diff(chunk.bounds).astype(np.int64)), pa.array(found, _RUNS), _joined(column, chunk, kept)],
                    names=[*names, "n_words", "runs", "collapsed"],
                )

    return rows.mapInArrow(run, schema).select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", "runs", "collapsed")
