"""Benchmark decontamination with a suffix automaton of the test items.

All test items go into one generalised suffix automaton over words.  Training
texts stream through it: after every word the automaton knows the longest run
of words, ending there, that also stands in some item.  Where that run reaches
the window length (13 words), or covers a whole shorter item, its words are
hit.  Texts in which hit words reach the coverage limit are contaminated, and
``decontaminate`` cuts the hit spans out of them, and long spans out of all texts.

Items are read in blocks of bounded size.  Each block makes one automaton and
one pass over the texts, whose result is stored before the next pass begins, so
neither the driver nor a task ever holds more than a block; a usual test set is
one block.  The training texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from shopflow.session import job_folder
from shopflow.llm.words import ALPHANUMERIC, Words, words

WINDOW = 13
COVERAGE = 20  # one hit word in so many makes a text contaminated
LONG_SPAN = 50  # words of a span that is cut whatever the text's coverage
BLOCK_WORDS = 500_000  # about 400 MB for each Python worker


class ItemAutomaton:
    """Suffix automaton of items given as sequences of word hashes."""

    def __init__(self, items: Iterable[tuple[str, list[int]]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shorter: dict[int, set[str]] = {}  # whole items of fewer words than a window, by state
        self.items_of: dict[tuple[int, ...], set[str]] = {}  # items by window
        vocabulary: set[int] = set()
        self.least = window
        for item, run in items:
            if not run:
                continue
            vocabulary.update(run)
            last = 0
            for word in run:
                last = self._extend(last, word)
            self.least = min(self.least, len(run))
            for k in range(max(1, len(run) - window + 1)):
                self.items_of.setdefault(tuple(run[k: k + window]), set()).add(item)
        self.vocabulary = np.array(sorted(vocabulary), np.uint64)
        for run in self.items_of:
            if len(run) < window:
                state = 0
                for word in run:
                    state = self.step[state][word]
                self.shorter.setdefault(state, set()).add(len(run))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if inherited := self.shorter.get(self.link[state]):
                self.shorter[state] = self.shorter.get(state, set()) | inherited

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of the current item's prefix with ``word`` added."""
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, {}, 0)
        at = last
        while new is not None and at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        target = self.step[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._state(self.length[at] + 1, dict(self.step[target]), self.link[target])
            self.link[target] = copy
            while at >= 0 and self.step[at].get(word) == target:
                self.step[at][word] = copy
                at = self.link[at]
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def matches(self, run: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Start, end and items of every window that occurs in ``run``."""
        state = longest = 0
        for end, word in enumerate(run, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                longest = self.length[state]
            following = self.step[state].get(word)
            if following is None:
                continue
            state, longest = following, longest + 1
            sizes = {self.window} if longest >= self.window else set()
            for size in sizes | {s for s in self.shorter.get(state, ()) if s <= longest}:
                yield end - size, end, self.items_of[tuple(run[end - size: end])]

    def scan(self, text: Words, k: int, candidates: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words of the ``k``-th text of a chunk are hit, and by which items."""
        a, b = text.bounds[k], text.bounds[k + 1]
        hit, items = np.zeros(b - a, bool), set()
        edges = np.flatnonzero(np.diff(np.concatenate(([0], candidates[a:b], [0]))))
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.least:
                for first, last, found in self.matches(text.hashes[a + start: a + end].tolist()):
                    hit[start + first: start + last] = True
                    items |= found
        return hit, items

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """1 for words that occur in any item."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int8)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return (self.vocabulary[at] == hashes).astype(np.int8)


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[tuple[ItemAutomaton, bool]]:
    """An automaton for each block of items, and whether it is the last one."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        run = next(words(pa.array([text], pa.string()), ALPHANUMERIC)).hashes.tolist()
        block.append((item or "", run))
        size += len(run)
        if size >= block_words:
            yield ItemAutomaton(block, window), False
            block, size = [], 0
    yield ItemAutomaton(block, window), True


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), window: int = WINDOW, coverage: int = COVERAGE, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What each text shares with the test items.

    Returns the columns ``keep`` of every row of ``docs`` with ``n_words``,
    ``n_hit``, ``items`` (sorted ids of the items found), ``hits`` and ``spans``
    (the hit runs as ranges of words and of UTF-8 bytes) and ``contaminated`` (``n_hit`` is above 0 and at
    least one word in ``coverage``).  Null and empty texts have no words, an
    empty benchmark hits nothing, repeated rows are judged one by one.  Of the
    columns in ``docs`` only those asked for are read, so others may have any
    name.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    nothing = [F.lit(None).cast(SPANS).alias("hits"), F.lit(None).cast(SPANS).alias("spans"), F.lit(None).cast("array<string>").alias("items"), F.lit(None).cast("bigint").alias("n_words")]
    found = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text).cast("string").alias("text"), *nothing)
    schema = found.schema
    for automaton, last in _blocks(benchmark, window, block_words):
        found = found.mapInArrow(_scanner(docs.sparkSession.sparkContext.broadcast(automaton), len(keep), last), schema)
        if not last:
            target = f"{job_folder(docs.sparkSession, 'scanned')}/rows"
            found.write.parquet(target)
            found = docs.sparkSession.read.parquet(target)
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", n_hit.alias("n_hit"), "items", "hits", "spans").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (coverage * F.col("n_hit") >= F.col("n_words")))


def _scanner(block, kept: int, last: bool):
    """Adds one block's hits (in words) and their spans (in bytes) to those of earlier blocks; the last one drops the text."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = block.value
        for batch in batches:
            text, before, _, known, _ = batch.columns[kept:]
            hits, spans, items, sizes = [], [], [], []
            for chunk in words(text, ALPHANUMERIC):
                candidates = automaton.candidates(chunk.hashes)
                running = np.concatenate(([0], np.cumsum(candidates)))
                in_text = running[chunk.bounds[1:]] - running[chunk.bounds[:-1]]
                for k, size in enumerate(np.diff(chunk.bounds).tolist()):
                    hit, found = np.zeros(size, bool), set(known[chunk.first + k].as_py() or ())
                    if in_text[k] >= automaton.least:
                        hit, new = automaton.scan(chunk, k, candidates)
                        found |= new
                    for old in before[chunk.first + k].as_py() or ():
                        hit[old["start"]: old["end"]] = True
                    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).reshape(-1, 2) if found else ()
                    at, origin = chunk.bounds[k], chunk.origins[k]
                    hits.append([{"start": a, "end": b} for a, b in runs])
                    spans.append([{"start": chunk.starts[at + a] - origin, "end": chunk.ends[at + b - 1] - origin} for a, b in runs])
                    items.append(sorted(found))
                    sizes.append(size)
            types = [f.type for f in batch.schema][kept:]
            new = [pa.nulls(len(batch), types[0]) if last else text, *(pa.array(v, t) for v, t in zip((hits, spans, items, sizes), types[1:]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *new], names=batch.schema.names)

    return scan


def decontaminate(docs: DataFrame, benchmark: DataFrame, long_span: int = LONG_SPAN, **limits) -> DataFrame:
    """``docs`` without the test items' passages.

    Contaminated texts lose all their hit spans, others those of at least
    ``long_span`` words; a text of which no word is left goes.  All other rows
    stay as they are, null and empty texts included.
    """
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text"))
    found = contamination(row, benchmark, keep=("row",), **limits)
    long = F.filter("spans", lambda _, i: F.get("hits", i)["end"] - F.get("hits", i)["start"] >= long_span)
    found = found.filter(~F.col("contaminated") | (F.col("n_hit") < F.col("n_words"))).withColumn("spans", F.when(F.col("contaminated"), F.col("spans")).otherwise(long))
    text = F.encode(F.col("row.text"), "utf-8")
    # what stands before each span, and behind the last one
    left = F.transform(F.sequence(F.lit(0), F.size("spans")), lambda i: _between(text, i))
    cut = F.when(F.size("spans") > 0, F.array_join(left, "")).otherwise(F.col("row.text"))
    return found.select(*[cut.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def _between(text, i):
    start = F.when(i == 0, F.lit(0)).otherwise(F.get("spans", i - 1)["end"])
    end = F.when(i == F.size("spans"), F.octet_length(text)).otherwise(F.get("spans", i)["start"])
    return F.decode(F.substring(text, (start + 1).cast("int"), (end - start).cast("int")), "utf-8")
