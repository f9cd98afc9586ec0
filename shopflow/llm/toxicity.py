"""Toxic passages: the highest-scoring runs of words, judged against what chance gives.

1. *Words.*  From labelled texts, every word gets the log-odds of standing in a
   toxic text.  A Dirichlet prior pulls rare words towards their beginnings
   (the first 4, 5, ... bytes), and those towards neutral, so an unseen
   inflection of a toxic word still counts.
2. *Passages.*  One linear scan over a text's log-odds finds all its maximal
   scoring segments: runs that no extension or cut improves.  Within a segment
   a word counts once, however often it is said; in the next it counts again.
3. *Texts.*  In clean texts the best segment's score follows an extreme-value
   distribution that shifts with the logarithm of the length.  It is fitted on
   clean labelled texts that the words were not learnt from.  The evidence of
   all segments beyond it adds up to the probability that the text is toxic.

Learning uses a bounded number of labelled texts; scoring covers every text in
full, one row at a time, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.words import ALPHANUMERIC, Words, mix, words

MAX_LABELLED = 12_000  # labelled texts to learn from, those with the smallest id hashes
STEMS = (4, 5, 6, 7, 8)
LEAST_TEXTS = 3  # texts that a word or stem must stand in
PRIOR = 2.0  # weight of the prior, in texts
DRIFT = 1.0  # taken from every word's log-odds, so that chance runs don't grow
BLOCK = 256  # places in a passage that are valued together


def _features(chunk: Words, which: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each stem length and the whole word: which words have it, and its hash."""
    length = chunk.ends[which] - chunk.starts[which]
    out = []
    for n in STEMS:
        longer = np.flatnonzero(length > n)
        out.append((longer, mix(chunk.prefix_hashes(n, which[longer]) + np.uint64(n))))
    return [*out, (np.arange(len(which)), chunk.hashes[which])]


@dataclass
class Model:
    keys: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    rate: float
    scale: float = 1.0
    offset: float = 0.0
    spread: float = 1.0  # mean evidence in toxic texts

    def log_odds(self, chunk: Words) -> np.ndarray:
        _, which, back = np.unique(chunk.hashes, return_index=True, return_inverse=True)
        odds = np.full(len(which), 0.5)
        for at, hashes in _features(chunk, which):
            place = np.minimum(np.searchsorted(self.keys, hashes), max(0, len(self.keys) - 1))
            known = self.keys[place] == hashes if len(self.keys) else np.zeros(len(hashes), bool)
            at, place = at[known], place[known]
            odds[at] = (self.toxic[place] + PRIOR * odds[at]) / (self.toxic[place] + self.clean[place] + PRIOR)
        return (np.log(odds / (1 - odds)) - DRIFT)[back]

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Log of how much rarer than chance the segments are, all together."""
        level = math.log(max(n_words, 1)) + self.offset
        return sum(max(0.0, self.scale * s[2] - level) for s in segments)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), in linear time.

    Only words with a positive score can begin one, so the scan steps from
    one of these to the next over the running sum.
    """
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float]] = []  # start, end, running sum before and behind
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, float(total[i]), float(total[i + 1])
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
        found.append((start, end, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def without_repeats(segment: tuple[int, int, float], scores: np.ndarray, hashes: np.ndarray) -> tuple[int, int, float]:
    """The segment with the score of the best run in it, where a word said again in the same run adds nothing."""
    start, end, _ = segment
    if end - start == 1:
        return segment
    places = start + np.flatnonzero(scores[start:end] > 0)
    said = hashes[places].tolist()
    if len(set(said)) == len(said):
        return segment
    gains = (scores[places] + DRIFT).tolist()
    plain = scores[start:end].copy()
    plain[places - start] = -DRIFT
    total = np.concatenate(([0.0], np.cumsum(plain)))
    before, behind = total[places - start].tolist(), total[places - start + 1].tolist()
    # What the run from each place to the current one is worth, without the part that depends on its end alone.  A word
    # adds to all runs that begin behind its last place; whole blocks of places share one sum and keep their maximum.
    n_blocks = len(said) // BLOCK + 1
    worth, shared, highest = np.full(n_blocks * BLOCK, -np.inf), np.zeros(n_blocks), np.full(n_blocks, -np.inf)
    best, latest = 0.0, {}
    for k, word in enumerate(said):
        first, block = latest.get(word, -1) + 1, k // BLOCK
        latest[word] = k
        worth[k] = -before[k] - shared[block]
        shared[first // BLOCK + 1: block] += gains[k]
        highest[first // BLOCK + 1: block] += gains[k]
        for part in {first // BLOCK, block}:
            worth[max(first, part * BLOCK): min(k + 1, (part + 1) * BLOCK)] += gains[k]
            highest[part] = worth[part * BLOCK: (part + 1) * BLOCK].max() + shared[part]
        best = max(best, float(highest[: block + 1].max()) + behind[k])
    return start, end, best


def _learn(labelled: DataFrame) -> Model:
    """``labelled``: text and toxic (0 or 1), of bounded size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in words(batch.column(0), ALPHANUMERIC):
                seen = {0: [np.empty(0, np.uint64)], 1: [np.empty(0, np.uint64)]}
                for k, (a, b) in enumerate(zip(chunk.bounds[:-1], chunk.bounds[1:])):
                    which = a + np.unique(chunk.hashes[a:b], return_index=True)[1]
                    seen[int(toxic[chunk.first + k])].append(np.unique(np.concatenate([h for _, h in _features(chunk, which)])))
                for kind, hashes in seen.items():
                    keys, n = np.unique(np.concatenate(hashes), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(n * kind), pa.array(n * (1 - kind))], names=["key", "toxic", "clean"])

    found = labelled.mapInArrow(run, "key bigint, toxic bigint, clean bigint").groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    table = found.filter(F.col("toxic") + F.col("clean") >= LEAST_TEXTS).toArrow()  # bounded with the labelled texts
    n, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    keys = table["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    balance = toxic / (n - toxic) if 0 < toxic < n else 1.0
    return Model(keys[order], table["toxic"].to_numpy()[order].astype(float), table["clean"].to_numpy()[order] * balance, min(0.5, max(toxic, 1) / max(n, 2)))


def _scanned(rows: DataFrame, model: Model, kept: int) -> DataFrame:
    """The first ``kept`` columns with n_words, best (segment score), evidence and passages (word ranges with evidence)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    schema = rows.drop("text").withColumns({"n_words": F.lit(None).cast("bigint"), "best": F.lit(None).cast("double"), "evidence": F.lit(None).cast("double"),
                                            "passages": F.lit(None).cast("array<struct<start:bigint,end:bigint,score:double>>")}).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for chunk in words(batch.column(kept), ALPHANUMERIC):
                scores = model.log_odds(chunk)
                for a, b in zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist()):
                    found = [without_repeats(s, scores[a:b], chunk.hashes[a:b]) for s in segments(scores[a:b])]
                    passages = [s for s in found if model.evidence([s], b - a) > 0]
                    for column, value in zip(out, (b - a, max((s[2] for s in found), default=0.0), model.evidence(found, b - a), [dict(zip(("start", "end", "score"), s)) for s in passages])):
                        column.append(value)
            types = [f.type for f in pa.schema([("n", pa.int64()), ("b", pa.float64()), ("e", pa.float64())])] + [pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *map(pa.array, out, types)], names=schema.names)

    return rows.mapInArrow(run, schema)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from the texts of ``docs`` whose doc_id ``labels`` gives as toxic 0 or 1."""
    chosen = labels.filter("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select(F.col("doc_id").alias("id"), F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    aside = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
    model = _learn(rows.filter(~aside).select("text", "toxic"))
    judged = rows.filter(aside).select("toxic", "text")
    clean = _scanned(judged.filter("toxic = 0"), model, 1).filter("n_words > 0").select("n_words", "best").toArrow()
    if len(clean) >= 30:
        # an extreme-value distribution has standard deviation pi / sqrt(6) and mean 0.5772 in units of its scale
        best, level = clean["best"].to_numpy(), np.log(clean["n_words"].to_numpy())
        model.scale = min(2.0, math.pi / math.sqrt(6) / max(float(best.std()), 0.1))
        model.offset = float((model.scale * best - level).mean()) - 0.5772
    evidence = _scanned(judged.filter("toxic = 1"), model, 1).agg(F.avg("evidence")).first()[0]
    model.spread = max(1.0, evidence or 1.0)
    return model


def toxicity(docs: DataFrame, model: Model, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``score`` (probability of being toxic), ``n_words`` and ``passages`` (word ranges with their scores).

    Null and empty texts have no passages and score the share of toxic texts.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text).cast("string").alias("text"))
    # chance gives so much evidence with probability exp(-evidence); in toxic texts it spreads over a wide range
    against = (1 - model.rate) / model.rate * model.spread
    score = 1 / (1 + against * F.exp(-F.least("evidence", F.lit(500.0))))
    return _scanned(rows, model, len(keep)).select(*[F.col(n).alias(c) for c, n in zip(keep, names)], score.alias("score"), "n_words", "passages")
