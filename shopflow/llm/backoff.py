"""Language-model scores by stupid backoff, with the whole corpus as the model.

A word scores its count after the words before it, divided by the count of
those words; unseen runs back off to shorter ones at a fixed cost.  Counts come
from all *other* texts: what a text adds to them itself is taken off, or every
text would look familiar.

Counting one row per n-gram would move many times the text.  Instead, texts are
dealt into blocks of bounded size.  A block sends each partition of the count
tables the sorted hashes it wants with their counts, as one packed row; the
partition adds them up over all blocks and sends the totals back the same way,
where they meet the block's texts again.  Blocks and partitions grow in number
with the corpus, not in size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.words import SPACED, Words, ngrams, words

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 16 << 20
KEY_BYTES = 7  # of an n-gram's hash
_KEY = np.uint64(2**64 - 2 ** (64 - 8 * KEY_BYTES))


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes and words of each batch of texts."""
    for batch in batches:
        n = sum(len(chunk.hashes) for chunk in words(batch.column(0), SPACED))
        yield pa.RecordBatch.from_arrays([pa.array([pc.sum(pc.binary_length(batch.column(0))).as_py() or 0], pa.int64()), pa.array([n], pa.int64())], names=["bytes", "words"])


def _grams(chunk: Words, order: int) -> list[np.ndarray]:
    """For each n up to ``order``, the hash of the n words that end at each word; 0 where the text has no n words yet."""
    place = np.arange(len(chunk.hashes)) - np.repeat(chunk.bounds[:-1], np.diff(chunk.bounds))
    out = []
    for n in range(1, order + 1):
        g = np.zeros(len(chunk.hashes), np.uint64)
        g[n - 1:] = (ngrams(chunk.hashes, n) | ~_KEY + np.uint64(1)) & _KEY  # never 0
        g[place < n - 1] = 0
        out.append(g)
    return out


def _counted(text: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of some texts and their counts, merged chunk by chunk."""
    found = [np.unique(np.concatenate(_grams(c, order)), return_counts=True) for part in text.chunks for c in words(part, SPACED)]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return _added(found)


def _added(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


def _packed(values: np.ndarray, width: int = 8) -> bytes:
    """Whole numbers as all their first bytes, then all their second ones, and so on for ``width`` bytes, compressed.

    The upper bytes of small numbers are 0 and most counts are 1, so what is
    left is little more than what the numbers tell.
    """
    return pa.compress(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n: int, width: int = 8) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(pa.decompress(packed, n * width, codec="zstd"), np.uint8).reshape(width, n).T
    return out.reshape(-1).view(">u8").astype(np.uint64)


def perplexity(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``keep`` with ``n_words``, ``log_score`` (sum of natural logs) and ``perplexity`` of every text.

    Null and empty texts have no words, score 0 and perplexity null.  Texts
    that repeat, whole or in part, support one another.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    size, n_words = docs.select(body.alias("text")).mapInArrow(_sizes, "bytes bigint, words bigint").agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    blocks = max(1, -(-size // block_bytes))
    placed = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], body.alias("text"))
    placed = placed.withColumn("block", F.pmod(F.xxhash64(*names, "text"), F.lit(blocks)).cast("int"))
    kept = placed.drop("text", "block").schema

    def wanted(key: tuple, table: pa.Table) -> pa.Table:
        keys, counts = _counted(table["text"], order)
        cuts = np.searchsorted(keys, _limits(blocks))
        parts = np.flatnonzero(np.diff(cuts))  # none gets an empty row, so there are never more rows than n-grams
        ranges = [slice(cuts[p], cuts[p + 1]) for p in parts]
        packed = pa.array([_packed(np.diff(keys[r], prepend=np.uint64(0)), KEY_BYTES) for r in ranges], pa.binary())  # steps are smaller than keys
        own = pa.array([_packed(counts[r]) for r in ranges], pa.binary())
        return pa.table({"part": parts.astype(np.int32), "block": pa.array([key[0].as_py()] * len(parts), pa.int32()), "n": np.diff(cuts)[parts], "keys": packed, "counts": own})

    def totals(key: tuple, table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        asked = [(np.cumsum(_unpacked(k.as_py(), n, KEY_BYTES)), _unpacked(c.as_py(), n)) for k, c, n in zip(table["keys"], table["counts"], sizes)]
        keys, counts = _added(asked)
        answers = pa.array([_packed(counts[np.searchsorted(keys, k)]) for k, _ in asked], pa.binary())
        return pa.table({"part": table["part"], "block": table["block"], "n": table["n"], "totals": answers})

    def scored(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, _ = _counted(table["text"], order)
        answers = answers.sort_by("part")
        counts = np.concatenate([np.empty(0, np.uint64), *[_unpacked(t.as_py(), n) for t, n in zip(answers["totals"], answers["n"].to_pylist())]]).astype(np.int64)
        out: list[tuple[np.ndarray, np.ndarray]] = []
        for part in table["text"].chunks:
            for chunk in words(part, SPACED):
                logs = _log_scores(chunk, _grams(chunk, order), keys, counts, n_words)
                sums = np.concatenate(([0.0], np.cumsum(logs)))
                out.append((np.diff(chunk.bounds), sums[chunk.bounds[1:]] - sums[chunk.bounds[:-1]]))
        return table.select(names).append_column("n_words", pa.array(np.concatenate([n for n, _ in out]))).append_column("log_score", pa.array(np.concatenate([s for _, s in out])))

    asked = placed.groupBy("block").applyInArrow(wanted, "part int, block int, n bigint, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(totals, "part int, block int, n bigint, totals binary")
    schema = kept.add("n_words", "long").add("log_score", "double")
    result = placed.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(scored, schema)
    return result.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", "log_score", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity"))


def _limits(parts: int) -> np.ndarray:
    """Where each partition of the hash range begins, and the end."""
    return np.array([min(k * 2**64 // parts, 2**64 - 1) for k in range(parts + 1)], np.uint64)


def _log_scores(chunk: Words, grams: list[np.ndarray], keys: np.ndarray, counts: np.ndarray, n_words: int) -> np.ndarray:
    """The log score of each word, by the counts of all texts but its own."""
    text = np.repeat(np.arange(len(chunk.bounds) - 1, dtype=np.uint64), np.diff(chunk.bounds))
    others = []
    for g in grams:
        _, place, own = np.unique(g + text * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
        distinct, which = np.unique(g, return_inverse=True)  # looking keys up in their order is many times faster
        others.append(np.where(g == 0, 0, counts[np.searchsorted(keys, distinct)][which] - own[place]).astype(float))
    score = (others[0] + 0.5) / n_words * BACKOFF ** (len(grams) - 1)
    for n in range(2, len(grams) + 1):
        before = np.concatenate(([0.0], others[n - 2][:-1]))  # the n - 1 words that end one word earlier
        seen = (others[n - 1] > 0) & (before > 0)
        score = np.where(seen, BACKOFF ** (len(grams) - n) * np.minimum(others[n - 1] / np.maximum(before, 1), 1.0), score)
    return np.log(score)
