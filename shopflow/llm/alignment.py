"""Tokens of two tokenizers aligned by the bytes that they stand for.

Where a token of both ends at the same byte, the two are linked, and the text
is cut: the tokens between two cuts form a group that covers the same bytes in
either tokenizer.  Embeddings, labels or scores can be carried over by groups.

Both token sequences begin anew at runs of white space, so texts are dealt
into lanes of ``LANE`` such stretches.  One numpy vector holds the two pointers
of every lane of a batch.  Each step compares the ends of the tokens that the
pointers stand on, moves the one that is behind, or both, notes the cuts, and
drops lanes that are done.  The number of steps is thus bounded however long a
text is.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.segments import Encoder, Ragged, Remembered, encoder, segments
from shopflow.llm.sentencepiece import Model, spelt

LANE = 32
ENCODED_STRETCHES = 1 << 12  # that are Python strings at once
ALIGNED_STRETCHES = 1 << 15  # whose tokens are held at once, but for longer texts


def byte_spellings(encoder: Encoder) -> pa.Array:
    """The bytes of each entry of a byte-level vocabulary.

    Printable characters of Latin-1 stand for their own byte, the others, in
    order, for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    spelling = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    entries = sorted(encoder.tokenizer.get_vocab().items(), key=lambda e: e[1])
    return pa.array([bytes(spelling[c] for c in entry) for entry, _ in entries], pa.binary())


class _Pieces:
    """Ids of stretches by a SentencePiece model; each stretch begins with a space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            data = file.read()
        model, self.processor = Model.parse(data), SentencePieceProcessor(model_proto=data)
        if not model.add_prefix or model.remove_extra_spaces or any("▁" in p[0].lstrip("▁") for p in model.pieces):
            raise ValueError("only models whose pieces never reach over the start of a word can be aligned")
        self.spellings, self.space = model.spellings(), self.processor.piece_to_id("▁")
        self.distinct = Remembered(self._distinct)

    def _distinct(self, stretches: pa.Array) -> Ragged:
        sizes, values = [np.zeros(1, np.int64)], []
        for at in range(0, len(stretches), ENCODED_STRETCHES):
            # the model itself puts a space in front
            lists = self.processor.encode([s[1:].decode() for s in stretches.slice(at, ENCODED_STRETCHES).to_pylist()], num_threads=1)
            sizes.append(np.fromiter((len(x) or 1 for x in lists), np.int64, len(lists)))
            values.append(np.fromiter((i for x in lists for i in x or (self.space,)), np.int32, int(sizes[-1].sum())))
        return Ragged(np.concatenate([*values, np.empty(0, np.int32)]), np.cumsum(np.concatenate(sizes)))


@cache
def _pieces(path: str) -> _Pieces:
    return _Pieces(path)


def _equal(ids: Ragged, spellings: pa.Array, stretches: pa.Array) -> np.ndarray:
    """Whether the tokens of each stretch spell it."""
    lists = pa.ListArray.from_arrays(pa.array(ids.bounds.astype(np.int32)), pa.array(ids.values))
    return pc.equal(spelt(lists, spellings), stretches.cast(pa.binary())).to_numpy(zero_copy_only=False)


def merge(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of A and of B that end together, in order.

    ``ends_a`` and ``ends_b`` are the tokens' byte ends.  Lane ``i`` begins
    with the tokens ``a[i]`` and ``b[i]`` and is done at ``stop[i]`` of A; both
    sides of a lane cover the same bytes.
    """
    cuts_a, cuts_b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(a):
        x, y = ends_a[a], ends_b[b]
        both = x == y
        cuts_a.append(a[both])
        cuts_b.append(b[both])
        a, b = a + (x <= y), b + (y <= x)
        done = a == stop
        if done.any():
            a, b, stop = a[~done], b[~done], stop[~done]
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def _joined(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray, texts: pa.Array) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``, from strings for each id with each of the marks that may follow it."""
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cuts_a], last_b[cuts_b] = 1, 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    out = np.empty(len(a) + len(b), np.int32)
    out[np.arange(len(a)) + np.concatenate(([0], cuts_b + 1))[group_a]] = a * 4 + last_a
    last_b[cuts_b] = 2
    last_b[bounds_b[1:][np.diff(bounds_b) > 0] - 1] = 3
    out[np.arange(len(b)) + cuts_a[group_b] + 1] = b * 4 + last_b
    return pc.binary_join(pa.ListArray.from_arrays(pa.array((bounds_a + bounds_b).astype(np.int32)), texts.take(pa.array(out))), "")


def align(docs: DataFrame, a_path: str, b_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``n_a`` and ``n_b`` (tokens), ``groups`` and ``links`` of every text.

    A is a byte-level tokenizer file of the ``tokenizers`` library, B a
    SentencePiece model.  Both encode the text with a space in front; names of
    special tokens are ordinary text.  ``groups`` gives the ids of A and B in
    each group, as ``a1,a2|b1;a3|b2,b3``.  ``links`` holds, in order, one
    number for each pair of tokens that end together: A's id times 2^32 plus
    B's.  Null and empty texts, and those that one of the two can't spell out,
    have no tokens.
    """
    for path in (a_path, b_path):
        docs.sparkSession.sparkContext.addFile(path)
    a_name, b_name = (p.rsplit("/", 1)[-1] for p in (a_path, b_path))
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = rows.drop("text").withColumns({"n_a": F.lit(0).cast("bigint"), "n_b": F.lit(0).cast("bigint"), "groups": F.lit(""), "links": F.array().cast("array<bigint>")}).schema

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        first_encoder, second_encoder = encoder(SparkFiles.get(a_name), plain=True), _pieces(SparkFiles.get(b_name))
        spell_a, spell_b = byte_spellings(first_encoder), second_encoder.spellings
        size_a, size_b = (pc.binary_length(s).to_numpy() for s in (spell_a, spell_b))
        texts = pa.array([f"{i}{mark}" for i in range(max(len(spell_a), len(spell_b))) for mark in (",", "|", ";", "")])
        for part in parts:
            for whole in segments(part.column(len(keep)), prefix=" "):
                ids_a, ids_b = first_encoder.distinct(whole.distinct), second_encoder.distinct(whole.distinct)
                wrong = ~(_equal(ids_a, spell_a, whole.distinct) & _equal(ids_b, spell_b, whole.distinct))
                for chunk in whole.parts(ALIGNED_STRETCHES):
                    bad = np.cumsum(np.append(0, wrong[chunk.places]))
                    sizes = np.diff(chunk.bounds)
                    good = bad[chunk.bounds[1:]] == bad[chunk.bounds[:-1]]
                    places, bounds = chunk.places[np.repeat(good, sizes)], np.concatenate(([0], np.cumsum(sizes * good)))
                    a, b = ids_a.take(places), ids_b.take(places)
                    lanes = np.concatenate([np.arange(x, y, LANE) for x, y in zip(bounds[:-1], bounds[1:])] or [bounds[:0]])
                    cuts_a, cuts_b = merge(np.cumsum(size_a[a.values]), np.cumsum(size_b[b.values]), a.bounds[lanes], b.bounds[lanes], np.append(a.bounds[lanes[1:]], a.bounds[-1])[: len(lanes)])
                    bounds_a, bounds_b = a.bounds[bounds], b.bounds[bounds]
                    links = (a.values[cuts_a].astype(np.int64) << 32) + b.values[cuts_b]
                    yield pa.RecordBatch.from_arrays(
                        [*[c.slice(chunk.first, chunk.last - chunk.first) for c in part.columns[: len(keep)]], pa.array(np.diff(bounds_a)), pa.array(np.diff(bounds_b)),
                         _joined(a.values, b.values, cuts_a, cuts_b, bounds_a, bounds_b, texts), pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts_a, bounds_a).astype(np.int32)), pa.array(links))],
                        names=[*names, "n_a", "n_b", "groups", "links"],
                    )

    return rows.mapInArrow(run, schema).select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_a", "n_b", "groups", "links")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, how often it occurs in all texts as ``count``, and whether no A token is linked more often with its B token, as ``best``.

    Of two linked tokens one spells the end of the other, so there are never
    more different links than the two vocabularies have such pairs: some
    hundred thousand, whatever the number of texts.
    """
    # no link is null, but saying so keeps both uses of the counts alike, and Spark counts once
    counts = aligned.select(F.explode("links").alias("link")).where(F.col("link").isNotNull()).groupBy("link").agg(F.count("*").alias("count"))
    b = F.col("link").bitwiseAND(F.lit((1 << 32) - 1))
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    return counts.withColumn("b", b).join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def link_sums(aligned: DataFrame, counts: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` of every text with ``n_best``, its links that are best, and ``count_sum``, the sum of all its links' counts.

    ``counts`` is the result of ``link_counts``, whose size is bounded; every
    worker gets all of it.  All links of a text are summed where they are read,
    so only one row for each text is shuffled.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = aligned.select(F.monotonically_increasing_id().alias("row"), *[F.col(c).alias(n) for c, n in zip(keep, names)], "links")
    found = rows.select("row", *names, F.explode_outer("links").alias("link")).join(F.broadcast(counts), "link", "left")
    sums = found.groupBy("row", *names).agg(F.count_if("best").alias("n_best"), F.coalesce(F.sum("count"), F.lit(0)).alias("count_sum"))
    return sums.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_best", "count_sum")
