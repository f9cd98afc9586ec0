"""SentencePiece models run by the ``tokenizers`` library.

A model file is a protobuf message.  Its pieces, scores, kinds and normaliser
settings are read directly from the wire format and rebuilt as a fast
tokenizer: the same normalisation, white space marked by a metaspace, merges
or unigram scores, and bytes for characters without a piece.  ``encode`` first
checks on sample texts that the rebuilt tokenizer gives the ids the
SentencePiece library itself gives, then encodes every text in multithreaded
batches; decoding turns ids back into text.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
BATCH_CHARS = 1 << 18
THREADS = 2  # of each task; Spark runs a task on every core, and more threads only contend
#: Texts on which each worker compares the rebuilt tokenizer with the original: white space, accents, bytes, digits, and marks.
PARITY = ("", " ", "Hello world", "  two  spaces ", "naïve café — 12,5 €", "tab\tand\nline\r\n", "日本語 🙂 ​", "<s> </s> <unk>", "a <0x41>", "a▁b ▁", "x" * 50)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(kind) or number()
        yield tag >> 3, data[at: at + size]
        at += size


@dataclass
class Model:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    algorithm: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    remove_extra_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.algorithm, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                spec = dict(_fields(value))
                model.charsmap = spec.get(2, b"")
                model.add_prefix, model.remove_extra_spaces, model.escape_spaces = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        return model

    def tokenizer(self) -> Tokenizer:
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.algorithm == UNIGRAM:
            out = Tokenizer(models.Unigram(self._scored(), unknown, self.byte_fallback))
            if self.byte_fallback:  # the name of a byte is ordinary text where it is written out
                out.pre_tokenizer = pre_tokenizers.Split(Regex("(?<=<)(?=0x[0-9A-F]{2}>)"), "isolated")
        elif self.algorithm == BPE:
            ids = {p[0]: i for i, p in enumerate(self.pieces)}
            out = Tokenizer(models.BPE(ids, self._merges(), unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=self.byte_fallback))
            if not any("▁" in p[0].lstrip("▁") for p in self.pieces):  # no piece reaches over a word's start, so words can be merged one by one
                out.pre_tokenizer = pre_tokenizers.Split(Regex("▁+[^▁]*|[^▁]+"), "isolated")
        else:
            raise ValueError("only unigram and BPE models are supported")
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_spaces:
            end = "[ ▁]" if self.escape_spaces else " "  # at the end, marks go like the spaces they stand for
            steps += [normalizers.Replace(Regex(rf"\A +|{end}+\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(" ")] if self.add_prefix else []
        steps += [normalizers.Replace(" ", "▁")] if self.escape_spaces else []
        out.normalizer = normalizers.Sequence(steps)
        out.decoder = decoders.Sequence([decoders.Replace("▁", " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if self.add_prefix else [])])
        out.add_tokens([AddedToken(p[0], normalized=False) for p in self.pieces if p[2] == USER_DEFINED])
        return out

    def _scored(self) -> list[tuple[str, float]]:
        """Pieces with their scores; those that never match text get a space in front, which normalised texts don't have."""
        least = min(p[1] for p in self.pieces if p[2] == NORMAL)  # an unknown character scores less than any piece
        return [p[:2] if p[2] in (NORMAL, USER_DEFINED) else (p[0] if p[2] == BYTE else f" {p[0]}", least) for p in self.pieces]

    def _merges(self) -> list[tuple[str, str]]:
        """All pairs of pieces that make a piece, best piece first."""
        known = {p[0] for p in self.pieces if p[2] == NORMAL}
        ranked = sorted((p for p in self.pieces if p[2] == NORMAL), key=lambda p: -p[1])
        return [(p[0][:k], p[0][k:]) for p in ranked for k in range(1, len(p[0])) if p[0][:k] in known and p[0][k:] in known]

    def spellings(self) -> pa.Array:
        """The UTF-8 bytes that each piece stands for."""
        return pa.array([bytes([int(p[0][3:5], 16)]) if p[2] == BYTE else p[0].replace("▁", " ").encode() for p in self.pieces], pa.binary())


@cache
def load(path: str) -> tuple[Tokenizer, Model]:
    """The rebuilt tokenizer of a model file, once it has given the original's ids on the sample texts, and the model.

    A worker process keeps it for its later tasks.
    """
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        data = file.read()
    model = Model.parse(data)
    tokenizer, original = model.tokenizer(), SentencePieceProcessor(model_proto=data)
    for text in PARITY:
        if (got := tokenizer.encode(text, add_special_tokens=False).ids) != (want := original.encode(text)):
            raise ValueError(f"the rebuilt tokenizer gives {got} for {text!r}, the model {want}")
    return tokenizer, model


def spelt(ids: pa.ListArray, spellings: pa.Array) -> pa.Array:
    """The bytes that lists of ids stand for; a text's own prefix space is still in front."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spellings.take(ids.values)), b"")


def batches_of(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about BATCH_CHARS characters, so that encodings in memory stay few."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def encode(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``ids`` (piece ids), ``n_tokens`` and ``decoded_equal`` (whether decoding gives the text back).

    The model file is shipped to the executors, so it need only exist where
    the job is submitted.  Null and empty texts have no ids.  Decoding gives a
    text back unless the model's normaliser changes it.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    schema = rows.drop("text").withColumns({"ids": F.array().cast("array<int>"), "decoded_equal": F.lit(None).cast("boolean")}).schema

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))  # read when the library first starts its threads
        tokenizer, model = load(SparkFiles.get(name))
        spellings = model.spellings()
        for part in parts:
            at = 0
            for texts in batches_of(part.column(len(keep)).to_pylist()):
                ids = pa.array([e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], pa.list_(pa.int32()))
                given = pc.cast(part.column(len(keep)).slice(at, len(texts)), pa.binary())
                prefix = pc.if_else(pc.equal(given, b""), b"", b" " if model.add_prefix else b"")
                equal = pc.equal(spelt(ids, spellings), pc.binary_join_element_wise(prefix, given, b""))
                kept = [c.slice(at, len(texts)) for c in part.columns[: len(keep)]]
                yield pa.RecordBatch.from_arrays([*kept, ids, equal], names=[*names, "ids", "decoded_equal"])
                at += len(texts)

    return rows.mapInArrow(run, schema).select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "ids", F.size("ids").cast("bigint").alias("n_tokens"), "decoded_equal")


def decode(encoded: DataFrame, model_path: str, ids: str = "ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with the ``text`` that the ids stand for; null ids give null."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = encoded.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(ids).alias("ids"))

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))  # read when the library first starts its threads
        tokenizer, _ = load(SparkFiles.get(name))
        for part in parts:
            texts = [None if i is None else tokenizer.decode(i, skip_special_tokens=False) for i in part.column(len(keep)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], pa.array(texts, pa.string())], names=[*names, "text"])

    return rows.mapInArrow(run, rows.drop("ids").withColumn("text", F.lit(None).cast("string")).schema).select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "text")
