"""Token ids of a corpus in packed files, in the order of the documents.

Texts are dealt out and sorted by document id, so that the files, read one
after another, hold the corpus as one stream of ids.  Each row of a file is a
block: the documents in it, where each ends, and their ids in Simple-8b words
with the offset of every frame of 1,024 ids.  Blocks hold whole documents and
are read independently; a trainer finds any stretch of the stream from the
blocks' positions.  The files are Parquet, so Spark commits them whole or not
at all, and a lost executor costs its own tasks only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.llm import simple8b
from shopflow.llm.segments import encoder

BLOCK_IDS = 1 << 18
KEPT_STRETCHES = 1 << 19  # whose ids a worker remembers; it holds little else


def _with_ends(values: np.ndarray, bounds: np.ndarray, end: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and bounds of texts with the id ``end`` after each."""
    if end is None:
        return values, bounds
    number = np.arange(len(bounds) - 1)
    out = np.full(len(values) + len(number), end, np.int64)
    out[np.arange(len(values)) + np.repeat(number, np.diff(bounds))] = values
    return out, bounds + np.arange(len(bounds))


def write_ids(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None, text: str = "text") -> None:
    """Encode every text of ``docs`` and write the ids to ``folder``, in ascending order of ``doc_id``.

    ``end_id`` is appended to each document.  Null and empty texts have no
    other ids.  Documents without an id come first, and those that share one
    stand together, in an order that their texts fix.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]
    rows = docs.select("doc_id", F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    key = ordered.schema["doc_id"].dataType.simpleString()

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before, part_id = encoder(SparkFiles.get(name), kept=KEPT_STRETCHES), 0, TaskContext.get().partitionId()
        for part in parts:
            for first, last, ids in encode(part.column(1)):
                values, bounds = _with_ends(ids.values, ids.bounds, end_id)
                cuts = np.unique(np.concatenate(([0], np.searchsorted(bounds, np.arange(BLOCK_IDS, bounds[-1], BLOCK_IDS)), [last - first])))
                blocks = []
                for a, b in zip(cuts[:-1], cuts[1:]):
                    words, frames = simple8b.pack(values[bounds[a]: bounds[b]])
                    blocks.append((part.column(0).slice(first + a, b - a), bounds[a + 1: b + 1] - bounds[a], before + bounds[a], words.tobytes(), frames.tobytes()))
                before += int(bounds[-1])
                documents = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), part.column(0).slice(first, last - first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part_id] * len(blocks), pa.int32()), pa.array([int(b[2]) for b in blocks], pa.int64()), documents, pa.array([b[1] for b in blocks], pa.list_(pa.int64())), pa.array([b[3] for b in blocks]), pa.array([b[4] for b in blocks])],
                    names=["part", "before", "documents", "ends", "words", "frames"],
                )

    ordered.mapInArrow(run, f"part int, before bigint, documents array<{key}>, ends array<bigint>, words binary, frames binary").write.parquet(folder)


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    ``ids`` are little-endian unsigned 32-bit integers, as
    ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    blocks = spark.read.parquet(folder)
    sizes = blocks.groupBy("part").agg(F.max(F.col("before") + F.element_at("ends", -1)).alias("n")).orderBy("part").collect()  # a row for each task that wrote
    total, starts = 0, []
    for part, n in sizes:
        starts.append((part, total))
        total += n
    placed = blocks.join(F.broadcast(spark.createDataFrame(starts, "part int, part_start bigint")), "part")
    rows = placed.select((F.col("part_start") + F.col("before")).alias("start"), "documents", "ends", "words", "frames")
    key = blocks.schema["documents"].dataType.elementType.simpleString()

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(len(part)):
                start, documents, ends, words, frames = (c[i] for c in part.columns)
                bounds = np.concatenate(([0], ends.values.to_numpy()))
                ids = simple8b.unpack(np.frombuffer(words.as_py(), np.uint64), np.frombuffer(frames.as_py(), np.int32), int(bounds[-1])).astype("<u4")
                binary = pa.Array.from_buffers(pa.large_binary(), len(documents.values), [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([documents.values, pa.array(start.as_py() + bounds[:-1]), pa.array(np.diff(bounds)), binary], names=["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(run, f"doc_id {key}, start bigint, n_tokens bigint, ids binary")
