"""Token counts with a cache of digests, so that no text is ever tokenised twice.

The cache is a Parquet table of (content digest, tokenizer digest, count).  A
count needs only a join of the texts' digests with it.  Contents that miss are
reduced to one text per digest, encoded in batches, and appended; copies,
reruns and later corpora then cost a join.  The tokenizer's digest covers its
file and the library version, so a change of either starts afresh.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.llm.segments import encoder

CACHE = "content string, tokenizer string, n_tokens bigint"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(tokenizers.__version__.encode() + b"\0" + file.read()).hexdigest()


def _stored(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """The counts of one tokenizer; two runs that appended the same content agree, so one row each is kept."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], CACHE).select("content", "n_tokens")
    return spark.read.schema(CACHE).parquet(cache).filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of every text; null counts as empty.

    ``cache`` is a folder all executors share; it is made on first use and
    only ever appended to.  Texts are tokenised as the library does by
    default, without added special tokens, truncation or padding.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name, version = tokenizer_path.rsplit("/", 1)[-1], tokenizer_digest(tokenizer_path)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.sha2(content, 256).alias("content"), content.alias("text"))
    missing = texts.join(_stored(spark, cache, version), "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(SparkFiles.get(name))
        for part in parts:
            for first, last, ids in encode(part.column(1)):
                yield pa.RecordBatch.from_arrays([part.column(0).slice(first, last - first), pa.array([version] * (last - first), pa.string()), pa.array(np.diff(ids.bounds))], names=["content", "tokenizer", "n_tokens"])

    missing.mapInArrow(run, CACHE).write.mode("append").parquet(cache)
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], F.octet_length(content).cast("bigint").alias("n_bytes"), F.sha2(content, 256).alias("content"))
    return rows.join(_stored(spark, cache, version), "content").select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_bytes", "n_tokens")
