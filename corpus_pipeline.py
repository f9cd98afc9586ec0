"""From raw documents to training ids: quality rules, near copies, benchmark passages, personal data, encoding.

Each stage takes what its predecessor kept.  ``run`` writes every stage's
result to the shared folder and reads it again, so a lost executor costs one
stage's work at most, and each stage can be inspected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.llm import jobs
from shopflow.llm.decontaminate import decontaminate
from shopflow.llm.jaccard import near_copies
from shopflow.llm.quality import quality
from shopflow.llm.sentencepiece import encode
from shopflow.llm.surrogates import replace_personal_data
from shopflow.session import job_folder


def _row(docs: DataFrame) -> DataFrame:
    """Whole rows under one name, beside the text, whatever other columns there are."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    return quality(_row(docs), trusted, keep=("row",)).filter("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id, or any if none has an id.

    Rows are told apart by numbers of their own, so ids may be missing or
    repeat.  Texts without words are no copies of each other and stay.
    """
    target = f"{job_folder(spark, 'numbered')}/rows"
    _row(docs).select("row", F.monotonically_increasing_id().alias("number")).write.parquet(target)
    rows = spark.read.parquet(target)
    classes = near_copies(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    first = rows.select("number", "row.doc_id").join(classes, "number").groupBy("component_id").agg(F.min(order)["number"].alias("number"))
    return rows.join(first, "number", "left_semi").select("row.*")


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return replace_personal_data(docs, jobs.surrogate_key())


def to_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as SentencePiece ids."""
    return encode(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark", cut_benchmark),
    ("personal data", replace_private),
    ("encoding", to_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    docs, target = spark.read.parquet(f"{folder}/documents.parquet"), job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
