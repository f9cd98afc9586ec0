"""Each operator applied to a folder of tables, with the parameters production uses.

``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality, toxic) are Parquet tables in
the folder.  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopflow.llm import alignment, backoff, decontaminate, hosts, jaccard, licences, quality, sentencepiece, surrogates, token_counts, token_files, toxicity
from shopflow.session import job_folder

SURROGATE_KEY = "SURROGATE_KEY"  # environment variable with the secret of the surrogates
TOKEN_COUNT_CACHE = "TOKEN_COUNT_CACHE"  # environment variable with the folder of counts that outlast a run
TOKEN_LIMIT = 512
DOCUMENT_END = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret, or a fixed one that protects nothing, for trial runs."""
    return os.environ.get(SURROGATE_KEY, "trial")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data, and how many were put in."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(), count="n_replaced")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block."""
    return hosts.judge(_table(spark, folder, "pages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, measured against documents labelled good."""
    return quality.quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter("quality = 1"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ids; the others are held out."""
    docs = _table(spark, folder, "documents")
    held_out = lambda: F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out()))
    scored = toxicity.toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as SentencePiece ids."""
    return sentencepiece.encode(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return licences.scan(_table(spark, folder, "documents"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return backoff.perplexity(_table(spark, folder, "documents"))


def token_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document.  The cache is this run's own unless TOKEN_COUNT_CACHE names a lasting shared folder."""
    cache = os.environ.get(TOKEN_COUNT_CACHE) or job_folder(spark, "token-counts")
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are."""
    target = f"{job_folder(spark, 'alignment')}/aligned"
    found = alignment.align(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found.select("doc_id", "n_a", "n_b", F.size("links").cast("bigint").alias("n_links"), "links", digest.alias("groups_sha256")).write.parquet(target)
    stored = spark.read.parquet(target)
    summed = alignment.link_sums(stored, alignment.link_counts(stored), ("doc_id", "n_a", "n_b", "n_links", "groups_sha256"))
    return summed.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")  # no token is empty, so each group ends in one link


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in the corpus's stream of token ids, as read back from the packed files."""
    target = f"{job_folder(spark, 'token-ids')}/ids"
    token_files.write_ids(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), target, end_id=DOCUMENT_END)
    return token_files.read_ids(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share 85 % of their four-word shingles."""
    return jaccard.near_copies(_table(spark, folder, "documents"), shingle_words=4, percent=85)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
