"""Quality rules: plain counts of a text, and how much its n-grams look like trusted text.

Every text's words and pairs of neighbouring words are hashed into a fixed number of buckets.
Two multinomials over the buckets are estimated: one from all texts, one from
a bounded set of trusted ones.  A text scores the mean log-likelihood ratio
of its n-grams, so long and short texts compare, and a fixed threshold decides.

Everything is built from SQL functions.  The two multinomials fit one row of
``BUCKETS`` numbers at any input size; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

BUCKETS = 10_000
MAX_TRUSTED = 20_000  # trusted texts used at most, those with the smallest id hashes
THRESHOLD = -0.25
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def computed_once(column: Column) -> Column:
    """The same values, marked so that no filter above gets a copy of the expression.

    Without the mark, filtering on a result would move the filter to the scan
    and repeat everything below it for each place where it is used.
    """
    return F.when(F.spark_partition_id() >= 0, column)


def _with_words(docs: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """``keep`` with the text, its words and the words' hashes."""
    rows = docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return rows.withColumn("hashes", computed_once(F.transform("words", lambda w: F.xxhash64(w))))


def _pair(hash: Column, position: Column) -> Column:
    """The word at ``position`` with the one behind it; the last word's pair ends in nothing."""
    return F.xxhash64(hash, F.get("hashes", position + 1))


def _bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text", max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """One row with ``ratios``: for each bucket the log of its share in trusted text over its share in all text.

    ``trusted`` holds doc_ids; at most ``max_trusted`` of them are used, which
    is also what bounds the broadcast.  Both shares are smoothed towards the
    corpus, so a bucket without trusted text has a finite ratio.
    """
    chosen = trusted.select(F.col("doc_id").alias("trusted_id")).filter("trusted_id is not null").distinct().orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted)
    hashed = _with_words(docs, text, [F.col("doc_id").alias("id")]).join(F.broadcast(chosen), F.col("id") == F.col("trusted_id"), "left")
    placed = hashed.select(F.col("trusted_id").isNotNull().cast("bigint").alias("good"), "hashes", F.posexplode("hashes").alias("position", "hash"))
    grams = F.explode(F.array(_bucket(F.col("hash")), _bucket(_pair(F.col("hash"), F.col("position")))))
    counts = placed.select("good", grams.alias("bucket")).groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("n"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0)
    table = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "good", "n"))).alias("t"), F.sum("good").alias("good"), F.sum("n").alias("n"))
    share = lambda b: (b["n"] + 1) / (F.col("n") + BUCKETS)
    return table.select(F.transform("t", lambda b: F.log((b["good"] + 10 * share(b) * BUCKETS / 100) / (F.col("good") + BUCKETS / 10) / share(b)).cast("float")).alias("ratios"))


def quality(docs: DataFrame, trusted: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), threshold: float = THRESHOLD, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """Counts, score and verdict of every text.

    Returns the columns ``keep`` with ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in 5-word windows that occur
    twice or more in the text), ``base_failed`` (under 10 words, or over 20 %
    repeated), ``score`` (mean log ratio, 0 without words) and ``kept``.  Null
    texts count as empty and fail; with no trusted text every score is near 0.
    """
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = _with_words(docs, text, [F.col(c).alias(n) for c, n in zip(keep, names)])
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    behind = lambda column, n: F.slice(column, n + 1, F.greatest(F.size(column) - n, F.lit(0)))
    rows = rows.withColumn("pairs", F.zip_with("hashes", behind("hashes", 1), lambda a, b: F.xxhash64(a, b)))
    # five words are two pairs and a word; what begins in the last four words is no window
    four = F.zip_with("pairs", behind("pairs", 2), lambda a, b: F.xxhash64(a, b))
    five = F.slice(F.zip_with(four, behind("hashes", 4), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(F.size("hashes") - 4, F.lit(0)))
    rows = rows.select(
        *names, "hashes", "pairs", F.size("hashes").cast("bigint").alias("n_words"), F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"), lines.alias("lines"), five.alias("windows"))
    rows = rows.select("*", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"), (F.size(F.array_distinct("windows")) < F.size("windows")).alias("repeats"))
    # windows that repeat lie side by side once sorted; each covers five words, less where the next one begins
    rows = rows.withColumn("sorted", F.when(F.col("repeats"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    again = F.flatten(F.filter(F.zip_with("sorted", behind("sorted", 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))), lambda i: i.isNotNull()))
    rows = rows.withColumn("at", F.sort_array(F.array_distinct(again)))
    covered = F.aggregate("at", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-5).alias("last")), lambda a, i: F.struct((a["n"] + F.least(F.lit(5), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    rows = rows.withColumn("n_repeat_words", computed_once(F.coalesce(covered, F.lit(0).cast("bigint"))))
    rows = rows.withColumn("ratios", log_ratios(docs, trusted, text, max_trusted).scalar())
    total = [F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get("ratios", _bucket(g))) for grams in ("hashes", "pairs")]
    rows = rows.withColumn("score", computed_once(F.when(F.col("n_words") > 0, (total[0] + total[1]) / (2 * F.col("n_words"))).otherwise(0.0)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "score", (~failed & (F.col("score") >= threshold)).alias("kept"))
