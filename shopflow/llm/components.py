"""Connected components of links, by joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shopflow.session import job_folder


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected to, as ``node`` and ``root``.

    Every turn hangs each node's larger neighbours, then its smaller ones, on
    its smallest; the number of turns grows with the logarithm of the longest
    chain.  Each turn is written to the shared folder, so a lost executor
    costs no more than the turn that runs.
    """
    spark, folder = links.sparkSession, job_folder(links.sparkSession, "components")
    edges, before, turn = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select(F.col("b"), F.col("b"))).distinct()
        before, turn = state, turn + 1
        both = edges.unionAll(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.col("u")).alias("m"))
        larger = edges.join(least, edges.b == least.u).select("a", F.col("m").alias("b"))  # a > b = u: a hangs on u's smallest
        hung = larger.unionAll(least.filter("u > m").select("u", "m")).distinct()
        lowest = hung.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        smaller = hung.join(lowest, hung.a == lowest.u).filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.unionAll(lowest.select("u", "m")).distinct()
