"""Exact quantiles without collecting a column into one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Quantiles of the non-NULL values of ``column``, interpolated linearly between
    closest ranks (position ``p * (n - 1)`` in sorted order, 0-based).

    Equal values are counted first, so that a very frequent one is a single
    row.  The distinct values are range-partitioned and sorted across the
    cluster and checkpointed, which fixes the partitions.  The driver then
    receives only per-partition counts and the few values at the needed ranks.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    checkpoint_root(df.sparkSession)
    counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    ordered = counted.orderBy("v").checkpoint(eager=True).withColumn("part", F.spark_partition_id())
    starts, total = [], 0
    for part, n in ordered.groupBy("part").agg(F.sum("n")).orderBy("part").collect():
        starts.append((part, total, total + n))
        total += n
    if total == 0:
        return [None for _ in probs]

    positions = [p * (total - 1) for p in probs]
    ranks = {r for pos in positions for r in (math.floor(pos), math.ceil(pos))}
    at = {}
    for part, first, end in starts:
        inside = [r for r in ranks if first <= r < end]
        if not inside:
            continue
        upto = F.sum("n").over(Window.partitionBy("part").orderBy("v")) + first
        ends = ordered.where(F.col("part") == part).select("v", "n", upto.alias("upto"))
        wanted = F.explode(F.array(*[F.lit(r).cast("long") for r in inside])).alias("rank")
        held = ends.select("v", "n", "upto", wanted).where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("n")))
        at |= {r["rank"]: r["v"] for r in held.collect()}
    out = []
    for pos in positions:
        lo, hi = math.floor(pos), math.ceil(pos)
        out.append(at[lo] + (at[hi] - at[lo]) * (pos - lo))
    return out
