"""Gap-based sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.functions.time import epoch_seconds


def sessionize(
    df: DataFrame,
    visitor: str,
    ts: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Number each visitor's sessions: a row opens a session when it is the visitor's
    first or comes more than ``gap_seconds`` after the visitor's previous row.

    Adds ``session_no`` (1-based, in time order) and ``session_start`` (time of
    the session's first row).  Rows with equal times share a session; a row
    without a time keeps NULL in both.

    The scan runs in two levels so that no visitor has to fit in one task:
    rows are windowed within ``(visitor, time bucket)`` groups, each bucket is
    summarised to one row, a small window over a visitor's bucket summaries
    carries session counts and open-session start times across bucket edges,
    and the carry is joined back on ``(visitor, bucket)``.
    """
    gap_us = gap_seconds * 1_000_000
    bucket = "__bucket"
    rows = df.withColumn(bucket, F.floor(epoch_seconds(F.col(ts)) / F.lit(bucket_seconds)))

    local = Window.partitionBy(visitor, bucket).orderBy(ts)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(ts).over(local)
    local_start = prev.isNotNull() & (F.timestamp_diff("MICROSECOND", prev, F.col(ts)) > gap_us)
    rows = (
        rows.withColumn("__local_start", local_start)
        .withColumn("__local_starts", F.sum(F.col("__local_start").cast("long")).over(running))
        .withColumn("__last_local_start", F.max(F.when(F.col("__local_start"), F.col(ts))).over(running))
    )

    summary = rows.where(F.col(ts).isNotNull()).groupBy(visitor, bucket).agg(
        F.min(ts).alias("__first_ts"),
        F.max(ts).alias("__last_ts"),
        F.sum(F.col("__local_start").cast("long")).alias("__n_local"),
        F.max(F.when(F.col("__local_start"), F.col(ts))).alias("__max_local"),
    )
    across = Window.partitionBy(visitor).orderBy(bucket)
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("__last_ts").over(across)
    first_opens = prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("__first_ts")) > gap_us)
    summary = (
        summary.withColumn("__first_opens", first_opens)
        .withColumn("__bucket_starts", F.col("__n_local") + F.col("__first_opens").cast("long"))
        .withColumn(
            "__bucket_last_start",
            F.coalesce(F.col("__max_local"), F.when(F.col("__first_opens"), F.col("__first_ts"))),
        )
        .withColumn("__offset", F.coalesce(F.sum("__bucket_starts").over(before), F.lit(0)))
        .withColumn("__carried_start", F.last("__bucket_last_start", ignorenulls=True).over(before))
        .select(visitor, bucket, "__first_ts", "__first_opens", "__offset", "__carried_start")
    )

    # Left join: a row without a time has no bucket and gets no session, but
    # stays in the result.
    joined = rows.join(summary, [visitor, bucket], "left")
    session_no = (
        F.col("__offset") + F.col("__local_starts") + F.col("__first_opens").cast("long")
    ).cast("int")
    session_start = F.coalesce(
        F.col("__last_local_start"),
        F.when(F.col("__first_opens"), F.col("__first_ts")),
        F.col("__carried_start"),
    )
    return joined.select(
        *[c for c in df.columns], session_no.alias("session_no"), session_start.alias("session_start")
    )
