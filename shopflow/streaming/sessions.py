"""Visitor sessions cut at time gaps, kept current while events arrive as a stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.sessions import sessionize
from shopflow.plans.intermediate import visitor_key
from shopflow.plans.staging import stg_events
from shopflow.sources.tables import latest_version, read_table, stored_names, write_table
from shopflow.streaming.jobs import raw_event_stream

COLUMNS = ("visitor_key", "session_start", "session_end", "event_count", "has_purchase")


def sessions_of(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session of staged ``events``."""
    keyed = events.select(visitor_key().alias("visitor_key"), "created_at", (F.col("event_type") == "purchase").alias("buys"))
    return sessionize(keyed, "visitor_key", "created_at", gap_seconds=gap_minutes * 60).groupBy("visitor_key", "session_start").agg(
        F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("event_count"), F.coalesce(F.max("buys"), F.lit(False)).alias("has_purchase")
    )


def joined_sessions(sessions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of parts of the events, joined where no more than the gap lies between them.

    However events are divided, the sessions of the parts join up to the
    sessions of the whole, because both are chains of events without a gap.
    """
    order = Window.partitionBy("visitor_key").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.timestamp_diff("MICROSECOND", reached, F.col("session_start")) > gap_minutes * 60_000_000
    opens = F.col("session_start").isNotNull() & (reached.isNull() | gap)
    number = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sessions.withColumn("opens", opens.cast("int")).withColumn("number", number).groupBy("visitor_key", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("event_count").alias("event_count"), F.max("has_purchase").alias("has_purchase")
    ).select(*COLUMNS)


def stream_sessionize_events(spark: SparkSession, source: str, table: str, checkpoint: str, fmt: str = "parquet", max_files: int | None = None, gap_minutes: int = 30) -> DataFrame:
    """Process every event file now in ``source``; keep the sessions in ``table`` current.  Returns them.

    Each batch stores the sessions of its own events, under its number, so one
    that runs again after a failure replaces itself.  At the end of a run they
    are joined with the stored sessions: late events extend a session, open one,
    or close the gap between two, which then are one row.  Nothing depends on a
    watermark, and no state is held between batches.
    """
    def store(batch: DataFrame, number: int) -> None:
        write_table(sessions_of(batch, gap_minutes).select(*COLUMNS), f"{table}/batches/{number:012d}")

    events = stg_events(raw_event_stream(spark, source, fmt, max_files))
    query = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return _with_new_batches(spark, table, gap_minutes)


def _with_new_batches(spark: SparkSession, table: str, gap_minutes: int) -> DataFrame:
    """The stored sessions, after those of later batches were joined with them in a new version."""
    parts, last = [], -1
    if latest_version(spark, f"{table}/progress"):  # written last: which batches a version of the sessions holds
        last, version = read_table(spark, f"{table}/progress").first()
        parts.append(spark.read.parquet(version))
    new = [n for n in stored_names(spark, f"{table}/batches") if int(n) > last]
    if new:
        parts += [read_table(spark, f"{table}/batches/{n}") for n in new]
        version = write_table(joined_sessions(reduce(DataFrame.unionByName, parts), gap_minutes), f"{table}/sessions")
        write_table(spark.createDataFrame([(int(new[-1]), version)], "batch bigint, version string"), f"{table}/progress")
    return spark.read.parquet(version)
