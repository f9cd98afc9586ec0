"""Which traffic sources lead to purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATH_HOURS = 720  # how long before a purchase a visit may lead to it


def kpi_channel_attribution(sessions: DataFrame, unknown_user: int = -1) -> DataFrame:
    """Purchases credited to channels: by the first visit of their path, by the last one, and in equal shares.

    A purchase's path is its own visit and the user's visits that started at
    most 720 hours before.  Visits are dealt out by user and stretch of 720
    hours, each also to the following stretch, so a path lies within one group
    and a very active user is spread over many tasks.  In each group a purchase
    opens at the beginning of its path and closes with its own visit; running
    sums over these marks give all paths' lengths and shares without forming
    pairs of visits.
    """
    length = F.expr(f"INTERVAL {PATH_HOURS} HOURS")
    stretch = F.floor(F.timestamp_diff("HOUR", F.to_timestamp_ntz(F.lit("0001-01-01 00:00:00")), F.col("started_at")) / PATH_HOURS)
    visits = sessions.where(F.col("user_id") != unknown_user).select(
        "user_id", "session_id", "started_at", "has_purchase", F.coalesce("traffic_source", F.lit("(unknown)")).alias("channel"), stretch.alias("own"))
    dealt = visits.withColumn("stretch", F.explode(F.array("own", F.col("own") + 1))).withColumn("buys", F.col("has_purchase") & (F.col("own") == F.col("stretch")))
    visit = F.struct(F.col("started_at").alias("at"), F.lit(1).alias("visits"), "session_id", F.lit(False).alias("opens"), "buys", "channel")
    opening = F.struct((F.col("started_at") - length).alias("at"), F.lit(0).alias("visits"), "session_id", F.lit(True).alias("opens"), F.lit(False).alias("buys"), F.lit(None).cast("string").alias("channel"))
    marks = dealt.select("user_id", "stretch", F.inline(F.when(F.col("buys"), F.array(opening, visit)).otherwise(F.array(visit))))

    group = Window.partitionBy("user_id", "stretch")
    order = ("at", "visits", "session_id")  # openings come before visits of the same time
    so_far = group.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    from_end = group.orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    placed = marks.withColumn("seen", F.sum("visits").over(so_far)).withColumn("next_channel", F.last("channel", ignorenulls=True).over(from_end))
    purchase = Window.partitionBy("user_id", "stretch", "session_id")
    ends = F.col("opens") | F.col("buys")
    path = F.max(F.when(F.col("buys"), F.col("seen"))).over(purchase) - F.max(F.when(F.col("opens"), F.col("seen"))).over(purchase)
    shares = placed.withColumn("share", F.when(ends, 1 / path).otherwise(0.0))

    opened = lambda value: F.sum(F.when(F.col("opens"), value).otherwise(0)).over(so_far)
    closed = lambda value: F.coalesce(F.sum(F.when(F.col("buys"), value).otherwise(0)).over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    credited = shares.withColumn("paths", opened(F.lit(1)) - closed(F.lit(1))).withColumn("shared", opened(F.col("share")) - closed(F.col("share")))
    count = lambda condition: F.when(condition, 1).otherwise(0)
    rows = credited.where(F.col("opens") | (F.col("paths") > 0)).select(
        F.when(F.col("opens"), F.col("next_channel")).otherwise(F.col("channel")).alias("channel"),
        count(F.col("opens")).alias("first_visit"), count(F.col("buys")).alias("last_visit"), F.when(F.col("opens"), 0.0).otherwise(F.col("shared")).alias("shared"))
    return rows.groupBy("channel").agg(*[F.sum(c).alias(c) for c in ("first_visit", "last_visit", "shared")])
