"""Customer attributes over time: keeping their history, and looking it up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.history import as_of, state_changes, with_new_ids

ATTRIBUTES = ("country", "state", "city", "traffic_source")


def order_items_at_purchase(orders: DataFrame, items: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with the customer's attributes as they were when the order was placed.

    Orders look up the history before they meet their lines, so each order is
    looked up once.  Orders without lines keep one row.
    """
    changes = state_changes(history.select("id", "user_id", "valid_from", "valid_to", *ATTRIBUTES), "user_id", "valid_from", "valid_to", "id")
    placed = as_of(orders.select("order_id", "user_id", "created_at"), changes, "user_id", "created_at")
    at_purchase = placed.select("order_id", "user_id", *[F.col(f"version.{a}").alias(f"user_{a}_at_purchase") for a in ATTRIBUTES])
    return at_purchase.join(items.select("order_item_id", "order_id", "sale_price"), "order_id", "left").select(
        "order_item_id", "order_id", "user_id", "sale_price", *[f"user_{a}_at_purchase" for a in ATTRIBUTES]
    )


def refreshed_history(users: DataFrame, history: DataFrame) -> DataFrame:
    """``history`` brought up to date with the current export of ``users``.

    Where an account's attributes differ from its current version (its open one
    that started last, then the highest id), that version is closed and a new
    one opened, both at the latest time that either table knows.  Everything
    else stays.  New ids follow the highest one.
    """
    latest = history.agg(F.max("valid_from").alias("t")).unionByName(users.agg(F.max("created_at").alias("t"))).agg(F.max("t"))
    now = latest.scalar()
    opened = history.where(F.col("valid_to").isNull())
    current = opened.groupBy("user_id").agg(F.max(F.struct("valid_from", "id", *ATTRIBUTES)).alias("current"))
    compared = users.select(F.col("id").alias("user_id"), *ATTRIBUTES).join(current, "user_id", "left")
    same = F.col("current").isNotNull()
    for a in ATTRIBUTES:
        same &= F.col(a).eqNullSafe(F.col(f"current.{a}"))
    changed = compared.where(~same)
    closed = changed.select(F.col("current.id").alias("id"), F.lit(True).alias("closes")).where(F.col("id").isNotNull())
    kept = history.join(closed, "id", "left").withColumn("valid_to", F.when(F.col("closes"), now).otherwise(F.col("valid_to")))
    highest = history.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new = with_new_ids(changed.select("user_id", *ATTRIBUTES), "id", highest)
    columns = ("id", "user_id", "valid_from", "valid_to", *ATTRIBUTES)
    return kept.select(*columns).unionByName(new.withColumns({"valid_from": now, "valid_to": F.lit(None).cast("timestamp_ntz")}).select(*columns))
