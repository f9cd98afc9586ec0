"""Staging models: one per raw table; rename and type, no joins or aggregates
(except the per-email dedup of users)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import parse_utc_timestamp
from shopflow.operators.dedup import latest_per_key


def stg_users(raw: DataFrame) -> DataFrame:
    """Users keyed by ``user_id``, one per exact email value (NULL emails form one group).

    The newest account wins (NULL ``created_at`` counts as oldest), ties to
    the highest id.  ``email_local`` is the text before the first ``@`` (the
    whole email without one); ``email_domain`` the text after it up to any
    next ``@``, NULL without one.  No trimming or case folding.
    """
    email = F.col("email")
    at = F.locate("@", email)
    typed = raw.select(
        F.col("id").alias("user_id"),
        "first_name", "last_name", "email", "age", "gender", "country", "state", "city",
        "traffic_source", "created_at",
        F.when(at > 0, F.get(F.split(email, "@"), 1)).alias("email_domain"),
        F.when(at > 0, F.substring(email, F.lit(1), at - 1)).otherwise(email).alias("email_local"),
    )
    return latest_per_key(
        typed, ["email"], [F.col("created_at").desc_nulls_last(), F.col("user_id").desc()]
    )


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with a non-NULL ``order_id``; values unchanged."""
    return raw.where(F.col("order_id").isNotNull()).select(
        "order_id", "user_id", "status", "gender", "created_at",
        "shipped_at", "delivered_at", "returned_at", "num_of_item",
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines keyed by ``order_item_id``; the line's own user id is not carried."""
    return raw.select(
        F.col("id").alias("order_item_id"),
        "order_id", "product_id", "inventory_item_id", "status",
        "created_at", "shipped_at", "delivered_at", "returned_at", "sale_price",
    )


def stg_products(raw: DataFrame) -> DataFrame:
    """Product catalogue keyed by ``product_id``; the product name is not carried."""
    return raw.select(
        F.col("id").alias("product_id"),
        F.col("cost").alias("product_cost"),
        "category", "brand", "retail_price", "department", "sku", "distribution_center_id",
    )


def stg_inventory_items(raw: DataFrame) -> DataFrame:
    """Stock units keyed by ``inventory_item_id``; NULL ``sold_at`` means unsold."""
    return raw.select(
        F.col("id").alias("inventory_item_id"),
        "product_id", "created_at", "sold_at",
        F.col("cost").alias("inventory_item_cost"),
        "product_category", "product_name", "product_brand", "product_retail_price",
        "product_department", "product_sku", "product_distribution_center_id",
    )


def stg_events(raw: DataFrame) -> DataFrame:
    """Click events; the text event time becomes UTC ``timestamp_ntz``.

    Rows with a ``+09`` suffix are shop local time and lose nine hours; an
    invalid time fails the job.  Repeated rows and ids are kept.
    """
    return raw.select(
        F.col("id").alias("event_id"),
        "user_id", "sequence_number", "session_id",
        parse_utc_timestamp(F.col("created_at"), "web_events.created_at").alias("created_at"),
        "ip_address", "city", "state", "postal_code",
        F.col("browser").alias("browser_name"),
        "traffic_source", "uri", "event_type",
    )


def stg_distribution_centers(raw: DataFrame) -> DataFrame:
    """Distribution centres with id and name prefixed ``product_distribution_center_``."""
    return raw.select(
        F.col("id").alias("product_distribution_center_id"),
        F.col("name").alias("product_distribution_center_name"),
        "latitude", "longitude",
    )
