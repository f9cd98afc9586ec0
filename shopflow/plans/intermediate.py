"""Intermediate models: parsed click events and inferred-user state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.operators.incremental import first_last_seen

UNKNOWN_USER = -1

# URI patterns of the shop site: product pages and department listings.
PRODUCT_URI = r"^/product/([0-9]+)"
DEPARTMENT_URI = r"^/department/([^/]+)/category/([^/]+)/brand/([^/]+)"


def int_events_uri_parsed(events: DataFrame) -> DataFrame:
    """Staged events with NULL users as -1 (moved last) and four URI fields.

    Matching is case-sensitive and anchored at the start only; percent
    escapes are not decoded.  A non-matching URI gives ``''``, a NULL URI
    gives NULL.
    """
    uri = F.col("uri")
    others = [c for c in events.columns if c != "user_id"]
    # Each pattern starts with a fixed prefix, so the regex runs only on URIs
    # that carry it; every other URI gives '' (and NULL stays NULL) as the
    # anchored pattern would.
    empty = F.when(uri.isNotNull(), F.lit(""))

    product = F.when(uri.startswith("/product/"), F.regexp_extract(uri, PRODUCT_URI, 1)).otherwise(empty)
    # When the department pattern matches, its three groups are exactly the
    # 3rd, 5th and 7th '/'-separated segments, so one match test and one split
    # replace three searches.
    is_department = uri.startswith("/department/") & uri.rlike(DEPARTMENT_URI)
    segments = F.split(uri, "/")

    def department(position: int):
        return F.when(is_department, F.get(segments, position)).otherwise(empty)

    return events.select(
        *others,
        F.coalesce(F.col("user_id"), F.lit(UNKNOWN_USER).cast("long")).alias("user_id"),
        product.alias("viewed_product_id"),
        department(2).alias("viewed_department_gender"),
        department(4).alias("viewed_category"),
        department(6).alias("viewed_brand"),
    )


def int_users_inferred_in_events(events: DataFrame) -> DataFrame:
    """First and last event time per logged-in user id (full build)."""
    return first_last_seen(events, "user_id", "created_at")


def int_users_inferred_in_orders(orders: DataFrame) -> DataFrame:
    """First and last order time per user id found in staged orders (full build)."""
    return first_last_seen(orders, "user_id", "created_at")


def visitor_key() -> Column:
    """Who a click came from: ``u:<user>``, or ``a:<ip>|<browser>`` if nobody was logged in."""
    anonymous = F.concat(F.lit("a:"), F.coalesce("ip_address", F.lit("")), F.lit("|"), F.coalesce("browser_name", F.lit("")))
    return F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))).otherwise(anonymous)
