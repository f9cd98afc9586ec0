"""Audits of the star schema's modelling rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.plans.facts import PAGE_TYPES, step_number

MISSING = "(missing)"


def rows_per_user(facts: Mapping[str, DataFrame]) -> DataFrame:
    """``(fact, user_id, rows)``: each fact's row count per user id (partial-aggregated)."""
    out = None
    for name, fact in facts.items():
        counted = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("fact"), "user_id", "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def web_fact_rows_per_user(parsed: DataFrame) -> DataFrame:
    """``(fact, user_id, rows)`` for the page-view, session and funnel facts in one pass.

    Their row counts follow from the parsed events without building them:
    one page-view row per page event, one session row per (session, user),
    one funnel row per funnel step reached by a (session, user).  One scan
    and two partial-aggregated shuffles replace a scan per fact.
    """
    step = step_number(F.col("event_type"))
    per_session = parsed.groupBy("session_id", "user_id").agg(
        F.count_if(F.col("event_type").isin(PAGE_TYPES)).alias("views"),
        # One bit per funnel step reached (bit n for step n).
        F.coalesce(F.bit_or(F.pow(F.lit(2), step).cast("int")), F.lit(0)).alias("steps"),
    )
    per_user = per_session.groupBy("user_id").agg(
        F.sum("views").alias("fct_pageviews"),
        F.count(F.lit(1)).alias("fct_sessions"),
        F.sum(F.bit_count("steps")).alias("fct_purchase_funnels"),
    )
    return per_user.select(
        "user_id",
        F.expr("stack(3, 'fct_pageviews', fct_pageviews, 'fct_sessions', fct_sessions, "
               "'fct_purchase_funnels', fct_purchase_funnels) AS (fact, rows)"),
    ).where(F.col("rows") > 0).select("fact", "user_id", F.col("rows").cast("long").alias("rows"))


def audit_user_type_mix(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """Share of each fact's rows by the user type of their user id.

    ``per_user`` holds ``(fact, user_id, rows)`` (see :func:`rows_per_user`),
    so the join to the user dimension sees one row per (fact, user) and the
    unknown member never concentrates raw rows.  NULL or unmatched ids are
    ``(missing)``.
    """
    types = users.select("user_id", "user_type")
    joined = per_user.join(types, "user_id", "left")
    out = joined.groupBy("fact", F.coalesce(F.col("user_type"), F.lit(MISSING)).alias("user_type")).agg(
        F.sum("rows").cast("long").alias("row_count")
    )
    total = F.sum("row_count").over(Window.partitionBy("fact"))
    return out.select(
        "fact", "user_type", "row_count",
        F.try_divide(F.col("row_count").cast("double"), total.cast("double")).alias("row_share"),
    )


def audit_purchases_vs_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Purchase sessions beside orders created, per day; each side is counted on its
    own and the two daily tables are joined, so web rows never meet order rows."""
    web = (
        sessions.where(F.col("has_purchase") & F.col("started_date_key").isNotNull())
        .groupBy(F.col("started_date_key").alias("date_key"))
        .agg(F.count(F.lit(1)).alias("purchase_sessions"))
    )
    shop = (
        orders.where(F.col("created_date_key").isNotNull())
        .groupBy(F.col("created_date_key").alias("date_key"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return web.join(shop, "date_key", "full").select(
        F.col("date_key").cast("int").alias("date_key"),
        F.coalesce(F.col("purchase_sessions"), F.lit(0)).cast("long").alias("purchase_sessions"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
    )
