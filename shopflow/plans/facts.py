"""Facts.  No fact reads another fact or a dimension; keys are computed or copied."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.functions.columns import earliest_entry, latest_entry
from shopflow.functions.time import date_key, day_diff, second_diff

PAGE_TYPES = ["home", "department", "product"]
# Purchase-funnel steps in order; the step number is the position, from 1.
FUNNEL_STEPS = ["home", "department", "product", "cart", "purchase"]


def step_number(name):
    """Funnel step number (1..5) of an event type, NULL for other types."""
    expr = None
    for i, step in enumerate(FUNNEL_STEPS, start=1):
        expr = (F.when(name == step, F.lit(i)) if expr is None else expr.when(name == step, F.lit(i)))
    return expr


def fct_orders(orders: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per staged order with line totals, profit, lead days and status flags.

    Lines are joined to their stock units and summed per order *before* the
    join to orders, so only one row per order crosses the last shuffle.
    """
    # Grouped, the unit ids are known to be unique, so plans that need no cost drop the join.
    units = inventory.groupBy("inventory_item_id").agg(F.max("inventory_item_cost").alias("inventory_item_cost"))
    lines = items.select("order_id", "inventory_item_id", "sale_price").join(units, "inventory_item_id", "left")
    totals = lines.groupBy("order_id").agg(
        F.sum("sale_price").alias("__sale"), F.sum("inventory_item_cost").alias("__cost")
    )
    sale = F.coalesce(F.col("__sale"), F.lit(0.0))
    cost = F.coalesce(F.col("__cost"), F.lit(0.0))
    return orders.join(totals, "order_id", "left").select(
        "order_id",
        "user_id",
        date_key(F.col("created_at")).alias("created_date_key"),
        "status",
        "num_of_item",
        sale.alias("order_total_sale"),
        cost.alias("order_total_cost"),
        (sale - cost).alias("order_gross_profit"),
        day_diff(F.col("created_at"), F.col("shipped_at")).alias("ship_lead_days"),
        day_diff(F.col("created_at"), F.col("delivered_at")).alias("deliver_lead_days"),
        (F.col("status") == "Cancelled").alias("is_cancelled"),
        (F.col("status") == "Returned").alias("is_returned"),
    )


def fct_order_items(orders: DataFrame, items: DataFrame, inventory: DataFrame) -> DataFrame:
    """Order lines driven by orders: an order without lines keeps one placeholder row,
    a line without an order disappears; unit cost and centre come from the sold unit.

    Lines are joined to their units first and orders to the result, which
    gives the same rows as joining orders to lines and then to units, but
    keeps the placeholder rows of orders without lines (whose unit id is
    NULL) out of the unit join, where they would all hash to one partition.
    """
    o = orders.select("order_id", "user_id")
    lines = items.select(
        "order_item_id", "order_id", "product_id",
        F.col("inventory_item_id").alias("__unit"),
        "created_at", "shipped_at", "delivered_at", "sale_price",
    )
    # Grouped, the unit ids are known to be unique, so plans that need no unit column drop the join.
    units = inventory.groupBy("inventory_item_id").agg(
        F.max("product_distribution_center_id").alias("product_distribution_center_id"),
        F.max("inventory_item_cost").alias("inventory_item_cost"),
    )
    sold = lines.join(units, F.col("__unit") == units.inventory_item_id, "left")
    joined = o.join(sold, "order_id", "left")
    return joined.select(
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "inventory_item_id",
        "product_distribution_center_id",
        date_key(F.col("created_at")).alias("created_date_key"),
        "sale_price",
        "inventory_item_cost",
        date_key(F.col("shipped_at")).alias("shipped_date_key"),
        date_key(F.col("delivered_at")).alias("delivered_date_key"),
        (F.col("sale_price") - F.col("inventory_item_cost")).alias("gross_profit"),
        day_diff(F.col("created_at"), F.col("shipped_at")).alias("ship_lead_days"),
        day_diff(F.col("created_at"), F.col("delivered_at")).alias("deliver_lead_days"),
    )


def _stock_fact(units: DataFrame, sold_at, as_of) -> DataFrame:
    return units.select(
        "inventory_item_id",
        "product_id",
        "product_distribution_center_id",
        date_key(F.col("created_at")).alias("created_date_key"),
        "inventory_item_cost",
        date_key(sold_at).alias("sold_date_key"),
        day_diff(F.col("created_at"), F.coalesce(sold_at, as_of)).alias("days_in_stock"),
        sold_at.isNotNull().alias("is_sold"),
    )


def fct_inventory_items(inventory: DataFrame) -> DataFrame:
    """Stock units with days in stock to the sale, or to the data's own latest time.

    ``as_of`` (latest creation or sale over the whole table, never the wall
    clock) is a scalar subquery: one partial-aggregated pass, inlined as a
    literal, no join.
    """
    as_of = inventory.agg(F.greatest(F.max("created_at"), F.max("sold_at"))).scalar()
    return _stock_fact(inventory, F.col("sold_at"), as_of)


def inventory_snapshot_as_of(inventory: DataFrame, as_of: dt.datetime | str = "2023-01-01 00:00:00") -> DataFrame:
    """Stock units as they stood at ``as_of``: later arrivals dropped, later sales unsold."""
    moment = F.to_timestamp_ntz(F.lit(str(as_of)))
    sold = F.when(F.col("sold_at") <= moment, F.col("sold_at"))
    return _stock_fact(inventory.where(F.col("created_at") <= moment), sold, moment)


def fct_pageviews(parsed: DataFrame) -> DataFrame:
    """Page-view events with URI fields, landing flag (sequence 1) and exit flag.

    The exit is the session's highest sequence number among its page views.
    It is computed as a per-session aggregate joined back, rather than a
    window, so a very long session is pre-aggregated on the map side and its
    join partition can be split by adaptive skew handling.
    """
    views = parsed.where(F.col("event_type").isin(PAGE_TYPES))
    exits = views.groupBy("session_id").agg(F.max("sequence_number").alias("__exit_seq"))
    joined = views.join(exits.withColumnRenamed("session_id", "__sid"),
                        views.session_id.eqNullSafe(F.col("__sid")), "left")
    return joined.select(
        "event_id",
        "session_id",
        "user_id",
        date_key(F.col("created_at")).alias("created_date_key"),
        "created_at",
        "sequence_number",
        "event_type",
        "uri",
        "viewed_product_id",
        "viewed_department_gender",
        "viewed_category",
        "viewed_brand",
        (F.col("sequence_number") == 1).alias("is_landing"),
        (F.col("sequence_number") == F.col("__exit_seq")).alias("is_exit"),
    )


def session_partials(parsed: DataFrame) -> list:
    """Mergeable per-session aggregates (every one is a min, max, sum or count)."""
    ts, seq, eid, et = F.col("created_at"), F.col("sequence_number"), F.col("event_id"), F.col("event_type")
    return [
        F.min(ts).alias("started_at"),
        F.max(ts).alias("ended_at"),
        F.count(eid).alias("event_count"),
        F.count_if(et.isin(PAGE_TYPES)).alias("page_view_count"),
        F.count_if(et == "product").alias("__n_product"),
        F.count_if(et == "cart").alias("__n_cart"),
        F.count_if(et == "purchase").alias("__n_purchase"),
        F.count_if(et == "cancel").alias("__n_cancel"),
        earliest_entry(F.col("uri"), ts, seq, eid).alias("__landed"),
        latest_entry(F.col("uri"), ts, seq, eid).alias("__exited"),
        earliest_entry(F.col("traffic_source"), ts, seq, eid).alias("__source"),
        earliest_entry(F.col("browser_name"), ts, seq, eid).alias("__browser"),
    ]


def finish_sessions(partials: DataFrame) -> DataFrame:
    """Turn per-session partial aggregates into the session fact's columns."""
    has_product = F.col("__n_product") > 0
    has_cart = F.col("__n_cart") > 0
    has_purchase = F.col("__n_purchase") > 0
    has_cancel = F.col("__n_cancel") > 0
    outcome = (
        F.when(has_cancel, "cancelled")
        .when(has_purchase, "purchased")
        .when(has_cart, "cart_abandoned")
        .otherwise("browse_only")
    )
    return partials.select(
        "session_id",
        "user_id",
        "started_at",
        "ended_at",
        F.col("event_count").cast("long").alias("event_count"),
        F.col("page_view_count").cast("long").alias("page_view_count"),
        has_product.alias("has_product"),
        has_cart.alias("has_cart"),
        has_purchase.alias("has_purchase"),
        has_cancel.alias("has_cancel"),
        F.col("__landed.v").alias("landed_uri"),
        F.col("__exited.v").alias("exited_uri"),
        F.col("__source.v").alias("traffic_source"),
        F.col("__browser.v").alias("browser_name"),
        date_key(F.col("started_at")).alias("started_date_key"),
        second_diff(F.col("started_at"), F.col("ended_at")).cast("long").alias("session_duration_sec"),
        outcome.alias("session_outcome"),
    )


def fct_sessions(parsed: DataFrame) -> DataFrame:
    """One row per (session, user): span, counts, step flags, first/last attributes, outcome.

    First and last attributes are the value of the earliest (latest) row
    where the value is present, ties to the lower (higher) sequence number,
    then event id.  All aggregates are partial-aggregated before the shuffle.
    """
    partials = parsed.groupBy("session_id", "user_id").agg(*session_partials(parsed))
    return finish_sessions(partials)


def fct_purchase_funnels(parsed: DataFrame) -> DataFrame:
    """First arrival at each funnel step per (session, user), seconds from the
    session's first step, and whether the session never reached the next step.

    The per-session window runs over first-hit rows, at most five per user in
    a session, so its groups stay small however long the session is.
    """
    hits = (
        parsed.where(F.col("event_type").isin(FUNNEL_STEPS))
        .groupBy("session_id", "user_id", F.col("event_type").alias("step_name"))
        .agg(F.min("created_at").alias("reached_at"))
        .withColumn("step_no", step_number(F.col("step_name")))
    )
    session = Window.partitionBy("session_id")
    start = F.min("reached_at").over(session)
    reached = F.bit_or(F.expr("shiftleft(1, step_no)")).over(session)
    next_reached = reached.bitwiseAND(F.expr("shiftleft(1, step_no + 1)")) != 0
    dropped = F.when(F.col("step_no") == 5, F.lit(False)).otherwise(~next_reached)
    return hits.select(
        "session_id",
        "step_no",
        "user_id",
        date_key(F.col("reached_at")).alias("reached_date_key"),
        "step_name",
        "reached_at",
        second_diff(start, F.col("reached_at")).cast("long").alias("time_from_session_start_sec"),
        dropped.alias("dropped_here"),
    )
