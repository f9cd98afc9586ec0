"""The declared data checks of the staging, intermediate and mart models.

Checks are data (``CHECKS``); the runners fold them into as few passes as
possible: every not-null, accepted-values and row-rule check of one model is
one aggregation over it, each unique check counts one column, and all
relationship checks against one parent share one anti join.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.quality import (
    accepted_values,
    duplicate_combinations,
    duplicate_values,
    expression_failures,
    not_null_counts,
    orphan_counts,
    reconcile_counts,
)
from shopflow.plans.models import ShopModels


@dataclass(frozen=True)
class Check:
    model: str
    kind: str  # not_null, unique, accepted_values, relationships, expression_is_true, unique_combination
    column: str
    arg: object = None


def _u(model, *cols):
    out = []
    for c in cols:
        out += [Check(model, "unique", c), Check(model, "not_null", c)]
    return out


def _nn(model, *cols):
    return [Check(model, "not_null", c) for c in cols]


def _rel(model, column, parent):
    return [Check(model, "not_null", column), Check(model, "relationships", column, parent)]


ORDER_STATUSES = ["Processing", "Shipped", "Complete", "Cancelled", "Returned"]
USER_TYPES = ["registered", "inferred", "unknown"]
SESSION_OUTCOMES = ["browse_only", "cart_abandoned", "purchased", "cancelled"]
STEP_NUMBERS = [1, 2, 3, 4, 5]
STEP_NAMES = ["home", "department", "product", "cart", "purchase"]
PAGE_VIEW_TYPES = ["home", "department", "product"]

# Row-level rules: check name -> (model, SQL predicate).  NULL passes.
RULES = {
    "orders_cancel_flag": ("fct_orders", "is_cancelled = (status = 'Cancelled')"),
    "orders_return_flag": ("fct_orders", "is_returned = (status = 'Returned')"),
    "orders_min_items": ("fct_orders", "num_of_item >= 1"),
    "items_profit": ("fct_order_items", "gross_profit = sale_price - inventory_item_cost"),
    "stock_age": ("fct_inventory_items", "days_in_stock >= 0"),
    "funnel_no_final_drop": ("fct_purchase_funnels", "not (step_no = 5 and dropped_here)"),
    "funnel_step_name": (
        "fct_purchase_funnels",
        "step_no = case step_name when 'home' then 1 when 'department' then 2 when 'product' then 3 "
        "when 'cart' then 4 when 'purchase' then 5 end",
    ),
}

CENTER = "product_distribution_center_id"

CHECKS: list[Check] = [
    # staging
    *_u("stg_users", "user_id", "email"),
    *_u("stg_products", "product_id"),
    *_nn("stg_products", "product_cost", "retail_price", "department", "sku", "distribution_center_id"),
    *_u("stg_orders", "order_id"),
    *_nn("stg_orders", "user_id", "num_of_item", "status"),
    *_u("stg_distribution_centers", CENTER),
    *_nn("stg_distribution_centers", "product_distribution_center_name"),
    *_u("stg_events", "event_id"),
    *_nn("stg_events", "session_id", "sequence_number", "created_at"),
    *_u("stg_order_items", "order_item_id"),
    *_nn("stg_order_items", "order_id", "product_id", "inventory_item_id", "created_at", "sale_price"),
    *_u("stg_inventory_items", "inventory_item_id"),
    *_nn("stg_inventory_items", "product_id", "created_at", "inventory_item_cost", "product_retail_price",
         "product_department", "product_category", "product_sku", CENTER),
    # intermediate
    *_u("int_events_uri_parsed", "event_id"),
    *_nn("int_events_uri_parsed", "session_id", "user_id", "created_at", "sequence_number", "event_type"),
    *_u("int_users_inferred_in_events", "user_id"),
    *_nn("int_users_inferred_in_events", "first_seen_at", "last_seen_at"),
    *_u("int_users_inferred_in_orders", "user_id"),
    *_nn("int_users_inferred_in_orders", "first_seen_at", "last_seen_at"),
    # dimensions
    *_u("dim_users", "user_id"),
    Check("dim_users", "not_null", "user_type"),
    Check("dim_users", "accepted_values", "user_type", USER_TYPES),
    *_u("dim_products", "product_id"),
    *_rel("dim_products", "distribution_center_id", "dim_distribution_centers"),
    *_u("dim_distribution_centers", CENTER),
    *_nn("dim_distribution_centers", "product_distribution_center_name"),
    *_u("dim_date", "date_key"),
    # fct_orders
    Check("fct_orders", "expression_is_true", "orders_cancel_flag"),
    Check("fct_orders", "expression_is_true", "orders_return_flag"),
    *_u("fct_orders", "order_id"),
    *_rel("fct_orders", "user_id", "dim_users"),
    *_rel("fct_orders", "created_date_key", "dim_date"),
    Check("fct_orders", "not_null", "num_of_item"),
    Check("fct_orders", "expression_is_true", "orders_min_items"),
    Check("fct_orders", "not_null", "status"),
    Check("fct_orders", "accepted_values", "status", ORDER_STATUSES),
    *_nn("fct_orders", "is_cancelled", "is_returned"),
    # fct_order_items
    Check("fct_order_items", "expression_is_true", "items_profit"),
    *_u("fct_order_items", "order_item_id"),
    Check("fct_order_items", "not_null", "order_id"),
    *_rel("fct_order_items", "user_id", "dim_users"),
    *_rel("fct_order_items", "product_id", "dim_products"),
    Check("fct_order_items", "not_null", "inventory_item_id"),
    *_rel("fct_order_items", CENTER, "dim_distribution_centers"),
    *_rel("fct_order_items", "created_date_key", "dim_date"),
    Check("fct_order_items", "relationships", "shipped_date_key", "dim_date"),
    Check("fct_order_items", "relationships", "delivered_date_key", "dim_date"),
    *_nn("fct_order_items", "sale_price", "inventory_item_cost", "gross_profit"),
    # fct_sessions
    Check("fct_sessions", "unique_combination", "session_id,user_id", ["session_id", "user_id"]),
    *_u("fct_sessions", "session_id"),
    *_rel("fct_sessions", "user_id", "dim_users"),
    *_nn("fct_sessions", "started_at", "ended_at"),
    *_rel("fct_sessions", "started_date_key", "dim_date"),
    *_nn("fct_sessions", "session_duration_sec", "event_count", "page_view_count",
         "has_product", "has_cart", "has_purchase", "has_cancel", "session_outcome"),
    Check("fct_sessions", "accepted_values", "session_outcome", SESSION_OUTCOMES),
    # fct_inventory_items
    Check("fct_inventory_items", "expression_is_true", "stock_age"),
    *_u("fct_inventory_items", "inventory_item_id"),
    *_rel("fct_inventory_items", "product_id", "dim_products"),
    *_rel("fct_inventory_items", CENTER, "dim_distribution_centers"),
    *_rel("fct_inventory_items", "created_date_key", "dim_date"),
    Check("fct_inventory_items", "relationships", "sold_date_key", "dim_date"),
    *_nn("fct_inventory_items", "inventory_item_cost", "days_in_stock", "is_sold"),
    # fct_purchase_funnels
    Check("fct_purchase_funnels", "unique_combination", "session_id,step_no", ["session_id", "step_no"]),
    Check("fct_purchase_funnels", "expression_is_true", "funnel_no_final_drop"),
    Check("fct_purchase_funnels", "expression_is_true", "funnel_step_name"),
    Check("fct_purchase_funnels", "not_null", "session_id"),
    Check("fct_purchase_funnels", "not_null", "step_no"),
    Check("fct_purchase_funnels", "accepted_values", "step_no", STEP_NUMBERS),
    Check("fct_purchase_funnels", "not_null", "step_name"),
    Check("fct_purchase_funnels", "accepted_values", "step_name", STEP_NAMES),
    *_rel("fct_purchase_funnels", "user_id", "dim_users"),
    Check("fct_purchase_funnels", "not_null", "reached_at"),
    *_rel("fct_purchase_funnels", "reached_date_key", "dim_date"),
    *_nn("fct_purchase_funnels", "time_from_session_start_sec", "dropped_here"),
    # fct_pageviews
    *_u("fct_pageviews", "event_id"),
    Check("fct_pageviews", "not_null", "session_id"),
    *_rel("fct_pageviews", "user_id", "dim_users"),
    Check("fct_pageviews", "not_null", "created_at"),
    *_rel("fct_pageviews", "created_date_key", "dim_date"),
    Check("fct_pageviews", "not_null", "sequence_number"),
    Check("fct_pageviews", "not_null", "event_type"),
    Check("fct_pageviews", "accepted_values", "event_type", PAGE_VIEW_TYPES),
    *_nn("fct_pageviews", "is_landing", "is_exit"),
]

# The one hand-written check: declared item count against the line fact.
ORDER_ITEM_COUNT_CHECK = "assert_fct_orders_num_of_item_matches_items"

# No model has more rows than these tables together.
COUNTED_TABLES = ("shop_users", "shop_orders", "order_items", "products", "inventory_items", "web_events")
VALUES_PER_TASK = 2_000_000  # of a column declared unique

PARENT_KEYS = {
    "dim_users": "user_id",
    "dim_products": "product_id",
    "dim_distribution_centers": CENTER,
    "dim_date": "date_key",
}


def _of(kind: str, models: set[str] | None = None) -> list[Check]:
    return [c for c in CHECKS if c.kind == kind and (models is None or c.model in models)]


def dq_not_null(m: ShopModels, models: set[str] | None = None) -> DataFrame:
    """``(model, column_name, failures)``: NULL count for each declared not-null column."""
    by_model: dict[str, list[str]] = defaultdict(list)
    for c in _of("not_null", models):
        by_model[c.model].append(c.column)
    parts = [not_null_counts(m.model(model), model, cols) for model, cols in by_model.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "column_name", F.col("failures").cast("long"))


def dq_unique(m: ShopModels, models: set[str] | None = None) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for repeated values of declared unique columns."""
    by_model: dict[str, list[str]] = defaultdict(list)
    for c in _of("unique", models):
        by_model[c.model].append(c.column)
    rows = sum(m.raw[table].count() for table in COUNTED_TABLES)  # Parquet footers answer this
    return duplicate_values([(model, m.model(model), cols) for model, cols in by_model.items()], 1 + rows // VALUES_PER_TASK)


def dq_accepted_values(m: ShopModels) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for values outside the declared lists."""
    specs = [(c.model, m.model(c.model), c.column, c.arg) for c in _of("accepted_values")]
    return accepted_values(specs)


def dq_relationships(m: ShopModels) -> DataFrame:
    """``(model, column_name, parent, failures)`` for each declared foreign key (19 rows)."""
    by_model: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for c in _of("relationships"):
        by_model[c.model].append((c.column, c.arg))
    parents = {name: (m.model(name), key) for name, key in PARENT_KEYS.items()}
    return orphan_counts(m.spark, [(model, m.model(model), fks) for model, fks in by_model.items()], parents)


def dq_expression_is_true(m: ShopModels) -> DataFrame:
    """``(model, check_name, failures)`` for each declared row rule (7 rows)."""
    by_model: dict[str, dict] = defaultdict(dict)
    for name, (model, predicate) in RULES.items():
        by_model[model][name] = F.expr(predicate)
    parts = [expression_failures(m.model(model), model, rules) for model, rules in by_model.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", "check_name", F.col("failures").cast("long"))


def dq_unique_combination(m: ShopModels) -> DataFrame:
    """``(model, session_id, other_key, occurrences)`` for repeated composite keys."""
    out = None
    for c in _of("unique_combination"):
        first, other = c.arg
        part = duplicate_combinations(m.model(c.model), [first, other]).select(
            F.lit(c.model).alias("model"),
            F.col(first).alias("session_id"),
            F.col(other).cast("string").alias("other_key"),
            "occurrences",
        )
        out = part if out is None else out.unionByName(part)
    return out


def dq_order_item_count(m: ShopModels) -> DataFrame:
    """Orders whose declared item count differs from their line count in the line fact."""
    diff = reconcile_counts(m.fct_orders, m.fct_order_items, "order_id", "num_of_item", "order_item_id")
    return diff.select(
        "order_id",
        F.col("num_of_item").alias("num_of_item_in_orders"),
        F.col("__actual").alias("actual_items"),
    )


def dq_suite_report(m: ShopModels) -> DataFrame:
    """Every declared check with its failing-row count: ``(model, check, column_name, failures, passed)``.

    ``failures`` counts what each check reports: NULL rows, rows breaking a
    rule, orphan child rows, and distinct repeated or unaccepted values (or
    combinations), so zero always means the check passes.  The check kinds
    run as concurrent Spark jobs, each reduced to one row per check.
    """
    spark = m.spark
    parts = []

    nn = dq_not_null(m).select("model", F.lit("not_null").alias("check"), "column_name", "failures")
    parts.append(nn)

    dup = dq_unique(m).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("__n"))
    declared_unique = spark.createDataFrame(
        [(c.model, c.column) for c in _of("unique")], "model string, column_name string"
    )
    parts.append(
        declared_unique.join(dup, ["model", "column_name"], "left").select(
            "model", F.lit("unique").alias("check"), "column_name",
            F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("failures"),
        )
    )

    bad = dq_accepted_values(m).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("__n"))
    declared_values = spark.createDataFrame(
        [(c.model, c.column) for c in _of("accepted_values")], "model string, column_name string"
    )
    parts.append(
        declared_values.join(bad, ["model", "column_name"], "left").select(
            "model", F.lit("accepted_values").alias("check"), "column_name",
            F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("failures"),
        )
    )

    parts.append(
        dq_relationships(m).select(
            "model", F.lit("relationships").alias("check"), "column_name", "failures"
        )
    )
    parts.append(
        dq_expression_is_true(m).select(
            "model", F.lit("expression_is_true").alias("check"), F.col("check_name").alias("column_name"), "failures"
        )
    )

    combos = dq_unique_combination(m).groupBy("model").agg(F.count(F.lit(1)).alias("__n"))
    declared_combos = spark.createDataFrame(
        [(c.model, c.column) for c in _of("unique_combination")], "model string, column_name string"
    )
    parts.append(
        declared_combos.join(combos, "model", "left").select(
            "model", F.lit("unique_combination").alias("check"), "column_name",
            F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias("failures"),
        )
    )

    singular = dq_order_item_count(m).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("fct_orders").alias("model"), F.lit(ORDER_ITEM_COUNT_CHECK).alias("check"),
        F.lit("num_of_item").alias("column_name"), F.col("failures").cast("long"),
    )
    parts.append(singular)

    # Each part is already reduced to one row per declared check (161 rows in
    # all), so the kinds run as concurrent Spark jobs and only those summary
    # rows reach the driver.
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        rows = [tuple(r) for part in pool.map(lambda df: df.collect(), parts) for r in part]
    report = spark.createDataFrame(rows, "model string, check string, column_name string, failures bigint")
    return report.withColumn("passed", F.col("failures") == 0)
