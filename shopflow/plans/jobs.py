"""Ready-to-run jobs: each takes a ``SparkSession`` and the folder holding the raw
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.sessions import sessionize
from shopflow.plans import attribution, audits, build, checks, customers, demand, dims, facts, history, kpis, loading, views
from shopflow.plans.intermediate import visitor_key
from shopflow.plans.models import ShopModels
from shopflow.sources.raw import RAW_SCHEMAS, read_raw
from shopflow.sources.sample import sample_rows
from shopflow.sources.tables import read_table, write_table
from shopflow.session import job_folder


def _m(spark: SparkSession, root: str) -> ShopModels:
    return ShopModels.at(spark, root)


def _with_stored_clicks(spark: SparkSession, root: str) -> ShopModels:
    """For checks, which read the click stream many times: its times are parsed once.

    Where a visitor was is left out; no check and no mart reads it.
    """
    m = _m(spark, root)
    clicks = m.stg_events.drop("ip_address", "city", "state", "postal_code")
    lean = ShopModels(m.raw, m.calendar_end, {"stg_events": clicks})
    return build.materialize_models(lean, job_folder(spark, "clicks"), ("stg_events",), compression="zstd")


# staging and intermediate models
def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stg_users


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stg_orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stg_order_items


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stg_products


def stg_inventory_items(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stg_inventory_items


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stg_events


def stg_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stg_distribution_centers


def int_events_uri_parsed(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).int_events_uri_parsed


def int_users_inferred_in_events(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).int_users_inferred_in_events


def int_users_inferred_in_orders(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).int_users_inferred_in_orders


# dimensions and facts
def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_users


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_products


def dim_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).dim_distribution_centers


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).fct_orders


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).fct_order_items


def fct_inventory_items(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).fct_inventory_items


def fct_pageviews(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).fct_pageviews


def fct_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).fct_sessions


def fct_purchase_funnels(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).fct_purchase_funnels


def inventory_snapshot_as_of(spark: SparkSession, root: str, as_of: str = "2023-01-01 00:00:00") -> DataFrame:
    return facts.inventory_snapshot_as_of(_m(spark, root).stg_inventory_items, as_of)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """A calendar over every day that the facts refer to."""
    m = _m(spark, root)
    return dims.dim_date_of(m.fct_orders, m.fct_order_items, m.fct_inventory_items, m.fct_pageviews, m.fct_sessions, m.fct_purchase_funnels)


# customers over time
def order_items_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with the customer's attributes as they were when the order was placed."""
    m = _m(spark, root)
    return history.order_items_at_purchase(m.stg_orders, m.stg_order_items, m.raw["user_history"])


def user_history_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The account history brought up to date with the current user export, stored for the next run."""
    raw, table = _m(spark, root).raw, f"{job_folder(spark, 'history')}/user_history"
    write_table(history.refreshed_history(raw["shop_users"], raw["user_history"]), table)
    return read_table(spark, table)


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer, over all accounts with the same email: orders and site visits side by side."""
    m = _m(spark, root)
    return customers.customer_profile(m.raw["shop_users"], m.fct_orders, m.fct_sessions)


def order_load_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders and lines loaded where valid, and the reasons why the others were set aside."""
    raw, folder = _m(spark, root).raw, job_folder(spark, "order-load")
    loading.load_orders(raw["shop_orders"], raw["order_items"], raw["inventory_items"], raw["products"], folder)
    return loading.rejections(loading.read_load(spark, folder))


# KPIs
def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return kpis.products_bought_together(_m(spark, root).fct_order_items)


def kpi_daily_sales_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_daily_sales_by_dimension(m.fct_order_items, m.dim_users, m.dim_products, m.dim_distribution_centers)


def kpi_repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    return customers.kpi_repeat_purchase_interval(_m(spark, root).fct_orders)


def kpi_acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_acquisition_cost(m.raw["marketing_spend"], m.fct_orders, m.dim_users)


def kpi_visits_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_visits_by_user_type(m.fct_sessions, m.dim_users)


def kpi_channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases credited to the traffic sources of the visits that led to them."""
    return attribution.kpi_channel_attribution(_m(spark, root).fct_sessions)


def product_stockouts(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a product was out of stock, with the page views it got meanwhile."""
    m = _m(spark, root)
    return demand.product_stockouts(m.stg_inventory_items, m.int_events_uri_parsed)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly unit sales per category for the next 13 weeks, with a backtest."""
    m = _m(spark, root)
    return demand.demand_forecast(m.fct_order_items, m.dim_products)


def kpi_gmv(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    return kpis.kpi_gmv(_m(spark, root).fct_order_items, grain)


def kpi_gmv_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Gross merchandise value per ISO week (``YYYY-Www``)."""
    return kpis.kpi_gmv(_m(spark, root).fct_order_items, "week")


def kpi_aov(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_aov(_m(spark, root).fct_orders)


def kpi_gross_profit(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_gross_profit(m.fct_order_items, m.dim_products)


def kpi_discount_rate(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_discount_rate(m.fct_order_items, m.dim_products)


def kpi_new_vs_repeat(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_new_vs_repeat(_m(spark, root).fct_orders)


def kpi_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_cohort_retention(_m(spark, root).fct_orders)


def kpi_ltv(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_ltv(_m(spark, root).fct_orders)


def kpi_rfm(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_rfm(_m(spark, root).fct_orders)


def kpi_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_channel_sales(m.fct_orders, m.dim_users)


def kpi_best_sellers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return kpis.kpi_best_sellers(_m(spark, root).fct_order_items, k)


def kpi_slow_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return kpis.kpi_slow_movers(_m(spark, root).fct_inventory_items, k)


def kpi_inventory_ageing(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_inventory_ageing(m.fct_inventory_items, m.dim_products)


def kpi_inventory_ageing_bands(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_inventory_ageing_bands(_m(spark, root).fct_inventory_items)


def kpi_inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_inventory_turnover(_m(spark, root).stg_inventory_items)


def kpi_cancel_return_rate(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_cancel_return_rate(_m(spark, root).fct_orders)


def kpi_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_lead_times(_m(spark, root).fct_orders)


def kpi_lead_times_approx(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_lead_times_approx(_m(spark, root).fct_orders)


def kpi_center_efficiency(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_center_efficiency(m.fct_order_items, m.dim_distribution_centers)


def kpi_active_users(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_active_users(_m(spark, root).int_events_uri_parsed)


def kpi_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_active_users_approx(_m(spark, root).int_events_uri_parsed)


def kpi_landing_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_landing_exit_pages(_m(spark, root).fct_pageviews)


def kpi_session_conversion(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_session_conversion(_m(spark, root).fct_sessions)


def kpi_funnel_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return kpis.kpi_funnel_dropoff(_m(spark, root).fct_purchase_funnels)


def kpi_product_view_ranking(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_product_view_ranking(m.int_events_uri_parsed, m.dim_products, k)


def kpi_category_view_to_sale(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return kpis.kpi_category_view_to_sale(m.int_events_uri_parsed, m.fct_order_items, m.dim_products)


def user_month_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpis.user_month_summary(_m(spark, root).fct_orders)


# audits
def audit_user_type_mix(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    orders = audits.rows_per_user({"fct_orders": m.fct_orders, "fct_order_items": m.fct_order_items})
    web = audits.web_fact_rows_per_user(m.int_events_uri_parsed)
    return audits.audit_user_type_mix(orders.unionByName(web), m.dim_users)


def audit_purchases_vs_orders(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return audits.audit_purchases_vs_orders(m.fct_sessions, m.fct_orders)


# web sessions rebuilt from time gaps
def sessionize_events(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per visitor (``u:<user>`` or ``a:<ip>|<browser>``) after a gap of more
    than ``gap_minutes``; the upstream session id is ignored."""
    keyed = _m(spark, root).stg_events.select("event_id", visitor_key().alias("visitor_key"), "created_at")
    out = sessionize(keyed, "visitor_key", "created_at", gap_seconds=gap_minutes * 60)
    return out.select("event_id", "visitor_key", "session_no", "session_start")


# raw sources
def csv_source_scan(spark: SparkSession, root: str) -> DataFrame:
    """The raw click stream exactly as delivered, columns chosen by name."""
    return read_raw(spark, root, "web_events")


def sample_session_starts(spark: SparkSession, root: str, n: int = 100, seed: int = 0) -> DataFrame:
    """A seeded sample of ``n`` logged-in session-start events, raw columns."""
    raw = read_raw(spark, root, "web_events")
    where = F.col("user_id").isNotNull() & (F.col("sequence_number") == 1)
    return sample_rows(raw, n, seed, key="id", where=where).select(*RAW_SCHEMAS["web_events"].names)


# data checks
_STAGING = {
    "stg_users", "stg_products", "stg_orders", "stg_distribution_centers",
    "stg_events", "stg_order_items", "stg_inventory_items",
}


def dq_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_not_null(_m(spark, root), _STAGING)


def dq_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_unique(_with_stored_clicks(spark, root))


def dq_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_accepted_values(_m(spark, root))


def dq_relationships(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_relationships(_with_stored_clicks(spark, root))


def dq_expression_is_true(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_expression_is_true(_m(spark, root))


def dq_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_unique_combination(_m(spark, root))


def dq_order_item_count(spark: SparkSession, root: str) -> DataFrame:
    return checks.dq_order_item_count(_m(spark, root))


def dq_suite_report(spark: SparkSession, root: str) -> DataFrame:
    """All declared checks, with the typed clicks and the marts built once and stored first,
    as after a build; other staging and intermediate models stay lazy views of the raw tables."""
    m = _with_stored_clicks(spark, root)
    stored = build.materialize_models(m, job_folder(spark, "checked_marts"), ShopModels.MARTS, compression="zstd")
    return checks.dq_suite_report(stored)


# stored builds
def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the ten marts into a new warehouse folder under the checkpoint root."""
    return build.build_star_schema(_m(spark, root), job_folder(spark, "star_schema"))


def table_materialize(spark: SparkSession, root: str) -> DataFrame:
    """``fct_orders`` written as a stored table partitioned by order month, read back."""
    orders = _m(spark, root).fct_orders
    month = (F.col("created_date_key") / 100).cast("int")
    return build.materialize_table(orders, f"{job_folder(spark, 'tables')}/fct_orders", {"order_month": month})


def view_materialize(spark: SparkSession, root: str) -> DataFrame:
    """Staging and parsed-event models as named views, with each view's row count."""
    return build.count_views(spark, views.define_views(spark, root))
