"""Staging and parsed-event models as SQL views over the raw files.

A view keeps its SQL text, not a plan, so every query lists the raw files
anew: files that a load adds show at once.  Nothing is stored.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopflow.plans.intermediate import DEPARTMENT_URI, PRODUCT_URI, UNKNOWN_USER
from shopflow.sources.raw import RAW_SCHEMAS

#: SQL of each view; ``{table}`` stands for a raw table with its declared columns.
VIEWS = {
    "stg_users": """
        SELECT id AS user_id, first_name, last_name, email, age, gender, country, state, city, traffic_source, created_at,
               get(split(email, '@'), 1) AS email_domain, substring_index(email, '@', 1) AS email_local
        FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY created_at DESC NULLS LAST, id DESC) AS place FROM {shop_users})
        WHERE place = 1""",
    "stg_orders": """
        SELECT order_id, user_id, status, gender, created_at, shipped_at, delivered_at, returned_at, num_of_item
        FROM {shop_orders} WHERE order_id IS NOT NULL""",
    "stg_order_items": """
        SELECT id AS order_item_id, order_id, product_id, inventory_item_id, status, created_at, shipped_at, delivered_at, returned_at, sale_price
        FROM {order_items}""",
    "stg_products": """
        SELECT id AS product_id, cost AS product_cost, category, brand, retail_price, department, sku, distribution_center_id
        FROM {products}""",
    "stg_inventory_items": """
        SELECT id AS inventory_item_id, product_id, created_at, sold_at, cost AS inventory_item_cost, product_category, product_name,
               product_brand, product_retail_price, product_department, product_sku, product_distribution_center_id
        FROM {inventory_items}""",
    # a time without an offset is UTC already
    "stg_events": """
        SELECT id AS event_id, user_id, sequence_number, session_id,
               timestampadd(MICROSECOND, unix_micros(CAST(created_at || if(substring(created_at, 20) RLIKE '[Z+-]', '', 'Z') AS TIMESTAMP)), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS created_at,
               ip_address, city, state, postal_code, browser AS browser_name, traffic_source, uri, event_type
        FROM {web_events}""",
    "stg_distribution_centers": """
        SELECT id AS product_distribution_center_id, name AS product_distribution_center_name, latitude, longitude
        FROM {distribution_centers}""",
    "int_events_uri_parsed": f"""
        SELECT * EXCEPT (user_id), coalesce(user_id, {UNKNOWN_USER}) AS user_id,
               regexp_extract(uri, r'{PRODUCT_URI}', 1) AS viewed_product_id,
               regexp_extract(uri, r'{DEPARTMENT_URI}', 1) AS viewed_department_gender,
               regexp_extract(uri, r'{DEPARTMENT_URI}', 2) AS viewed_category,
               regexp_extract(uri, r'{DEPARTMENT_URI}', 3) AS viewed_brand
        FROM stg_events""",
}


def define_views(spark: SparkSession, root: str) -> list[str]:
    """Define every view over the Parquet tables in ``root``; return their names."""
    path = root.rstrip("/").replace("`", "``")
    columns = {table: ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema) for table, schema in RAW_SCHEMAS.items()}
    tables = {table: f"(SELECT {columns[table]} FROM parquet.`{path}/{table}.parquet`)" for table in RAW_SCHEMAS}
    for name, sql in VIEWS.items():
        for table, source in tables.items():
            sql = sql.replace(f"{{{table}}}", source)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
    return list(VIEWS)
