"""Small hand-made raw shop tables covering the modelling edge cases.

All names, addresses and events are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from shopflow.plans.models import ShopModels
from shopflow.sources.raw import RAW_SCHEMAS, RawTables


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


USERS = [
    # id, email, created_at
    (1, "a@x.test", "2023-01-01 00:00:00"),
    (2, "a@x.test", "2023-06-01 00:00:00"),
    (3, "noatsign", "2023-02-01 00:00:00"),
]

ORDERS = [
    # order_id, user_id, status, created, shipped, delivered, num_of_item
    (100, 1, "Complete", "2024-01-01 23:30:00", "2024-01-02 00:10:00", "2024-01-05 09:00:00", 2),
    (101, 2, "Cancelled", "2024-01-03 10:00:00", None, None, 1),
    (102, 9, "Returned", "2024-01-04 08:00:00", "2024-01-04 20:00:00", "2024-01-06 08:00:00", 1),
    (None, 3, "Processing", "2024-01-05 08:00:00", None, None, 1),
]

LINES = [
    # id, order_id, inventory_item_id, sale_price
    (1, 100, 500, 10.0),
    (2, 100, 501, 20.0),
    (3, 101, 999, 10.0),
    (4, 777, 502, 10.0),
]

UNITS = [
    # id, created_at, sold_at, cost
    (500, "2023-12-31 23:00:00", "2024-01-01 23:30:00", 4.0),
    (501, "2023-12-22 00:00:00", "2024-01-01 23:30:00", 8.0),
    (502, "2023-12-30 12:00:00", None, 5.0),
]

EVENTS = [
    # id, session, user, seq, time (2024-01-10), type, uri
    (1, "s1", 2, 1, "10:00:00.9", "home", "/"),
    (2, "s1", 2, 2, "10:00:01.1", "department", "/department/men/category/jeans/brand/acme"),
    (3, "s1", 2, 3, "10:01:00", "product", "/product/10"),
    (4, "s1", 2, 4, "10:02:00", "cart", "/cart"),
    (5, "s1", 2, 5, "10:03:00", "purchase", "/purchase"),
    (6, "s2", None, 1, "11:00:00", "home", None),
    (7, "s2", None, 2, "11:00:30", "product", "/product/20"),
    (8, "s2", None, 3, "11:01:00", "product", "/product/10"),
    (9, "s3", 7, 1, "12:00:00", "cancel", "/cancel"),
    (10, "s3", 7, 2, "12:00:20", "product", "/product/20"),
    (11, "s3", 7, 3, "12:00:50", "cart", "/cart"),
    (12, "s4", None, 1, "13:00:00", "product", "/product/10"),
    (13, "s4", 3, 2, "13:00:10", "cart", "/cart"),
]


def raw_tables(spark: SparkSession, events=EVENTS) -> dict:
    users = [
        (i, "First", "Last", e, 30, "F", "Tokyo", "Tokyo", "Japan", "Search", ts(c)) for i, e, c in USERS
    ]
    orders = [
        (o, u, s, "F", ts(c), None, ts(sh), ts(d), n) for o, u, s, c, sh, d, n in ORDERS
    ]
    created = {o: c for o, _, _, c, _, _, _ in ORDERS}
    lines = [
        (i, o, None, 10, u, "Complete", ts(created.get(o, "2024-01-01 00:00:00")), None, None, None, p)
        for i, o, u, p in LINES
    ]
    units = [
        (i, 10, ts(c), ts(s), cost, "Jeans", "Blue jeans", "Acme", 20.0, "Men", "SKU10", 1)
        for i, c, s, cost in UNITS
    ]
    products = [(10, 8.0, "Jeans", "Blue jeans", "Acme", 20.0, "Men", "SKU10", 1)]
    centers = [(1, "Centre one", 35.0, 139.0)]
    web = [
        (i, u, q, s, f"2024-01-10 {t}", "10.0.0.1", "Tokyo", "Tokyo", "100-0001", "Chrome", "Search", uri, et)
        for i, s, u, q, t, et, uri in events
    ]
    rows = {
        "shop_users": users, "shop_orders": orders, "order_items": lines, "inventory_items": units,
        "products": products, "distribution_centers": centers, "web_events": web,
    }
    return {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}


def models(spark: SparkSession, events=EVENTS) -> ShopModels:
    return ShopModels(RawTables(spark, "unused", overrides=raw_tables(spark, events)), calendar_end=dt.date(2029, 12, 31))
