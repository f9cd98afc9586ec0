"""The model graph over one set of raw tables.

Each property builds one model lazily from its inputs, so Python call order
expresses the dependencies and every model is a single Catalyst plan.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import dims, facts, intermediate, staging
from shopflow.sources.raw import RawTables


class ShopModels:
    """Staging, intermediate, dimension and fact models over ``RawTables``."""

    def __init__(self, raw: RawTables, calendar_end: dt.date | None = None, stored: dict[str, DataFrame] | None = None):
        self.raw = raw
        self.stored = stored or {}
        self.__dict__.update(self.stored)  # in place of the models' own plans
        self.spark: SparkSession = raw.spark
        self.calendar_end = calendar_end

    @classmethod
    def at(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "ShopModels":
        return cls(RawTables(spark, root, fmt))

    # staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw["shop_users"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["shop_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"])

    @cached_property
    def stg_inventory_items(self) -> DataFrame:
        return staging.stg_inventory_items(self.raw["inventory_items"])

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw["web_events"])

    @cached_property
    def stg_distribution_centers(self) -> DataFrame:
        return staging.stg_distribution_centers(self.raw["distribution_centers"])

    # intermediate
    @cached_property
    def int_events_uri_parsed(self) -> DataFrame:
        return intermediate.int_events_uri_parsed(self.stg_events)

    @cached_property
    def int_users_inferred_in_events(self) -> DataFrame:
        return intermediate.int_users_inferred_in_events(self.stg_events)

    @cached_property
    def int_users_inferred_in_orders(self) -> DataFrame:
        return intermediate.int_users_inferred_in_orders(self.stg_orders)

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.spark, end=self.calendar_end)

    @cached_property
    def dim_users(self) -> DataFrame:
        # On a full build the inferred-user tables hold exactly the non-NULL
        # user ids of staged events and orders; reading those ids directly
        # lets one aggregation decide membership.
        return dims.dim_users(self.stg_users, self.stg_events.select("user_id"), self.stg_orders.select("user_id"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return dims.dim_products(self.stg_products)

    @cached_property
    def dim_distribution_centers(self) -> DataFrame:
        return dims.dim_distribution_centers(self.stg_distribution_centers)

    # facts
    @cached_property
    def fct_orders(self) -> DataFrame:
        return facts.fct_orders(self.stg_orders, self.stg_order_items, self.stg_inventory_items)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return facts.fct_order_items(self.stg_orders, self.stg_order_items, self.stg_inventory_items)

    @cached_property
    def fct_inventory_items(self) -> DataFrame:
        return facts.fct_inventory_items(self.stg_inventory_items)

    @cached_property
    def fct_pageviews(self) -> DataFrame:
        return facts.fct_pageviews(self.int_events_uri_parsed)

    @cached_property
    def fct_sessions(self) -> DataFrame:
        return facts.fct_sessions(self.int_events_uri_parsed)

    @cached_property
    def fct_purchase_funnels(self) -> DataFrame:
        return facts.fct_purchase_funnels(self.int_events_uri_parsed)

    MARTS = (
        "dim_date", "dim_users", "dim_products", "dim_distribution_centers",
        "fct_orders", "fct_order_items", "fct_inventory_items",
        "fct_pageviews", "fct_sessions", "fct_purchase_funnels",
    )
    STAGING_VIEWS = (
        "stg_users", "stg_orders", "stg_order_items", "stg_products",
        "stg_inventory_items", "stg_events", "stg_distribution_centers", "int_events_uri_parsed",
    )

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
