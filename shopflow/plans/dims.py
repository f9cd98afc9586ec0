"""Dimensions (rebuilt in full, no history)."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import date_key, iso_week_label, year_month
from shopflow.operators.members import with_inferred_members

CALENDAR_START = dt.date(2016, 1, 1)

# Japanese weekday names, Monday first.
JA_WEEKDAYS = ["月", "火", "水", "木", "金", "土", "日"]


def default_calendar_end(today: dt.date | None = None) -> dt.date:
    """31 December of the year after next (relative to ``today``)."""
    today = today or dt.date.today()
    return dt.date(today.year + 2, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date | None = None) -> DataFrame:
    """One row per calendar day from ``start`` through ``end`` inclusive."""
    return _calendar(spark.range(1).select(F.lit(start).alias("first"), F.lit(end or default_calendar_end()).alias("last")))


def dim_date_of(*facts: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last that any ``*_date_key`` column of ``facts`` holds."""
    spans = []
    for fact in facts:
        keys = [F.col(c) for c in fact.columns if c.endswith("_date_key")]
        spans.append(fact.agg(F.least(*[F.min(k) for k in keys], F.lit(None)).alias("first"), F.greatest(*[F.max(k) for k in keys], F.lit(None)).alias("last")))
    day = lambda key: F.make_date((key / 10000).cast("int"), (key / 100 % 100).cast("int"), (key % 100).cast("int"))
    return _calendar(reduce(DataFrame.unionByName, spans).agg(day(F.min("first")).alias("first"), day(F.max("last")).alias("last")).where("first is not null"))


def _calendar(span: DataFrame) -> DataFrame:
    """The days of one row's span, with their labels."""
    days = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("date"))
    d = F.col("date")
    iso_dow = F.pmod(F.dayofweek(d) + 5, 7)  # Monday 0 .. Sunday 6
    ja = F.element_at(F.array(*[F.lit(x) for x in JA_WEEKDAYS]), (iso_dow + 1).cast("int"))
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        iso_week_label(d).alias("iso_year_week"),
        year_month(d).alias("year_month"),
        F.date_format(d, "EEEE").alias("day_of_week_en"),
        ja.alias("day_of_week_ja"),
        (iso_dow >= 5).alias("is_weekend"),
    )


def dim_users(stg_users: DataFrame, *seen: DataFrame) -> DataFrame:
    """Registered users, inferred members referenced in ``seen`` tables, and unknown -1.

    ``seen`` are tables with a ``user_id`` column: the stored inferred-user
    states, or on a full build any tables whose non-NULL user ids they hold.
    """
    registered = stg_users.select(
        "user_id", "email_domain", "country", "traffic_source", "created_at",
        F.lit("registered").alias("user_type"),
    )
    return with_inferred_members(registered, list(seen), "user_id", "user_type")


def dim_products(stg_products: DataFrame) -> DataFrame:
    """The eight catalogue columns of the staged products."""
    return stg_products.select(
        "product_id", "department", "category", "brand", "sku",
        "retail_price", "product_cost", "distribution_center_id",
    )


def dim_distribution_centers(stg_centers: DataFrame) -> DataFrame:
    """Centre id and name; coordinates are dropped."""
    return stg_centers.select("product_distribution_center_id", "product_distribution_center_name")
