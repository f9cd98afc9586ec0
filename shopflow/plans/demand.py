"""Demand: when products were out of stock, and how many units each category will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.history import as_of

WEEKS = 13  # of a forecast
MEMORY_WEEKS = 26  # weeks that a forecast looks back
HALF_LIFE = 8  # weeks after which a week counts half


def out_of_stock(inventory: DataFrame) -> DataFrame:
    """``(product_id, started_at, ended_at)``: periods without any unit of a product that was in stock before.

    A unit is in stock from its arrival up to its sale.  Stock levels are
    running sums within a product's month, on top of what earlier months left,
    so a product with very many units is spread over many tasks.
    """
    units = inventory.where(F.col("sold_at").isNull() | (F.col("sold_at") > F.col("created_at")))
    arrivals = units.select("product_id", F.col("created_at").alias("at"), F.lit(1).alias("change"))
    sales = units.where(F.col("sold_at").isNotNull()).select("product_id", F.col("sold_at").alias("at"), F.lit(-1).alias("change"))
    changes = arrivals.unionByName(sales).groupBy("product_id", "at").agg(F.sum("change").alias("change")).withColumn("month", F.date_trunc("month", "at"))

    months = Window.partitionBy("product_id").orderBy("month")
    carried = changes.groupBy("product_id", "month").agg(F.sum("change").alias("change"), F.min("at").alias("first")).select(
        "product_id", "month",
        F.coalesce(F.sum("change").over(months.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(months).alias("next_month"),
    )
    moments = Window.partitionBy("product_id", "month").orderBy("at")
    levels = changes.join(carried, ["product_id", "month"]).select(
        "product_id", F.col("at").alias("started_at"),
        F.coalesce(F.lead("at").over(moments), F.col("next_month")).alias("ended_at"),
        (F.col("before") + F.sum("change").over(moments.rowsBetween(Window.unboundedPreceding, 0))).alias("level"),
    )
    return levels.where(F.col("level") == 0).drop("level")


def product_stockouts(inventory: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Periods without stock, each with the views that the product's page got meanwhile."""
    periods = out_of_stock(inventory)
    viewed = parsed_events.where(F.col("event_type") == "product").select(F.col("viewed_product_id").try_cast("bigint").alias("product_id"), "created_at")
    views = viewed.groupBy("product_id", "created_at").agg(F.count(F.lit(1)).alias("n"))
    starts = periods.select("product_id", F.col("started_at").alias("at"), F.struct("started_at").alias("version"))
    ends = periods.where(F.col("ended_at").isNotNull()).select("product_id", F.col("ended_at").alias("at"), F.lit(None).cast(starts.schema["version"].dataType).alias("version"))
    missed = as_of(views, starts.unionByName(ends), "product_id", "created_at").where(F.col("version").isNotNull())
    counts = missed.groupBy("product_id", "version.started_at").agg(F.sum("n").alias("n"))
    return periods.join(counts, ["product_id", "started_at"], "left").select("product_id", "started_at", "ended_at", F.coalesce("n", F.lit(0)).alias("missed_views"))


def demand_forecast(items: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly units per category for the next 13 weeks, and the same forecast made 13 weeks earlier beside what was sold.

    A category is expected to go on selling the mean of its last 26 weeks, in
    which a week counts half as much as one 8 weeks later.  Weeks without
    sales count as 0, those before a category's first sale not at all.
    """
    day = F.to_date(F.col("created_date_key").cast("string"), "yyyyMMdd")
    sold = items.where(F.col("order_item_id").isNotNull()).groupBy("product_id", F.date_trunc("week", day).cast("date").alias("week")).agg(F.count(F.lit(1)).alias("units"))
    category = F.coalesce("category", F.lit("(unknown)")).alias("category")
    weekly = sold.join(products.select("product_id", "category"), "product_id", "left").groupBy(category, "week").agg(F.sum("units").alias("units"))

    last = weekly.agg(F.max("week")).scalar()
    runs = F.array(F.struct(F.lit("backtest").alias("run"), F.date_sub(last, 7 * WEEKS).alias("first")), F.struct(F.lit("forecast").alias("run"), last.alias("first")))
    known = weekly.select("category", "week", "units", F.inline(runs)).where(F.col("week") < F.col("first")).withColumn("age", F.datediff("first", "week") / 7)
    decay = 0.5 ** (1 / HALF_LIFE)
    weight = F.when(F.col("age") <= MEMORY_WEEKS, F.pow(F.lit(decay), F.col("age") - 1)).otherwise(0.0)
    weeks = F.least(F.max("age"), F.lit(MEMORY_WEEKS))
    level = F.sum(F.col("units") * weight) * (1 - decay) / (1 - F.pow(F.lit(decay), weeks))
    levels = known.groupBy("run", "category", "first").agg(level.alias("forecast_units"))
    ahead = levels.select("run", "category", F.explode(F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda k: F.date_add("first", 7 * k))).alias("week"), "forecast_units")
    actual = F.when(F.col("run") == "backtest", F.coalesce("units", F.lit(0)))
    return ahead.join(weekly, ["category", "week"], "left").select("run", "category", F.col("week").alias("week_start"), "forecast_units", actual.alias("actual_units"))
