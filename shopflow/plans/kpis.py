"""KPIs for the five dashboard themes: sales, customers, stock, operations, web.

Ratios use ``try_divide`` (NULL instead of an error on a zero denominator)
and every ranking breaks ties on an id.  Facts are aggregated to one row per
key before they meet a dimension, so a hot key (a best-selling product, the
unknown user) never concentrates raw rows in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import date_key, iso_week_label, year_month, year_month_day
from shopflow.operators.quantiles import exact_quantiles
from shopflow.plans.intermediate import UNKNOWN_USER
from shopflow.session import checkpoint_root

UNKNOWN_CHANNEL = "(unknown)"
UNKNOWN_PARTS = 256  # in which visits of the unknown user meet the user dimension


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def _created_date(date_key_col: str):
    """The calendar date of a ``yyyymmdd`` key, by arithmetic rather than text parsing."""
    k = F.col(date_key_col)
    return F.make_date((k / 10000).cast("int"), (k / 100 % 100).cast("int"), (k % 100).cast("int"))


def _month_of_key(date_key_col: str):
    """``yyyy-MM`` of a ``yyyymmdd`` key; NULL stays NULL."""
    k = F.col(date_key_col)
    return F.when(k.isNotNull(), F.format_string("%04d-%02d", (k / 10000).cast("int"), (k / 100 % 100).cast("int")))


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Number the (at most k) rows of ``top`` 1..k; the window sees only those rows."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --- sales -----------------------------------------------------------------

def kpi_gmv(order_items: DataFrame, grain: str = "month") -> DataFrame:
    """Sum of line sale prices per calendar month (``yyyy-MM``) or ISO week (``YYYY-Www``)."""
    lines = order_items.where(F.col("order_item_id").isNotNull())
    day = _created_date("created_date_key")
    if grain == "month":
        period = year_month(day)
    elif grain == "week":
        period = iso_week_label(day)
    else:
        raise ValueError("grain must be 'month' or 'week'")
    return lines.groupBy(period.alias("period")).agg(
        F.sum("sale_price").alias("gmv"), F.count(F.lit(1)).alias("lines")
    )


def kpi_aov(orders: DataFrame) -> DataFrame:
    """Orders, revenue and revenue per order by month of order creation."""
    return (
        orders.groupBy(_month_of_key("created_date_key").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total_sale").alias("revenue"))
        .withColumn("aov", _ratio(F.col("revenue"), F.col("orders")))
    )


def kpi_gross_profit(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin rolled up brand → category → department → total.

    ``level`` 0 is (department, category, brand), 1 drops brand, 2 drops
    category, 3 is the grand total.  Lines are summed per product first, so
    the join to the catalogue sees one row per product.
    """
    per_product = (
        order_items.where(F.col("gross_profit").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("sale_price").alias("revenue"), F.sum("inventory_item_cost").alias("cost"))
    )
    catalogue = products.select("product_id", "department", "category", "brand")
    joined = per_product.join(catalogue, "product_id", "left")
    rolled = joined.rollup("department", "category", "brand").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.grouping_id().alias("__gid"),
    )
    level = (
        F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3)
    )
    profit = F.col("revenue") - F.col("cost")
    return rolled.select(
        level.cast("int").alias("level"),
        "department",
        "category",
        "brand",
        "revenue",
        "cost",
        profit.alias("gross_profit"),
        F.when(F.col("revenue") != 0, _ratio(profit, F.col("revenue"))).alias("margin"),
    )


def kpi_discount_rate(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """``1 - sold value / list value`` of the lines sold, per product category."""
    per_product = (
        order_items.where(F.col("order_item_id").isNotNull() & F.col("sale_price").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("sale_price").alias("sales"), F.count(F.lit(1)).alias("lines"))
    )
    joined = per_product.join(products.select("product_id", "category", "retail_price"), "product_id", "inner")
    out = joined.groupBy("category").agg(
        F.sum("sales").alias("sales"),
        F.sum(F.col("retail_price") * F.col("lines")).alias("list_value"),
    )
    return out.withColumn(
        "discount_rate",
        F.when(F.col("list_value") != 0, 1 - _ratio(F.col("sales"), F.col("list_value"))),
    )


# --- customers -------------------------------------------------------------

def _buyer_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("user_id").isNotNull())


def kpi_new_vs_repeat(orders: DataFrame) -> DataFrame:
    """Per month: distinct first-time and repeat buyers and their revenue.

    Orders are reduced to one row per (user, month) first; the per-user
    window then holds at most one row per calendar month of that user.
    Orders without a creation time belong to no month and are left out.
    """
    dated = _buyer_orders(orders).where(F.col("created_date_key").isNotNull())
    per_month = dated.groupBy("user_id", _month_of_key("created_date_key").alias("year_month")).agg(
        F.sum("order_total_sale").alias("revenue")
    )
    first = F.min("year_month").over(Window.partitionBy("user_id"))
    tagged = per_month.withColumn("__new", F.col("year_month") == first)
    return tagged.groupBy("year_month").agg(
        F.count_if(F.col("__new")).alias("new_buyers"),
        F.count_if(~F.col("__new")).alias("repeat_buyers"),
        F.coalesce(F.sum(F.when(F.col("__new"), F.col("revenue"))), F.lit(0.0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~F.col("__new"), F.col("revenue"))), F.lit(0.0)).alias("repeat_revenue"),
    )


def kpi_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort ordering again ``months_since`` months later."""
    k = F.col("created_date_key")
    month_index = ((k / 10000).cast("int") * 12 + (k / 100 % 100).cast("int") - 1)
    dated = _buyer_orders(orders).where(k.isNotNull())
    active = dated.select("user_id", month_index.alias("m")).distinct()
    cohort = F.min("m").over(Window.partitionBy("user_id"))
    per_user = active.withColumn("__cohort", cohort)
    counts = per_user.groupBy("__cohort", (F.col("m") - F.col("__cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("__cohort"))
    label = F.format_string("%04d-%02d", F.floor(F.col("__cohort") / 12).cast("int"),
                            (F.pmod(F.col("__cohort"), F.lit(12)) + 1).cast("int"))
    return counts.select(
        label.alias("cohort_month"),
        F.col("months_since").cast("int").alias("months_since"),
        size.alias("cohort_size"),
        "buyers",
        _ratio(F.col("buyers"), size).alias("retention"),
    )


def kpi_ltv(orders: DataFrame) -> DataFrame:
    """Orders, revenue, profit and first/last order day per customer."""
    return _buyer_orders(orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total_sale").alias("revenue"),
        F.sum("order_gross_profit").alias("gross_profit"),
        F.min("created_date_key").alias("first_order_date_key"),
        F.max("created_date_key").alias("last_order_date_key"),
    )


def kpi_rfm(orders: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1..5 against the
    exact 20/40/60/80th percentiles (linear between closest ranks) over all customers.  A customer without any
    dated order has no recency and no score for it."""
    buyers = _buyer_orders(orders)
    reference_day = orders.agg(F.max(_created_date("created_date_key"))).scalar()
    per_user = buyers.groupBy("user_id").agg(
        F.max(_created_date("created_date_key")).alias("__last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_total_sale").alias("monetary"),
    ).select(
        "user_id",
        F.datediff(reference_day, F.col("__last")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    # The per-customer table feeds the cut points and the scores; checkpoint it
    # once (in the shared checkpoint folder) instead of rebuilding the order
    # pipeline for each use.
    checkpoint_root(orders.sparkSession)
    per_user = per_user.checkpoint(eager=True)
    probs = [0.2, 0.4, 0.6, 0.8]
    # Recency and frequency take few distinct values, so Spark's exact
    # ``percentile`` (a value -> count map) stays small; monetary values are
    # nearly all distinct and go through the distributed exact quantile.
    small = per_user.agg(
        F.percentile(F.col("recency_days"), probs).alias("r"),
        F.percentile(F.col("frequency"), probs).alias("f"),
    ).first()
    cuts = {
        "recency_days": list(small["r"] or [None] * 4),
        "frequency": list(small["f"] or [None] * 4),
        "monetary": exact_quantiles(per_user, "monetary", probs),
    }

    def below(measure: str):
        total = F.lit(0)
        for cut in cuts[measure]:
            if cut is not None:
                total = total + F.when(F.col(measure) > F.lit(cut), 1).otherwise(0)
        return total

    return per_user.select(
        "user_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        F.when(F.col("recency_days").isNotNull(), 5 - below("recency_days")).cast("int").alias("r_score"),
        (1 + below("frequency")).cast("int").alias("f_score"),
        (1 + below("monetary")).cast("int").alias("m_score"),
    )


def kpi_channel_sales(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Buyers, orders and revenue by the customer's acquisition channel.

    Orders are summed per user first; the dimension join then matches one
    row per user, and buyers are a plain count of users.
    """
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total_sale").alias("revenue")
    )
    registered = users.where(F.col("user_type") == "registered").select("user_id", "traffic_source")
    joined = per_user.join(registered, "user_id", "left")
    channel = F.coalesce(F.col("traffic_source"), F.lit(UNKNOWN_CHANNEL))
    return joined.groupBy(channel.alias("channel")).agg(
        F.count("user_id").alias("buyers"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


# --- products and stock ----------------------------------------------------

def kpi_best_sellers(order_items: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by units sold, then revenue, then product id."""
    per_product = (
        order_items.where(F.col("order_item_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("units"), F.sum("sale_price").alias("revenue"))
    )
    order = [F.col("units").desc(), F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    top = per_product.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "product_id", "units", "revenue")


def kpi_slow_movers(inventory: DataFrame, k: int = 10) -> DataFrame:
    """Bottom ``k`` stocked products by share of units sold (zero included)."""
    per_product = inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("units"), F.count_if(F.col("is_sold")).alias("sold_units")
    ).withColumn("sold_share", _ratio(F.col("sold_units"), F.col("units")))
    order = [F.col("sold_share").asc(), F.col("units").desc(), F.col("product_id").asc_nulls_last()]
    top = per_product.orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "product_id", "units", "sold_units", "sold_share")


def kpi_inventory_ageing(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Unsold units, their cost and mean days in stock per (centre, category)."""
    per_product = (
        inventory.where(~F.col("is_sold"))
        .groupBy("product_distribution_center_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.sum("inventory_item_cost").alias("__cost"),
            F.sum("days_in_stock").alias("__days"),
        )
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "left")
    return joined.groupBy("product_distribution_center_id", "category").agg(
        F.sum("__n").cast("long").alias("unsold_units"),
        F.sum("__cost").alias("unsold_cost"),
        _ratio(F.sum("__days"), F.sum("__n")).alias("avg_days_in_stock"),
    )


# Days-in-stock bands for the ageing report: (label, lowest day, highest day).
AGE_BANDS = [("0-30", None, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("over 180", 181, None)]


def kpi_inventory_ageing_bands(inventory: DataFrame) -> DataFrame:
    """Unsold units and their cost per distribution centre and days-in-stock band.

    Bands are 0-30, 31-90, 91-180 and over 180 days; a negative age (a unit
    received after its recorded sale cannot be unsold, so this only guards
    bad data) falls in the first band.
    """
    days = F.col("days_in_stock")
    band = None
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (days >= low)
        if high is not None:
            cond = cond & (days <= high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (
        inventory.where(~F.col("is_sold"))
        .groupBy("product_distribution_center_id", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("unsold_units"), F.sum("inventory_item_cost").alias("unsold_cost"))
    )


def kpi_inventory_turnover(inventory: DataFrame) -> DataFrame:
    """Per calendar year: cost of units sold over the mean of opening and closing stock cost.

    Units are first reduced to cost per (year received, year sold), a table
    of at most years² rows; each row then contributes to the openings of the
    years it was in stock across a year start.
    """
    units = inventory.where(F.col("inventory_item_cost").isNotNull())
    by_years = units.groupBy(
        F.year("created_at").alias("cy"), F.year("sold_at").alias("sy")
    ).agg(F.sum("inventory_item_cost").alias("cost"))
    # Four branches read this small table; checkpoint it so the stock table
    # is scanned once.
    checkpoint_root(inventory.sparkSession)
    by_years = by_years.checkpoint(eager=True)
    bounds = by_years.agg(
        F.least(F.min("cy"), F.min("sy")).alias("lo"), F.greatest(F.max("cy"), F.max("sy")).alias("hi")
    )
    years = (
        by_years.select(F.col("cy").alias("year")).unionByName(by_years.select(F.col("sy").alias("year")))
        .where(F.col("year").isNotNull()).distinct()
    )
    hi = bounds.select("hi").scalar()
    # A unit is in the opening stock of year Y when received before Y-01-01
    # and not sold before it: Y in [cy + 1, sy], or every later year if unsold.
    first, last = F.col("cy") + 1, F.coalesce(F.col("sy"), hi + 1)
    # A unit sold before it was received is in no opening stock (and
    # ``sequence`` would count downwards), hence the guard.
    opening = (
        by_years.select(F.explode(F.when(last >= first, F.sequence(first, last))).alias("year"), "cost")
        .groupBy("year")
        .agg(F.sum("cost").alias("stock"))
    )
    cogs = by_years.where(F.col("sy").isNotNull()).groupBy(F.col("sy").alias("year")).agg(
        F.sum("cost").alias("cogs")
    )
    open_y = opening.select("year", F.col("stock").alias("opening_stock_cost"))
    close_y = opening.select((F.col("year") - 1).alias("year"), F.col("stock").alias("closing_stock_cost"))
    out = years.join(cogs, "year", "left").join(open_y, "year", "left").join(close_y, "year", "left")
    cogs_c = F.coalesce(F.col("cogs"), F.lit(0.0))
    o = F.coalesce(F.col("opening_stock_cost"), F.lit(0.0))
    c = F.coalesce(F.col("closing_stock_cost"), F.lit(0.0))
    mean = (o + c) / 2
    return out.select(
        F.col("year").cast("int").alias("year"),
        cogs_c.alias("cogs"),
        o.alias("opening_stock_cost"),
        c.alias("closing_stock_cost"),
        F.when(mean != 0, _ratio(cogs_c, mean)).alias("turnover"),
    )


# --- operations ------------------------------------------------------------

def kpi_cancel_return_rate(orders: DataFrame) -> DataFrame:
    """Cancelled and returned shares of orders per month of order creation."""
    return orders.groupBy(_month_of_key("created_date_key").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.count_if(F.col("is_returned")).alias("returned"),
    ).select(
        "year_month", "orders", "cancelled", "returned",
        _ratio(F.col("cancelled"), F.col("orders")).alias("cancel_rate"),
        _ratio(F.col("returned"), F.col("orders")).alias("return_rate"),
    )


def kpi_lead_times(orders: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile of ship and delivery lead days over all orders.

    ``percentile`` is exact with linear interpolation; its buffer is a map
    from distinct value to count, and lead days take few distinct values, so
    the single global group stays small however many orders there are.
    """
    def measures(c: str, prefix: str):
        return [
            F.count(c).alias(f"{prefix}_orders"),
            F.avg(c).alias(f"{prefix}_mean"),
            F.percentile(F.col(c), 0.5).alias(f"{prefix}_median"),
            F.percentile(F.col(c), 0.9).alias(f"{prefix}_p90"),
        ]

    return orders.agg(*measures("ship_lead_days", "ship"), *measures("deliver_lead_days", "deliver"))


def kpi_lead_times_approx(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th and 90th percentiles of lead days per month (rank error ≤ 1/accuracy)."""
    def measures(c: str, prefix: str):
        q = F.percentile_approx(F.col(c), [0.5, 0.9], accuracy)
        return [
            F.count(c).alias(f"{prefix}_orders"),
            q.alias(f"__{prefix}_q"),
        ]

    agg = orders.groupBy(_month_of_key("created_date_key").alias("year_month")).agg(
        *measures("ship_lead_days", "ship"), *measures("deliver_lead_days", "deliver")
    )
    return agg.select(
        "year_month",
        "ship_orders",
        F.get(F.col("__ship_q"), 0).cast("int").alias("ship_p50"),
        F.get(F.col("__ship_q"), 1).cast("int").alias("ship_p90"),
        "deliver_orders",
        F.get(F.col("__deliver_q"), 0).cast("int").alias("deliver_p50"),
        F.get(F.col("__deliver_q"), 1).cast("int").alias("deliver_p90"),
    )


def kpi_center_efficiency(order_items: DataFrame, centers: DataFrame) -> DataFrame:
    """Lines shipped from each centre's stock, shipped share and mean ship lead days."""
    per_center = (
        order_items.where(F.col("product_distribution_center_id").isNotNull())
        .groupBy("product_distribution_center_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("shipped_date_key").alias("shipped_lines"),
            F.avg("ship_lead_days").alias("avg_ship_lead_days"),
        )
    )
    return per_center.join(centers, "product_distribution_center_id", "left").select(
        "product_distribution_center_id",
        "product_distribution_center_name",
        "lines",
        "shipped_lines",
        _ratio(F.col("shipped_lines"), F.col("lines")).alias("shipped_share"),
        "avg_ship_lead_days",
    )


# --- web -------------------------------------------------------------------

def _active_days(parsed: DataFrame) -> DataFrame:
    """Distinct (day, user) pairs of logged-in activity; the unknown member is excluded."""
    return (
        parsed.where(F.col("user_id") != -1)
        .select(F.to_date("created_at").alias("day"), "user_id")
        .distinct()
    )


def _periods(day):
    return F.explode(
        F.array(
            F.struct(F.lit("day").alias("grain"), year_month_day(day).alias("period")),
            F.struct(F.lit("week").alias("grain"), iso_week_label(day).alias("period")),
            F.struct(F.lit("month").alias("grain"), year_month(day).alias("period")),
        )
    )


def kpi_active_users(parsed: DataFrame) -> DataFrame:
    """Distinct active users per day, ISO week and month, never counting user -1.

    Events shrink to distinct (day, user) pairs before the three calendar
    grains are derived, so the fan-out applies to pairs, not events.
    """
    pairs = _active_days(parsed).select(_periods(F.col("day")).alias("p"), "user_id")
    return (
        pairs.select("p.grain", "p.period", "user_id")
        .distinct()
        .groupBy("grain", "period")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )


def kpi_active_users_approx(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct active users per day, ISO week and month (HLL sketches).

    One sketch per day is built with map-side partial aggregation; week and
    month estimates union the day sketches, so events are never fanned out.
    With ``lg_config_k`` 14 the relative standard error is about 0.8%.
    """
    daily = (
        parsed.where(F.col("user_id") != -1)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    per_period = daily.select(_periods(F.col("day")).alias("p"), "sketch")
    return (
        per_period.groupBy(F.col("p.grain").alias("grain"), F.col("p.period").alias("period"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("grain", "period", F.hll_sketch_estimate("sketch").cast("double").alias("active_users_est"))
    )


def kpi_landing_exit_pages(pageviews: DataFrame) -> DataFrame:
    """Per page: sessions that view it, start on it, leave from it and do both at once.

    Rows are first reduced to one per session and page, so a page every
    session visits is counted by partial sums and no distinct set is kept.
    """
    page = F.regexp_extract("uri", r"(?s)^[^?]*", 0)
    visits = pageviews.groupBy("event_type", page.alias("page"), "session_id").agg(
        F.max("is_landing").alias("landing"),
        F.max("is_exit").alias("exit"),
        F.max(F.col("is_landing") & F.col("is_exit")).alias("bounce"),
    )
    counted = visits.groupBy("event_type", "page").agg(
        F.count("session_id").alias("sessions"),
        F.count_if("landing").alias("landings"),
        F.count_if("exit").alias("exits"),
        F.count_if("bounce").alias("bounces"),
    )
    return counted.select(
        "*",
        _ratio(F.col("exits"), F.col("sessions")).alias("exit_rate"),
        _ratio(F.col("bounces"), F.col("landings")).alias("bounce_rate"),
    )


def kpi_session_conversion(sessions: DataFrame) -> DataFrame:
    """Sessions, page views, purchase rate and bounce rate (exactly one page view) by traffic source."""
    channel = F.coalesce(F.col("traffic_source"), F.lit(UNKNOWN_CHANNEL))
    out = sessions.groupBy(channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("page_view_count").cast("long").alias("page_views"),
        F.count_if(F.col("has_purchase")).alias("purchase_sessions"),
        F.count_if(F.col("page_view_count") == 1).alias("bounce_sessions"),
    )
    return out.select(
        "channel", "sessions", "page_views", "purchase_sessions",
        _ratio(F.col("purchase_sessions"), F.col("sessions")).alias("purchase_rate"),
        "bounce_sessions",
        _ratio(F.col("bounce_sessions"), F.col("sessions")).alias("bounce_rate"),
    )


def kpi_funnel_dropoff(funnels: DataFrame) -> DataFrame:
    """Sessions reaching and dropping at each funnel step, with the drop rate.

    Rows are reduced to one per (step, session) first, so a session split
    across users counts once per step.
    """
    per_session = funnels.groupBy("step_no", "step_name", "session_id").agg(
        F.max(F.col("dropped_here").cast("int")).alias("__dropped")
    )
    out = per_session.groupBy("step_no", "step_name").agg(
        F.count(F.lit(1)).alias("sessions_reached"),
        F.count_if(F.col("__dropped") == 1).alias("sessions_dropped"),
    )
    return out.select(
        F.col("step_no").cast("int").alias("step_no"),
        "step_name",
        "sessions_reached",
        "sessions_dropped",
        _ratio(F.col("sessions_dropped"), F.col("sessions_reached")).alias("drop_rate"),
    )


def kpi_product_view_ranking(pageviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by product-page views, with category and brand."""
    views = (
        pageviews.where((F.col("event_type") == "product") & (F.col("viewed_product_id") != ""))
        .groupBy(F.col("viewed_product_id").try_cast("long").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    order = [F.col("views").desc(), F.col("product_id").asc_nulls_last()]
    top = _ranked(views.orderBy(*order).limit(k), order)
    # ``top`` holds at most k rows, so broadcasting its ids is bounded by the
    # parameter; the catalogue is cut to those products before the final join.
    catalogue = products.select("product_id", "category", "brand").join(
        F.broadcast(top.select("product_id")), "product_id", "left_semi"
    )
    return top.join(catalogue, "product_id", "left").select(
        "rank", "product_id", "views", "category", "brand"
    )


def kpi_category_view_to_sale(pageviews: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Product page views beside units sold, per product category.

    Each side is counted per product and then per category on its own; the
    two category tables are joined, so page views and order lines never meet
    row to row.  ``units_per_100_views`` is NULL without views.  Products
    missing from the catalogue fall in the NULL category.
    """
    catalogue = products.select("product_id", "category")
    views = (
        pageviews.where((F.col("event_type") == "product") & (F.col("viewed_product_id") != ""))
        .groupBy(F.col("viewed_product_id").try_cast("long").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .join(catalogue, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("__n").cast("long").alias("product_views"))
    )
    sold = (
        order_items.where(F.col("order_item_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .join(catalogue, "product_id", "left")
        .groupBy("category")
        .agg(F.sum("__n").cast("long").alias("units_sold"))
        .withColumnRenamed("category", "__category")
    )
    joined = views.join(sold, views.category.eqNullSafe(sold.__category), "full")
    product_views = F.coalesce(F.col("product_views"), F.lit(0))
    units = F.coalesce(F.col("units_sold"), F.lit(0))
    return joined.select(
        F.coalesce(F.col("category"), F.col("__category")).alias("category"),
        product_views.alias("product_views"),
        units.alias("units_sold"),
        F.when(product_views > 0, 100 * _ratio(units, product_views)).alias("units_per_100_views"),
    )


# --- per-user monthly summary ---------------------------------------------

def user_month_summary(orders: DataFrame) -> DataFrame:
    """Orders, revenue and gross profit per user and month of order creation; undated orders have no month."""
    return _buyer_orders(orders).where(F.col("created_date_key").isNotNull()).groupBy("user_id", _month_of_key("created_date_key").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total_sale").alias("revenue"),
        F.sum("order_gross_profit").alias("gross_profit"),
    )


# --- dimensions side by side, baskets, acquisition ---------------------------

def kpi_daily_sales_by_dimension(order_items: DataFrame, users: DataFrame, products: DataFrame, centers: DataFrame) -> DataFrame:
    """Daily sales by customer country, product category and distribution centre, with days without sales as zero.

    Lines are summed per day and key before they meet a dimension.  The grid of
    members and days is added as rows of zeros and summed up with the sales, so
    it needs no join.
    """
    lines = order_items.where(F.col("order_item_id").isNotNull())

    def by(dimension: str, key: str, table: DataFrame, table_key: str, member: str) -> DataFrame:
        daily = lines.groupBy(F.col(key).alias("key"), "created_date_key").agg(F.sum("sale_price").alias("gmv"), F.count(F.lit(1)).alias("lines"))
        named = daily.join(table.select(F.col(table_key).alias("key"), F.col(member).alias("member")), "key", "left")
        return named.select(F.lit(dimension).alias("dimension"), F.coalesce("member", F.lit(UNKNOWN_CHANNEL)).alias("member"), F.col("created_date_key").alias("date_key"), "gmv", "lines")

    sales = (
        by("country", "user_id", users, "user_id", "country")
        .unionByName(by("category", "product_id", products, "product_id", "category"))
        .unionByName(by("center", "product_distribution_center_id", centers, "product_distribution_center_id", "product_distribution_center_name"))
        .groupBy("dimension", "member", "date_key").agg(F.sum("gmv").alias("gmv"), F.sum("lines").alias("lines"))
    )
    span = lines.agg(F.min("created_date_key").alias("first"), F.max("created_date_key").alias("last"))
    days = span.select(F.explode(F.sequence(_created_date("first"), _created_date("last"))).alias("day")).agg(F.collect_list(date_key(F.col("day")))).scalar()
    grid = sales.select("dimension", "member").distinct().select("dimension", "member", F.explode(days).alias("date_key"), F.lit(0.0).alias("gmv"), F.lit(0).cast("bigint").alias("lines"))
    return sales.unionByName(grid).where(F.col("date_key").isNotNull()).groupBy("dimension", "member", "date_key").agg(F.coalesce(F.sum("gmv"), F.lit(0.0)).alias("gmv"), F.sum("lines").alias("lines"))


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance (``lift``).

    A product counts once per order.  Pairs are counted where they are formed,
    so the shuffle carries partial counts.
    """
    held = order_items.where(F.col("order_item_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    a, b = held.withColumnRenamed("product_id", "product_a"), held.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = order_items.where(F.col("order_item_id").isNotNull()).agg(F.count_distinct("order_id")).scalar()
    known = pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a").join(orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return known.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def kpi_acquisition_cost(spend: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Marketing spend beside new buyers and revenue, per acquisition channel and month.

    Spend and orders are totalled apart; the two meet as rows of one sum.
    """
    dated = orders.where(F.col("created_date_key").isNotNull())
    registered = users.where(F.col("user_type") == "registered").select("user_id", "traffic_source")
    monthly = dated.groupBy("user_id", _month_of_key("created_date_key").alias("year_month")).agg(F.sum("order_total_sale").alias("revenue"))
    is_first = F.col("user_id").isNotNull() & (F.col("year_month") == F.min("year_month").over(Window.partitionBy("user_id", F.when(F.col("user_id").isNull(), F.col("year_month")))))
    bought = monthly.withColumn("new_buyers", is_first.cast("bigint")).join(registered, "user_id", "left").select("traffic_source", "year_month", F.lit(0.0).alias("spend"), "new_buyers", "revenue")
    spent = spend.select("traffic_source", year_month(F.col("spent_at")).alias("year_month"), F.col("amount").alias("spend"), F.lit(0).cast("bigint").alias("new_buyers"), F.lit(0.0).alias("revenue"))
    channel = F.coalesce("traffic_source", F.lit(UNKNOWN_CHANNEL)).alias("channel")
    sums = [F.coalesce(F.sum(c), F.lit(z)).alias(c) for c, z in (("spend", 0.0), ("new_buyers", 0), ("revenue", 0.0))]
    return spent.unionByName(bought).groupBy(channel, "year_month").agg(*sums).select(
        "channel", "year_month", "spend", "new_buyers", F.when(F.col("new_buyers") > 0, F.col("spend") / F.col("new_buyers")).alias("cost_per_new_buyer"), "revenue"
    )


def with_user_type(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Sessions with the ``user_type`` of their user.

    All visits before a login share the unknown user, so they meet its row in
    ``UNKNOWN_PARTS`` parts by session instead of in one task.
    """
    unknown = F.col("user_id") == UNKNOWN_USER
    part = F.when(unknown, F.pmod(F.hash("session_id"), F.lit(UNKNOWN_PARTS))).otherwise(0)
    parts = F.when(unknown, F.sequence(F.lit(0), F.lit(UNKNOWN_PARTS - 1))).otherwise(F.array(F.lit(0)))
    members = users.select("user_id", "user_type", F.explode(parts).alias("__part"))
    return sessions.withColumn("__part", part).join(members, ["user_id", "__part"], "left").drop("__part")


def kpi_visits_by_user_type(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Daily visits of registered, inferred and unknown visitors, each as a series of its own.

    The number of people behind unknown visits can't be known and stays NULL.
    """
    per_user = with_user_type(sessions, users)
    per_visit = per_user.groupBy("started_date_key", "user_type", "session_id").agg(F.sum("page_view_count").alias("page_views"), F.max("has_purchase").alias("has_purchase"))
    visits = per_visit.groupBy("started_date_key", "user_type").agg(F.count(F.lit(1)).alias("sessions"), F.sum("page_views").alias("page_views"), F.count_if("has_purchase").alias("purchase_sessions"))
    people = per_user.select("started_date_key", "user_type", "user_id").distinct().groupBy("started_date_key", "user_type").agg(F.count(F.lit(1)).alias("n"))
    both = visits.join(people, ["started_date_key", "user_type"])
    return both.select(
        "started_date_key", "user_type", "sessions", "page_views", "purchase_sessions", _ratio(F.col("purchase_sessions"), F.col("sessions")).alias("purchase_rate"),
        F.when(F.col("user_type") != "unknown", F.col("n")).alias("active_users"),
    )
