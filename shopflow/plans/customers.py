"""Customers across accounts, and how they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.plans.kpis import _created_date, _month_of_key


def customers_of_accounts(users: DataFrame) -> DataFrame:
    """``(user_id, customer_id)`` of every account.

    Accounts whose emails agree but for case and surrounding spaces belong to
    one customer, known by the newest account (then the highest id).  An
    account without an email is a customer of its own.
    """
    email = F.lower(F.trim("email"))
    accounts = users.select(F.col("id").alias("user_id"), F.when(email != "", email).alias("email"), "created_at")
    newest = accounts.where(F.col("email").isNotNull()).groupBy("email").agg(F.max(F.struct("created_at", "user_id"))["user_id"].alias("customer_id"))
    named = accounts.where(F.col("email").isNotNull()).join(newest, "email").select("user_id", "customer_id")
    return named.unionByName(accounts.where(F.col("email").isNull()).select("user_id", F.col("user_id").alias("customer_id")))


def customer_profile(users: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per customer: accounts, orders and site visits side by side.

    Orders are summed per user and visits reduced to one row per user and
    session before they move to the customer; each side is counted on its own.
    Users without an account are customers with none.
    """
    accounts = customers_of_accounts(users)

    def of_customers(rows: DataFrame) -> DataFrame:
        return rows.join(accounts, "user_id", "left").withColumn("customer_id", F.coalesce("customer_id", "user_id"))

    known = F.col("user_id").isNotNull() & (F.col("user_id") != -1)
    bought = orders.where(known).groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total_sale").alias("revenue"), F.max("created_date_key").alias("last_order_date_key"))
    # a session in which two accounts of a customer were logged in is one visit
    visits = of_customers(sessions.where(known).select("user_id", "session_id", "has_purchase", "started_date_key")).groupBy("customer_id", "session_id").agg(
        F.max("has_purchase").alias("has_purchase"), F.max("started_date_key").alias("started_date_key")
    )
    parts = [
        accounts.select("customer_id", F.lit(1).alias("accounts")),
        of_customers(bought).select("customer_id", "orders", "revenue", "last_order_date_key"),
        visits.select("customer_id", F.lit(1).alias("sessions"), F.col("has_purchase").cast("int").alias("purchase_sessions"), F.col("started_date_key").alias("last_visit_date_key")),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)

    def total(name: str, kind: str = "bigint"):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return rows.groupBy("customer_id").agg(
        total("accounts"), total("orders"), total("revenue", "double"), F.max("last_order_date_key").alias("last_order_date_key"),
        total("sessions"), total("purchase_sessions"), F.max("last_visit_date_key").alias("last_visit_date_key"),
    )


def kpi_repeat_purchase_interval(orders: DataFrame) -> DataFrame:
    """Median days between consecutive orders of a customer, per month of the first order.

    Orders are counted per customer and day first.  The median is exact and
    taken from counted gaps, so a cohort's size doesn't matter.
    """
    days = orders.where(F.col("user_id").isNotNull() & F.col("created_date_key").isNotNull()).groupBy("user_id", "created_date_key").agg(F.count(F.lit(1)).alias("n"))
    by_user = Window.partitionBy("user_id")
    first = F.min("created_date_key").over(by_user)
    gap = F.datediff(_created_date("created_date_key"), F.lag(_created_date("created_date_key")).over(by_user.orderBy("created_date_key")))
    placed = days.select("user_id", "n", first.alias("first_key"), gap.alias("gap")).withColumn("cohort_month", _month_of_key("first_key"))
    gaps = F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("n")), F.struct(F.col("gap").alias("days"), F.lit(1).cast("bigint").alias("n")))
    counted = placed.select("cohort_month", F.explode(gaps).alias("g")).where("g.days is not null and g.n > 0").groupBy("cohort_month", F.col("g.days").alias("days")).agg(F.sum("g.n").alias("n"))
    intervals = counted.groupBy("cohort_month").agg(F.sum("n").alias("intervals"), F.expr("percentile(days, 0.5, n)").alias("median_days"))
    customers = placed.groupBy("cohort_month", "user_id").agg(F.sum("n").alias("n")).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") > 1).alias("repeat_customers"))
    return customers.join(intervals, "cohort_month", "left").select("cohort_month", "customers", "repeat_customers", F.coalesce("intervals", F.lit(0)).alias("intervals"), "median_days")
