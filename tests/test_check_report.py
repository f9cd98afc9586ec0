"""The check report turns red for every kind of broken rule."""

import datetime as dt

from pyspark.sql import functions as F

from shopflow.plans.checks import CHECKS, ORDER_ITEM_COUNT_CHECK, dq_suite_report
from shopflow.plans.models import ShopModels
from shopflow.sources.raw import RawTables
from tests.shop_rows import raw_tables


def failures(spark, **changed):
    tables = raw_tables(spark) | changed
    report = dq_suite_report(ShopModels(RawTables(spark, "unused", overrides=tables), calendar_end=dt.date(2029, 12, 31))).collect()
    assert len(report) == len(CHECKS) + 1 and all(r.passed == (r.failures == 0) for r in report)
    return {(r.model, r.check, r.column_name): r.failures for r in report}


def test_each_kind_of_broken_rule_is_reported(spark):
    tables = raw_tables(spark)
    sound = failures(spark)
    units, centers, orders = tables["inventory_items"], tables["distribution_centers"], tables["shop_orders"]
    clicks = tables["web_events"]
    broken = failures(
        spark,
        web_events=clicks.unionByName(clicks.where("session_id = 's1'").withColumn("user_id", F.lit(8).cast("long"))),
        distribution_centers=centers.unionByName(centers).unionByName(centers.withColumn("id", F.lit(None).cast("long"))),
        inventory_items=units.withColumn("product_distribution_center_id", F.lit(77).cast("long")),
        shop_orders=orders.withColumns({"status": F.lit("Lost"), "num_of_item": F.lit(0)}).unionByName(orders.where("order_id = 100")),
    )
    worse = {check for (model, check, column), n in broken.items() if n > sound[model, check, column]}
    assert worse == {c.kind for c in CHECKS} | {ORDER_ITEM_COUNT_CHECK}
