"""Attribute histories, checked loads and customer profiles against plain Python on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopflow.operators.history import as_of, state_changes, with_new_ids
from shopflow.plans import loading
from shopflow.plans.history import order_items_at_purchase, refreshed_history
from shopflow.sources.raw import RAW_SCHEMAS, read_raw
from tests.shop_rows import raw_tables


def day(n):
    return None if n is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_state_at_a_time_equals_a_search_of_all_versions(spark):
    pick = random.Random(4)
    versions = []
    for i in range(400):  # overlaps, gaps, closed accounts, versions that end before they begin, equal starts
        since = pick.randrange(60)
        versions.append((i, pick.randrange(12), day(since), day(pick.choice([None, since - 1, since, since + pick.randrange(1, 40)])), f"v{i}"))
    rows = [(n, pick.choice([*range(14), None]), day(pick.choice([*range(-5, 110), None]))) for n in range(600)]
    history = spark.createDataFrame(versions, "id int, user_id int, since timestamp_ntz, until timestamp_ntz, place string")
    asked = spark.createDataFrame(rows, "n int, user_id int, t timestamp_ntz")
    found = {r.n: r.version and r.version.place for r in as_of(asked, state_changes(history, "user_id", "since", "until", "id"), "user_id", "t").collect()}
    assert len(found) == len(rows)
    for n, user, t in rows:
        held = [(s, i, p) for i, u, s, e, p in versions if t and u == user and s <= t and (e is None or e > t)]
        assert found[n] == (max(held)[2] if held else None)


def test_lines_take_the_attributes_of_their_order(spark):
    orders = spark.createDataFrame([(1, 7, day(5)), (2, 7, day(20)), (3, None, day(5)), (4, 7, None), (5, 8, day(9))], "order_id long, user_id long, created_at timestamp_ntz")
    items = spark.createDataFrame([(10, 1, 2.0), (11, 1, 3.0), (12, 2, None)], "order_item_id long, order_id long, sale_price double")
    history = spark.createDataFrame([(1, 7, day(0), day(10), "JP", None, "Kobe", "Email")], RAW_SCHEMAS["user_history"])
    found = {(r.order_id, r.order_item_id): (r.user_country_at_purchase, r.user_state_at_purchase) for r in order_items_at_purchase(orders, items, history).collect()}
    nothing = (None, None)
    assert found == {(1, 10): ("JP", None), (1, 11): ("JP", None), (2, 12): nothing, (3, None): nothing, (4, None): nothing, (5, None): nothing}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_history_refresh(spark, data_root, sample, scratch):
    users, history = (read_raw(spark, f"{data_root}/{sample}", t) for t in ("shop_users", "user_history"))
    refreshed_history(users, history).write.parquet(f"{scratch}/first")
    first = spark.read.parquet(f"{scratch}/first")
    old, rows = [tuple(r) for r in history.collect()], [tuple(r) for r in first.collect()]
    now = max([r[2] for r in old] + [r.created_at for r in users.collect() if r.created_at])
    expected, top, opened = {r[0]: r for r in old}, max(r[0] for r in old), []
    for u in users.collect():
        current = max((r for r in old if r[1] == u.id and r[3] is None), key=lambda r: (r[2], r[0]), default=None)
        new = (u.country, u.state, u.city, u.traffic_source)
        if current is None or current[4:] != new:
            opened.append((u.id, now, None, *new))
            if current:
                expected[current[0]] = (*current[:3], now, *current[4:])
    assert {r[0]: r for r in rows if r[0] <= top} == expected
    added = [r for r in rows if r[0] > top]
    assert sorted(map(str, (r[1:] for r in added))) == sorted(map(str, opened)) and len({r[0] for r in added}) == len(added) > 0
    again = refreshed_history(users, first)
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_new_ids_have_no_gaps(spark):
    rows = spark.range(50).select((F.col("id") % 20).alias("v"))
    assert sorted(r.n for r in with_new_ids(rows, "n", F.lit(100), parts=7).collect()) == list(range(101, 151))


def test_every_row_is_accepted_or_rejected(spark, scratch):
    raw = raw_tables(spark)
    orders = raw["shop_orders"].unionByName(raw["shop_orders"].where("order_id = 100").withColumn("status", F.lit("complete ")))
    loading.load_orders(orders, raw["order_items"], raw["inventory_items"], raw["products"], scratch)
    load = loading.read_load(spark, scratch)
    for name, given in (("orders", orders), ("order_lines", raw["order_items"])):
        accepted, rejected = load[f"accepted_{name}"], load[f"rejected_{name}"]
        both = accepted.unionByName(rejected.drop("reasons"))
        assert both.exceptAll(given).isEmpty() and given.exceptAll(both).isEmpty()
        assert rejected.where("size(reasons) = 0").isEmpty()
    assert {r.order_id for r in load["accepted_orders"].collect()} == {101, 102}
    reasons = {(r.source, r.row_id, r.reason) for r in loading.rejections(load).collect()}
    assert reasons == {
        ("shop_orders", 100, "repeated_order_id"), ("shop_orders", 100, "bad_status"), ("shop_orders", None, "missing_order_id"),
        ("order_items", 1, "no_valid_order"), ("order_items", 2, "no_valid_order"), ("order_items", 3, "unknown_unit"), ("order_items", 4, "no_valid_order"),
    }
    nothing = {n: t.limit(0) for n, t in raw.items()}
    loading.load_orders(nothing["shop_orders"], nothing["order_items"], nothing["inventory_items"], nothing["products"], scratch)
    assert loading.rejections(loading.read_load(spark, scratch)).isEmpty()
