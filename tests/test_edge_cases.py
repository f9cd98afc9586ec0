"""Hand-made rows covering dedup, lead-day boundaries, placeholder lines,
missing units, first/last attributes, split sessions and funnel drops."""

import datetime as dt

from tests.shop_rows import models


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


def test_users_dedup_and_inferred_members(spark):
    m = models(spark)
    users = by(m.dim_users.collect(), "user_id")
    assert users[2]["user_type"] == "registered" and users[2]["email_domain"] == "x.test"
    assert users[3]["user_type"] == "registered" and users[3]["email_domain"] is None
    # user 1 lost the dedup but is referenced by order 100; 9 and 7 are only referenced
    assert {u: users[u]["user_type"] for u in (1, 9, 7)} == {1: "inferred", 9: "inferred", 7: "inferred"}
    assert users[-1]["user_type"] == "unknown"
    assert len(users) == 6
    stg = by(m.stg_users.collect(), "user_id")
    assert stg[3]["email_local"] == "noatsign" and stg[2]["email_local"] == "a"


def test_order_totals_and_lead_days(spark):
    orders = by(models(spark).fct_orders.collect(), "order_id")
    assert set(orders) == {100, 101, 102}
    o = orders[100]
    assert (o["order_total_sale"], o["order_total_cost"], o["order_gross_profit"]) == (30.0, 12.0, 18.0)
    assert (o["ship_lead_days"], o["deliver_lead_days"]) == (1, 4)
    o = orders[101]
    assert (o["order_total_sale"], o["order_total_cost"], o["order_gross_profit"]) == (10.0, 0.0, 10.0)
    assert o["ship_lead_days"] is None and o["is_cancelled"] and not o["is_returned"]
    o = orders[102]
    assert (o["order_total_sale"], o["ship_lead_days"], o["deliver_lead_days"]) == (0.0, 0, 2)
    assert o["is_returned"]


def test_order_lines_driven_by_orders(spark):
    m = models(spark)
    rows = m.fct_order_items.collect()
    lines = by([r for r in rows if r["order_item_id"] is not None], "order_item_id")
    assert set(lines) == {1, 2, 3}
    assert lines[1]["gross_profit"] == 6.0 and lines[2]["gross_profit"] == 12.0
    assert lines[3]["inventory_item_id"] is None and lines[3]["gross_profit"] is None
    placeholders = [r for r in rows if r["order_item_id"] is None]
    assert [(r["order_id"], r["user_id"]) for r in placeholders] == [(102, 9)]
    from shopflow.plans.checks import dq_order_item_count

    bad = dq_order_item_count(m).collect()
    assert [(r["order_id"], r["actual_items"]) for r in bad] == [(102, 0)]


def test_days_in_stock_uses_data_as_of(spark):
    units = by(models(spark).fct_inventory_items.collect(), "inventory_item_id")
    assert {u: units[u]["days_in_stock"] for u in units} == {500: 1, 501: 10, 502: 2}
    assert units[502]["sold_date_key"] is None and not units[502]["is_sold"]


def test_sessions(spark):
    s = by(models(spark).fct_sessions.collect(), "session_id", "user_id")
    expect = {
        ("s1", 2): (5, 3, 180, "/", "/purchase", "purchased"),
        ("s2", -1): (3, 3, 60, "/product/20", "/product/10", "browse_only"),
        ("s3", 7): (3, 1, 50, "/cancel", "/cart", "cancelled"),
        ("s4", -1): (1, 1, 0, "/product/10", "/product/10", "browse_only"),
        ("s4", 3): (1, 0, 0, "/cart", "/cart", "cart_abandoned"),
    }
    got = {
        k: (r["event_count"], r["page_view_count"], r["session_duration_sec"], r["landed_uri"],
            r["exited_uri"], r["session_outcome"])
        for k, r in s.items()
    }
    assert got == expect


def test_pageviews_landing_exit_and_uri_fields(spark):
    rows = by(models(spark).fct_pageviews.collect(), "event_id")
    assert set(rows) == {1, 2, 3, 6, 7, 8, 10, 12}
    assert {e for e, r in rows.items() if r["is_landing"]} == {1, 6, 12}
    assert {e for e, r in rows.items() if r["is_exit"]} == {3, 8, 10, 12}
    assert rows[1]["viewed_product_id"] == "" and rows[6]["viewed_product_id"] is None
    assert (rows[2]["viewed_department_gender"], rows[2]["viewed_category"], rows[2]["viewed_brand"]) == (
        "men", "jeans", "acme")


def test_funnel_steps_and_drops(spark):
    rows = models(spark).fct_purchase_funnels.collect()
    got = sorted((r["session_id"], r["user_id"], r["step_no"], r["time_from_session_start_sec"], r["dropped_here"])
                 for r in rows)
    assert got == sorted([
        ("s1", 2, 1, 0, False), ("s1", 2, 2, 1, False), ("s1", 2, 3, 60, False),
        ("s1", 2, 4, 120, False), ("s1", 2, 5, 180, False),
        ("s2", -1, 1, 0, True), ("s2", -1, 3, 30, True),
        ("s3", 7, 3, 0, False), ("s3", 7, 4, 30, True),
        ("s4", -1, 3, 0, False), ("s4", 3, 4, 10, True),
    ])


def test_checks_find_the_split_session(spark):
    from shopflow.plans.checks import dq_unique

    dup = dq_unique(models(spark), {"fct_sessions"}).collect()
    assert [(r["value"], r["occurrences"]) for r in dup] == [("s4", 2)]


def test_calendar_bounds(spark):
    cal = models(spark).dim_date
    rows = by(cal.where("date_key in (20241230, 20210103)").collect(), "date_key")
    assert rows[20241230]["iso_year_week"] == "2025-W01"
    assert rows[20210103]["iso_year_week"] == "2020-W53" and rows[20210103]["is_weekend"]
    assert rows[20210103]["day_of_week_en"] == "Sunday" and rows[20210103]["day_of_week_ja"] == "日"
    assert cal.count() == 5114
    assert cal.agg({"date": "max"}).first()[0] == dt.date(2029, 12, 31)
