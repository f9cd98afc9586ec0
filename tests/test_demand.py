import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopflow.plans import jobs
from shopflow.plans.attribution import kpi_channel_attribution
from shopflow.plans.demand import demand_forecast, product_stockouts

START = dt.datetime(2024, 1, 30)


def test_stock_periods_and_views_match_a_plain_search(spark):
    rng = random.Random(3)
    at = lambda hours: START + dt.timedelta(hours=hours)
    units = []
    for _ in range(120):  # times coincide often, some units are sold before they arrive
        came = rng.randrange(300)
        units.append((rng.randrange(6), at(came), rng.choice([None] + [at(came + rng.randrange(-5, 40))] * 12)))
    views = [(str(rng.randrange(7)), "product", at(rng.randrange(-10, 400))) for _ in range(500)] + [("", "product", at(5)), (None, "product", at(5)), ("9" * 40, "product", at(5)), ("1", "home", at(5))]
    found = product_stockouts(spark.createDataFrame(units, "product_id long, created_at timestamp_ntz, sold_at timestamp_ntz"),
                              spark.createDataFrame(views, "viewed_product_id string, event_type string, created_at timestamp_ntz")).collect()
    expected = set()
    for product in range(6):
        mine = [(a, b) for p, a, b in units if p == product and (b is None or b > a)]
        for t in {b for _, b in mine if b}:
            if not any(a <= t and (b is None or b > t) for a, b in mine):
                end = min((a for a, _ in mine if a > t), default=None)
                expected.add((product, t, end, sum(v == str(product) and e == "product" and c >= t and (end is None or c < end) for v, e, c in views)))
    assert len(found) == len(expected) > 5 and {tuple(r) for r in found} == expected


def test_channel_credits_match_plain_paths(spark):
    rng = random.Random(4)
    visits = [(rng.choice([1, 1, 1, 2, 3, -1]), f"s{k}", START + dt.timedelta(hours=12 * rng.randrange(300)), rng.random() < 0.2, rng.choice(["Search", "Email", "search", None])) for k in range(400)]
    visits += [(9, "only", START, False, "Unused")]
    out = {r.channel: r for r in kpi_channel_attribution(spark.createDataFrame(visits, "user_id long, session_id string, started_at timestamp_ntz, has_purchase boolean, traffic_source string")).collect()}
    expected = {}
    for user, session, started, buys, _ in visits:
        if buys and user != -1:
            path = sorted((t, s, c or "(unknown)") for u, s, t, _, c in visits if u == user and (t, s) <= (started, session) and t >= started - dt.timedelta(hours=720))
            for k, (_, _, channel) in enumerate(path):
                credit = expected.setdefault(channel, [0, 0, 0.0])
                credit[0] += k == 0
                credit[1] += k == len(path) - 1
                credit[2] += 1 / len(path)
    assert out.keys() == expected.keys()
    for channel, (first, last, shared) in expected.items():
        assert (out[channel].first_visit, out[channel].last_visit) == (first, last) and out[channel].shared == pytest.approx(shared)


def test_forecast_rests_on_earlier_weeks_only(spark):
    monday = dt.date(2024, 1, 1)
    sales = lambda late: [(k, 1, int((monday - dt.timedelta(weeks=w)).strftime("%Y%m%d"))) for w in range(40) for k in range(3 if w > 13 else late)] + [(1, 2, 20240103), (None, 1, 20240103), (5, 1, 20240101)]
    products = spark.createDataFrame([(1, "Jeans")], "product_id long, category string")
    run = lambda late: demand_forecast(spark.createDataFrame(sales(late), "order_item_id long, product_id long, created_date_key int"), products).collect()
    few, many = run(0), run(50)
    assert len(few) == len(many) == 26 and {r.category for r in few} == {"Jeans"}  # the other category only sold in the last week
    back = lambda rows: sorted((r.week_start, r.forecast_units) for r in rows if r.run == "backtest")
    assert back(few) == back(many) and back(few)[0][0] == monday - dt.timedelta(weeks=13)
    assert all((r.actual_units is None) == (r.run == "forecast") for r in many)
    assert min(r.week_start for r in many if r.run == "forecast") == monday


def test_forecast_is_as_good_as_the_last_quarters_mean(spark, data_root):
    rows = jobs.demand_forecast(spark, f"{data_root}/sf0.1").where("run = 'backtest'").toPandas()
    first = rows.week_start.min()
    items = jobs.fct_order_items(spark, f"{data_root}/sf0.1").where("order_item_id IS NOT NULL").join(jobs.dim_products(spark, f"{data_root}/sf0.1"), "product_id", "left")
    day = F.to_date(F.col("created_date_key").cast("string"), "yyyyMMdd")
    before = items.where((day < F.lit(first)) & (day >= F.date_sub(F.lit(first), 91))).groupBy(F.coalesce("category", F.lit("(unknown)")).alias("category")).count().toPandas()
    mean = rows.category.map(before.set_index("category")["count"] / 13).fillna(0)
    assert (rows.forecast_units - rows.actual_units).abs().sum() <= 1.1 * (mean - rows.actual_units).abs().sum()
