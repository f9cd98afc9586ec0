"""A hot session and the unknown user holding most rows: results are the same
when adaptive execution splits the skewed join partitions."""

from pyspark.sql import functions as F

from shopflow.plans.kpis import with_user_type
from tests import support
from tests.shop_rows import models

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


def _events():
    # Made-up click stream: one anonymous session with thousands of page views,
    # plus small logged-in sessions.
    rows, eid = [], 0
    kinds = [("home", "/"), ("product", "/product/10"), ("department", "/department/men/category/c/brand/b")]
    for i in range(3000):
        eid += 1
        t = f"{10 + i // 3600:02d}:{(i // 60) % 60:02d}:{i % 60:02d}"
        kind, uri = kinds[i % 3]
        rows.append((eid, "hot", None, i + 1, t, kind, uri))
    for s in range(40):
        for j, (kind, uri) in enumerate([("home", "/"), ("product", "/product/10"), ("cart", "/cart")]):
            eid += 1
            rows.append((eid, f"s{s}", s % 7 + 1, j + 1, f"12:{s:02d}:{j:02d}", kind, uri))
    return rows


def _run(spark, conf):
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        m = models(spark, _events())
        out = {}
        for name in ("fct_pageviews", "fct_sessions", "fct_purchase_funnels", "fct_order_items"):
            df = m.model(name)
            out[name] = support.spark_rows(df)
            out[name + "_plan"] = df._jdf.queryExecution().executedPlan().toString()
        return out
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_results_hold_when_skewed_partitions_are_split(spark):
    plain = _run(spark, {})
    split = _run(spark, SKEW_CONF)
    assert "skew=true" in split["fct_pageviews_plan"]
    for name in ("fct_pageviews", "fct_sessions", "fct_purchase_funnels", "fct_order_items"):
        assert support.same_rows(plain[name], split[name]) is None, name
    exits = [r for r in plain["fct_pageviews"] if r[1] == "hot" and r[-1]]
    assert len(exits) == 1


def test_visits_before_login_meet_the_user_dimension_in_many_tasks(spark):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        sessions = spark.range(4000).selectExpr("string(id) as session_id", "if(id % 2 = 0, -1, id) as user_id")
        users = spark.range(-1, 3000).selectExpr("id as user_id", "if(id = -1, 'unknown', 'registered') as user_type")
        typed = with_user_type(sessions, users).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(typed) == 4000
    assert all(r.user_type == ("unknown" if r.user_id == -1 else "registered" if r.user_id < 3000 else None) for r in typed)
    assert max(sum(r.task == t for r in typed) for t in range(16)) < 1000
