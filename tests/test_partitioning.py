"""Results do not depend on how many shuffle partitions the session uses."""

import os

import pytest

from shopflow.plans import jobs
from tests import support

JOBS = ["fct_sessions", "fct_purchase_funnels", "fct_pageviews", "dim_users", "kpi_cohort_retention",
        "kpi_new_vs_repeat", "sessionize_events", "kpi_rfm", "dq_relationships"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_with_one_or_many_partitions(spark, data_root, name):
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(support.spark_rows(getattr(jobs, name)(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert support.same_rows(results[0], results[1]) is None
