"""A second batch on the same day: the high-water-mark refresh against the
lossless streaming form."""

import datetime as dt

from shopflow.plans.build import dim_users_from_state, refresh_user_state
from tests.shop_rows import EVENTS, models

LATER = [
    (20, "s5", 2, 1, "14:00:00", "home", "/"),
    (21, "s6", 6, 1, "15:00:00", "home", "/"),
    (22, "s7", 5, 1, "13:00:10", "home", "/"),
    (23, "s8", 7, 1, "09:00:00", "home", "/"),
]


def _seen(spark, root):
    from shopflow.sources.tables import read_table

    return {r["user_id"]: (r["first_seen_at"], r["last_seen_at"])
            for r in read_table(spark, f"{root}/int_users_inferred_in_events").collect()}


def t(text):
    return dt.datetime.fromisoformat(f"2024-01-10 {text}")


def test_two_runs_follow_the_high_water_mark(spark, scratch):
    refresh_user_state(models(spark), scratch)
    first = _seen(spark, scratch)
    assert first[2] == (t("10:00:00.9"), t("10:03:00"))
    both = models(spark, EVENTS + LATER)
    refresh_user_state(both, scratch)
    seen = _seen(spark, scratch)
    assert seen[2] == (t("10:00:00.9"), t("14:00:00"))  # last_seen moves, first stays
    assert seen[6] == (t("15:00:00"), t("15:00:00"))  # new user inserted
    assert 5 not in seen  # equal to the mark: lost
    assert seen[7] == first[7]  # earlier than the mark: ignored
    refresh_user_state(both, scratch)  # repeating the run changes nothing
    assert _seen(spark, scratch) == seen
    dim = {r["user_id"]: r["user_type"] for r in dim_users_from_state(both, scratch).collect()}
    assert dim[6] == "inferred" and 5 not in dim and dim[2] == "registered"


def test_state_schema_drift_fails(spark, scratch):
    from shopflow.sources.tables import write_table
    import pytest

    bad = spark.createDataFrame([(2, "x")], "user_id long, note string")
    write_table(bad, f"{scratch}/int_users_inferred_in_events")
    write_table(bad, f"{scratch}/int_users_inferred_in_orders")
    with pytest.raises(ValueError, match="schema drift"):
        refresh_user_state(models(spark), scratch)


def test_the_mark_does_not_depend_on_the_drivers_time_zone(spark, data_root, monkeypatch):
    import os
    import time

    from shopflow.operators.incremental import after_high_water_mark
    from shopflow.plans.models import ShopModels

    m = ShopModels.at(spark, os.path.join(data_root, "sf0.001"))
    state = spark.sql("SELECT 1L AS user_id, timestamp_ntz'2024-01-15 12:00:00' AS last_seen_at")
    counts = set()
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            monkeypatch.setenv("TZ", zone)
            time.tzset()
            counts.add(after_high_water_mark(m.stg_events, state, "created_at").count())
    finally:
        monkeypatch.undo()
        time.tzset()
    assert counts == {m.stg_events.where("created_at > timestamp_ntz'2024-01-15 12:00:00'").count()}


def test_in_order_incremental_run_equals_full_build(spark, scratch, data_root):
    import os

    from pyspark.sql import functions as F

    from shopflow.operators.incremental import first_last_seen
    from shopflow.plans.models import ShopModels
    from shopflow.sources.raw import RawTables, read_raw
    from shopflow.sources.tables import read_table

    root = os.path.join(data_root, "sf0.001")
    raw = read_raw(spark, root, "web_events")
    # Everything before a cut on the first run, the rest on the second: all
    # later rows are after the first run's mark.
    plain = raw.where(~F.col("created_at").endswith("+09"))
    times = sorted(r[0] for r in plain.select("created_at").collect())
    cut = times[len(times) // 2]
    first = ShopModels(RawTables(spark, root, overrides={"web_events": plain.where(F.col("created_at") <= cut)}))
    second = ShopModels(RawTables(spark, root, overrides={"web_events": plain}))
    refresh_user_state(first, scratch)
    refresh_user_state(second, scratch)
    stored = read_table(spark, f"{scratch}/int_users_inferred_in_events")
    full = first_last_seen(second.stg_events, "user_id", "created_at")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, full.collect()))
