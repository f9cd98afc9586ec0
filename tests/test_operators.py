import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.operators import after_high_water_mark, latest_per_key, merge_upsert, sessionize
from shopflow.operators.quantiles import exact_quantiles

STATE = "user_id long, first_seen_at timestamp_ntz, last_seen_at timestamp_ntz"


def t(h, m=0):
    return dt.datetime(2024, 1, 10, h, m)


def test_merge_updates_last_seen_only_and_is_idempotent(spark):
    state = spark.createDataFrame([(2, t(10), t(13)), (7, t(12), t(12))], STATE)
    delta = spark.createDataFrame([(2, t(14), t(14)), (6, t(15), t(15))], STATE)
    once = merge_upsert(state, delta, ["user_id"], ["last_seen_at"])
    twice = merge_upsert(once, delta, ["user_id"], ["last_seen_at"])
    expect = {(2, t(10), t(14)), (6, t(15), t(15)), (7, t(12), t(12))}
    assert {tuple(r) for r in once.collect()} == expect
    assert {tuple(r) for r in twice.collect()} == expect


def test_merge_rejects_schema_drift(spark):
    state = spark.createDataFrame([(2, t(10), t(13))], STATE)
    delta = spark.createDataFrame([(2, t(14))], "user_id long, last_seen_at timestamp_ntz")
    with pytest.raises(ValueError, match="schema drift"):
        merge_upsert(state, delta, ["user_id"], ["last_seen_at"])


def test_high_water_mark_is_strict_and_global(spark):
    state = spark.createDataFrame([(2, t(10), t(13))], STATE)
    rows = spark.createDataFrame([(5, t(13)), (6, t(15)), (7, t(9))], "user_id long, created_at timestamp_ntz")
    kept = after_high_water_mark(rows, state, "created_at")
    assert [r["user_id"] for r in kept.collect()] == [6]
    empty = spark.createDataFrame([], STATE)
    assert after_high_water_mark(rows, empty, "created_at").count() == 3


def test_latest_per_key_with_a_hot_key_and_ties(spark):
    # One key holds most rows; ties on time go to the highest id; NULL keys form one group.
    rows = [("hot", i, t(1, i % 50)) for i in range(2000)] + [("cold", 1, t(2)), (None, 5, t(3)), (None, 6, None)]
    df = spark.createDataFrame(rows, "k string, id long, ts timestamp_ntz").repartition(8)
    out = latest_per_key(df, ["k"], [F.col("ts").desc_nulls_last(), F.col("id").desc()])
    got = {r["k"]: r["id"] for r in out.collect()}
    assert got == {"hot": 1999, "cold": 1, None: 5}


def _brute_sessions(events, gap):
    out = {}
    for visitor in {v for _, v, _ in events}:
        rows = sorted((ts, eid) for eid, v, ts in events if v == visitor)
        n, start, prev = 0, None, None
        by_time = {}
        for ts, eid in rows:
            if prev is None or (ts - prev).total_seconds() > gap:
                if ts not in by_time:
                    n, start = n + 1, ts
            by_time.setdefault(ts, (n, start))
            out[eid] = by_time[ts]
            prev = ts
    return out


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400])
def test_sessionize_matches_brute_force(spark, bucket_seconds):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    events, eid = [], 0
    for visitor in ["u:1", "u:2", "a:ip|x", "u:hot"]:
        clock = base
        for _ in range(300 if visitor == "u:hot" else 40):
            clock += dt.timedelta(seconds=rnd.choice([0, 5, 60, 1799, 1800, 1801, 3600, 7200]))
            eid += 1
            events.append((eid, visitor, clock))
            if rnd.random() < 0.1:  # an exact repeat in time
                eid += 1
                events.append((eid, visitor, clock))
    df = spark.createDataFrame(events, "event_id long, visitor string, ts timestamp_ntz")
    got = {
        r["event_id"]: (r["session_no"], r["session_start"])
        for r in sessionize(df, "visitor", "ts", 1800, bucket_seconds).collect()
    }
    assert got == _brute_sessions(events, 1800)


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    values = list(rnd.normal(size=1001)) + [5.0] * 50
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double").repartition(7)
    probs = [0.0, 0.2, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs)
    assert np.allclose(got, np.quantile(values, probs, method="linear"))


def test_sessionize_keeps_rows_without_time(spark):
    df = spark.createDataFrame([(1, "v", t(1)), (2, "v", None), (3, "v", t(3))], "event_id long, visitor string, ts timestamp_ntz")
    got = {r["event_id"]: (r["session_no"], r["session_start"]) for r in sessionize(df, "visitor", "ts").collect()}
    assert got == {1: (1, t(1)), 2: (None, None), 3: (2, t(3))}


def test_exact_quantiles_with_one_value_in_most_rows(spark):
    import numpy as np

    values = [5.0] * 900 + [float(i) for i in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.004, 0.05, 0.5, 0.95, 0.999, 1.0]
    assert exact_quantiles(df, "v", probs) == pytest.approx(list(np.quantile(values, probs)))
