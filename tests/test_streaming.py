"""Streaming state equals the batch models whatever the file split and restarts."""

import random

from shopflow.plans.facts import fct_sessions
from shopflow.plans.intermediate import int_events_uri_parsed, int_users_inferred_in_events
from shopflow.plans.staging import stg_events
from shopflow.streaming import compact, stream_first_last_seen, stream_session_facts, stream_sessionize_events
from shopflow.streaming.sessions import sessions_of
from tests import support
from tests.shop_rows import EVENTS, raw_tables
from tests.test_incremental import LATER


import pytest

from shopflow.sources.raw import append_raw


def _land(spark, folder, rows, fmt):
    raw = raw_tables(spark, rows)["web_events"]
    if fmt == "csv":
        append_raw(raw, folder, "web_events", fmt="csv")
    else:
        raw.write.mode("append").parquet(folder)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_streams_equal_batch_models_across_restarts(spark, scratch, fmt):
    source, seen_table, session_table = f"{scratch}/in", f"{scratch}/seen", f"{scratch}/sessions"
    batches = [EVENTS[:5], EVENTS[5:] + LATER[:2], LATER[2:] + EVENTS[:2]]  # late rows and a repeat
    for batch in batches:
        _land(spark, source, batch, fmt)
        seen = stream_first_last_seen(spark, source, seen_table, f"{scratch}/ck1", fmt=fmt, max_files=1)
        sessions = stream_session_facts(
            spark, source, session_table, f"{scratch}/ck2", fmt=fmt, max_files=1, state_partitions=3
        )
    everything = stg_events(raw_tables(spark, EVENTS + LATER + EVENTS[:2])["web_events"])
    expect_seen = int_users_inferred_in_events(everything)
    expect_sessions = fct_sessions(int_events_uri_parsed(everything))
    assert support.same_rows(support.spark_rows(seen), support.spark_rows(expect_seen.select(*seen.columns))) is None
    assert support.same_rows(
        support.spark_rows(sessions), support.spark_rows(expect_sessions.select(*sessions.columns))
    ) is None


def test_a_large_delivery_is_taken_in_several_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr("shopflow.streaming.jobs.TRIGGER_BYTES", 1)
    for part in (EVENTS[:5], EVENTS[5:], LATER):
        raw_tables(spark, part)["web_events"].coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    sessions = stream_session_facts(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck", state_partitions=2)
    assert spark.read.parquet(f"{scratch}/table/changes").select("batch_id").distinct().count() >= 3
    expected = fct_sessions(int_events_uri_parsed(stg_events(raw_tables(spark, EVENTS + LATER)["web_events"])))
    assert support.same_rows(support.spark_rows(sessions), support.spark_rows(expected.select(*sessions.columns))) is None


def test_a_batch_writes_only_its_own_rows_and_compaction_keeps_the_result(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/seen", f"{scratch}/ck"
    _land(spark, source, EVENTS, "parquet")
    stream_first_last_seen(spark, source, table, checkpoint)
    compact(spark, table, ["user_id"])
    one = next(e for e in LATER if e[1] is not None)
    _land(spark, source, [one], "parquet")
    seen = stream_first_last_seen(spark, source, table, checkpoint)
    assert spark.read.parquet(f"{table}/changes").where("batch_id = 1").count() == 1
    expected = int_users_inferred_in_events(stg_events(raw_tables(spark, EVENTS + [one])["web_events"]))
    assert support.same_rows(support.spark_rows(seen), support.spark_rows(expected.select(*seen.columns))) is None
    # a batch that was written twice, as after a failure between its write and its commit
    spark.read.parquet(f"{table}/changes").where("batch_id = 1").write.mode("append").partitionBy("batch_id").parquet(f"{table}/changes")
    again = stream_first_last_seen(spark, source, table, checkpoint)
    assert support.same_rows(support.spark_rows(again), support.spark_rows(seen)) is None


@pytest.mark.parametrize("seed", [1, 2])
def test_streamed_sessions_equal_batch_sessions(spark, scratch, seed):
    pick = random.Random(seed)
    # Made-up clicks of three visitors; many gaps lie near the limit of 30 minutes.
    rows, minute = [], 0
    for i in range(90):
        minute += pick.choice([0, 1, 7, 29, 30, 31, 45])
        rows.append((i, f"s{i}", pick.choice([None, 1, 2]), 1, f"{minute // 60 % 24:02d}:{minute % 60:02d}:00", pick.choice(["home", "purchase"]), "/"))
    rows.append(rows[3])
    late = pick.sample(rows, len(rows))
    for part in (late[:20], late[20:25], late[25:]):
        _land(spark, f"{scratch}/in", part, "parquet")
        found = stream_sessionize_events(spark, f"{scratch}/in", f"{scratch}/sessions", f"{scratch}/ck", max_files=2)
    again = stream_sessionize_events(spark, f"{scratch}/in", f"{scratch}/sessions", f"{scratch}/ck")  # nothing new
    whole = sessions_of(stg_events(raw_tables(spark, rows)["web_events"])).select(*found.columns)
    assert support.same_rows(support.spark_rows(found), support.spark_rows(whole)) is None
    assert support.same_rows(support.spark_rows(again), support.spark_rows(whole)) is None
    assert found.agg({"event_count": "sum"}).first()[0] == len(rows)
