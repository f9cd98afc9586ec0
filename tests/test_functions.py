import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.functions import date_key, day_diff, iso_week_label, parse_utc_timestamp, second_diff, strict_cast
from pyspark.sql import types as T


def one(spark, expr, ddl, value):
    return spark.createDataFrame([(value,)], ddl).select(expr).first()[0]


def test_local_time_suffix_becomes_utc(spark):
    got = one(spark, parse_utc_timestamp(F.col("s")), "s string", "2024-01-01 03:00:00+09")
    assert got == dt.datetime(2023, 12, 31, 18, 0)
    assert one(spark, parse_utc_timestamp(F.col("s")), "s string", "2024-01-01 03:00:00.123456") == dt.datetime(
        2024, 1, 1, 3, 0, 0, 123456)


def test_invalid_time_fails(spark):
    with pytest.raises(Exception, match="invalid"):
        one(spark, parse_utc_timestamp(F.col("s")), "s string", "yesterday")


def test_boundaries_are_counted(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23, 59, 59, 900000), dt.datetime(2024, 1, 2, 0, 0, 0, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    row = df.select(day_diff(F.col("a"), F.col("b")), second_diff(F.col("a"), F.col("b"))).first()
    assert tuple(row) == (1, 1)


def test_keys_and_iso_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),), (None,)], "d date")
    rows = df.select(date_key(F.col("d")), iso_week_label(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [(20241230, "2025-W01"), (20210103, "2020-W53"), (None, None)]


def test_strict_cast_of_text_ids(spark):
    expr = strict_cast(F.col("s"), T.StringType(), T.LongType(), "id")
    assert one(spark, expr, "s string", "7.0") == 7
    assert one(spark, expr, "s string", None) is None
    with pytest.raises(Exception, match="bad id"):
        one(spark, expr, "s string", "7.5")
