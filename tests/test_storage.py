import hashlib
import os

import pytest

from shopflow.plans.build import materialize_table, view_row_counts
from shopflow.plans import jobs
from shopflow.plans.jobs import view_materialize
from shopflow.plans.models import ShopModels
from shopflow.plans.views import define_views
from shopflow.sources import RAW_SCHEMAS, append_raw, latest_version, read_raw_folder, read_table, write_table
from tests import support
from tests.shop_rows import models, raw_tables


def test_text_like_the_null_marker_stays_text(spark, scratch):
    # Made-up sources: the marker itself, longer ones, and others that must not change.
    texts = ["\\N", "\\\\N", "\\\\\\N", "N", "a\\N", "", None, "\\"]
    rows = raw_tables(spark)["web_events"].limit(1).drop("traffic_source").crossJoin(spark.createDataFrame([(t,) for t in texts], "traffic_source string"))
    append_raw(rows, f"{scratch}/events", "web_events", null_value="\\N")
    back = read_raw_folder(spark, f"{scratch}/events", "web_events", "csv", null_value="\\N")
    assert sorted(map(repr, (r.traffic_source for r in back.collect()))) == sorted(map(repr, texts))


def test_new_version_fully_replaces_the_old(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1, "old"), (2, "old")], "k long, v string"), path)
    out = materialize_table(spark.createDataFrame([(3, "new")], "k long, v string"), path)
    assert [tuple(r) for r in out.collect()] == [(3, "new")]
    assert latest_version(spark, path).endswith("version=00000002")


def test_unfinished_version_is_invisible(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.createDataFrame([(1,)], "k long"), path)
    os.makedirs(f"{path}/version=00000002")  # a write that never committed
    assert [r["k"] for r in read_table(spark, path).collect()] == [1]


def test_partitioned_table_reads_back_the_same_rows(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 202401), (2, 202402), (3, 202401)], "k long, month int")
    out = materialize_table(df, f"{scratch}/p", {"part": F.col("month")})
    assert out.columns == ["k", "month"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 202401), (2, 202402), (3, 202401)]


def test_each_partition_has_few_files(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.range(0, 4000, 1, 16).select("id", (F.col("id") % 5).alias("month"))
    assert materialize_table(df, f"{scratch}/few", {"part": F.col("month")}).count() == 4000
    written = [f for _, _, files in os.walk(f"{scratch}/few") for f in files if f.endswith(".parquet")]
    assert len(written) <= 10


def _digests(folder):
    return {
        name: hashlib.sha256(open(os.path.join(folder, name), "rb").read()).hexdigest()
        for name in os.listdir(folder) if name.endswith(".csv")
    }


def test_csv_append_round_trip_keeps_existing_files(spark, scratch):
    # Made-up raw click rows with awkward text: quotes, commas, spaces, empty vs NULL.
    cols = RAW_SCHEMAS["web_events"]
    first = [
        (1, None, 1, "s1", "2024-01-01 00:00:00", " 10.0.0.1", "Tokyo, JP", 'say "hi"', "", "Chrome ",
         "Search", "/product/1?q=a,b", "product"),
        (1, None, 1, "s1", "2024-01-01 00:00:00", " 10.0.0.1", "Tokyo, JP", 'say "hi"', "", "Chrome ",
         "Search", "/product/1?q=a,b", "product"),
        (2, 7, 2, "s1", "2024-01-01 00:00:01.5", None, None, None, None, None, None, None, "cart"),
    ]
    later = [(3000001, 7, 1, "s9", "2024-01-02 09:00:00+09", "x", "y", "z", "1", "Safari", "Email", "/", "home")]
    folder = f"{scratch}/web_events"
    marker = "\\N"
    append_raw(spark.createDataFrame(first, cols), folder, "web_events", null_value=marker)
    before = _digests(folder)
    append_raw(spark.createDataFrame(later, cols), folder, "web_events", null_value=marker)
    append_raw(spark.createDataFrame([], cols), folder, "web_events", null_value=marker)
    after = _digests(folder)
    assert all(after[name] == digest for name, digest in before.items())
    back = read_raw_folder(spark, folder, "web_events", "csv", null_value=marker).collect()
    assert sorted((tuple(r) for r in back), key=str) == sorted(first + later, key=str)


def test_csv_default_convention_reads_empty_fields_as_null(spark, scratch):
    cols = RAW_SCHEMAS["web_events"]
    row = (1, None, 1, "s1", "2024-01-01 00:00:00", "", "a,b", "q\"", None, "x", "y", "/", "home")
    append_raw(spark.createDataFrame([row], cols), f"{scratch}/e", "web_events")
    back = tuple(read_raw_folder(spark, f"{scratch}/e", "web_events", "csv").first())
    assert back == row[:5] + (None,) + row[6:]


def test_missing_raw_column_fails(spark, scratch):
    spark.createDataFrame([(1, "x")], "id long, name string").write.parquet(f"{scratch}/distribution_centers.parquet")
    from shopflow.sources import read_raw

    with pytest.raises(ValueError, match="latitude"):
        read_raw(spark, scratch, "distribution_centers")


def test_views_are_queryable_by_name(spark):
    m = models(spark)
    counts = {r["view_name"]: r["row_count"] for r in view_row_counts(m).collect()}
    assert counts["stg_orders"] == 3 and counts["stg_events"] == 13 and counts["stg_users"] == 2
    assert spark.sql("SELECT count(*) FROM int_events_uri_parsed WHERE user_id = -1").first()[0] == 4


def test_views_show_files_added_later(spark, scratch):
    for name, df in raw_tables(spark).items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    counts = lambda: {r.view_name: r.row_count for r in view_materialize(spark, scratch).collect()}
    assert counts()["stg_products"] == 1
    before = spark.table("stg_products")
    append_raw(raw_tables(spark)["products"], f"{scratch}/products.parquet", "products", "parquet")
    assert spark.sql("SELECT count(*) FROM stg_products").first()[0] == 2 and before.columns == spark.table("stg_products").columns


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_views_hold_the_rows_of_their_models(spark, data_root, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    m = ShopModels.at(session, f"{data_root}/sf0.001")
    for name in define_views(session, f"{data_root}/sf0.001"):
        view, model = session.table(name), m.model(name)
        assert view.dtypes == model.dtypes
        assert view.exceptAll(model).isEmpty() and model.exceptAll(view).isEmpty(), name


def test_checks_store_no_click_columns_that_they_never_read(spark, scratch):
    raw_tables(spark)["web_events"].write.parquet(f"{scratch}/web_events.parquet")
    stored = jobs._with_stored_clicks(spark, str(scratch))
    assert not {"ip_address", "city", "state", "postal_code"} & set(stored.stg_events.columns)
    expected = models(spark)
    for name in ("fct_sessions", "fct_pageviews", "fct_purchase_funnels"):
        assert support.same_rows(support.spark_rows(stored.model(name)), support.spark_rows(expected.model(name))) is None, name
