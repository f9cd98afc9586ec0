"""Raw exports delivered as CSV give the same models as typed Parquet."""

import os

import pytest

from shopflow.plans.models import ShopModels
from shopflow.sources.raw import CSV_OPTIONS, RAW_SCHEMAS, read_raw_folder
from tests import support

MODELS = ["stg_users", "stg_orders", "stg_order_items", "stg_products", "stg_inventory_items",
          "stg_events", "stg_distribution_centers", "fct_orders", "fct_sessions", "dim_users"]


@pytest.fixture(scope="module")
def csv_root(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "odd")
    if not os.path.isdir(src):
        src = os.path.join(data_root, "sf0.001")
    out = str(tmp_path_factory.mktemp("csv"))
    for table in RAW_SCHEMAS:
        df = spark.read.parquet(f"{src}/{table}.parquet")
        # Text form of every column, as an exporter writes it.
        df.select(*[df[c].cast("string").alias(c) for c in df.columns]).write.options(**CSV_OPTIONS).csv(
            f"{out}/{table}.csv")
    return src, out


@pytest.mark.parametrize("name", MODELS)
def test_csv_models_equal_parquet_models(spark, csv_root, name):
    src, out = csv_root
    from_parquet = ShopModels.at(spark, src).model(name)
    from_csv = ShopModels.at(spark, out, fmt="csv").model(name)
    assert from_csv.schema == from_parquet.schema
    assert support.same_rows(support.spark_rows(from_csv), support.spark_rows(from_parquet)) is None


def test_auto_format_prefers_parquet_and_falls_back_to_csv(spark, csv_root):
    from shopflow.sources.raw import read_raw

    src, out = csv_root
    assert read_raw(spark, src, "distribution_centers", "auto").count() == 10
    assert read_raw(spark, out, "distribution_centers", "auto").count() == 10


def _centre_files(folder, *texts):
    os.makedirs(folder)
    for i, text in enumerate(texts):
        with open(f"{folder}/part-{i}.csv", "w") as file:
            file.write(text)


def test_files_with_another_column_order_fail(spark, scratch):
    # Made-up centres; the second file swaps latitude and longitude.
    _centre_files(f"{scratch}/c", "id,name,latitude,longitude\n1,A,10.5,20.5\n", "id,name,longitude,latitude\n2,B,20.5,10.5\n")
    with pytest.raises(Exception, match="CSV header"):
        read_raw_folder(spark, f"{scratch}/c", "distribution_centers", "csv").collect()


def test_large_files_are_split_and_reject_line_breaks_in_text(spark, scratch):
    rows = "".join(f"{i},centre {i},1.5,2.5\n" for i in range(20000))
    _centre_files(f"{scratch}/big", "id,name,latitude,longitude\n" + rows)
    small = spark.newSession()
    small.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    split = read_raw_folder(small, f"{scratch}/big", "distribution_centers", "csv", split_files=True)
    assert split.rdd.getNumPartitions() > 1 and split.count() == 20000
    _centre_files(f"{scratch}/broken", 'id,name,latitude,longitude\n1,"two\nlines",1.5,2.5\n')
    assert read_raw_folder(spark, f"{scratch}/broken", "distribution_centers", "csv").first()["name"] == "two\nlines"
    with pytest.raises(Exception, match="[Mm]alformed"):
        read_raw_folder(spark, f"{scratch}/broken", "distribution_centers", "csv", split_files=True).collect()
