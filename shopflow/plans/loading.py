"""Checked loads: valid rows are published, the others set aside with their reasons."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.sources.tables import read_table, write_table

STATUSES = ("Processing", "Shipped", "Complete", "Cancelled", "Returned")


def _with_reasons(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """``rows`` with the names of the rules that hold for them as ``reasons``; NULL doesn't hold."""
    reasons = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return rows.withColumn("reasons", reasons).withColumn("accepted", F.size("reasons") == 0)


def _known(table: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct non-NULL keys of ``table``, with a mark called ``name``."""
    return table.where(F.col(key).isNotNull()).select(F.col(key)).distinct().withColumn(name, F.lit(True))


def checked_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with ``reasons`` against them and whether they are ``accepted``.

    Of orders that share an id none is accepted.
    """
    repeated = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").count().where("count > 1").select("order_id", F.lit(True).alias("__repeated"))
    rules = {
        "missing_order_id": F.col("order_id").isNull(),
        "repeated_order_id": F.col("__repeated"),
        "missing_user": F.col("user_id").isNull(),
        "missing_time": F.col("created_at").isNull(),
        "bad_status": ~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)),
        "bad_item_count": F.col("num_of_item") < 1,
    }
    return _with_reasons(orders.join(repeated, "order_id", "left"), rules).drop("__repeated").select(*orders.columns, "reasons", "accepted")


def checked_lines(lines: DataFrame, accepted_orders: DataFrame, units: DataFrame, products: DataFrame) -> DataFrame:
    """Raw order lines with ``reasons`` against them and whether they are ``accepted``."""
    found = (
        lines.join(_known(accepted_orders, "order_id", "__order"), "order_id", "left")
        .join(_known(units.withColumnRenamed("id", "inventory_item_id"), "inventory_item_id", "__unit"), "inventory_item_id", "left")
        .join(_known(products.withColumnRenamed("id", "product_id"), "product_id", "__product"), "product_id", "left")
    )
    rules = {
        "no_valid_order": F.col("__order").isNull(),
        "unknown_unit": F.col("__unit").isNull(),
        "unknown_product": F.col("__product").isNull(),
        "missing_price": F.col("sale_price").isNull(),
    }
    return _with_reasons(found, rules).select(*lines.columns, "reasons", "accepted")


def load_orders(orders: DataFrame, lines: DataFrame, units: DataFrame, products: DataFrame, folder: str) -> None:
    """Check raw orders and their lines, and publish one load in ``folder``.

    Each input is written once, split by ``accepted``, so every row ends up on
    one side only.  The load is published by a last small table that names the
    two stored ones; readers see the whole load or the one before it.
    """
    published = []

    def store(name: str, checked: DataFrame) -> DataFrame:
        published.append((name, write_table(checked, f"{folder}/{name}", partition_by=["accepted"]), checked.drop("accepted").schema.json()))
        return _stored(orders.sparkSession, *published[-1][1:])

    accepted = store("orders", checked_orders(orders)).where("accepted")
    store("order_lines", checked_lines(lines, accepted, units, products))
    write_table(orders.sparkSession.createDataFrame(published, "name string, path string, columns string"), f"{folder}/published")


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A table split by ``accepted``; the given columns let it be read when it holds no rows as well."""
    schema = T.StructType.fromJson(json.loads(columns)).add("accepted", T.StringType())
    return spark.read.schema(schema).parquet(path).withColumn("accepted", F.col("accepted").cast("boolean"))


def read_load(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The last published load: accepted and rejected ``orders`` and ``order_lines``; rejected rows keep their reasons."""
    out = {}
    for name, path, columns in read_table(spark, f"{folder}/published").collect():  # two rows
        rows = _stored(spark, path, columns)
        out[f"accepted_{name}"] = rows.where("accepted").drop("reasons", "accepted")
        out[f"rejected_{name}"] = rows.where("not accepted").drop("accepted")
    return out


def rejections(load: Mapping[str, DataFrame]) -> DataFrame:
    """``(source, row_id, reason)`` for each reason against each rejected row."""
    def of(name: str, source: str, key: str) -> DataFrame:
        return load[name].select(F.lit(source).alias("source"), F.col(key).alias("row_id"), F.explode("reasons").alias("reason"))

    return of("rejected_orders", "shop_orders", "order_id").unionByName(of("rejected_order_lines", "order_items", "id"))
