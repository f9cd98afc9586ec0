"""Typed reads of the shop's raw exports.

Each raw table is read by column name against an explicit schema: extra
columns in the file are ignored, column order does not matter, and a missing
column fails the read.  Values are cast strictly (see ``strict_cast``), so a
CSV export and a typed Parquet export give the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.columns import strict_cast

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The raw exports with the columns the models use, in the exporter's order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "distribution_centers": _schema(("id", _L), ("name", _S), ("latitude", _D), ("longitude", _D)),
    "products": _schema(
        ("id", _L), ("cost", _D), ("category", _S), ("name", _S), ("brand", _S),
        ("retail_price", _D), ("department", _S), ("sku", _S), ("distribution_center_id", _L),
    ),
    "shop_users": _schema(
        ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _I),
        ("gender", _S), ("state", _S), ("city", _S), ("country", _S),
        ("traffic_source", _S), ("created_at", _TS),
    ),
    "shop_orders": _schema(
        ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S), ("created_at", _TS),
        ("returned_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS), ("num_of_item", _I),
    ),
    "order_items": _schema(
        ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L), ("inventory_item_id", _L),
        ("status", _S), ("created_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS),
        ("returned_at", _TS), ("sale_price", _D),
    ),
    "inventory_items": _schema(
        ("id", _L), ("product_id", _L), ("created_at", _TS), ("sold_at", _TS), ("cost", _D),
        ("product_category", _S), ("product_name", _S), ("product_brand", _S),
        ("product_retail_price", _D), ("product_department", _S), ("product_sku", _S),
        ("product_distribution_center_id", _L),
    ),
    # Event time stays text here: appended rows carry a local-time offset that
    # staging converts.
    "web_events": _schema(
        ("id", _L), ("user_id", _L), ("sequence_number", _I), ("session_id", _S), ("created_at", _S),
        ("ip_address", _S), ("city", _S), ("state", _S), ("postal_code", _S), ("browser", _S),
        ("traffic_source", _S), ("uri", _S), ("event_type", _S),
    ),
    "user_history": _schema(
        ("id", _L), ("user_id", _L), ("valid_from", _TS), ("valid_to", _TS),
        ("country", _S), ("state", _S), ("city", _S), ("traffic_source", _S),
    ),
    "marketing_spend": _schema(("id", _L), ("spent_at", _TS), ("traffic_source", _S), ("campaign", _S), ("amount", _D)),
}

# CSV options for raw exports: RFC 4180 quoting, white space kept.  By the
# exporter's convention an empty field is NULL, so empty text cannot be told
# from NULL; pass ``null_value`` (for example "\\N") to the read and write
# helpers where empty text must survive a round trip.  Files whose header names
# other columns, or the same ones in another order, fail the read: Spark matches
# the files of a folder by position.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "enforceSchema": "false",
}
# For large exports: line breaks end a row even within quotes, so that many tasks
# can share a file.  A row that holds one is malformed then, and fails the read.
SPLIT_FILES = {"multiLine": "false", "mode": "FAILFAST"}


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select ``schema``'s columns by name from ``df`` and cast them strictly."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{table}: required column(s) missing: {', '.join(missing)}")
    return df.select(
        *[strict_cast(F.col(f.name), present[f.name], f.dataType, f"{table}.{f.name}").alias(f.name)
          for f in schema.fields]
    )


def read_raw_folder(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", null_value: str = "", split_files: bool = False
) -> DataFrame:
    """Read one raw table stored at ``path`` (a file or a folder of part files).

    One task reads each CSV file, since quoted text may hold line breaks;
    ``split_files`` shares large files among tasks and rejects such text.
    """
    schema = RAW_SCHEMAS[table]
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        # Every field arrives as text; strict casts type it.
        options = CSV_OPTIONS | {"nullValue": null_value} | (SPLIT_FILES if split_files else {})
        df = _unescaped(spark.read.options(**options).csv(path), null_value)
    else:
        raise ValueError(f"unsupported raw format: {fmt}")
    return conform(df, schema, table)


def _marked(df: DataFrame, marker: str, change) -> DataFrame:
    """``df`` with ``change`` applied to texts that are ``marker`` behind any number of backslashes."""
    if not marker:
        return df
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    like = lambda c: c.endswith(marker) & (F.translate(F.left(c, F.length(c) - len(marker)), "\\", "") == "")
    return df.select(*[F.when(like(F.col(c)), change(F.col(c))).otherwise(F.col(c)).alias(c) if c in text else F.col(c) for c in df.columns])


def _escaped(df: DataFrame, marker: str) -> DataFrame:
    """Texts that look like the NULL marker get a backslash more, so that they stay texts."""
    return _marked(df, marker, lambda c: F.concat(F.lit("\\"), c))


def _unescaped(df: DataFrame, marker: str) -> DataFrame:
    return _marked(df, marker, lambda c: F.substring(c, 2, 1 << 30))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def read_raw(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read raw table ``table`` from ``<root>/<table>.<fmt>``.

    ``fmt="auto"`` takes ``<table>.parquet`` when present, else ``<table>.csv``.
    """
    base = f"{root.rstrip('/')}/{table}"
    if fmt == "auto":
        fmt = "parquet" if _exists(spark, f"{base}.parquet") else "csv"
    return read_raw_folder(spark, f"{base}.{fmt}", table, fmt)


def append_raw(df: DataFrame, path: str, table: str, fmt: str = "csv", null_value: str = "") -> None:
    """Append a batch of raw rows to a raw table folder.

    Columns are written by name in the exporter's order.  Spark's append mode
    only adds new, uniquely named part files, so existing files stay
    byte-identical and an empty batch adds no data rows.
    """
    batch = conform(df, RAW_SCHEMAS[table], table)
    writer = batch.write.mode("append")
    if fmt == "csv":
        writer = _escaped(batch, null_value).write.mode("append")
        writer.options(**CSV_OPTIONS).option("nullValue", null_value).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported raw format: {fmt}")


class RawTables:
    """Lazy access to the raw tables under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {
            name: conform(df, RAW_SCHEMAS[name], name) for name, df in (overrides or {}).items()
        }

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.root, table, self.fmt)
        return self._cache[table]
