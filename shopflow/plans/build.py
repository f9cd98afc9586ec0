"""Stored builds: the full star schema, the incremental user state, single
tables and views.

Every stored table is written as a new complete version (see
``shopflow.sources.tables``), so readers never see a half-written mart and a
rebuild fully replaces the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.incremental import (
    after_high_water_mark,
    first_last_seen,
    merge_upsert,
    require_same_columns,
)
from shopflow.plans import dims, facts
from shopflow.plans.models import ShopModels
from shopflow.sources.tables import latest_version, read_table, register_views, write_table

EVENTS_STATE = "int_users_inferred_in_events"
ORDERS_STATE = "int_users_inferred_in_orders"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def refresh_user_state(m: ShopModels, state_root: str) -> None:
    """Create or refresh the two inferred-user state tables under ``state_root``.

    Without a stored state both are full builds.  Otherwise the rows later
    than the state's high-water mark are reduced to first/last time
    per user and upserted (existing users get only ``last_seen_at``); rows at
    or before the mark are not picked up.  A state whose columns differ from
    the new rows fails the run.  Re-running on the same input changes nothing.
    """
    def refresh(item) -> None:
        name, rows = item
        path = _path(state_root, name)
        if latest_version(m.spark, path) is None:
            write_table(first_last_seen(rows, "user_id", "created_at"), path)
            return
        state = read_table(m.spark, path)
        require_same_columns(state, first_last_seen(rows, "user_id", "created_at"))
        delta = first_last_seen(after_high_water_mark(rows, state, "created_at"), "user_id", "created_at")
        write_table(merge_upsert(state, delta, ["user_id"], ["last_seen_at"]), path)

    sources = {
        EVENTS_STATE: m.stg_events,
        ORDERS_STATE: m.stg_orders,
    }
    # The two states are independent Spark jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(refresh, sources.items()))


def dim_users_from_state(m: ShopModels, state_root: str) -> DataFrame:
    """``dim_users`` rebuilt from staged users and the stored inferred-user states."""
    seen = [read_table(m.spark, _path(state_root, n)) for n in (EVENTS_STATE, ORDERS_STATE)]
    return dims.dim_users(m.stg_users, *seen)


def build_star_schema(m: ShopModels, warehouse: str, parallelism: int = 10) -> DataFrame:
    """Stage the raw tables, persist the inferred-user state and write the ten marts.

    Parsed click events feed three facts, so they are written once to a work
    table and read back (this also cuts their lineage).  Marts are written by
    up to ``parallelism`` concurrent Spark jobs.  Returns ``(mart, row_count)``
    with the row count of each mart as written.
    """
    spark = m.spark
    state_root = _path(warehouse, "state")
    refresh_user_state(m, state_root)
    parsed_path = write_table(m.int_events_uri_parsed, _path(warehouse, "work/int_events_uri_parsed"))
    parsed = spark.read.parquet(parsed_path)

    marts = {
        "dim_date": m.dim_date,
        "dim_users": dim_users_from_state(m, state_root),
        "dim_products": m.dim_products,
        "dim_distribution_centers": m.dim_distribution_centers,
        "fct_orders": m.fct_orders,
        "fct_order_items": m.fct_order_items,
        "fct_inventory_items": m.fct_inventory_items,
        "fct_pageviews": facts.fct_pageviews(parsed),
        "fct_sessions": facts.fct_sessions(parsed),
        "fct_purchase_funnels": facts.fct_purchase_funnels(parsed),
    }

    def publish(item):
        name, df = item
        version = write_table(df, _path(warehouse, name))
        return name, spark.read.parquet(version).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = dict(pool.map(publish, marts.items()))
    return spark.createDataFrame([(n, counts[n]) for n in marts], "mart string, row_count bigint")


def materialize_table(df: DataFrame, path: str, partition_by: dict[str, F.Column] | None = None) -> DataFrame:
    """Write ``df`` as a new complete version of the table at ``path`` and read it back.

    ``partition_by`` maps extra partition columns to their expressions (for
    example the order month); they shape the file layout only and are not
    part of the returned rows.  Rows are gathered by partition before they are
    written, so each has few files; a large partition is still split.
    """
    columns = df.columns
    extra = partition_by or {}
    out = df.select(*columns, *[e.alias(n) for n, e in extra.items()])
    if extra:
        out = out.hint("rebalance", *[F.col(n) for n in extra])
    write_table(out, path, partition_by=list(extra))
    return read_table(df.sparkSession, path, columns)


def view_row_counts(m: ShopModels, names: tuple[str, ...] = ShopModels.STAGING_VIEWS) -> DataFrame:
    """Register the named models as temporary views and count each view's rows by SQL."""
    return count_views(m.spark, register_views({n: m.model(n) for n in names}))


def count_views(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """``(view_name, row_count)``, counted by SQL over each view."""
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))


def materialize_models(m: ShopModels, folder: str, names, parallelism: int = 10, compression: str | None = None) -> ShopModels:
    """Write the named models once, side by side, and return a model graph whose
    properties read the stored copies, also those that ``m`` has (other models stay lazy)."""
    spark = m.spark

    def store(name: str):
        return name, write_table(m.model(name), _path(folder, name), compression=compression)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        stored = dict(pool.map(store, names))
    copies = {name: spark.read.parquet(version) for name, version in stored.items()}
    return ShopModels(m.raw, m.calendar_end, m.stored | copies)
