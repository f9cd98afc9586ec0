"""Streaming jobs over a folder of raw click-event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.dedup import latest_per_key
from shopflow.plans.facts import finish_sessions, session_partials
from shopflow.plans.intermediate import int_events_uri_parsed
from shopflow.plans.staging import stg_events
from shopflow.sources.raw import CSV_OPTIONS, RAW_SCHEMAS, conform
from shopflow.sources.tables import latest_version, read_table, write_table

BATCH = "batch_id"
TRIGGER_BYTES = 128 << 20
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def raw_event_stream(spark: SparkSession, source: str, fmt: str, max_files: int | None) -> DataFrame:
    """Raw click events arriving as files in ``source`` (Parquet, or CSV typed strictly).

    A micro-batch takes ``max_files`` files, or about ``TRIGGER_BYTES`` of them,
    so its tasks need no more memory after a large delivery than after a small one.
    """
    schema = RAW_SCHEMAS["web_events"]
    if fmt == "csv":
        # CSV fields arrive as text and are typed strictly, as in batch reads.
        reader = spark.readStream.schema(", ".join(f"`{f.name}` string" for f in schema.fields))
        reader = reader.options(**CSV_OPTIONS).format("csv")
    else:
        reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", TRIGGER_BYTES)
    return conform(reader.load(source), schema, "web_events")


def _newest(spark: SparkSession, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The newest row of each key, with the number of the batch that wrote it."""
    columns = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(columns).parquet(f"{table}/changes")
    if latest_version(spark, f"{table}/compacted"):
        older = read_table(spark, f"{table}/compacted")
        last = older.agg(F.max(BATCH)).first()[0]  # Parquet statistics answer this
        rows = older.unionByName(rows.where(F.col(BATCH) > (-1 if last is None else last)))
    return latest_per_key(rows, keys, [F.col(BATCH).desc()])


def compact(spark: SparkSession, table: str, keys: list[str]) -> None:
    """Store the newest row of each key of a stream's ``table``, while the stream rests.

    Later reads take changes of later batches only, so the folders
    ``changes/batch_id=<n>`` up to the last one may then be expired.
    """
    schema = spark.read.parquet(f"{table}/changes").drop(BATCH).schema
    write_table(_newest(spark, table, keys, schema), f"{table}/compacted")


def _run(rows: DataFrame, table: str, checkpoint: str) -> None:
    """Append the changed rows of every micro-batch to ``table``.

    They carry their keys' complete aggregates from the state store, so the
    newest row of a key is right by itself, and a batch that runs again adds
    rows equal to those it wrote before.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        changed.write.mode("append").partitionBy(BATCH).parquet(f"{table}/changes")

    query = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """A child session that builds the stream, so that the caller's settings stay as they are.

    State never expires, so it lives in RocksDB, which spills to disk, instead
    of executor memory.  A stream's state-store partition count is fixed at its
    first start from ``spark.sql.shuffle.partitions``."""
    child = spark.newSession()
    child.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    if state_partitions is not None:
        child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def stream_first_last_seen(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Process every event file now in ``source``; keep first/last seen time per
    logged-in user in ``table``.  Returns the stored table.

    ``state_partitions`` sets the state-store partition count on the first
    start (later starts keep the checkpoint's count); by default the
    session's shuffle partition count is used.
    """
    events = stg_events(raw_event_stream(_stream_session(spark, state_partitions), source, fmt, max_files))
    agg = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_seen_at"), F.max("created_at").alias("last_seen_at"))
    )
    _run(agg, table, checkpoint)
    return _newest(spark, table, ["user_id"], agg.schema).drop(BATCH)


def stream_session_facts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Process every event file now in ``source``; keep the session fact current in
    ``table``.  A late row updates its session's row in place.  Returns the stored table.
    ``state_partitions`` is as for :func:`stream_first_last_seen`."""
    stream_spark = _stream_session(spark, state_partitions)
    parsed = int_events_uri_parsed(stg_events(raw_event_stream(stream_spark, source, fmt, max_files)))
    agg = parsed.groupBy("session_id", "user_id").agg(*session_partials(parsed))
    sessions = finish_sessions(agg)
    _run(sessions, table, checkpoint)
    return _newest(spark, table, ["session_id", "user_id"], sessions.schema).drop(BATCH)
