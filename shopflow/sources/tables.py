"""Stored tables with atomic full replacement, and named views.

A stored table is a folder of immutable versions ``<path>/version=<n>``.  A
write goes to a fresh version folder; Spark's committer writes ``_SUCCESS``
only after every task committed, and readers pick the highest version that
has it.  Readers therefore see the old or the new version, never a mix, and a
failed write leaves no visible trace.  One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            found.append((int(name[len(_PREFIX):]), done))
    return sorted(found)


def stored_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in ``folder`` that have a committed version, in order."""
    fs, jpath = _fs(spark, folder)
    names = sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []
    return [n for n in names if latest_version(spark, f"{folder}/{n}")]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest committed version of the table at ``path``, or None."""
    done = [v for v, ok in _versions(spark, path) if ok]
    if not done:
        return None
    return f"{path.rstrip('/')}/{_PREFIX}{done[-1]:08d}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str | None = None) -> str:
    """Write ``df`` as a new complete version of the table at ``path``; return its folder.

    ``compression`` is a Parquet codec, by default the session's.
    """
    spark = df.sparkSession
    existing = _versions(spark, path)
    number = (existing[-1][0] + 1) if existing else 1
    target = f"{path.rstrip('/')}/{_PREFIX}{number:08d}"
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read the newest committed version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of table {path}")
    df = spark.read.parquet(version)
    return df.select(*columns) if columns else df


def register_views(models: Mapping[str, DataFrame]) -> list[str]:
    """Expose each DataFrame under its name as a temporary view; nothing is stored."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return list(models)
