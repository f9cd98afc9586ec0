"""Inferred and unknown dimension members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_inferred_members(
    registered: DataFrame,
    referenced: Sequence[DataFrame],
    key: str,
    type_col: str,
    unknown_key: int = -1,
) -> DataFrame:
    """Registered rows, plus one inferred row per referenced key that is not registered,
    plus one unknown row with key ``unknown_key``.

    ``registered`` must already carry ``type_col``.  Inferred and unknown rows
    have NULL attributes.  Membership is decided by one aggregation over the
    union of keys (registered flag = max), which avoids a separate distinct
    and anti join.
    """
    flag = "__registered"
    keys = registered.select(F.col(key), F.lit(1).alias(flag))
    for ref in referenced:
        keys = keys.unionByName(ref.where(F.col(key).isNotNull()).select(F.col(key), F.lit(0).alias(flag)))
    inferred_keys = keys.groupBy(key).agg(F.max(flag).alias(flag)).where(F.col(flag) == 0)

    def member(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            *[F.col(key) if f.name == key else
              (F.lit(label) if f.name == type_col else F.lit(None).cast(f.dataType)).alias(f.name)
              for f in registered.schema.fields]
        )

    spark: SparkSession = registered.sparkSession
    key_type = registered.schema[key].dataType
    unknown = spark.range(1).select(F.lit(unknown_key).cast(key_type).alias(key))
    return registered.unionByName(member(inferred_keys.select(key), "inferred")).unionByName(
        member(unknown, "unknown")
    )
