"""Seeded, reproducible sampling of raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, seed: int | str, key: str = "id", where: Column | None = None) -> DataFrame:
    """The ``n`` rows with the smallest ``md5('<seed>:<key>')``, ties to the smaller key.

    The digest depends only on the seed and the row's key, so the sample is
    the same whatever the partitioning.  ``orderBy().limit(n)`` plans a
    per-partition top-n followed by one merge of at most n rows per task, so
    the work stays distributed and the driver sees only the n results.
    """
    if where is not None:
        df = df.where(where)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(digest, F.col(key)).limit(n)
