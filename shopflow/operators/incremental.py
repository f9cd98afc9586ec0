"""First/last-seen state, high-water-mark selection and upsert merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MARK = "1900-01-01 00:00:00"


def first_last_seen(df: DataFrame, key: str, ts: str) -> DataFrame:
    """``(key, first_seen_at, last_seen_at)``: earliest and latest ``ts`` per non-NULL key."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(ts).alias("first_seen_at"), F.max(ts).alias("last_seen_at"))
    )


def after_high_water_mark(
    rows: DataFrame, state: DataFrame, ts: str, mark: str = "last_seen_at", floor: str = DEFAULT_MARK
) -> DataFrame:
    """Rows of ``rows`` strictly later than the largest ``mark`` in ``state``.

    The mark is a scalar subquery (one row, evaluated once and inlined as a
    literal), or ``floor`` when the state is empty.  Rows equal to the mark
    are not new.
    """
    high = state.agg(F.coalesce(F.max(mark), F.to_timestamp_ntz(F.lit(floor)))).scalar()
    return rows.where(F.col(ts) > high)


def require_same_columns(state: DataFrame, delta: DataFrame) -> None:
    """Raise ``ValueError`` unless both frames have the same column names and types."""
    left = {(f.name, f.dataType.simpleString()) for f in state.schema.fields}
    right = {(f.name, f.dataType.simpleString()) for f in delta.schema.fields}
    if left != right:
        raise ValueError(
            "schema drift between state and delta: "
            f"only in state {sorted(left - right)}, only in delta {sorted(right - left)}"
        )


def merge_upsert(state: DataFrame, delta: DataFrame, keys: Sequence[str], update_cols: Sequence[str]) -> DataFrame:
    """Upsert ``delta`` into ``state`` on ``keys``.

    Keys only in ``state`` keep their row; keys in both take ``update_cols``
    from ``delta`` and every other column from ``state``; keys only in
    ``delta`` are inserted.  ``delta`` must hold one row per key.  A delta
    whose columns differ from the state's raises ``ValueError``.  Merging the
    same delta twice gives the same result.

    Planned as a union and one aggregation on the key, which shuffles each
    side once and needs no join.
    """
    require_same_columns(state, delta)
    tag = "__from_delta"
    columns = [f.name for f in state.schema.fields]
    both = state.select(*columns, F.lit(0).alias(tag)).unionByName(delta.select(*columns, F.lit(1).alias(tag)))
    aggs = []
    for c in columns:
        if c in keys:
            continue
        pick = F.max_by if c in update_cols else F.min_by
        aggs.append(pick(F.col(c), F.col(tag)).alias(c))
    return both.groupBy(*keys).agg(*aggs).select(*columns)
