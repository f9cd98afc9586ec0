"""Histories of attributes: what held when, and new versions where something changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_changes(versions: DataFrame, key: str, starts: str, ends: str, tie: str) -> DataFrame:
    """``(key, at, version)``: the version in force from ``at`` until the key's next change, NULL if none is.

    A version holds from ``starts`` up to but not including ``ends`` (NULL: it
    still does).  Versions may overlap and leave gaps; of several in force the
    one that started last counts, then the highest ``tie``.  The result is a
    history without overlaps, so the last change up to a time is the answer
    for that time.

    Most ends need no search: either the version that started last is still in
    force, or no earlier one outlived it.  Only ends that leave a gap are
    joined, with the few versions that outlive their successor's start.
    """
    v = versions.where(F.col(starts).isNotNull() & (F.col(ends).isNull() | (F.col(ends) > F.col(starts)))).select(
        F.col(key).alias("key"), F.col(starts).alias("since"), F.col(ends).alias("until"), F.col(tie).alias("tie"), F.struct(*versions.columns).alias("version")
    )
    started = v.groupBy("key", "since").agg(F.max_by(F.struct("until", "version"), "tie").alias("last"))
    marks = started.select("key", F.col("since").alias("at"), "last").unionByName(
        v.where(F.col("until").isNotNull()).select("key", F.col("until").alias("at"), F.lit(None).cast(started.schema["last"].dataType).alias("last"))
    )
    so_far = Window.partitionBy("key").orderBy("at", F.col("last").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = marks.withColumn("latest", F.last("last", ignorenulls=True).over(so_far)).where(F.col("last").isNull() & (F.col("latest.until") <= F.col("at")))
    gaps = ended.select("key", "at").distinct()

    following = F.lead("since").over(Window.partitionBy("key").orderBy("since", "tie"))
    outliving = v.withColumn("following", following).where(F.col("following").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("following"))))
    holds = (F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("until") > F.col("at")))
    filled = gaps.join(outliving, "key").where(holds).groupBy("key", "at").agg(F.max_by("version", F.struct("since", "tie")).alias("version"))
    after = gaps.join(filled, ["key", "at"], "left")
    return started.select("key", F.col("since").alias("at"), "last.version").unionByName(after.select("key", "at", "version")).withColumnRenamed("key", key)


def as_of(rows: DataFrame, changes: DataFrame, key: str, at: str, period: str = "month") -> DataFrame:
    """``rows`` with ``version``: the last of ``changes`` of their key up to their time ``at``, or NULL.

    ``changes`` is the result of ``state_changes``.  Rows and changes are put in
    order within each key and calendar ``period``, and the state at a period's
    start is carried over from earlier periods, so a key with very many rows is
    spread over many tasks.  Rows without a key or a time get NULL.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    state = F.struct(F.col("version"))  # tells a change to nothing from no change
    r = rows.where(known).select(F.col(key).alias("key"), F.col(at).alias("at"), F.struct(*rows.columns).alias("row"))
    c = changes.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), "at", state.alias("state"))
    both = r.unionByName(c, allowMissingColumns=True).withColumn("period", F.date_trunc(period, "at"))
    so_far = Window.partitionBy("key", "period").orderBy("at", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = both.withColumn("local", F.last("state", ignorenulls=True).over(so_far)).where(F.col("row").isNotNull())

    ends = both.groupBy("key", "period").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("at"))).alias("end"))
    before = Window.partitionBy("key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("key", "period", F.last("end", ignorenulls=True).over(before).alias("carried"))
    found = local.join(carried, ["key", "period"]).select("row.*", F.coalesce("local", "carried")["version"].alias("version"))
    return found.unionByName(rows.where(~known), allowMissingColumns=True)


def with_new_ids(rows: DataFrame, name: str, above, parts: int | None = None) -> DataFrame:
    """``rows`` with a number in the column ``name``, from ``above`` + 1 on, without gaps.

    Rows are dealt out by their content and counted per part; only the parts'
    counts are added up in one place.  The same rows always get the same numbers.
    """
    n = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(*rows.columns), F.lit(n)))
    counts = dealt.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = counts.select("__part", F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy("__part").orderBy(*rows.columns))
    return dealt.withColumn("__place", place).join(before, "__part").select((above + F.col("__before") + F.col("__place")).alias(name), *rows.columns)
