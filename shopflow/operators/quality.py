"""Data-check primitives.  Each returns the violations (or failure counts);
an empty result or a zero count passes.

Row checks over the same table are folded into one aggregation, and lookups
across tables into one shuffle, so a suite of many checks costs a few scans
rather than one per check.  Unique checks count each column on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(names: Sequence[str], label: str, value: str) -> Column:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return F.expr(f"stack({len(names)}, {pairs}) as ({label}, {value})")


def not_null_counts(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """``(model, column_name, failures)``: NULL count per column, one aggregation, all columns listed."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.lit(model).alias("model"), _stack(columns, "column_name", "failures"))


def duplicate_values(specs: Sequence[tuple[str, DataFrame, Sequence[str]]], parts: int = 1) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for non-NULL values seen more than once.

    ``specs`` holds ``(model, df, columns)``.  Each column is counted on its
    own, by its values alone, so no row carries the check's names and a task
    holds one of ``parts`` shares of one column.  Ids take little room in a
    shuffle and much in a count, so their number sets ``parts``, not their
    size.  Integer columns are grouped as ``bigint`` and only the repeated
    values are turned into text; other columns are grouped as text.
    """
    integral = ("tinyint", "smallint", "int", "bigint")
    out = None
    for model, df, columns in specs:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for c in columns:
            value = F.col(c).cast("bigint" if types[c] in integral else "string").alias("value")
            repeated = (
                df.select(value)
                .where(F.col("value").isNotNull())
                .repartition(parts, "value")
                .groupBy("value")
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col("value").cast("string").alias("value"), "occurrences")
            )
            out = repeated if out is None else out.unionByName(repeated)
    return out


def accepted_values(specs: Sequence[tuple[str, DataFrame, str, Sequence]]) -> DataFrame:
    """``(model, column_name, value, occurrences)`` for values outside the accepted list; NULL passes."""
    parts = [
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values))).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
        )
        for model, df, column, values in specs
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("model", "column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def orphan_counts(
    spark: SparkSession,
    children: Sequence[tuple[str, DataFrame, Sequence[tuple[str, str]]]],
    parents: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """``(model, column_name, parent, failures)``: child rows whose non-NULL key has no parent.

    ``children`` holds ``(model, df, [(column, parent), ...])`` and ``parents``
    maps a parent name to ``(df, key column)``.  Each child is read once and
    counted per key (partial aggregation collapses hot keys such as the
    unknown member); all checks then share one anti join on
    ``(parent, key)`` against the union of parent keys.  Every declared
    check gets a row, zero included.
    """
    union = None
    for model, df, fks in children:
        pairs = ", ".join(f"'{c}', '{p}', CAST(`{c}` AS BIGINT)" for c, p in fks)
        part = df.select(
            F.lit(model).alias("model"),
            F.expr(f"stack({len(fks)}, {pairs}) AS (column_name, parent, __key)"),
        ).where(F.col("__key").isNotNull())
        union = part if union is None else union.unionByName(part)
    per_key = union.groupBy("model", "column_name", "parent", "__key").agg(F.count(F.lit(1)).alias("__n"))
    keys = None
    for name, (df, key) in parents.items():
        part = df.select(F.lit(name).alias("parent"), F.col(key).cast("long").alias("__key"))
        keys = part if keys is None else keys.unionByName(part)
    # A left join with a NULL test rather than an anti join: the optimizer
    # would push an anti join below the union into every child branch and
    # rebuild the parent keys once per child.
    known = keys.distinct().withColumn("__known", F.lit(True))
    orphans = (
        per_key.join(known, ["parent", "__key"], "left")
        .where(F.col("__known").isNull())
        .groupBy("model", "column_name", "parent")
        .agg(F.sum("__n").alias("__failures"))
    )
    declared = spark.createDataFrame(
        [(m, c, p) for m, _, fks in children for c, p in fks], "model string, column_name string, parent string"
    )
    return declared.join(orphans, ["model", "column_name", "parent"], "left").select(
        "model",
        "column_name",
        "parent",
        F.coalesce(F.col("__failures"), F.lit(0)).cast("long").alias("failures"),
    )


def expression_failures(df: DataFrame, model: str, rules: Mapping[str, Column]) -> DataFrame:
    """``(model, check_name, failures)``: rows where each rule is false (NULL passes), one aggregation."""
    names = list(rules)
    counts = df.agg(*[F.count_if(~rule).alias(name) for name, rule in rules.items()])
    return counts.select(F.lit(model).alias("model"), _stack(names, "check_name", "failures"))


def duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` seen more than once (NULLs group together), with counts."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def reconcile_counts(parent: DataFrame, child: DataFrame, key: str, declared: str, child_id: str) -> DataFrame:
    """Parent rows whose ``declared`` count differs from the number of child rows
    with that key and a non-NULL ``child_id``: ``(key, declared, actual)``."""
    counts = child.where(F.col(child_id).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__actual"))
    return (
        parent.select(key, declared)
        .distinct()
        .join(counts, key, "left")
        .select(
            key,
            F.col(declared),
            F.coalesce(F.col("__actual"), F.lit(0)).cast(T.LongType()).alias("__actual"),
        )
        .where(~(F.col(declared) == F.col("__actual")))
    )
