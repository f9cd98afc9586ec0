from pyspark.sql import functions as F

from shopflow.operators.quality import (
    accepted_values,
    duplicate_combinations,
    duplicate_values,
    expression_failures,
    not_null_counts,
    orphan_counts,
    reconcile_counts,
)


def test_not_null_lists_every_column(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a long, b string")
    got = {(r["column_name"], r["failures"]) for r in not_null_counts(df, "m", ["a", "b"]).collect()}
    assert got == {("a", 1), ("b", 2)}


def test_duplicates_ignore_nulls_and_share_one_pass(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (None, "y"), (None, None)], "a long, b string")
    got = {(r["column_name"], r["value"], r["occurrences"]) for r in duplicate_values([("m", df, ["a", "b"])]).collect()}
    assert got == {("a", "1", 2), ("b", "y", 2)}


def test_duplicates_are_counted_in_as_many_parts_as_asked(spark):
    df = spark.range(1000).selectExpr("id % 999 as a", "string(id) as b")
    out = duplicate_values([("m", df, ["a", "b"])], parts=5)
    assert [tuple(r) for r in out.collect()] == [("m", "a", "0", 2)]
    assert out.rdd.getNumPartitions() == 10  # small parts of ids are not merged again


def test_accepted_values_are_exact_and_null_passes(spark):
    df = spark.createDataFrame([("Shipped",), ("Shipped ",), ("shipped",), (None,), ("shipped",)], "s string")
    got = {(r["value"], r["occurrences"]) for r in accepted_values([("m", df, "s", ["Shipped"])]).collect()}
    assert got == {("Shipped ", 1), ("shipped", 2)}


def test_orphans_count_child_rows_and_report_zero(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1, 9), (3, None), (3, 2), (None, 1)], "p long, q long")
    out = orphan_counts(spark, [("c", child, [("p", "par"), ("q", "par")])], {"par": (parent, "id")})
    assert {(r["column_name"], r["failures"]) for r in out.collect()} == {("p", 2), ("q", 1)}


def test_rules_count_false_only(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1)], "a long, b long")
    out = expression_failures(df, "m", {"same": F.expr("a = b")})
    assert [(r["check_name"], r["failures"]) for r in out.collect()] == [("same", 1)]


def test_combinations_group_nulls(spark):
    df = spark.createDataFrame([("s", None), ("s", None), ("s", 1)], "s string, k long")
    assert [(r["s"], r["k"], r["occurrences"]) for r in duplicate_combinations(df, ["s", "k"]).collect()] == [
        ("s", None, 2)]


def test_reconcile_counts_parents_without_children(spark):
    parent = spark.createDataFrame([(1, 2), (2, 1), (3, 1)], "id long, n int")
    child = spark.createDataFrame([(1, 10), (1, 11), (3, None)], "id long, line long")
    out = reconcile_counts(parent, child, "id", "n", "line")
    assert sorted((r["id"], r["__actual"]) for r in out.collect()) == [(2, 0), (3, 0)]
