"""Test that joins and ordered operators stay correct under skew and spread hot keys over tasks."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from clickforge.functions.keys import cross_key, assign_cube
from clickforge.operators import aggregates, joins, ordered
from clickforge.operators.folds import with_folds
from clickforge.operators.lookups import Lookup, attach, merge_lookups, lookup_join
from clickforge.plans import click_rates, statistics
from tests.support import assert_same_rows, column, create_df, get_physical_plan

SIZE = 30_000


@pytest.fixture
def fixed_partitions(spark):
    """Disable adaptive query execution to preserve the operator's partitioning."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key in a third of the rows and null keys in another third."""
    key = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    return spark.range(SIZE).withColumn("key", key)


def max_partition_fraction(df, result_col):
    """Return the fraction of rows in the largest partition of the final stage."""
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    return (
        max(
            row[1]
            for row in by_partition.agg(F.count("*"), F.max(result_col)).collect()
        )
        / SIZE
    )


def test_large_lookup_join_distributes_hot_and_null_keys(
    skewed, as_if_large, fixed_partitions
):
    counts_df = skewed.groupBy("key").count()
    joined_df = lookup_join(skewed, counts_df, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max_partition_fraction(joined_df, "count") < 0.3
    assert_same_rows(
        joined_df, skewed.join(counts_df, "key", "left").select(*joined_df.columns)
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed):
    plan = get_physical_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_row_numbering_distributes_hot_group(skewed, as_if_large, fixed_partitions):
    numbered_df = ordered.positions(skewed, ["key"], ["id"], "position")
    assert max_partition_fraction(numbered_df, "position") < 0.3
    hot_keys_df = numbered_df.filter("key = -1 OR key IS NULL")
    assert hot_keys_df.filter("position = id DIV 3").count() == 2 * SIZE // 3


def test_fold_assignment_distributes_each_class_across_partitions(
    skewed, fixed_partitions
):
    df = skewed.withColumn("label", (F.col("id") % 10 == 0).cast("int"))
    assert (
        max_partition_fraction(with_folds(df, "label", 5, {"fold": 1}), "fold") < 0.25
    )


def test_measured_size_includes_strings_arrays_and_maps(spark):
    string_expr = "repeat('x', 1000)"
    for expr in (
        string_expr,
        f"array(struct({string_expr}))",
        f"map(1, {string_expr})",
    ):
        assert (
            10_000
            < joins.measure_size_bytes(spark.range(10).selectExpr(f"{expr} AS v"))
            < 11_000
        )


def test_cumsum_and_lag_are_correct_across_slice_boundaries(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (
            n,
            rng.choice(["hot"] * 6 + [None, "a", f"rare {n}"]),
            rng.choice([None, -2, 0, 5]),
        )
        for n in range(600)
    ]
    df = create_df(spark, "id int, group string, value int", rows)
    preceding_values = [
        [v for _, g, v in rows[:n] if g == group] for n, group, _ in rows
    ]
    cumsum_df = ordered.with_exclusive_cumsum(
        df, ["group"], ["id"], F.col("value"), "total"
    )
    lag_df = ordered.with_lag(df, ["group"], ["id"], "value", "previous")
    assert column(cumsum_df, "total") == [
        sum(filter(None, window)) for window in preceding_values
    ]
    assert column(lag_df, "previous") == [
        window[-1] if window else None for window in preceding_values
    ]


def test_merging_lookups_preserves_results(skewed):
    df = skewed.withColumn("day", F.nullif(F.col("id") % 4, F.lit(0)))

    def build_count_lookup(name, on, match_nulls):
        return Lookup(df.groupBy(on).agg(F.count("*").alias(name)), on, match_nulls)

    lookups = [
        build_count_lookup("of_key", ["key"], False),
        build_count_lookup("of_day", ["key", "day"], False),
        build_count_lookup("with_nulls", ["key", "day"], True),
    ]
    assert len(merge_lookups(lookups, ["key"])) == 1
    assert_same_rows(attach(df, merge_lookups(lookups, ["key"])), attach(df, lookups))


def test_sharing_a_cube_preserves_results(skewed):
    df = skewed.withColumn(
        "name", F.concat(F.lit("n"), F.nullif(F.col("id") % 4, F.lit(0)))
    )
    keys = ["key", "name", cross_key("key", "name")]
    shared_cube_df = aggregates.count_encode(df, assign_cube("all", keys))
    assert_same_rows(shared_cube_df, aggregates.count_encode(df, keys))


def test_lookup_join_rejects_duplicate_column_names(skewed):
    with pytest.raises(ValueError, match="twice: id"):
        lookup_join(skewed, skewed, ["key"])


def test_count_encoding_uses_one_join_per_cube(spark, small_dir):
    assert (
        get_physical_plan(statistics.count_encode(spark, small_dir)).count(
            ") BroadcastHashJoin"
        )
        == 5
    )


def test_salted_join_prunes_unused_columns(spark, small_dir, as_if_large):
    plan = get_physical_plan(click_rates.trailing_click_rate(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,date_text:string,user_id:bigint>" in plan


def test_wide_lookups_are_packed_into_arrays_for_joins(skewed):
    def build_wide_lookup(dtype):
        value_exprs = (f"{dtype}(nullif(id, {n})) AS {dtype}_{n}" for n in range(40))
        return Lookup(
            skewed.filter("id < 50").selectExpr("id AS key", *value_exprs), ["key"]
        )

    df = skewed.filter("id < 300")
    lookups = [build_wide_lookup(dtype) for dtype in ("int", "double", "string")]
    joined_df = attach(df, lookups)
    for lookup in lookups:
        df = joins.left_join(df, lookup.table, lookup.on)
    assert get_physical_plan(joined_df).count("double_39#") <= 2
    assert_same_rows(joined_df, df)


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.clickforge.rowsPerShuffleTask", SIZE // 20)
    yield
    spark.conf.unset("spark.clickforge.rowsPerShuffleTask")


@pytest.mark.parametrize("match_nulls", [False, True])
def test_join_partitions_scale_with_row_count(
    skewed, as_if_large, small_tasks, match_nulls
):
    counts_df = skewed.groupBy(F.col("key").cast("int").alias("key")).count()
    joined_df = attach(skewed, [Lookup(counts_df, ["key"], match_nulls)])
    assert joined_df.rdd.getNumPartitions() == 20
    assert max_partition_fraction(joined_df, "count") < 0.3
    assert_same_rows(
        joined_df, joins.left_join(skewed, counts_df, ["key"], match_nulls)
    )


def test_fold_partitions_scale_with_row_count(skewed, small_tasks):
    df = skewed.withColumn("label", (F.col("key") > 0).cast("int"))
    folds_df = with_folds(df, "label", 5, {"a": 1, "b": 2})
    position_sql = (
        "row_number() OVER (PARTITION BY label ORDER BY md5('{}:' || id)) - 1"
    )
    fold_sql = f"if(label IS NULL, NULL, ({position_sql}) % 5) AS {{}}"
    assert folds_df.rdd.getNumPartitions() == 20
    assert_same_rows(
        folds_df, df.selectExpr("*", fold_sql.format(1, "a"), fold_sql.format(2, "b"))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(SIZE).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id % 10 = 0").selectExpr("int(key) AS key")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, keys_df, ["key"])
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert candidates_df.count() < 0.15 * SIZE
    assert_same_rows(candidates_df.union(unmatched_df), df)
