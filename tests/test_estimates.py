"""Test that sketch-based jobs stay within their error bounds, measured against exact counts."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickforge import statements
from clickforge.operators import sketches
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(data_dir):
    table = run_sql(data_dir, statements.with_common_ctes("SELECT * FROM raw"))
    return table.to_pandas(types_mapper=pd.ArrowDtype)


def assert_reach(estimates, groupings):
    exact_counts = {
        (name, value): (len(group), group.user_id.nunique())
        for name, groups in groupings.items()
        for value, group in groups
    }
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for *key, row_count, approx_reach in estimates:
        exact_row_count, exact_reach = exact_counts[tuple(key)]
        assert row_count == exact_row_count
        assert abs(approx_reach - exact_reach) <= (
            max(2, 0.05 * exact_reach) if exact_reach else 0
        )


def test_approx_distinct_is_invariant_to_duplicates_and_row_order(spark):
    df = spark.range(200_000, numPartitions=1).withColumn("key", F.floor(F.log2("id")))
    df = df.union(spark.sql("SELECT NULL, -1"))
    expected_df, actual_df = (
        sketches.approx_distinct_by(input_df, ["key"], "id", "ids").drop("row_count")
        for input_df in (df, df.union(df).repartition(7))
    )
    assert_same_rows(actual_df, expected_df)
    assert expected_df.where("key_value = -1").first().ids == 0


def test_count_error_bound_holds_when_cardinality_exceeds_sketch_size(spark):
    encoded_df = sketches.approx_count_encode(
        spark.range(50_000), [["id"]], relative_error=0.01
    )
    min_count, max_count = encoded_df.agg(F.min("id_count"), F.max("id_count")).first()
    assert 1 < min_count <= max_count <= 1 + 500


def test_finds_frequent_values_when_cardinality_exceeds_sketch_size(spark):
    value = F.when(F.col("id") % 500 == 0, -1).when(F.col("id") % 1100 == 1, -2)
    df = spark.range(500_000).select(F.coalesce(value, "id").alias("value"))
    (heavy_hitter,) = sketches.approx_frequent_values(df, ["value"]).collect()
    assert heavy_hitter.key_value == "-1"
    assert abs(heavy_hitter.row_count - 1000) <= 250
