"""Test edge cases of column expressions and numeric downcasting."""

import datetime

import pytest
from pyspark.sql import functions as F

from clickforge.functions import clock
from clickforge.functions.keys import cross_key, cross_pairs, cross_combinations
from clickforge.functions.recode import recode
from clickforge.operators import aggregates, folds, narrowing, target
from clickforge.operators.rows import with_crosses
from clickforge.plans import preset
from tests import awkward
from tests.support import column, create_df


def test_malformed_dates_give_null_features(spark):
    df = create_df(spark, "id int, date_text string", enumerate(awkward.BAD_DATES))
    features = preset.timed(df).drop(*df.columns).collect()
    assert {value for row in features for value in row} == {None}


def test_daypart_is_null_for_out_of_range_hours(spark):
    hours_df = create_df(spark, "id int", zip([-1, 0, 23, 24]))
    dayparts_df = hours_df.withColumn("part", clock.daypart_of_seven(F.col("id")))
    assert column(dayparts_df, "part") == [None, 0, 0, None]


@pytest.mark.parametrize("kind", ["tinyint", "bigint", "double"])
def test_recode_accepts_any_numeric_type(spark, kind):
    df = create_df(spark, "id int, value int", enumerate([7, 13, None]))
    recoded_df = df.withColumn(
        "code", recode(F.col("value").cast(kind), preset.USER_GROUP_CODES, -1)
    )
    assert column(recoded_df, "code") == [2, -1, -1]


def test_feature_cross_uses_placeholder_for_nulls(spark):
    df = create_df(spark, "id int, a int, b string", [(0, None, "x"), (1, 3, None)])
    crossed_df = with_crosses(
        df, [cross_key("a", "b"), cross_key("b", "a", name="it's", separator="'")]
    )
    assert column(crossed_df, "a_b") == ["nan_x", "3_nan"]
    assert column(crossed_df, "it's") == ["x'nan", "nan'3"]


def test_cross_key_generation():
    assert [key.name for key in cross_combinations("abc")] == ["a_b", "a_c", "b_c"]
    assert [key.name for key in cross_pairs("ab", "bc")] == ["a_b", "a_c", "b_c"]
    assert len(preset.get_cross_keys()) == 19
    assert len(preset.get_count_encoding_keys()) == 32


def test_unknown_aggregate_method_is_named_in_error(spark):
    with pytest.raises(ValueError, match="median"):
        aggregates.aggregate_join(
            spark.range(1), spark.range(1), ["id"], {"id": ["median"]}
        )


def test_integer_downcast_uses_exclusive_bounds_and_preserves_values(spark):
    schema = (
        "a bigint, b bigint, c bigint, d bigint, e int, f int, g bigint, text string"
    )
    rows = [(126, 127, -128, -127, 2**31 - 1, None, 2**63 - 1, "x"), (*[None] * 7, "y")]
    df = create_df(spark, schema, rows)
    downcast_df = narrowing.downcast_integers(df, narrowing.profile_integer_columns(df))
    expected_types = [
        "tinyint",
        "smallint",
        "smallint",
        "tinyint",
        "bigint",
        "int",
        "bigint",
        "string",
    ]
    assert [dtype for _, dtype in downcast_df.dtypes] == expected_types
    assert list(map(tuple, downcast_df.orderBy("text").collect())) == rows


def test_only_doubles_within_range_are_downcast_to_float(spark):
    df = create_df(
        spark, "small double, huge double, empty double", [(0.5, -1e300, None)]
    )
    assert [dtype for _, dtype in narrowing.downcast_doubles(df).dtypes] == [
        "float",
        *["double"] * 2,
    ]
