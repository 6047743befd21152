"""Sketch-based reach and frequency estimates over the combined train and test data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators import sketches
from clickforge.plans import preset
from clickforge.plans.preset import AD_COLUMNS, CATEGORY, PRODUCT, USER


def approx_group_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per product, campaign, page and category."""
    df = preset.read_impressions(spark, data_dir)
    return sketches.approx_distinct_by(df, [*AD_COLUMNS, CATEGORY], USER, "users")


def approx_hourly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per hour, per day and overall, excluding rows with invalid dates."""
    df = preset.timed(preset.read_impressions(spark, data_dir)).dropna(subset="day")
    grains = {"hour": F.col("time_id"), "day": F.col("day"), "all": F.lit(0)}
    return sketches.approx_distinct_rollup(df, grains, USER, "users")


def approx_count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode users and user-product pairs using a fixed-size count-min sketch."""
    df = preset.read_impressions(spark, data_dir)
    return preset.select_new_columns(
        sketches.approx_count_encode(df, [[USER], [USER, PRODUCT]]), df
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which users, ads and placements account for at least 0.2% of impressions."""
    df = preset.read_impressions(spark, data_dir)
    return sketches.approx_frequent_values(df, [USER, *AD_COLUMNS, preset.PLACEMENT])
