"""Streaming counts, rates and shares, updated incrementally from the impression feed.

Each job is a streaming aggregation over the deduplicated feed. Rows are partially aggregated within
each task before reaching the state store, so a hot user key costs no more than any other.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators import shares, target
from clickforge.operators.aggregates import build_aggregate_lookup
from clickforge.operators.joins import filter_by_keys
from clickforge.operators.rows import drop_null_rows
from clickforge.plans import preset
from clickforge.plans.preset import CAMPAIGN, CATEGORY, ID, LABEL, PAGE, PRODUCT, USER
from clickforge.plans.statistics import HOURLY_TRAFFIC
from clickforge.sources import inputs
from clickforge.sources.stored import OutputFolder
from clickforge.streaming.runner import StreamJob, deduplicate_by_id

IMPRESSIONS = "impressions"
SHARE_FEATURES = (PRODUCT, CATEGORY, CAMPAIGN, PAGE)


def _get_unique_dated_impressions(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from impressions with a valid date, deduplicated by ID."""
    return deduplicate_by_id(
        preset.timed(feed_df).dropna(subset="day").select(ID, *columns)
    )


def hourly_traffic_job(feed_df: DataFrame, folder: OutputFolder) -> StreamJob:
    """Build a job that upserts updated hourly aggregates into ``hourly_traffic``."""
    aggregations = {IMPRESSIONS: (ID, "count"), **HOURLY_TRAFFIC[("time_id",)]}
    impressions_df = _get_unique_dated_impressions(
        feed_df, "time_id", USER, *preset.AD_COLUMNS
    )
    counts_df = build_aggregate_lookup(impressions_df, ["time_id"], aggregations).table
    return StreamJob.into(
        counts_df, folder.table("hourly_traffic", key=["time_id"]), folder
    )


def user_period_counts_job(feed_df: DataFrame, folder: OutputFolder) -> StreamJob:
    """Build a job that upserts per-user day and daypart counts into ``user_period_counts``."""
    grains = ["day", "time_bin_7"]
    key_columns = [USER, "grain", "period_id"]
    periods_df = _get_unique_dated_impressions(
        drop_null_rows(feed_df, USER), USER, *grains
    ).unpivot(USER, grains, *key_columns[1:])
    counts_df = periods_df.groupBy(*key_columns).agg(F.count("*").alias(IMPRESSIONS))
    return StreamJob.into(
        counts_df, folder.table("user_period_counts", key_columns), folder
    )


def trailing_click_rate_job(
    feed_df: DataFrame,
    folder: OutputFolder,
    window_days: int = preset.TRAILING_DAYS,
    scored_days: tuple[int, int] = preset.SCORED_DAYS,
) -> StreamJob:
    """Build a job that upserts updated click rates per user and day into ``trailing_rates``.

    An impression marks its own day as active and counts toward the history of the next
    ``window_days`` days, so a late-arriving impression updates only the days it affects.
    """
    impressions_df = _get_unique_dated_impressions(
        drop_null_rows(feed_df, USER), USER, "day", LABEL
    )
    exploded_df = impressions_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(window_days)))
    )
    history_label = F.when(F.col("ahead") > 0, F.col(LABEL))
    row_count = F.count(history_label)
    click_count = F.coalesce(F.sum(history_label), F.lit(0))
    rates_df = (
        exploded_df.withColumn("day", F.col("day") + F.col("ahead"))
        .filter(F.col("day").between(*scored_days))
        .groupBy(USER, "day")
        .agg(
            F.max(F.col("ahead") == 0).alias("is_active"),
            row_count.alias("history_rows"),
            click_count.alias("history_clicks"),
            target.label_mean(row_count, click_count).alias(
                f"{USER}_his_{window_days}_click_rate"
            ),
        )
    )
    table = folder.table("trailing_rates", key=[USER, "day"])
    return StreamJob.into(rates_df.filter("is_active").drop("is_active"), table, folder)


def user_shares_job(feed_df: DataFrame, folder: OutputFolder) -> StreamJob:
    """Build a job that upserts all shares for users with new impressions into ``user_shares``.

    The table also stores counts for null feature values, since they are part of the denominator.
    """
    key_columns = [USER, "feature", "feature_value"]
    table = folder.table("user_shares", key_columns)
    impressions_df = deduplicate_by_id(
        drop_null_rows(feed_df, USER).select(ID, USER, *SHARE_FEATURES)
    )
    feature_values_df = impressions_df.unpivot(
        USER, list(SHARE_FEATURES), *key_columns[1:]
    )

    def upsert_batch(updates_df: DataFrame, tag: str) -> None:
        counts_df = updates_df
        if table.exists(before=tag):
            existing_df = filter_by_keys(
                table.read(before=tag).drop(shares.RATIO), updates_df, [USER]
            )
            # Counts increase monotonically, so the maximum is the latest value.
            latest_count = F.max(IMPRESSIONS).alias(IMPRESSIONS)
            counts_df = (
                updates_df.unionByName(existing_df)
                .groupBy(*key_columns)
                .agg(latest_count)
            )
        table.add(shares.with_ratios(counts_df, key_columns[:2], IMPRESSIONS), tag)

    def read_current_shares() -> DataFrame:
        return table.read().dropna(subset="feature_value")

    running_counts_df = feature_values_df.groupBy(*key_columns).agg(
        F.count("*").alias(IMPRESSIONS)
    )
    return StreamJob(running_counts_df, upsert_batch, read_current_shares, folder)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed's traffic by hour of impression event time."""
    feed_df = inputs.read_stream(spark, data_dir, inputs.FEED)
    return hourly_traffic_job(feed_df, OutputFolder(spark, output_dir)).drain()


def stream_user_period_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each user's impressions in the feed, per day and per daypart."""
    feed_df = inputs.read_stream(spark, data_dir, inputs.FEED)
    return user_period_counts_job(feed_df, OutputFolder(spark, output_dir)).drain()


def stream_trailing_click_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's two-day trailing click rate, accounting for late-arriving impressions."""
    feed_df = inputs.read_stream(spark, data_dir, inputs.FEED)
    return trailing_click_rate_job(feed_df, OutputFolder(spark, output_dir)).drain()


def stream_user_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's impression shares by product, category, campaign and page."""
    feed_df = inputs.read_stream(spark, data_dir, inputs.FEED)
    return user_shares_job(feed_df, OutputFolder(spark, output_dir)).drain()
