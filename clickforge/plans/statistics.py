"""Label-free aggregate features for impressions: counts, distinct counts, moments and shares.

Statistics are computed over the union of train and test unless a job states otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.keys import Key, feature_names, assign_cube
from clickforge.operators import aggregates, shares
from clickforge.operators.aggregates import ROW_COUNT, build_aggregate_lookup
from clickforge.operators.lookups import Lookup, attach, merge_lookups
from clickforge.operators.rows import stack
from clickforge.operators.tally import (
    KEY_NAME,
    KEY_VALUE,
    build_key_lookups,
    build_lookups_from_totals,
    sum_by_keys,
)
from clickforge.plans import preset
from clickforge.plans.preset import (
    CAMPAIGN,
    CATEGORY,
    ID,
    LABEL,
    PAGE,
    PRODUCT,
    ROW_KEY,
    USER,
)
from clickforge.runtime import map_concurrently
from clickforge.sources import inputs
from clickforge.sources.stored import OutputFolder

# Grouping columns -> feature name -> (input column, aggregate function).
Statistics = Mapping[tuple[str, ...], Mapping[str, tuple[str, str]]]

GROUP_COUNTS: Statistics = {
    (USER,): {
        "user_item_count": (PRODUCT, "count"),
        "user_category_count": (CATEGORY, "count"),
    },
    (PRODUCT,): {"item_user_count": (USER, "count")},
}
GROUP_DISTINCTS: Statistics = {
    (USER,): {
        "user_item_nunique": (PRODUCT, "nunique"),
        "user_category_nunique": (CATEGORY, "nunique"),
        "user_campaign_nunique": (CAMPAIGN, "nunique"),
        "user_webpage_nunique": (PAGE, "nunique"),
    },
    (PRODUCT,): {
        "item_user_nunique": (USER, "nunique"),
        "product_campaign_nunique": (CAMPAIGN, "nunique"),
        "product_webpage_nunique": (PAGE, "nunique"),
    },
    (CAMPAIGN,): {
        "campaign_product_nunique": (PRODUCT, "nunique"),
        "campaign_webpage_nunique": (PAGE, "nunique"),
    },
}
USER_PERIOD_COUNTS: Statistics = {
    (USER, "day"): {"user_day_count": (USER, "count")},
    (USER, "time_bin_7"): {"user_time_bin_count": (USER, "count")},
}
HOURLY_TRAFFIC: Statistics = {
    ("time_id",): {
        f"time_id_{name}_count": (name, "count") for name in (USER, *preset.AD_COLUMNS)
    }
}
USER_PRODUCT_HISTORY = {
    LABEL: ("count", "sum", "mean"),
    "user_depth": ("min", "max"),
    "var_1": ("std",),
    PAGE: ("nunique",),
}

MEASURES = ("user_depth", "user_group_id", "var_1")

USER_SHARE_FEATURES = assign_cube(
    "exposure", [PRODUCT, CATEGORY, CAMPAIGN, PAGE, preset.PLACEMENT, "time_bin_7"]
)
PRODUCT_SHARE_FEATURES = preset.keys(CAMPAIGN, PAGE)
CONTEXT_SHARE_FEATURES = preset.keys("gender", "user_group_id", "var_1")
CONTEXTS = {"campaign": CAMPAIGN, "webpage": PAGE}


def build_statistic_lookups(df: DataFrame, statistics: Statistics) -> list[Lookup]:
    """Build one lookup for each set of grouping columns in ``statistics``."""
    return [
        build_aggregate_lookup(df, group_cols, aggs)
        for group_cols, aggs in statistics.items()
    ]


def _with_statistics(
    df: DataFrame, statistics: Statistics, *keep_cols: str
) -> DataFrame:
    lookups = merge_lookups(build_statistic_lookups(df, statistics), [USER])
    return preset.select_new_columns(attach(df, lookups), df, *keep_cols)


def _read_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return preset.timed(
        preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    )


def count_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode the 32 attribute, time and cross keys of each impression."""
    df = _read_prepared(spark, data_dir)
    return preset.select_new_columns(
        aggregates.count_encode(df, preset.get_count_encoding_keys()), df
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null products and categories per user, and non-null user IDs per product."""
    return _with_statistics(preset.read_impressions(spark, data_dir), GROUP_COUNTS)


def group_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for each impression's user, product and campaign."""
    return _with_statistics(preset.read_impressions(spark, data_dir), GROUP_DISTINCTS)


def user_period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's impressions per day, and per daypart across all days."""
    return _with_statistics(_read_prepared(spark, data_dir), USER_PERIOD_COUNTS)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null user, product, campaign and page values in each impression's hour."""
    return _with_statistics(_read_prepared(spark, data_dir), HOURLY_TRAFFIC, "time_id")


def get_moment_feature_names(cross_keys: Sequence[Key]) -> list[str]:
    """Return moment feature names: all measures by category key, plus user depth by cross key."""
    return [
        name
        for measure in MEASURES
        for name in feature_names(
            (*preset.CATEGORY_KEYS, *(cross_keys if measure == "user_depth" else ())),
            aggregates.moment_templates(measure),
        )
    ]


def group_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of user depth, user group and ``var_1`` per key."""
    df = _read_prepared(spark, data_dir)
    cross_keys = preset.get_cross_keys()
    names = get_moment_feature_names(cross_keys)
    sums = aggregates.moment_sums(MEASURES)
    features = aggregates.moment_features(MEASURES)
    lookups = build_key_lookups(df, preset.CATEGORY_KEYS + cross_keys, sums, features)
    return attach(df, [lookup.only(names) for lookup in lookups]).select(
        *ROW_KEY, *names
    )


def build_daily_mean_lookups(df: DataFrame) -> list[Lookup]:
    """Build lookups of the daily mean user depth for each category key."""
    return aggregates.build_period_mean_lookups(
        df, "user_depth", preset.CATEGORY_KEYS, "day"
    )


def daily_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean user depth per category key on each impression's day."""
    df = _read_prepared(spark, data_dir)
    return preset.select_new_columns(attach(df, build_daily_mean_lookups(df)), df)


def aggregate_join(
    spark: SparkSession,
    data_dir: str,
    on: Sequence[str] = (USER, PRODUCT),
    methods: Mapping[str, Sequence[str]] = USER_PRODUCT_HISTORY,
) -> DataFrame:
    """Join training set aggregates to the test rows. Defaults to user-product history."""
    train_df, test_df = (
        inputs.read(spark, data_dir, table) for table in (inputs.TRAIN, inputs.TEST)
    )
    return preset.select_new_columns(
        aggregates.aggregate_join(train_df, test_df, on, methods), test_df
    )


def _as_feature_shares(
    shares_df: DataFrame, entity_col: str, value_type: str
) -> DataFrame:
    value = F.col(KEY_VALUE).cast(value_type).alias("feature_value")
    return shares_df.select(
        entity_col, F.col(KEY_NAME).alias("feature"), value, shares.RATIO
    )


def _join_wide_shares(
    df: DataFrame, share_maps: Sequence[shares.SparseShares]
) -> DataFrame:
    return preset.select_new_columns(
        attach(df, [share_map.wide() for share_map in share_maps]), df
    )


def user_shares(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Compute each user's shares by product, category, campaign, page, placement and daypart.

    Returns one row per user and value or, with ``wide``, share columns for every impression.
    """
    df = _read_prepared(spark, data_dir)
    if wide:
        return _join_wide_shares(df, build_user_share_maps(df))
    return _as_feature_shares(
        shares.shares(df, USER, USER_SHARE_FEATURES), USER, "string"
    )


def product_shares(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Compute each product's impression shares by campaign and page.

    With ``wide``, the shares are returned as columns for every impression.
    """
    df = preset.read_impressions(spark, data_dir)
    if wide:
        return _join_wide_shares(df, build_product_share_maps(df))
    shares_df = shares.shares(df, PRODUCT, PRODUCT_SHARE_FEATURES)
    return _as_feature_shares(shares_df, PRODUCT, "bigint")


def context_shares(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    """Compute gender, user group and ``var_1`` shares per campaign and page, including zeros.

    With ``wide``, the shares are returned as columns for every impression.
    """
    df = preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    if wide:
        return _join_wide_shares(df, build_context_share_maps(df))
    columns = [key.name for key in CONTEXT_SHARE_FEATURES]

    def compute_shares(entity_col: str) -> DataFrame:
        audience_df = df.select(F.col(entity_col).alias("context_id"), *columns)
        shares_df = shares.dense_shares(
            audience_df, "context_id", CONTEXT_SHARE_FEATURES
        )
        return _as_feature_shares(shares_df, "context_id", "int")

    return stack(
        dict(zip(CONTEXTS, map_concurrently(spark, compute_shares, CONTEXTS.values()))),
        "context",
    )


def build_user_share_maps(df: DataFrame) -> list[shares.SparseShares]:
    """Build the ``user_<feature>_<value>_ratio`` shares from impressions with time features."""
    return [shares.sparse_shares(df, USER, USER_SHARE_FEATURES, "user")]


def build_product_share_maps(df: DataFrame) -> list[shares.SparseShares]:
    """Build the ``product_<feature>_<value>_ratio`` shares from impressions."""
    return [shares.sparse_shares(df, PRODUCT, PRODUCT_SHARE_FEATURES, "product")]


def build_context_share_maps(df: DataFrame) -> list[shares.SparseShares]:
    """Build the ``<context>_<feature>_<value>_ratio`` shares from cleaned impressions."""
    vocabulary = shares.share_vocabulary(df, CONTEXT_SHARE_FEATURES)
    return [
        shares.sparse_shares(
            df, entity_col, CONTEXT_SHARE_FEATURES, context, vocabulary
        )
        for context, entity_col in CONTEXTS.items()
    ]


def user_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-user activity, distinct counts, depth and click rate to ``user_profile``."""
    df = preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    statistics = {
        "user_id_count": (USER, "count"),
        "labelled_rows": (LABEL, "count"),
        "user_id_is_click_mean": (LABEL, "mean"),
        "user_id_is_click_std": (LABEL, "std"),
        "user_depth_by_user_id_mean": ("user_depth", "mean"),
        "user_depth_by_user_id_std": ("user_depth", "std"),
        **GROUP_DISTINCTS[(USER,)],
    }
    stats_df = build_aggregate_lookup(df, [USER], statistics).table
    profile_df = stats_df.join(
        aggregates.mode_per_entity(df, USER, PRODUCT), USER, "left"
    ).select(
        *stats_df.columns,
        F.col(PRODUCT).alias("top_product"),
        (F.col(ROW_COUNT) / F.col("user_id_count")).alias("top_product_ratio"),
    )
    return OutputFolder(spark, output_dir).table("user_profile").replace(profile_df)


def store_training_lookups(train_df: DataFrame, folder: OutputFolder) -> None:
    """Store the counts, depth sums and product shares that :func:`with_training_lookups` needs."""
    df = preset.clean_profile_columns(train_df)
    sums = {**aggregates.count_sums(), **aggregates.moment_sums(["user_depth"])}
    product_shares_df = shares.shares(df, USER, [PRODUCT]).select(
        USER, F.col(KEY_VALUE).cast("bigint").alias(PRODUCT), shares.RATIO
    )
    key_totals_df = sum_by_keys(df, preset.ID_KEYS, sums)
    folder.replace_all({"key_totals": key_totals_df, "product_mix": product_shares_df})


def with_training_lookups(df: DataFrame, folder: OutputFolder) -> DataFrame:
    """Add counts, depth moments and the user-product share from the stored lookups."""
    features = {
        **aggregates.count_features(),
        **aggregates.moment_features(["user_depth"]),
    }
    lookups = build_lookups_from_totals(
        folder.table("key_totals").read(), df, preset.ID_KEYS, features
    )
    joined_df = attach(
        df, [*lookups, Lookup(folder.table("product_mix").read(), [USER, PRODUCT])]
    )
    is_known = F.col("user_id_count").isNotNull() & F.col(PRODUCT).isNotNull()
    ratio = F.when(is_known, F.coalesce(shares.RATIO, F.lit(0.0)))
    return joined_df.withColumn("user_product_ratio", ratio).drop(shares.RATIO)


def train_only_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store lookups on training data only, then apply them to test rows as in serving."""
    folder = OutputFolder(spark, output_dir)
    store_training_lookups(inputs.read(spark, data_dir, inputs.TRAIN), folder)
    return with_training_lookups(
        inputs.read(spark, data_dir, inputs.TEST), folder
    ).select(
        ID,
        *feature_names(preset.ID_KEYS, aggregates.count_features()),
        *feature_names(preset.ID_KEYS, aggregates.moment_templates("user_depth")),
        "user_product_ratio",
    )
