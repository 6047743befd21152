"""Label-derived features: trailing click rates and leakage-free target encodings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.clock import to_minute_sort_key
from clickforge.functions.keys import Keys
from clickforge.operators import target
from clickforge.operators.history import TrailingRates, past_only_lookups
from clickforge.operators.lookups import attach
from clickforge.plans import preset
from clickforge.plans.preset import DATE, ENTITY_KEYS, ID, LABEL, TARGET_KEYS, USER
from clickforge.runtime import materialize_to_parquet
from clickforge.sources import inputs
from clickforge.sources.stored import OutputFolder

# Keys whose encodings are looked up for individual impressions at serving time.
SERVING_KEYS = preset.ID_KEYS + preset.keys(preset.PLACEMENT)


def trailing_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's click rate over the two days before each impression's day."""
    df = preset.timed(preset.read_impressions(spark, data_dir))
    rates = TrailingRates([USER], [preset.TRAILING_DAYS], preset.SCORED_DAYS)
    return preset.select_new_columns(rates.apply(df, LABEL), df, USER, "day")


def trailing_rate_grid(
    spark: SparkSession,
    data_dir: str,
    keys: Keys = ENTITY_KEYS,
    windows: Sequence[int] = (1, 2, 3),
    scored_days: tuple[int, int] | None = preset.SCORED_DAYS,
) -> DataFrame:
    """Compute trailing click rates for every combination of key and window length."""
    df = preset.timed(preset.read_impressions(spark, data_dir))
    return preset.select_new_columns(
        TrailingRates(keys, windows, scored_days).apply(df, LABEL), df
    )


def past_only_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time counts and click rates as of the minute before each impression."""
    shown_at = to_minute_sort_key(F.col(DATE))
    df = preset.read_impressions(spark, data_dir).withColumn("shown_at", shown_at)
    # At minute granularity, the combined cardinality of these keys is too high for a cube to help.
    keys = [key.name for key in ENTITY_KEYS]
    return preset.select_new_columns(
        attach(df, past_only_lookups(df, keys, LABEL, "shown_at")), df
    )


def target_encode_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode test rows with training click rates and write ``target_statistics`` for reuse."""
    train_df = preset.clean_profile_columns(preset.read_labelled(spark, data_dir))
    test_df = preset.clean_profile_columns(inputs.read(spark, data_dir, inputs.TEST))
    table = OutputFolder(spark, output_dir).table("target_statistics")
    stats_df = table.replace(target.target_statistics(train_df, TARGET_KEYS, LABEL))
    return preset.select_new_columns(
        target.target_encode(test_df, stats_df, TARGET_KEYS, LABEL), test_df
    )


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every impression with out-of-fold click rates."""
    df = preset.clean_profile_columns(preset.read_impressions(spark, data_dir)).drop(
        DATE
    )
    folds_df = materialize_to_parquet(preset.with_encoding_folds(df))
    return preset.select_new_columns(
        target.target_encode_out_of_fold(folds_df, TARGET_KEYS, LABEL), df
    )


def target_encode_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target encodings per model fold so validation labels never leak into features."""
    df = preset.read_labelled(spark, data_dir).select(
        ID, USER, *preset.AD_COLUMNS, LABEL
    )
    folds_df = materialize_to_parquet(preset.with_both_folds(df))
    encoded_df = target.target_encode_nested(
        folds_df,
        ENTITY_KEYS,
        LABEL,
        preset.MODEL_FOLD,
        preset.ENCODING_FOLD,
        preset.FOLDS,
    )
    return preset.select_new_columns(encoded_df, folds_df)


def unseen_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows with missing or low-support encodings due to null, unseen or rare keys."""
    test_df = inputs.read(spark, data_dir, inputs.TEST)
    return target.build_label_support_report(
        preset.read_labelled(spark, data_dir), test_df, SERVING_KEYS, LABEL
    )
