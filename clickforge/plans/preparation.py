"""Row-level impression preprocessing: cleaning, time features, crosses, encodings and folds."""

from pyspark.sql import DataFrame, SparkSession

from clickforge.functions.clock import HOUR_POSITIONS
from clickforge.functions.keys import feature_names
from clickforge.models.matrix import feature_array
from clickforge.operators import aggregates, dictionaries
from clickforge.operators.lookups import attach
from clickforge.operators.rows import (
    create_report_df,
    split_labelled_unlabelled,
    stack,
    with_crosses,
)
from clickforge.operators.tally import build_key_lookups
from clickforge.plans import preset
from clickforge.plans.preset import (
    CAMPAIGN,
    CATEGORY,
    ID,
    LABEL,
    PAGE,
    PRODUCT,
    ROW_KEY,
)
from clickforge.sources.stored import OutputFolder

ONE_HOT_KEYS = preset.keys(PRODUCT, CATEGORY, CAMPAIGN, PAGE)
MATRIX_FEATURES = (*preset.ATTRIBUTES, "day", "hour", "minute", "time_id")


def preprocess_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union train and test, recode the viewer profile columns and write ``clean_impressions``."""
    clean_df = preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    return OutputFolder(spark, output_dir).table("clean_impressions").replace(clean_df)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract time parts, hour index, flags and dayparts per impression; null for invalid dates."""
    df = preset.read_impressions(spark, data_dir)
    return preset.select_new_columns(preset.timed(df), df)


def cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 19 ad and viewer feature crosses for each impression as string columns."""
    df = preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    return preset.select_new_columns(with_crosses(df, preset.get_cross_keys()), df)


def cross_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three-way crosses of the six ad and viewer attributes as string columns."""
    df = preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    return preset.select_new_columns(with_crosses(df, preset.TRIPLES), df)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the 19 feature crosses as dense integer codes in lexicographic order."""
    df = preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    return preset.select_new_columns(
        dictionaries.label_encode(df, preset.get_cross_keys()), df
    )


def compat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the features that differ in the legacy layout, for models trained on that layout.

    Legacy time flags are derived from the hour, and legacy ad-viewer crosses repeat the ad column.
    """
    df = preset.timed(preset.read_impressions(spark, data_dir), legacy=True)
    crosses = preset.get_ad_viewer_crosses(legacy=True)
    features = {**dictionaries.code_features(), **aggregates.count_features()}
    measures = aggregates.count_sums()
    lookups = build_key_lookups(
        df, crosses, measures, features, extend=dictionaries.with_codes
    )
    feature_cols = [
        name for template in features for name in feature_names(crosses, [template])
    ]
    encoded_df = attach(df, lookups).select(*ROW_KEY, *HOUR_POSITIONS, *feature_cols)
    return dictionaries.codes_as_keys(encoded_df, crosses)


def one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the ad attributes as a sparse vector and write its ``vocabulary`` table."""
    df = preset.read_impressions(spark, data_dir)
    table = OutputFolder(spark, output_dir).table("vocabulary")
    vocabulary_df = table.replace(dictionaries.one_hot_vocabulary(df, ONE_HOT_KEYS))
    return preset.select_new_columns(
        dictionaries.one_hot(df, ONE_HOT_KEYS, vocabulary_df), df
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build model-agnostic numeric feature vectors in a fixed order, leaving missing values null.

    Writes ``fit_rows``, ``score_rows`` and ``feature_names``, which records the feature order.
    """
    df = preset.timed(
        preset.clean_profile_columns(preset.read_impressions(spark, data_dir))
    )
    matrix_df = df.select(
        *ROW_KEY, LABEL, feature_array(MATRIX_FEATURES).alias("features")
    )
    feature_names_df = create_report_df(
        spark, enumerate(MATRIX_FEATURES), "position int, name string"
    )
    labelled_df, unlabelled_df = split_labelled_unlabelled(matrix_df, LABEL)
    outputs = OutputFolder(spark, output_dir).replace_all(
        {
            "fit_rows": labelled_df,
            "score_rows": unlabelled_df,
            "feature_names": feature_names_df,
        }
    )
    combined_df = stack(
        {"fit": outputs["fit_rows"], "score": outputs["score_rows"]}, "use_for"
    )
    return combined_df.select(*ROW_KEY, "use_for", LABEL, "features")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row two stratified folds: one for target encoding, one for the model.

    Use :func:`clickforge.operators.folds.split_by_fold` to get a fold's train/validation split.
    """
    df = preset.read_labelled(spark, data_dir).select(ID, LABEL)
    return preset.with_both_folds(df)
