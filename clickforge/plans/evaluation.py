"""Evaluate the ranking performance of click-rate baselines and individual features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions.keys import feature_names
from clickforge.operators import aggregates, baselines, metrics
from clickforge.operators.folds import FOLD
from clickforge.operators.metrics import AUC, UNSCORED
from clickforge.operators.rows import create_names_df, union_by_name
from clickforge.operators.tally import KEY_NAME
from clickforge.plans import preset
from clickforge.plans.preset import (
    CAMPAIGN,
    ENTITY_KEYS,
    ID,
    LABEL,
    PAGE,
    PRODUCT,
    USER,
)
from clickforge.runtime import checkpoint_dataframe
from clickforge.sources import inputs

RAW_FEATURES = ("age_level", "user_depth", "user_group_id", "var_1")
SEGMENTS = (USER, CAMPAIGN, PAGE)

_WEIGHT = "count"


def _score_out_of_fold(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate duplicate labelled rows into weighted rows and add out-of-fold baseline scores."""
    folds_df = preset.with_model_folds(preset.read_labelled(spark, data_dir))
    weighted_df = checkpoint_dataframe(
        folds_df.groupBy(FOLD, LABEL, *keys, *extra_cols).count()
    )
    return baselines.with_out_of_fold_scores(
        weighted_df, preset.keys(*keys), LABEL, F.col(_WEIGHT)
    )


def roc_auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the product click-rate baseline for each validation fold."""
    scored_df = _score_out_of_fold(spark, data_dir, [PRODUCT])
    auc_df = metrics.roc_auc(scored_df, LABEL, "product_score", [FOLD], F.col(_WEIGHT))
    return auc_df.withColumn(AUC, metrics.rounded_auc()).drop(UNSCORED)


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product baseline's exact out-of-fold AUC per user, campaign and page."""
    scored_df = _score_out_of_fold(spark, data_dir, [PRODUCT], SEGMENTS)
    segments_df = scored_df.unpivot(
        [LABEL, "product_score", _WEIGHT], list(SEGMENTS), "segment", "segment_id"
    ).dropna(subset="segment_id")
    group_cols = ["segment", "segment_id"]
    return metrics.roc_auc(
        segments_df, LABEL, "product_score", group_cols, F.col(_WEIGHT)
    ).drop(UNSCORED)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and spread of fold AUCs for user, product, campaign and page baselines."""
    keys = [key.name for key in ENTITY_KEYS]
    score_cols = [F.col(f"{key}_score").alias(key) for key in keys]
    scored_df = _score_out_of_fold(spark, data_dir, keys)
    unpivoted_df = scored_df.unpivot(
        [FOLD, LABEL, _WEIGHT], score_cols, KEY_NAME, "score"
    )
    auc_df = metrics.roc_auc(
        unpivoted_df, LABEL, "score", [KEY_NAME, FOLD], F.col(_WEIGHT)
    )
    return metrics.cv_summary(
        union_by_name([auc_df, create_names_df(spark, KEY_NAME, keys)]), [KEY_NAME]
    )


def _score_blended_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    blended_score = (F.col("user_id_score") + F.col("product_score")) / 2
    return _score_out_of_fold(spark, data_dir, [USER, PRODUCT]).withColumn(
        "score", blended_score
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of the user and product baselines with actual clicks per score decile."""
    rounded_df = _score_blended_baseline(spark, data_dir).withColumn(
        "score", F.round("score", 9)
    )
    return metrics.calibration(rounded_df, LABEL, "score", F.col(_WEIGHT))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fold AUCs to within 0.001 for the high-cardinality blended user/product score."""
    scored_df = _score_blended_baseline(spark, data_dir)
    return metrics.approx_roc_auc(
        scored_df, LABEL, "score", [FOLD], F.col(_WEIGHT)
    ).drop(UNSCORED)


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from the user baseline's five fold models, along with their mean."""
    train_df = preset.with_model_folds(preset.read_labelled(spark, data_dir))
    test_df = inputs.read(spark, data_dir, inputs.TEST).select(ID, USER)
    scored_df = baselines.with_fold_predictions(
        test_df, train_df, USER, LABEL, preset.FOLDS, "probability"
    )
    return scored_df.drop(USER)


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen raw and count-encoded features by univariate AUC."""
    encoded_df = aggregates.count_encode(
        preset.read_impressions(spark, data_dir), ENTITY_KEYS
    )
    feature_cols = [
        *RAW_FEATURES,
        *feature_names(ENTITY_KEYS, aggregates.count_features()),
    ]
    return metrics.roc_auc_per_column(encoded_df, LABEL, feature_cols, "feature")
