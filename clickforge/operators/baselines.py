"""Baseline models that predict the click-through rate grouped by a single key.

Null or unseen keys fall back to the global rate. Trained models should outperform these baselines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.functions.keys import Keys, feature_names
from clickforge.operators.folds import FOLD
from clickforge.operators.lookups import Lookup, attach, lookup_join
from clickforge.operators.target import (
    CLICKS,
    LABELLED,
    label_mean,
    label_sums,
    build_out_of_fold_lookups,
    target_templates,
)
from clickforge.runtime import checkpoint_dataframe

SCORE_TEMPLATE = "{key}_score"


def _count_labels(
    df: DataFrame, label_col: str, *group_cols: str, weight: Column | int = 1
) -> DataFrame:
    sums = label_sums(label_col, weight)
    return df.groupBy(*group_cols).agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )


def with_out_of_fold_scores(
    df: DataFrame, keys: Keys, label_col: str, weight: Column | int = 1
) -> DataFrame:
    """Append ``<key>_score``, the out-of-fold baseline prediction for each key."""
    out_of_fold_sums = (
        F.sum(column).over(Window.partitionBy()) - F.col(column)
        for column in (LABELLED, CLICKS)
    )
    fold_counts_df = _count_labels(df, label_col, FOLD, weight=weight)
    fallback_lookup = Lookup(
        fold_counts_df.select(FOLD, label_mean(*out_of_fold_sums).alias("_overall")),
        [FOLD],
    )
    rate_cols = feature_names(keys, target_templates(label_col)[:1])
    lookups = build_out_of_fold_lookups(df, keys, label_col, weight=weight)
    scores = [
        F.coalesce(rate_col, "_overall").alias(score_col)
        for rate_col, score_col in zip(rate_cols, feature_names(keys, [SCORE_TEMPLATE]))
    ]
    return attach(df, [fallback_lookup, *lookups]).select(*df.columns, *scores)


def _with_rates(
    df: DataFrame, counts_df: DataFrame, key: str, model_filters: dict[str, Column]
) -> DataFrame:
    """Append one predicted rate per model, using the ``counts_df`` rows that match its filter."""
    rates = []
    for name, condition in model_filters.items():
        labelled, clicks = (
            F.sum(F.when(condition, F.col(column))) for column in (LABELLED, CLICKS)
        )
        rates.append(label_mean(labelled, clicks).alias(name))
    counts_df = checkpoint_dataframe(counts_df)
    global_rates = counts_df.agg(*rates).collect()[0]
    scored_df = lookup_join(df, counts_df.groupBy(key).agg(*rates), [key])
    return scored_df.withColumns(
        {name: F.coalesce(name, F.lit(global_rates[name])) for name in model_filters}
    )


def with_rate_prediction(
    df: DataFrame, train_df: DataFrame, key: str, label_col: str, output_col: str
) -> DataFrame:
    """Append the prediction of a baseline fitted on all labelled rows of ``train_df``."""
    return _with_rates(
        df, _count_labels(train_df, label_col, key), key, {output_col: F.lit(True)}
    )


def with_fold_predictions(
    df: DataFrame,
    train_df: DataFrame,
    key: str,
    label_col: str,
    num_folds: int,
    output_col: str,
) -> DataFrame:
    """Append ``<output_col>_<k>``, fitted without fold k, and their mean as ``output_col``."""
    model_filters = {
        f"{output_col}_{fold}": F.col(FOLD) != fold for fold in range(num_folds)
    }
    scored_df = _with_rates(
        df, _count_labels(train_df, label_col, key, FOLD), key, model_filters
    )
    return scored_df.withColumn(output_col, sum(map(F.col, model_filters)) / num_folds)
