"""Target encoding for a 0/1 label: unsmoothed mean and sample standard deviation per key value.

Both statistics derive from two additive counts: labelled rows and positives. Excluding a fold
therefore only requires a subtraction on the small totals table, not another scan of the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.keys import Keys, as_keys, feature_names
from clickforge.functions.sql import quoted
from clickforge.operators.folds import FOLD
from clickforge.operators.lookups import Lookup, attach
from clickforge.operators.rows import drop_null_rows, union_by_name
from clickforge.operators.tally import (
    KEY_NAME,
    KEY_VALUE,
    Features,
    build_key_lookups,
    build_lookups_from_totals,
    sum_by_keys,
    key_window,
)

LABELLED = "labelled_rows"
CLICKS = "click_rows"
HELD_OUT_FOLD = "held_out_fold"


def label_sums(label_col: str, weight: Column | int = 1) -> dict[str, Column]:
    """Return the expressions to sum for labelled row and click counts, weighted by ``weight``."""
    return {
        LABELLED: F.col(label_col).isNotNull().cast("int") * weight,
        CLICKS: F.coalesce(label_col, F.lit(0)) * weight,
    }


def label_mean(labelled_count: Column, click_count: Column) -> Column:
    """Return the click rate, or null if there are no labelled rows."""
    return F.try_divide(click_count, labelled_count)


def label_std(labelled_count: Column, click_count: Column) -> Column:
    """Return the sample standard deviation of the labels, or null if there are fewer than two."""
    numerator = click_count.cast("double") * (labelled_count - click_count)
    return F.sqrt(F.try_divide(numerator, labelled_count * (labelled_count - 1.0)))


def target_templates(label_col: str) -> list[str]:
    """Return the column name templates for the mean and standard deviation."""
    return [f"{{key}}_{label_col}_mean", f"{{key}}_{label_col}_std"]


def _target_features(
    label_col: str, labelled_count: Column, click_count: Column
) -> Features:
    exprs = label_mean(labelled_count, click_count), label_std(
        labelled_count, click_count
    )
    return dict(zip(target_templates(label_col), exprs))


def target_statistics(df: DataFrame, keys: Keys, label_col: str) -> DataFrame:
    """Count labelled rows and clicks per key value, to be stored and used for encoding later."""
    return sum_by_keys(drop_null_rows(df, label_col), keys, label_sums(label_col))


def target_encode(
    df: DataFrame, stats_df: DataFrame, keys: Keys, label_col: str
) -> DataFrame:
    """Encode ``df`` using :func:`target_statistics` from another dataset; unseen keys get nulls."""
    features = _target_features(label_col, F.col(LABELLED), F.col(CLICKS))
    lookups = build_lookups_from_totals(stats_df, df, keys, features)
    return attach(df, lookups, feature_names(keys, features))


def build_out_of_fold_lookups(
    df: DataFrame,
    keys: Keys,
    label_col: str,
    fold_col: str = FOLD,
    weight: Column | int = 1,
) -> list[Lookup]:
    """Build lookups that encode labelled rows out-of-fold and unlabelled rows using all folds."""
    labelled_count, click_count = (
        F.sum(c).over(key_window()) - F.col(c) for c in (LABELLED, CLICKS)
    )
    features = _target_features(label_col, labelled_count, click_count)
    return build_key_lookups(
        df, keys, label_sums(label_col, weight), features, per=[fold_col]
    )


def target_encode_out_of_fold(
    df: DataFrame, keys: Keys, label_col: str, fold_col: str = FOLD
) -> DataFrame:
    """Add ``<key>_<label>_mean`` and ``_std``, computed out-of-fold to prevent target leakage."""
    lookups = build_out_of_fold_lookups(df, keys, label_col, fold_col)
    return attach(df, lookups, feature_names(keys, target_templates(label_col)))


def target_encode_nested(
    df: DataFrame,
    keys: Keys,
    label_col: str,
    model_fold_col: str,
    encoding_fold_col: str,
    num_folds: int,
) -> DataFrame:
    """Return each labelled row once per held-out model fold, encoded without that fold's labels.

    Validation rows are encoded using all other model folds. Training rows also exclude their own
    encoding fold. Rows are replicated only after the joins.
    """
    features = {}
    for held_out_fold in range(num_folds):
        is_train = F.col(model_fold_col) != held_out_fold
        counts = []
        for count_col in (LABELLED, CLICKS):
            train_sum = F.sum(F.when(is_train, F.col(count_col)).otherwise(0))
            in_fold_sum = F.when(
                is_train, train_sum.over(key_window(encoding_fold_col))
            ).otherwise(0)
            counts.append(train_sum.over(key_window()) - in_fold_sum)
        for template, expr in _target_features(label_col, *counts).items():
            features[f"{template}_{held_out_fold}"] = expr
    lookups = build_key_lookups(
        df,
        keys,
        label_sums(label_col),
        features,
        per=[model_fold_col, encoding_fold_col],
    )

    def build_fold_case_expr(name: str) -> str:
        cases = (
            f"WHEN {fold} THEN {quoted(f'{name}_{fold}')}" for fold in range(num_folds)
        )
        return f"CASE {HELD_OUT_FOLD} {' '.join(cases)} END AS {quoted(name)}"

    replicated_df = attach(df, lookups).withColumn(
        HELD_OUT_FOLD, F.explode(F.lit(list(range(num_folds))))
    )
    return replicated_df.selectExpr(
        *map(quoted, df.columns),
        HELD_OUT_FOLD,
        f"{quoted(model_fold_col)} = {HELD_OUT_FOLD} AS is_validation",
        *map(build_fold_case_expr, feature_names(keys, target_templates(label_col))),
    )


def build_label_support_report(
    train_df: DataFrame, new_df: DataFrame, keys: Keys, label_col: str
) -> DataFrame:
    """For each key, count ``new_df`` rows whose value is null or has 0, 1 or 2+ training labels."""
    combined_df = union_by_name(
        [train_df, new_df.drop(label_col).withColumn("_new", F.lit(1))]
    )
    totals_df = sum_by_keys(
        combined_df,
        keys,
        {"rows": F.col("_new"), "support": label_sums(label_col)[LABELLED]},
    )
    key_names = F.explode(F.lit([key.name for key in as_keys(keys)]))
    row_counts_df = new_df.agg(F.count("*").alias("size")).withColumn(
        KEY_NAME, key_names
    )
    support = F.col("support")

    def sum_or_zero(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), F.lit(0))

    return (
        union_by_name([totals_df.drop(KEY_VALUE), row_counts_df])
        .groupBy(KEY_NAME)
        .agg(
            (sum_or_zero(F.col("size")) - sum_or_zero(F.col("rows"))).alias(
                "null_rows"
            ),
            sum_or_zero(F.when(support == 0, F.col("rows"))).alias("unseen_rows"),
            sum_or_zero(F.when(support == 1, F.col("rows"))).alias("single_rows"),
            sum_or_zero(F.when(support > 1, F.col("rows"))).alias("supported_rows"),
            F.count_if((support == 0) & (F.col("rows") > 0)).alias("unseen_values"),
        )
    )
