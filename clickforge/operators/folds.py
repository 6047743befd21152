"""Deterministic, stratified cross-validation folds."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickforge.operators.joins import ROW_ID
from clickforge.operators.lookups import Lookup, attach
from clickforge.operators.ordered import SLICES_PER_PARTITION
from clickforge.runtime import (
    repartition_by_keys,
    get_shuffle_partitions,
    estimate_num_partitions,
)

FOLD = "fold"


def with_folds(
    df: DataFrame,
    label_col: str,
    num_folds: int,
    seeds: Mapping[str, int],
    id_col: str = ROW_ID,
) -> DataFrame:
    """Append one fold column per ``name: seed`` entry in ``seeds``; unlabelled rows get null.

    Within each class, rows are ordered by the MD5 of ``<seed>:<id>`` and assigned round-robin, so
    per-class fold sizes differ by at most one and assignments do not depend on input order.

    To avoid sorting a whole class in one task, it is split by digest prefix into contiguous slices,
    which are balanced because digests are uniform. Row numbers in each slice are offset by the
    row count of the preceding slices.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    num_partitions = estimate_num_partitions(df.sparkSession, df.count())
    num_slices = SLICES_PER_PARTITION * (
        num_partitions or get_shuffle_partitions(df.sparkSession)
    )
    prefix_length = math.ceil(math.log(num_slices, 16))
    id_string = F.col(id_col).cast("string")
    result_df = df
    for fold_col, seed in seeds.items():
        digest = F.md5(F.concat(F.lit(f"{seed}:"), id_string))
        slice_col = f"_{fold_col}_slice"
        slice_exprs = {slice_col: F.substring(digest, 1, prefix_length)}
        offset_col = f"_{fold_col}_start"
        offset = F.sum("count").over(
            Window.partitionBy(label_col).orderBy(slice_col)
        ) - F.col("count")
        counts_df = df.withColumns(slice_exprs).groupBy(slice_col, label_col).count()
        offset_lookup = Lookup(
            counts_df.select(slice_col, label_col, offset.alias(offset_col)),
            [slice_col, label_col],
        )
        # Digests compress poorly, so recompute them after the shuffle.
        shuffled_df = repartition_by_keys(
            attach(result_df.withColumns(slice_exprs), [offset_lookup]),
            num_partitions,
            slice_col,
            label_col,
        )
        row_index = (
            F.row_number().over(
                Window.partitionBy(slice_col, label_col).orderBy(digest, id_col)
            )
            - 1
        )
        fold = ((F.col(offset_col) + row_index) % num_folds).cast("int")
        result_df = shuffled_df.withColumn(fold_col, fold).drop(slice_col, offset_col)
    return result_df


def split_by_fold(
    df: DataFrame, fold_index: int, fold_col: str = FOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for a fold, excluding rows with a null fold."""
    return df.filter(F.col(fold_col) != fold_index), df.filter(
        F.col(fold_col) == fold_index
    )
