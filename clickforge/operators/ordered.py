"""Cumulative sums, row numbers, lags and forward fills over ordered groups of any size.

A window partitioned by group sorts each group in a single task. To avoid that skew, large groups
are range-partitioned into contiguous *slices*. The window runs per slice, and state from preceding
slices is carried over through a small table with one row per slice.

The input is scanned more than once, so pass a materialised DataFrame or a cheap view of one.
``order_cols`` should uniquely identify each row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickforge.functions.sql import null_safe_join_condition
from clickforge.operators.joins import broadcast_if_small, left_join
from clickforge.runtime import checkpoint_dataframe, get_shuffle_partitions

ROWS_PER_SLICE_CONF = "spark.clickforge.rowsPerSlice"
_DEFAULT_ROWS_PER_SLICE = 20_000
SLICES_PER_PARTITION = 16

_SLICE = "_slice"


def positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Append the zero-based row number within each group."""
    return with_exclusive_cumsum(df, group_cols, order_cols, F.lit(1), output_col)


def with_exclusive_cumsum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Append the sum of ``value`` over the group's preceding rows; 0 for the first row."""
    sliced_df, split_groups_df = _slice(df, group_cols, order_cols)
    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    result_df = sliced_df.withColumn(output_col, _exclusive_cumsum(value, slice_window))
    if split_groups_df is None:
        return result_df.drop(_SLICE)
    slice_totals_df = split_groups_df.groupBy(*group_cols, _SLICE).agg(
        F.sum(value).alias("_carry")
    )
    carry_df = slice_totals_df.withColumn(
        "_carry", _exclusive_cumsum(F.col("_carry"), _cross_slice_window(group_cols))
    )
    return (
        left_join(
            result_df,
            broadcast_if_small(carry_df),
            [*group_cols, _SLICE],
            match_nulls=True,
        )
        .withColumn(output_col, F.col(output_col) + F.coalesce("_carry", F.lit(0)))
        .drop(_SLICE, "_carry")
    )


def with_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Append ``value_col`` from the group's previous row; null for the first row."""
    sliced_df, split_groups_df = _slice(df, group_cols, order_cols)
    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    if split_groups_df is None:
        return sliced_df.withColumn(
            output_col, F.lag(value_col).over(slice_window)
        ).drop(_SLICE)
    last_values_df = split_groups_df.groupBy(*group_cols, _SLICE).agg(
        F.max_by(value_col, F.struct(*order_cols)).alias(output_col)
    )
    carry_df = last_values_df.withColumn(
        output_col, F.lag(output_col).over(_cross_slice_window(group_cols))
    )
    joined_df = left_join(
        sliced_df, broadcast_if_small(carry_df), [*group_cols, _SLICE], match_nulls=True
    )
    is_first = F.row_number().over(slice_window) == 1
    previous = F.when(is_first, F.col(output_col)).otherwise(
        F.lag(value_col).over(slice_window)
    )
    return joined_df.withColumn(output_col, previous).drop(_SLICE)


def forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the group."""
    sliced_df, split_groups_df = _slice(df, group_cols, order_cols)
    slice_window = Window.partitionBy(*group_cols, _SLICE).orderBy(*order_cols)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result_df = sliced_df.withColumns(
        {name: F.last(name, True).over(running_window) for name in columns}
    )
    if split_groups_df is None:
        return result_df.drop(_SLICE)
    carry_cols = {name: f"_carry_{i}" for i, name in enumerate(columns)}
    last_values_df = split_groups_df.groupBy(*group_cols, _SLICE).agg(
        *(
            F.max_by(
                name, F.when(F.col(name).isNotNull(), F.struct(*order_cols))
            ).alias(carry_col)
            for name, carry_col in carry_cols.items()
        )
    )
    preceding_window = _cross_slice_window(group_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = last_values_df.withColumns(
        {
            name: F.last(name, True).over(preceding_window)
            for name in carry_cols.values()
        }
    )
    return (
        left_join(
            result_df,
            broadcast_if_small(carry_df),
            [*group_cols, _SLICE],
            match_nulls=True,
        )
        .withColumns(
            {
                name: F.coalesce(name, carry_col)
                for name, carry_col in carry_cols.items()
            }
        )
        .drop(_SLICE, *carry_cols.values())
    )


def _cross_slice_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_cols).orderBy(_SLICE)


def _exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def _slice(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``df`` with slice ids, and the rows of split groups (None if ``df`` fits one slice).

    A bounded number of rows are sampled by hash as range boundaries, so each group is split in
    proportion to its size regardless of how its sort keys are distributed. A row's slice id is the
    number of boundaries at or before it.
    """
    spark = df.sparkSession
    row_count = df.count()
    rows_per_slice = max(
        int(spark.conf.get(ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE))),
        row_count // (SLICES_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    if row_count <= rows_per_slice:
        return df.withColumn(_SLICE, F.lit(0)), None
    is_boundary = (
        F.pmod(F.xxhash64(*group_cols, *order_cols), F.lit(rows_per_slice)) == 0
    )
    boundaries_df = checkpoint_dataframe(
        df.filter(is_boundary).select(*group_cols, *order_cols).distinct()
    )
    sort_key = F.struct(*group_cols, *order_cols)
    sorted_boundaries = boundaries_df.agg(
        F.sort_array(F.collect_list(sort_key))
    ).scalar()

    # Binary search, unrolled into one projection per step so that it stays in whole-stage codegen.
    sliced_df = df.withColumn(_SLICE, F.lit(0))
    for power in reversed(range(boundaries_df.count().bit_length())):
        probe_index = F.col(_SLICE) + 2**power
        should_advance = F.try_element_at(sorted_boundaries, probe_index) <= sort_key
        sliced_df = sliced_df.withColumn(
            _SLICE, F.when(should_advance, probe_index).otherwise(F.col(_SLICE))
        )
    if not group_cols:
        return sliced_df, sliced_df
    same_group = null_safe_join_condition("sliced", "cuts", group_cols)
    return sliced_df, sliced_df.alias("sliced").join(
        F.broadcast(boundaries_df).alias("cuts"), same_group, "semi"
    )
