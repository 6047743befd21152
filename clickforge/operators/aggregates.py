"""Group aggregates joined back to rows: counts, distinct counts, means and standard deviations.

Rows with a null plain key are excluded from the groups and get null aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.keys import Keys
from clickforge.operators.lookups import Lookup, attach
from clickforge.operators.rows import drop_null_rows
from clickforge.operators.tally import Features, build_key_lookups, with_key_features

ROW_COUNT = "row_count"

AGG_FUNCTIONS: Mapping[str, Callable[[str], Column]] = {
    "count": F.count,
    "sum": lambda column: F.coalesce(F.sum(column), F.lit(0)),
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "nunique": F.count_distinct,
}


def build_aggregate_lookup(
    df: DataFrame, on: Sequence[str], aggregations: Mapping[str, tuple[str, str]]
) -> Lookup:
    """Build a lookup of ``aggregations``, given as ``name: (column, method)``, per non-null key."""
    if unknown := {method for _, method in aggregations.values()} - set(AGG_FUNCTIONS):
        raise ValueError(
            f"Unknown methods {sorted(unknown)}; choose from {sorted(AGG_FUNCTIONS)}."
        )
    agg_exprs = [
        AGG_FUNCTIONS[method](column).alias(name)
        for name, (column, method) in aggregations.items()
    ]
    return Lookup(drop_null_rows(df, *on).groupBy(*on).agg(*agg_exprs), on)


def aggregate_join(
    source_df: DataFrame,
    target_df: DataFrame,
    on: Sequence[str],
    methods: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Aggregate ``source_df`` by ``on`` and left-join the results to ``target_df``.

    ``methods`` lists the :data:`AGG_FUNCTIONS` to apply per column. The new columns are named
    ``<keys>_<column>_<method>``.
    """
    aggregations = {
        "_".join([*on, column, method]): (column, method)
        for column, column_methods in methods.items()
        for method in column_methods
    }
    return attach(target_df, [build_aggregate_lookup(source_df, on, aggregations)])


def mode_per_entity(df: DataFrame, entity_col: str, value_col: str) -> DataFrame:
    """Return each entity's non-null mode and its row count, breaking ties by smallest value."""
    counts_df = (
        drop_null_rows(df, entity_col, value_col).groupBy(entity_col, value_col).count()
    )
    mode = F.min(
        F.struct((-F.col("count")).alias("rank"), F.col(value_col).alias("value"))
    )
    return counts_df.groupBy(entity_col).agg(
        mode["value"].alias(value_col), (-mode["rank"]).alias(ROW_COUNT)
    )


def count_sums() -> dict[str, Column]:
    """Return the expressions to sum per key for :func:`count_features`."""
    return {ROW_COUNT: F.lit(1)}


def count_features() -> Features:
    """Return the feature definition for the row count per key value."""
    return {"{key}_count": F.col(ROW_COUNT)}


def moment_sums(measures: Sequence[str]) -> dict[str, Column]:
    """Return the expressions to sum per key for :func:`moment_features`.

    These sums are exact for category codes and other small integers. To avoid losing precision on
    a measure whose spread is tiny relative to its magnitude, such as a timestamp, centre it first
    or use ``aggregate_join``.
    """
    sums = {}
    for measure in measures:
        value = F.col(measure).cast("double")
        sums[f"{measure}_values"] = value.isNotNull().cast("int")
        sums[f"{measure}_sum"] = value
        sums[f"{measure}_squares"] = value * value
    return sums


def moment_templates(measure: str) -> list[str]:
    """Return the column name templates for a measure's mean and standard deviation."""
    return [f"{measure}_by_{{key}}_mean", f"{measure}_by_{{key}}_std"]


def moment_features(measures: Sequence[str]) -> Features:
    """Define each measure's mean and sample standard deviation (null for a single value)."""
    features = {}
    for measure in measures:
        count, total, sum_squares = (
            F.col(f"{measure}_{suffix}") for suffix in ("values", "sum", "squares")
        )
        mean = F.try_divide(total, count)
        sum_squared_deviations = F.greatest(sum_squares - total * mean, F.lit(0.0))
        stddev = F.when(count > 1, F.sqrt(sum_squared_deviations / (count - 1)))
        features.update(zip(moment_templates(measure), (mean, stddev)))
    return features


def count_encode(df: DataFrame, keys: Keys) -> DataFrame:
    """Append ``<key>_count`` for each key: the number of rows with the same key value."""
    return with_key_features(df, keys, count_sums(), count_features())


def group_moments(df: DataFrame, measures: Sequence[str], keys: Keys) -> DataFrame:
    """Append ``<measure>_by_<key>_mean`` and ``_std`` for every measure and key."""
    return with_key_features(df, keys, moment_sums(measures), moment_features(measures))


def build_period_mean_lookups(
    df: DataFrame, measure: str, keys: Keys, period_col: str
) -> list[Lookup]:
    """Build lookups for ``<period_col>_<measure>_<key>_mean``, the mean per period and key."""
    sums = {
        "total": F.col(measure).cast("double"),
        "size": F.col(measure).isNotNull().cast("int"),
    }
    features = {f"{period_col}_{measure}_{{key}}_mean": F.try_divide("total", "size")}
    return build_key_lookups(
        drop_null_rows(df, period_col), keys, sums, features, per=[period_col]
    )
