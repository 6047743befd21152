"""Aggregate sums over many keys at once and join the derived features back to the input.

Totals use the long format ``(key_name, key_value, *per, *measures)``. For each cube of keys, the
input is first pre-aggregated into *cells*, the distinct combinations of the cube's columns, and
each key is then rolled up from the cells. Features are also joined back at the cell level, so
thirty keys require little more work on the large table than one key does.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickforge.functions.keys import (
    Key,
    Keys,
    as_keys,
    get_key_columns,
    group_keys_by_cube,
    feature_names,
)
from clickforge.functions.sql import quoted, string_literal
from clickforge.operators.joins import broadcast_if_small, left_join, filter_by_keys
from clickforge.operators.lookups import Lookup, attach
from clickforge.operators.rows import distinct_keys, drop_null_rows, union_by_name
from clickforge.runtime import (
    checkpoint_dataframe,
    map_concurrently,
    repartition_by_keys,
    estimate_num_partitions,
)

KEY_NAME = "key_name"
KEY_VALUE = "key_value"

# Maps a name template such as "{key}_count" to an expression over the columns of a totals table.
Features = Mapping[str, Column]


def explode_keys(keys: Keys) -> Column:
    """Return a generator column that emits one ``(key_name, key_value)`` row per key."""
    struct_exprs = (
        f"struct({string_literal(key.name)} AS {KEY_NAME}, {key.text_sql} AS {KEY_VALUE})"
        for key in as_keys(keys)
    )
    return F.expr(f"inline(array({', '.join(struct_exprs)}))")


def key_window(*extra_cols: str) -> WindowSpec:
    """Return a window over totals, partitioned by key name, key value and ``extra_cols``.

    Each key value has one row per combination of the ``per`` columns.
    """
    return Window.partitionBy(KEY_NAME, KEY_VALUE, *extra_cols)


def sum_by_keys(
    df: DataFrame, keys: Keys, measures: Mapping[str, Column], per: Sequence[str] = ()
) -> DataFrame:
    """Sum ``measures`` for each non-null value of each key, also grouping by ``per``."""
    return union_by_name(
        _roll_up(_aggregate_cells(df, cube, measures, per), cube, list(measures), per)
        for cube in group_keys_by_cube(keys)
    )


def build_key_lookups(
    df: DataFrame,
    keys: Keys,
    measures: Mapping[str, Column],
    features: Features,
    per: Sequence[str] = (),
    extend: Callable[[DataFrame], DataFrame] = lambda totals_df: totals_df,
) -> list[Lookup]:
    """Build lookups of ``features`` from the per-key totals of ``df``, in one pass per cube.

    ``extend`` can add columns to the totals for the feature expressions to reference.
    """

    def build_lookup(cube: Sequence[Key]) -> Lookup:
        cells_df = _aggregate_cells(df, cube, measures, per)
        if not _is_single_column(cube):
            cells_df = checkpoint_dataframe(cells_df)
        totals_df = _roll_up(cells_df, cube, list(measures), per)
        if (
            per
            and _is_single_column(cube)
            and (num_partitions := estimate_num_partitions(df.sparkSession, df.count()))
        ):
            # These totals grow with the input, and their features are windowed by key value.
            totals_df = repartition_by_keys(totals_df, num_partitions, KEY_VALUE)
        return _build_cube_lookup(
            cells_df.drop(*measures), cube, extend(totals_df), features, per
        )

    return map_concurrently(df.sparkSession, build_lookup, group_keys_by_cube(keys))


def with_key_features(
    df: DataFrame, keys: Keys, measures: Mapping[str, Column], features: Features
) -> DataFrame:
    """Add the feature columns from :func:`build_key_lookups`, in the order of ``keys``."""
    return attach(
        df,
        build_key_lookups(df, keys, measures, features),
        feature_names(keys, features),
    )


def build_lookups_from_totals(
    totals_df: DataFrame, df: DataFrame, keys: Keys, features: Features
) -> list[Lookup]:
    """Build lookups of ``features`` for ``df`` from totals precomputed on any dataset.

    Only the key values present in ``df`` are included, so small batches produce small lookups.
    """

    def build_lookup(cube: Sequence[Key]) -> Lookup:
        lookup = _build_cube_lookup(
            distinct_keys(df, *get_key_columns(cube)), cube, totals_df, features
        )
        if _is_single_column(cube):
            return Lookup(filter_by_keys(lookup.table, df, lookup.on), lookup.on)
        return lookup

    return map_concurrently(df.sparkSession, build_lookup, group_keys_by_cube(keys))


def _is_single_column(cube: Sequence[Key]) -> bool:
    """Return whether the cube is a single column, in which case its cells need no rollup."""
    return len(cube) == 1 and not cube[0].members


def _aggregate_cells(
    df: DataFrame,
    cube: Sequence[Key],
    measures: Mapping[str, Column],
    per: Sequence[str],
) -> DataFrame:
    grouped = df.groupBy(*map(quoted, get_key_columns([*cube, *per])))
    return grouped.agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))


def _roll_up(
    cells_df: DataFrame,
    cube: Sequence[Key],
    measure_cols: Sequence[str],
    per: Sequence[str],
) -> DataFrame:
    exploded_df = drop_null_rows(
        cells_df.select(explode_keys(cube), *per, *measure_cols), KEY_VALUE
    )
    if _is_single_column(cube):
        return exploded_df
    return exploded_df.groupBy(KEY_NAME, KEY_VALUE, *per).agg(
        *(F.sum(c).alias(c) for c in measure_cols)
    )


def _build_cube_lookup(
    cells_df: DataFrame,
    cube: Sequence[Key],
    totals_df: DataFrame,
    features: Features,
    per: Sequence[str] = (),
) -> Lookup:
    """Build a wide lookup with the features of every key in ``cube`` for each distinct cell."""
    join_cols = cells_df.columns
    key_names = [key.name for key in cube]
    value_cols = {f"_value_{i}": expr for i, expr in enumerate(features.values())}
    features_df = totals_df.filter(F.col(KEY_NAME).isin(key_names)).select(
        KEY_NAME,
        KEY_VALUE,
        *per,
        *(expr.alias(name) for name, expr in value_cols.items()),
    )
    if _is_single_column(cube):
        wide_df = features_df.select(
            F.col(KEY_VALUE).try_cast(cells_df.schema[0].dataType),
            *join_cols[1:],
            *value_cols,
        )
    else:
        # Repartition before exploding so the pivot does not have to shuffle the exploded rows.
        exploded_df = cells_df.repartition(*map(quoted, join_cols)).select(
            "*", explode_keys(cube)
        )
        feature_join_cols = [KEY_NAME, KEY_VALUE, *per]
        joined_df = left_join(
            exploded_df,
            broadcast_if_small(features_df),
            feature_join_cols,
            match_nulls=True,
        )
        wide_df = (
            joined_df.groupBy(*map(quoted, join_cols))
            .pivot(KEY_NAME, key_names)
            .agg(*map(F.max, value_cols))
        )
    lookup_df = wide_df.toDF(*join_cols, *feature_names(cube, features))
    return Lookup(
        lookup_df, join_cols, match_nulls=bool(per) or not _is_single_column(cube)
    )
