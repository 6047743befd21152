"""Lookup tables and the joins that add their values to an event table.

Every group feature is built in two steps: aggregate a narrow table into a :class:`Lookup`, then
join it back with :func:`attach`. This avoids window functions over the raw rows of a group.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clickforge.functions.sql import quoted
from clickforge.operators import joins
from clickforge.operators.rows import drop_null_rows, union_by_name
from clickforge.runtime import (
    checkpoint_dataframe,
    map_concurrently,
    estimate_num_partitions,
)

# Above this many value columns, copying accumulated fields dominates the cost of chained joins.
_MAX_UNPACKED_VALUES = 64


@dataclass(frozen=True)
class Lookup:
    """A table that is unique on the join keys ``on``.

    The remaining columns are the values to attach. Null keys match only if ``match_nulls`` is set.
    For merged (see :func:`merge_lookups`) or packed lookups, ``unpack`` maps each value name to the
    SQL expression that extracts it after the join.
    """

    table: DataFrame
    on: Sequence[str]
    match_nulls: bool = False
    unpack: Mapping[str, str] | None = None

    @property
    def values(self) -> Mapping[str, str]:
        """Mapping from each value name to the SQL expression that reads it from a joined row."""
        if self.unpack is not None:
            return self.unpack
        return {
            name: quoted(name) for name in self.table.columns if name not in self.on
        }

    def only(self, columns: Collection[str]) -> "Lookup":
        """Return a copy with only the given value ``columns``. Not valid for merged lookups."""
        return replace(self, table=self.table.drop(*(set(self.values) - set(columns))))


def merge_lookups(lookups: Sequence[Lookup], on: Sequence[str]) -> list[Lookup]:
    """Merge the lookups whose join keys include ``on`` so that they need only one join.

    Additional key columns, such as a day or a fold, become map keys within each row and must
    therefore have low cardinality. The remaining lookups are returned unchanged.
    """
    mergeable = [lookup for lookup in lookups if set(on) <= set(lookup.on)]
    if len(mergeable) < 2:
        return list(lookups)
    packed_dfs, agg_exprs, unpack = [], [], {}
    for i, lookup in enumerate(mergeable):
        packed_col = quoted(f"_{'_'.join(on)}_{i}")
        packed_sql = f"struct({', '.join(lookup.values.values())})"
        agg_sql, entry_sql = f"first({packed_col}, true)", packed_col
        if extra_keys := [quoted(name) for name in lookup.on if name not in on]:
            map_key = f"struct({', '.join(extra_keys)})"
            packed_sql = f"struct({map_key}, {packed_sql})"
            agg_sql, entry_sql = (
                f"map_from_entries(collect_list({packed_col}))",
                f"{packed_col}[{map_key}]",
            )
        lookup_df = (
            lookup.table
            if lookup.match_nulls
            else drop_null_rows(lookup.table, *lookup.on)
        )
        packed_dfs.append(
            lookup_df.selectExpr(*map(quoted, on), f"{packed_sql} AS {packed_col}")
        )
        agg_exprs.append(F.expr(f"{agg_sql} AS {packed_col}"))
        unpack.update({name: f"{entry_sql}.{quoted(name)}" for name in lookup.values})
    merged_df = union_by_name(packed_dfs).groupBy(*map(quoted, on)).agg(*agg_exprs)
    remaining = [lookup for lookup in lookups if not set(on) <= set(lookup.on)]
    return [
        Lookup(merged_df, on, any(lookup.match_nulls for lookup in mergeable), unpack),
        *remaining,
    ]


def _pack_lookup(lookup: Lookup, prefix: str) -> Lookup:
    """Pack numeric value columns into one array per data type so that joins copy fewer fields."""
    if lookup.unpack is not None:
        return lookup
    cols_by_type = {}
    arrays = {}
    unpack = dict(lookup.values)
    for field in lookup.table.schema:
        if field.name in unpack and isinstance(field.dataType, NumericType):
            cols_by_type.setdefault(field.dataType, []).append(field.name)
    for type_index, names in enumerate(cols_by_type.values()):
        arrays[f"{prefix}_{type_index}"] = F.expr(
            f"array({', '.join(map(quoted, names))})"
        )
        unpack.update(
            {name: f"{prefix}_{type_index}[{i}]" for i, name in enumerate(names)}
        )
    numeric_cols = (name for names in cols_by_type.values() for name in names)
    return replace(
        lookup,
        table=lookup.table.withColumns(arrays).drop(*numeric_cols),
        unpack=unpack,
    )


@dataclass(frozen=True)
class _MeasuredLookup:
    """A checkpointed lookup and the hot keys to salt; ``hot`` is None if it can be broadcast."""

    lookup: Lookup
    hot: DataFrame | None


def attach(
    df: DataFrame, lookups: Sequence[Lookup], column_order: Sequence[str] | None = None
) -> DataFrame:
    """Left-join the values of ``lookups``, in ``column_order`` if given; unmatched rows get nulls.

    Each lookup is checkpointed and its size measured. Small lookups are broadcast. Larger ones use
    salted shuffle joins, which run first, while the rows are still narrow.
    """
    values = [(name, sql) for lookup in lookups for name, sql in lookup.values.items()]
    output_cols = [*df.columns, *(name for name, _ in values)]
    if len(set(output_cols)) < len(output_cols):
        duplicates = sorted(
            {name for name in output_cols if output_cols.count(name) > 1}
        )
        raise ValueError(f"These columns would occur twice: {', '.join(duplicates)}")
    if len(lookups) > 1 and len(values) > _MAX_UNPACKED_VALUES:
        lookups = [
            _pack_lookup(lookup, f"_packed_{i}") for i, lookup in enumerate(lookups)
        ]
        values = [entry for lookup in lookups for entry in lookup.values.items()]

    def plan_join(lookup: Lookup) -> _MeasuredLookup:
        checkpointed = replace(lookup, table=checkpoint_dataframe(lookup.table))
        if joins.fits_broadcast(checkpointed.table):
            return _MeasuredLookup(checkpointed, None)
        return _MeasuredLookup(checkpointed, joins.find_hot_keys(df, lookup.on))

    joined_df = df
    join_steps = map_concurrently(df.sparkSession, plan_join, lookups)
    needs_shuffle = any(step.hot is not None for step in join_steps)
    num_partitions = (
        estimate_num_partitions(df.sparkSession, df.count()) if needs_shuffle else None
    )
    for step in sorted(
        join_steps, key=lambda step: (step.hot is None, len(step.lookup.values))
    ):
        lookup_df = step.lookup.table
        on = step.lookup.on
        match_nulls = step.lookup.match_nulls
        if step.hot is None:
            joined_df = joins.left_join(
                joined_df, F.broadcast(lookup_df), on, match_nulls
            )
        else:
            joined_df = joins.salted_left_join(
                joined_df, lookup_df, on, step.hot, match_nulls, num_partitions
            )
    sql_by_name = dict(values)
    value_exprs = (
        f"{sql_by_name[name]} AS {quoted(name)}" for name in column_order or sql_by_name
    )
    return joined_df.selectExpr(*map(quoted, df.columns), *value_exprs)


def lookup_join(df: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-one left join of ``df`` with a single lookup table."""
    return attach(df, [Lookup(lookup_df, on)])
