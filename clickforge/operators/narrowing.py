"""Downcasting of numeric columns to the smallest data type that fits their range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.functions.sql import quoted, string_literal

# Signed integer types, narrowest first, with their width in bits.
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_FLOAT_MAX = 3.4028234e38
_PROFILE_SCHEMA = (
    "column_name string, min_value bigint, max_value bigint, present_type string"
)


def profile_integer_columns(df: DataFrame) -> DataFrame:
    """Compute ``(column_name, min_value, max_value, narrow_type)`` per integer column in one pass.

    ``narrow_type`` is the smallest type whose range strictly contains both bounds. A column keeps
    its current type if no type qualifies or all its values are null.
    """
    bounds_sql = ", ".join(
        f"named_struct('name', {string_literal(name)}, 'low', bigint(min({quoted(name)})), "
        f"'high', bigint(max({quoted(name)})), 'type', '{dtype}')"
        for name, dtype in df.dtypes
        if dtype in _INTEGER_BITS
    )
    profile_df = df.agg(
        F.expr(
            f"CAST(array({bounds_sql}) AS array<struct<{_PROFILE_SCHEMA}>>) AS columns"
        )
    )
    candidate_types = []
    for dtype, bits in _INTEGER_BITS.items():
        type_max = 2 ** (bits - 1) - 1
        in_range = (F.col("min_value") >= -type_max) & (F.col("max_value") < type_max)
        candidate_types.append(F.when(in_range, dtype))
    return (
        profile_df.select(F.inline("columns"))
        .withColumn("narrow_type", F.coalesce(*candidate_types, "present_type"))
        .drop("present_type")
    )


def downcast_integers(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Cast the columns of ``df`` to the types chosen by :func:`profile_integer_columns`."""
    target_types = profile_df.select("column_name", "narrow_type").collect()
    return df.withColumns(
        {name: F.col(quoted(name)).cast(dtype) for name, dtype in target_types}
    )


def downcast_doubles(df: DataFrame) -> DataFrame:
    """Cast double columns to float where their values are in range. This loses precision."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    if not double_cols:
        return df
    max_abs_df = df.agg(
        *(F.max(F.abs(F.nanvl(quoted(name), F.lit(0.0)))) for name in double_cols)
    )
    castable_cols = [
        name
        for name, max_abs in zip(double_cols, max_abs_df.collect()[0])
        if max_abs is not None and max_abs < _FLOAT_MAX
    ]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("float") for name in castable_cols}
    )
