"""DataFrame helpers for unions, filters, splits and projections."""

import functools
import json
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickforge.functions import clock
from clickforge.functions.keys import Key
from clickforge.functions.sql import quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def stack(dfs_by_name: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the DataFrames, prepending ``source_col`` with the name of each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*")
        for name, df in dfs_by_name.items()
    )


def create_report_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of names, settings or metrics without starting Python workers."""
    columns = StructType.fromDDL(schema).names
    records_json = json.dumps(
        [dict(zip(columns, record, strict=True)) for record in records]
    )
    parsed = F.from_json(
        F.lit(records_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create one row per name, for reports that must also list names absent from the data."""
    return create_report_df(spark, zip(names), f"{column} string")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, pushes down to Parquet."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``."""
    return df.select(*map(quoted, columns)).distinct()


def split_labelled_unlabelled(
    df: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into labelled rows for training and unlabelled rows for scoring."""
    return df.filter(F.col(label_col).isNotNull()), df.filter(F.col(label_col).isNull())


def split_by_period(
    df: DataFrame, period_col: str, current_period: int, lookback: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the preceding ``lookback`` periods and the rows of ``current_period``."""
    history_df = df.filter(
        F.col(period_col).between(current_period - lookback, current_period - 1)
    )
    return history_df, df.filter(F.col(period_col) == current_period)


def feature_columns(df: DataFrame, excluded_cols: Collection[str]) -> list[str]:
    """Return all column names except ``excluded_cols``, which need not exist in ``df``."""
    return [name for name in df.columns if name not in excluded_cols]


def with_crosses(df: DataFrame, crosses: Sequence[Key]) -> DataFrame:
    """Append each feature cross as a string column."""
    return df.selectExpr(
        "*", *(f"{key.text_sql} AS {quoted(key.name)}" for key in crosses)
    )


def with_time_features(
    df: DataFrame,
    time_parts: clock.TimeParts,
    origin_day: int,
    flags_from: str = "minute",
) -> DataFrame:
    """Append day, hour, minute, hour index, position-in-hour flags and both daypart bins.

    ``flags_from="hour"`` applies the flags' minute ranges to the hour column, for compatibility
    with models trained on the legacy feature layout.
    """
    day, hour = F.col("day"), F.col("hour")
    time_exprs = {
        "day": time_parts.day,
        "hour": time_parts.hour,
        "minute": time_parts.minute,
    }
    return df.withColumns(time_exprs).withColumns(
        {
            "time_id": clock.hour_index(day, hour, origin_day),
            **clock.hour_position_flags(F.col(flags_from)),
            "time_bin_7": clock.daypart_of_seven(hour),
            "time_bin_4": clock.daypart_of_four(hour),
        }
    )
