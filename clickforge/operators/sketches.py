"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.keys import Keys, as_keys
from clickforge.operators.aggregates import ROW_COUNT
from clickforge.operators.lookups import Lookup, attach
from clickforge.operators.tally import KEY_NAME, KEY_VALUE
from clickforge.runtime import checkpoint_dataframe, get_shuffle_partitions

# 2^14 registers give a standard error of 0.8% and use 16 KB per group.
_HLL_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of ``column`` into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(column, _HLL_PRECISION)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count from ``sketch``, independent of insertion order."""
    # An unmerged sketch's estimate depends on its update history. The self-union forces an
    # estimate based only on the registers.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_distinct_by(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Estimate the distinct count of ``column`` for each non-null value of each key.

    Returns ``(key_name, key_value, row_count, <output_col>)``.
    """
    unpivoted_df = df.unpivot(column, list(keys), KEY_NAME, KEY_VALUE).dropna(
        subset=KEY_VALUE
    )
    return unpivoted_df.groupBy(KEY_NAME, KEY_VALUE).agg(
        F.count("*").alias(ROW_COUNT),
        distinct_estimate(distinct_sketch(column)).alias(output_col),
    )


def approx_distinct_rollup(
    df: DataFrame, grains: Mapping[str, Column], column: str, output_col: str
) -> DataFrame:
    """Estimate the distinct count of ``column`` per period at each of the nested time grains.

    Sketches are built once at the finest grain, then merged for the coarser grains.
    Returns ``(grain, period_id, row_count, <output_col>)``.
    """
    finest_grain_df = df.groupBy(
        *(period.alias(grain) for grain, period in grains.items())
    ).agg(F.count("*").alias(ROW_COUNT), distinct_sketch(column).alias("_sketch"))
    periods_df = finest_grain_df.unpivot(
        [ROW_COUNT, "_sketch"], list(grains), "grain", "period_id"
    )
    return periods_df.groupBy("grain", "period_id").agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        distinct_estimate(F.hll_union_agg("_sketch")).alias(output_col),
    )


def approx_count_encode(
    df: DataFrame,
    keys: Sequence[Sequence[str]],
    relative_error: float = 1e-5,
    confidence: float = 0.99,
) -> DataFrame:
    """Add ``<columns>_count`` per key using a count-min sketch; null if any key column is null.

    Counts are never underestimated. With probability ``confidence``, the overestimate is at most
    ``relative_error`` times the row count. The sketch size depends only on these two parameters.
    """
    # By Markov's inequality, a single counter exceeds the error bound with probability at most 1/8.
    width = math.ceil(8 / relative_error)
    depth = max(2, math.ceil(-math.log(1 - confidence, 8)))
    buckets, estimates = {}, {}
    for key_cols in keys:
        all_non_null = F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
        )
        hash_ids = range(len(buckets), len(buckets) + depth)
        for hash_id in hash_ids:
            bucket = (
                F.pmod(F.xxhash64(F.lit(hash_id), *key_cols), F.lit(width))
                + hash_id * width
            )
            buckets[f"_cell_{hash_id}"] = F.when(all_non_null, bucket)
        estimates["_".join([*key_cols, "count"])] = F.least(
            *(f"_count_{i}" for i in hash_ids)
        )
    hashed_df = df.withColumns(buckets)
    bucket_counts_df = (
        hashed_df.select(F.explode(F.array(*buckets)).alias("cell"))
        .groupBy("cell")
        .count()
    )
    sketch_df = checkpoint_dataframe(bucket_counts_df.dropna())
    lookups = [
        Lookup(
            sketch_df.filter(f"cell DIV {width} = {hash_id}").toDF(
                bucket_col, f"_count_{hash_id}"
            ),
            [bucket_col],
        )
        for hash_id, bucket_col in enumerate(buckets)
    ]
    return (
        attach(hashed_df, lookups)
        .withColumns(estimates)
        .select(*df.columns, *estimates)
    )


def approx_frequent_values(
    df: DataFrame, keys: Keys, support: float = 0.002
) -> DataFrame:
    """Return ``(key_name, key_value, row_count)`` for each key's heavy hitters in a single pass.

    The result includes every non-null value with a relative frequency of at least ``support`` and
    none below ``support / 2``. The count error is less than ``support / 4`` times the row count.
    """
    keys = as_keys(keys)
    # A frequent-items sketch tracking k items has an error below 3.5 / k times the row count.
    max_tracked = math.ceil(16 / support)
    k = math.ceil(2 / support)
    salt = F.pmod(
        F.spark_partition_id(), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    sketches = [
        F.expr(f"approx_top_k_accumulate({key.text_sql}, {max_tracked})")
        for key in keys
    ]
    # Pre-aggregate by salt to keep the final merge small regardless of the number of scan tasks.
    partial_sketches_df = (
        df.withColumn("_lane", salt)
        .groupBy("_lane")
        .agg(
            F.count("*").alias("size"),
            *(s.alias(key.name) for s, key in zip(sketches, keys)),
        )
        .unpivot("size", [key.name for key in keys], KEY_NAME, "sketch")
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        partial_sketches_df.groupBy(KEY_NAME)
        .agg(F.sum("size").alias("size"), top_k.alias("top"))
        .select(KEY_NAME, "size", F.inline("top").alias(KEY_VALUE, ROW_COUNT))
        .filter(
            F.col(KEY_VALUE).isNotNull()
            & (F.col(ROW_COUNT) >= 0.75 * support * F.col("size"))
        )
        .drop("size")
    )
