"""Join strategies for skewed keys and tables that may be too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from clickforge.functions.sql import quoted
from clickforge.operators.rows import distinct_keys, drop_null_rows
from clickforge.runtime import (
    checkpoint_dataframe,
    repartition_by_keys,
    get_shuffle_partitions,
    estimate_num_partitions,
)

BROADCAST_BYTES_CONF = "spark.clickforge.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

ROW_ID = "id"
_SALT = "_salt"
_SALT_COUNT = "_salts"
# Hot keys are salted into splits of about a quarter of an average shuffle partition.
_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 200
_FIELD_BYTES = 8
# The Bloom filter is a table of 64-bit words, capped at 32 MB regardless of the number of keys.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_MAX_WORDS = 2**21


def _size_in_bytes_sql(typed_exprs: Sequence[tuple[str, DataType]]) -> str:
    """Build SQL for the total uncompressed size of the ``(SQL expression, data type)`` pairs."""
    fixed_bytes = 0
    size_exprs = []
    pending = list(typed_exprs)
    while pending:
        expr, dtype = pending.pop()
        fixed_bytes += _FIELD_BYTES
        if isinstance(dtype, StringType | BinaryType):
            size_exprs.append(f"octet_length({expr})")
        elif isinstance(dtype, StructType):
            pending += [
                (f"{expr}.{quoted(field.name)}", field.dataType) for field in dtype
            ]
        elif isinstance(dtype, MapType):
            pending.append((f"map_keys({expr})", ArrayType(dtype.keyType)))
            pending.append((f"map_values({expr})", ArrayType(dtype.valueType)))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            size_exprs.append(f"{_FIELD_BYTES}L * array_size({expr})")
        elif isinstance(dtype, ArrayType):
            element_size = _size_in_bytes_sql([("_item", dtype.elementType)])
            size_exprs.append(
                f"aggregate({expr}, 0L, (_total, _item) -> _total + {element_size})"
            )
    return " + ".join(
        [f"{fixed_bytes}L", *(f"coalesce({size}, 0)" for size in size_exprs)]
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of ``df`` from its rows rather than from plan estimates."""
    row_size_sql = _size_in_bytes_sql(
        [(quoted(field.name), field.dataType) for field in df.schema]
    )
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").collect()[0][0]


def get_broadcast_limit(df: DataFrame) -> int:
    """Return this library's broadcast limit, in bytes, for the session of ``df``."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )


def fits_broadcast(checkpointed_df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame's measured size is within the broadcast limit."""
    return measure_size_bytes(checkpointed_df) <= get_broadcast_limit(checkpointed_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if it fits the limit, else a sort-merge join."""
    checkpointed_df = checkpoint_dataframe(df)
    return checkpointed_df.hint(
        "broadcast" if fits_broadcast(checkpointed_df) else "merge"
    )


def left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Left equi-join, preserving the column order of ``left_df``; null-safe if ``match_nulls``."""
    key_aliases = {name: f"_other_{i}" for i, name in enumerate(on)}
    operator = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(name)} {operator} {alias}" for name, alias in key_aliases.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(condition), "left"
    )
    return joined_df.drop(*key_aliases.values())


def _repartitioned_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    match_nulls: bool,
    num_partitions: int,
) -> DataFrame:
    """Run the equivalent of :func:`left_join` with an explicit number of partitions.

    Both sides are partitioned and sorted by a hash of the join keys. The keys themselves are
    compared only where the hashes match.
    """
    key_aliases = {name: f"_other_{i}" for i, name in enumerate(on)}
    left_keys = list(map(quoted, on))
    right_keys = list(key_aliases.values())
    key_schema = left_df.select(left_keys).union(right_df.select(left_keys)).schema
    left_hash, right_hash = (
        F.xxhash64(
            *(F.col(name).cast(field.dataType) for name, field in zip(keys, key_schema))
        )
        for keys in (left_keys, right_keys)
    )
    right_df = (
        right_df if match_nulls else drop_null_rows(right_df, *on)
    ).withColumnsRenamed(key_aliases)
    # Plain equality predicates would make Spark shuffle both sides again.
    keys_match = F.array_min(
        F.array(
            *(F.equal_null(key, alias) for key, alias in zip(left_keys, right_keys))
        )
    )
    joined_df = repartition_by_keys(left_df, num_partitions, left_hash).join(
        repartition_by_keys(right_df, num_partitions, right_hash).hint("merge"),
        (left_hash == right_hash) & keys_match,
        "left",
    )
    return joined_df.drop(*right_keys)


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the skewed join keys, including null, with the number of salts each needs.

    Frequencies are estimated from a sample and affect only partitioning, never join results.
    Each hot key takes up a minimum share of the sample, so there are at most a few per partition.
    """
    sample_size = (
        _SAMPLES_PER_SPLIT
        * _SPLITS_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    keys_df = df.select(*map(quoted, on))
    sample_df = keys_df.sample(min(1.0, sample_size / max(keys_df.count(), 1)), seed=0)
    salt_count = F.ceil(F.count("*") / _SAMPLES_PER_SPLIT).alias(_SALT_COUNT)
    return checkpoint_dataframe(
        sample_df.groupBy(*map(quoted, on))
        .agg(salt_count)
        .filter(F.col(_SALT_COUNT) > 1)
    )


def salted_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    hot_keys_df: DataFrame,
    match_nulls: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left-join with a shuffle, salting the keys from :func:`find_hot_keys` to reduce skew.

    Only the hot-key rows of ``right_df`` are replicated. The salt is a hash of the row's ``id``, or
    of the whole row if ``id`` is absent or a join key, so task retries are deterministic.
    Spark chooses the partition count unless ``num_partitions`` is given.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        return left_join(df, F.broadcast(hot_keys_df), on, match_nulls=True)

    hashable_cols = [
        quoted(name) for name, dtype in left_df.dtypes if "map<" not in dtype
    ]
    has_row_id = ROW_ID in left_df.columns and ROW_ID not in on
    row_hash = F.xxhash64(*([ROW_ID] if has_row_id else hashable_cols))
    salt_count = F.coalesce(_SALT_COUNT, F.lit(1))
    salted_df = (
        with_salt_count(left_df)
        .withColumn(_SALT, F.pmod(row_hash, salt_count))
        .drop(_SALT_COUNT)
    )
    replicated_df = with_salt_count(right_df).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    replicated_df = replicated_df.drop(_SALT_COUNT)
    join_keys = [*on, _SALT]
    if num_partitions:
        return _repartitioned_left_join(
            salted_df, replicated_df, join_keys, match_nulls, num_partitions
        ).drop(_SALT)
    return left_join(
        salted_df, replicated_df.hint("merge"), join_keys, match_nulls
    ).drop(_SALT)


def filter_by_keys(df: DataFrame, filter_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to the keys in ``filter_df``, without a shuffle if they can be broadcast."""
    keys_df = checkpoint_dataframe(distinct_keys(filter_df, *on))
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), list(on), "semi").select(
            *map(quoted, df.columns)
        )
    flagged_df = salted_left_join(
        df, keys_df.withColumn("_wanted", F.lit(True)), on, find_hot_keys(df, on)
    )
    return flagged_df.filter("_wanted").drop("_wanted")


def split_by_bloom_filter(
    df: DataFrame, checkpointed_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Each key in ``checkpointed_df`` sets two bits in a broadcast Bloom filter of bounded size. False
    positives can occur, so the possible matches still need an exact join; the other rows do not.
    """
    num_words = min(
        checkpointed_df.count() // _BLOOM_KEYS_PER_WORD + 1, _BLOOM_MAX_WORDS
    )
    key_cols = list(map(quoted, on))
    key_schema = df.select(key_cols).union(checkpointed_df.select(key_cols)).schema
    key_hash = F.xxhash64(
        *(F.col(name).cast(field.dataType) for name, field in zip(key_cols, key_schema))
    )

    def get_bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    mask = get_bit_mask(0).bitwiseOR(get_bit_mask(6))
    bloom_df = checkpointed_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = df.join(
        F.broadcast(checkpoint_dataframe(bloom_df)),
        word_index == F.col("_word"),
        "left",
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


def bloom_filter_join(
    df: DataFrame, checkpointed_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left`` or ``semi`` join: broadcast if small, else shuffle only possible matches."""
    if fits_broadcast(checkpointed_df):
        return df.join(F.broadcast(checkpointed_df), list(on), how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, checkpointed_df, on)
    joined_df = candidates_df.join(checkpointed_df.hint("merge"), list(on), how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )
