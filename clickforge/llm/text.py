"""Vectorized tokenization, hashing and shingling, with helpers to apply them to Spark columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    concat_ranges,
    batch_slices,
)

# Cap the text processed per batch, as intermediate arrays use tens of bytes per input byte.
BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ASCII_SYMBOLS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"


def make_text_udf(
    batch_fn: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``batch_fn`` to small text batches. Nulls become empty."""

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [
                _fill_null_strings(texts)
                for texts in (batch if isinstance(batch, tuple) else [batch])
            ]
            for batch_slice in batch_slices(sum(map(_weights, columns)), batch_bytes):
                yield batch_fn(*(texts[batch_slice] for texts in columns))
            release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    udf = F.arrow_udf(run, return_type)
    return lambda *texts: udf(*map(_sanitize_utf8, texts))


def map_texts(
    df: DataFrame,
    key: Column | str,
    text: Column | str,
    batch_fn: Callable[[pa.Array, pa.Array], dict],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map small batches with ``batch_fn(keys, texts)``, which returns columns of any row count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"]
            texts = _fill_null_strings(batch["text"])
            for batch_slice in batch_slices(_weights(texts), batch_bytes):
                yield pa.record_batch(batch_fn(keys[batch_slice], texts[batch_slice]))
            release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    keyed_df = df.select(
        as_column(key).cast("long").alias("key"), _sanitize_utf8(text).alias("text")
    )
    return keyed_df.mapInArrow(run, schema)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release unused pool memory. Workers outlive a stage and would otherwise retain its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since Spark tolerates them but Arrow does not."""
    return F.make_valid_utf8(as_column(text).cast("string"))


def _fill_null_strings(texts: pa.Array) -> pa.StringArray:
    return texts.cast(pa.string()).fill_null("")


def _weights(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + 64


def split_on_whitespace(texts: pa.Array) -> Ragged:
    """Lowercase A-Z and split on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = Ragged.of_sizes(
        token_lists.flatten(), token_lists.value_lengths().to_numpy()
    )
    is_non_empty = pc.binary_length(words.values).to_numpy() > 0
    return words if is_non_empty.all() else words.keep(is_non_empty)


def normalize_texts(texts: pa.Array) -> Ragged:
    """Return lowercased text bytes, replacing all but letters, marks and digits with spaces."""
    lowercased = Ragged.of_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    return lowercased.holding(_ASCII_SYMBOLS_TO_SPACE.take(lowercased.values))


def tokenize_words(texts: pa.Array) -> Ragged:
    """Tokenize texts into lowercase runs of letters, marks and digits, dropping punctuation."""
    return split_on_whitespace(normalize_texts(texts).to_strings())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, reading eight bytes at a time."""
    raw = Ragged.of_bytes(strings)
    padded = np.concatenate([raw.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(raw.values) + 1, "<u8", padded, strides=1)
    chunk_counts = (raw.sizes + 7) >> 3
    chunk_offsets = Ragged.of_sizes(
        8 * concat_ranges(np.zeros(len(raw), np.int64), chunk_counts), chunk_counts
    )
    remaining_bytes = np.repeat(raw.sizes, chunk_counts) - chunk_offsets.values
    chunks = uint64_view[
        np.repeat(raw.offsets[:-1], chunk_counts) + chunk_offsets.values
    ]
    chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return chunk_offsets.sums(
        mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    )


def shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Return signed 64-bit hashes of all word shingles, in text order and including duplicates.

    A text with fewer than ``shingle_size`` words yields one shingle; one with no words yields none.
    """
    padding = shingle_size - 1
    starts = words.offsets[:-1] + padding * np.arange(len(words))
    length = len(words.values) + padding * len(words)
    padded = np.zeros(length + padding, np.uint64)
    padded[concat_ranges(starts, words.sizes)] = hash_strings(words.values)
    rolling_hashes = padded[:length].copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : length + shift]
    counts = np.maximum(words.sizes - padding, np.minimum(words.sizes, 1))
    return Ragged.of_sizes(
        mix64(rolling_hashes[concat_ranges(starts, counts)]).view(np.int64), counts
    )
