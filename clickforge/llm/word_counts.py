"""Exact corpus word counts and a unigram language model with add-one smoothing.

Texts are split on ASCII whitespace with A-Z lowercased, and each gets one end-of-text token.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.text import (
    BATCH_BYTES,
    map_texts,
    make_struct_array,
    split_on_whitespace,
    make_text_udf,
)
from clickforge.operators.joins import find_hot_keys, salted_left_join
from clickforge.runtime import materialize_to_parquet

END = ""
# Larger batches contain more repeated words, which cost almost nothing to process.
COUNT_BATCH_BYTES = 4 * BATCH_BYTES

_MAX_FREQUENT_WORD_LENGTH = 32
_BINS_PER_DOUBLING = 16


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of ``word`` and ``count``, with total and distinct token counts."""

    table: DataFrame
    tokens: int
    distinct: int


def count_words(documents_df: DataFrame, text_col: str = "text") -> WordCounts:
    """Count tokens across all rows. A null text is treated as empty and adds only an end token."""

    def count_batch(_: pa.Array, texts: pa.Array) -> dict:
        tokens = pa.concat_arrays(
            [split_on_whitespace(texts).values, pa.repeat(END, len(texts))]
        )
        return dict(zip(("word", "count"), pc.value_counts(tokens).flatten()))

    schema = "word string, count long"
    partial_counts_df = map_texts(
        documents_df, F.lit(0), text_col, count_batch, schema, COUNT_BATCH_BYTES
    )
    counts_df = materialize_to_parquet(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    return WordCounts(
        counts_df, *counts_df.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    )


def most_frequent_words(counts: WordCounts, max_words: int) -> DataFrame:
    """Return up to ``max_words`` of the most frequent short words, plus the end token.

    The frequency cutoff comes from a histogram of at most a thousand bins, avoiding a global sort.
    """
    is_short = F.octet_length("word").between(1, _MAX_FREQUENT_WORD_LENGTH)
    count_bin = F.floor(_BINS_PER_DOUBLING * F.log2("count"))
    histogram = counts.table.filter(is_short).groupBy(count_bin).count().collect()
    bins, bin_sizes = (
        np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 2).T
    )
    cutoff_bin = int(bins[np.cumsum(bin_sizes) > max_words].max(initial=-1))
    return counts.table.filter(
        (is_short & (count_bin > cutoff_bin)) | (F.col("word") == END)
    )


def compute_unigram_scores(
    documents_df: DataFrame,
    counts: WordCounts,
    *passthrough_cols: Column | str,
    text_col: str = "text",
    frequent_words: int = 1 << 18,
) -> DataFrame:
    """Return ``passthrough_cols`` and a ``unigram`` struct of ``n_tokens``, ``n_known``, ``score``.

    The score sums ``log10((count + 1) / (tokens + distinct + 1))`` over the text's tokens. Up to
    ``frequent_words`` common words are looked up map-side and only the rest are joined, which
    avoids most of the shuffle without affecting results. A null text is treated as empty.
    """
    frequent_df = most_frequent_words(counts, frequent_words)
    top_words, top_counts = (
        column.combine_chunks() for column in frequent_df.toArrow().columns
    )
    top_log_counts = np.append(np.log10(top_counts.to_numpy() + 1.0), 0)
    end_log_count = top_log_counts[pc.index(top_words, END).as_py()]

    def score_frequent_words(texts: pa.Array) -> pa.StructArray:
        words = split_on_whitespace(texts)
        indices = pc.index_in(words.values, top_words).fill_null(-1).to_numpy()
        return make_struct_array(
            n_tokens=words.sizes + 1,
            n_known=words.sums(indices >= 0) + int(end_log_count > 0),
            logs=words.sums(top_log_counts[indices]) + end_log_count,
            rare=words.keep(indices < 0).to_lists(),
        )

    schema = "n_tokens long, n_known long, logs double, rare array<string>"
    frequent_stats = make_text_udf(score_frequent_words, schema, COUNT_BATCH_BYTES)(
        text_col
    ).alias("frequent")
    # Materializing makes the row IDs stable; they are only used to join rare words back to rows.
    row_id = F.monotonically_increasing_id().alias("id")
    partial_scores_df = materialize_to_parquet(
        documents_df.select(
            F.struct(*passthrough_cols).alias("kept"), frequent_stats
        ).select("*", row_id)
    )

    rare_df = partial_scores_df.select("id", F.explode("frequent.rare").alias("word"))
    rare_counts_df = salted_left_join(
        rare_df, counts.table, ["word"], find_hot_keys(rare_df, ["word"])
    )
    rare_stats_df = rare_counts_df.groupBy("id").agg(
        F.count("count").alias("n_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("logs"),
    )
    log_denominator = math.log10(counts.tokens + counts.distinct + 1)
    log_count_sum = F.expr("frequent.logs + coalesce(logs, 0)")
    unigram = F.struct(
        F.col("frequent.n_tokens"),
        F.expr("frequent.n_known + coalesce(n_known, 0)").alias("n_known"),
        (log_count_sum - log_denominator * F.col("frequent.n_tokens")).alias("score"),
    )
    return partial_scores_df.join(rare_stats_df, "id", "left").select(
        "kept.*", unigram.alias("unigram")
    )
