"""Deduplicate exact and near-duplicate texts so that they are not overweighted in training.

A text's *sketch* is a small set of LSH keys, each combining two MinHash values of its word
shingles. Texts with Jaccard similarity ``s`` collide on a key with probability ``s * s``, so half
of their keys match at a similarity of about 0.7, and all keys match for exact duplicates. Only
sketches are shuffled and no pairs are generated, so a large duplicate cluster costs no more than
the same number of distinct texts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.arrays import Ragged, mix64
from clickforge.llm.keyed import SideTable
from clickforge.llm.text import tokenize_words, map_texts, shingles

_SHINGLE_WORDS = 5
_NUM_SKETCH_KEYS = 16
# Shingles are already hashed; an odd multiplier permutes their low 32 bits.
_MULTIPLIERS = mix64(np.arange(2 * _NUM_SKETCH_KEYS)).astype(np.uint32) | np.uint32(1)


def sketch_texts(texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a MinHash ``sketch`` of ``text`` for each input row."""
    return map_texts(
        texts, "doc_id", "text", _compute_sketches, "doc_id long, sketch array<long>"
    )


def deduplicate_within_label(df: DataFrame, sketches: DataFrame) -> DataFrame:
    """Keep labelled rows with the lowest ``doc_id`` in their ``label`` for most sketch keys.

    Duplicates with different labels are kept because their differences carry training signal.
    """
    labels = SideTable(df.select("doc_id", "label").filter("label IS NOT NULL"))
    representatives = (
        labels.attach(sketches, "doc_id")
        .filter("label IS NOT NULL")
        .select("doc_id", "label", F.explode("sketch").alias("key"))
        .groupBy("label", "key")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(2 * F.col("count") > _NUM_SKETCH_KEYS)
    )
    return SideTable(representatives.select("doc_id")).matching(df, "doc_id")


def _compute_sketches(ids: pa.Array, texts: pa.Array) -> dict:
    doc_shingles = shingles(tokenize_words(texts), _SHINGLE_WORDS)
    low_bits = doc_shingles.values.astype(np.uint32)
    has_words = doc_shingles.sizes > 0
    starts = doc_shingles.offsets[:-1][has_words]
    minima = np.zeros((len(doc_shingles), len(_MULTIPLIERS)), np.uint32)
    for hash_index, multiplier in enumerate(_MULTIPLIERS):
        minima[has_words, hash_index] = np.minimum.reduceat(
            low_bits * multiplier, starts
        )
    keys = minima.view(np.int64) ^ np.arange(_NUM_SKETCH_KEYS)
    return {
        "doc_id": ids,
        "sketch": Ragged.of_sizes(
            keys.ravel(), [_NUM_SKETCH_KEYS] * len(doc_shingles)
        ).to_lists(),
    }
