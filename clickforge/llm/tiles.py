"""Exact Jaccard similarity self-join using size-banded tiles and hashed bitmap signatures.

Two sets can reach similarity ``t`` only if their sizes are within a factor of ``t``. Sets are
therefore bucketed into size bands of that width, and bands are split into blocks of bounded size.
A *tile* pairs two blocks from the same or adjacent bands, and each candidate pair falls in exactly
one tile. Within a tile, each bit that differs between two bitmaps implies an element in the
symmetric difference, giving an upper bound on the overlap. Pairs that pass this filter are verified
by sorted-array intersection. A tile emits one row per matched set, never one per pair.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickforge.llm.arrays import Ragged, find, batch_slices
from clickforge.llm.components import min_reachable_nodes
from clickforge.llm.keyed import SideTable

_ELEMENTS_PER_BLOCK = 1 << 19
_ELEMENTS_PER_BATCH = 1 << 20
_BLOCK_PAIRS_SQL = """
    flatten(transform(
        filter(bands, other -> NOT (settled AND other.settled)),
        other -> sequence(other.first_block, other.first_block + other.blocks - 1)))
"""


def find_tile_edges(
    sets_df: DataFrame, threshold_percent: int, rows_per_block: int
) -> DataFrame:
    """Return ``doc_id``, ``reaches`` and ``links`` for each matched set in each tile.

    ``reaches`` is the smallest ID reachable within the tile and ``links`` is the weighted degree.

    ``sets_df`` has ``doc_id``, sorted ``shingles``, their ``size``, ``copies`` (the weight of an
    edge to the set), ``family`` (a blocking key shared by all its matches) and ``settled``. Pairs
    in which both sets are ``settled`` are skipped.
    """
    band_width = math.log(100 / threshold_percent) + 1e-6
    banded_df = sets_df.withColumn("band", F.floor(F.log("size") / band_width))
    required_blocks = F.greatest(
        F.count("*") / rows_per_block, F.sum("size") / _ELEMENTS_PER_BLOCK
    )
    bands_df = banded_df.groupBy("family", "band", "settled").agg(
        F.least(F.ceil(required_blocks), F.count("*")).alias("blocks"),
        F.expr("shiftleft(2 * band + int(settled), 32) AS first_block"),
    )
    band_window = Window.partitionBy("family").orderBy("band").rangeBetween(-1, 1)
    adjacent_bands = F.collect_list(F.struct("settled", "first_block", "blocks")).over(
        band_window
    )
    tiled_df = (
        SideTable(bands_df.withColumn("bands", adjacent_bands))
        .attach(banded_df, "family", "band", "settled")
        .withColumn("block", F.expr("first_block + pmod(xxhash64(doc_id), blocks)"))
        .withColumn("partner", F.explode(F.expr(_BLOCK_PAIRS_SQL)))
        .selectExpr(
            "family",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block",
            "doc_id",
            "copies",
            "shingles",
        )
    )
    return tiled_df.groupBy("family", "low", "high").applyInArrow(
        lambda tile: _compare_tile(tile, threshold_percent),
        "doc_id long, reaches long, links long",
    )


def _compare_tile(tile: pa.Table, threshold_percent: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    ids, copies, blocks, low, high = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "block", "low", "high")
    )
    sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    size_sums = sets.sizes[left, None] + sets.sizes[right]
    is_candidate = _is_similar(
        size_sums,
        symmetric_difference_lower_bounds(sets, left, right),
        threshold_percent,
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if low[0] == high[0] else is_candidate
    )
    src, dst = left[rows], right[columns]
    if len(src):
        is_match = _is_similar(
            size_sums[rows, columns],
            symmetric_difference_sizes(sets, src, dst),
            threshold_percent,
        )
        src, dst = src[is_match], dst[is_match]

    degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    component_ids = ids[min_reachable_nodes(len(ids), src, dst)]
    result = pa.table(
        {"doc_id": ids, "reaches": component_ids, "links": degrees.astype(np.int64)}
    )
    return result.filter(degrees > 0)


def _is_similar(
    size_sums: np.ndarray, diff_sizes: np.ndarray, threshold_percent: int
) -> np.ndarray:
    double_overlap = size_sums - diff_sizes
    double_union = size_sums + diff_sizes
    return 100 * double_overlap >= threshold_percent * double_union


def symmetric_difference_lower_bounds(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for every left-right pair of sets."""
    num_bits = 64 << (int(sets.sizes.max()) // 64).bit_length()
    bitmaps = np.zeros((len(sets), num_bits), bool)
    bitmaps[sets.owners, sets.values & num_bits - 1] = True
    lower_bounds = np.zeros((len(left), len(right)), np.int32)
    for word in np.packbits(bitmaps, axis=1).view(np.uint64).T:
        lower_bounds += np.bitwise_count(word[left, None] ^ word[right])
    return lower_bounds


def symmetric_difference_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact symmetric difference size for each pair ``(left[i], right[i])``.

    XORing both sets with a third preserves their symmetric difference. Every set is therefore XORed
    with the majority elements, which reduces near-duplicates to small deltas before intersecting.
    """
    _, codes, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    cardinality = len(frequencies)
    majority_keys = np.arange(len(sets))[:, None] * cardinality + np.flatnonzero(
        2 * frequencies > len(sets)
    )
    delta_keys = np.setxor1d(
        sets.owners * cardinality + codes, majority_keys.ravel(), assume_unique=True
    )
    deltas = Ragged.of_sizes(
        delta_keys % cardinality,
        np.bincount(delta_keys // cardinality, minlength=len(sets)),
    )

    diff_sizes = deltas.sizes[left] + deltas.sizes[right]
    for batch_slice in batch_slices(deltas.sizes[right] + 1, _ELEMENTS_PER_BATCH):
        probes = deltas.take(right[batch_slice])
        is_shared = (
            find(
                delta_keys,
                left[batch_slice][probes.owners] * cardinality + probes.values,
            )
            >= 0
        )
        diff_sizes[batch_slice] -= 2 * probes.sums(is_shared)
    return diff_sizes
