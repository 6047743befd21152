"""Detect benchmark contamination with size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles that occur in
the document. MinHash estimates Jaccard similarity instead, which is tiny between a short item and a
long document. Items are therefore partitioned by size, and for each partition a document is split
into windows whose length is the partition's maximum item size. An item of ``q`` shingles with
containment ``c`` then shares a given MinHash value with some window of size ``w`` with probability
at least ``c * q / (q + w)``, wherever its shingles occur. That bound sets each partition's number
of hash functions. Every candidate is verified against the shingles of the whole document. Items
shorter than a shingle are indexed separately and matched against document shingles of equal width.

Documents are scanned without a shuffle. Executors shingle and MinHash the items, and the resulting
index is broadcast in size-based blocks, with one document scan per block. Each block's matches are
written and its index is released before the next block is loaded.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.arrays import Ragged, find, mix64, concat_ranges
from clickforge.llm.keyed import SideTable
from clickforge.llm.text import tokenize_words, map_texts, release_memory, shingles
from clickforge.operators.ordered import with_exclusive_cumsum
from clickforge.runtime import checkpoint_dataframe, materialize_to_parquet

_MIN_WINDOW_SIZE = 8
_BYTES_PER_ITEM = 128
_MATCH_SCHEMA = "doc_id long, item_id long, item_shingles long, shared_shingles long"
_ITEM_SCHEMA = "item_id long, width long, shingles array<long>, minima array<int>"


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for the containment search.

    ``miss_rate`` bounds the false negative probability for an item exactly at the threshold.
    ``block_bytes`` is the amount of item text indexed at once; the index is a few times larger.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    miss_rate: float = 1e-4
    block_bytes: int = 16 << 20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold lies from 1 to 100."
            )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document-item pair whose containment meets the threshold.

    The columns are ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles`` and
    ``containment``. Case and punctuation are ignored, and shingles are compared by 64-bit hash. An
    item shorter than a shingle is treated as one shingle and matches wherever its words occur
    consecutively. Null texts and texts without words never match. IDs are passed through, including
    nulls. Duplicate document rows produce duplicate matches, while item rows are deduplicated.
    """
    distinct_items = items.select(
        F.col(item_id).cast("long").alias("item_id"),
        F.col(text).cast("string").alias("text"),
    ).distinct()
    valid_items = checkpoint_dataframe(
        distinct_items.filter("text IS NOT NULL").withColumn("tie", F.xxhash64("text"))
    )
    item_bytes = F.octet_length("text").cast("long") + _BYTES_PER_ITEM
    with_offsets = with_exclusive_cumsum(
        valid_items, [], ["item_id", "tie"], item_bytes, "offset"
    )
    blocks = checkpoint_dataframe(
        with_offsets.withColumn("block", F.expr(f"offset DIV {settings.block_bytes}"))
    )

    def search_block(block_id: int) -> DataFrame:
        block = blocks.filter(F.col("block") == block_id)
        hashed = map_texts(
            block, "item_id", "text", partial(_hash_items, settings), _ITEM_SCHEMA
        )
        index = documents.sparkSession.sparkContext.broadcast(
            ItemIndex(hashed.toArrow(), settings)
        )

        def search_batch(doc_ids: pa.Array, texts: pa.Array) -> dict:
            return index.value.search(doc_ids, texts)

        try:
            return materialize_to_parquet(
                map_texts(documents, doc_id, text, search_batch, _MATCH_SCHEMA)
            )
        finally:
            index.destroy()
            release_memory()

    block_ids = sorted(row.block for row in blocks.select("block").distinct().collect())
    matches = reduce(DataFrame.unionByName, map(search_block, block_ids or [0]))
    return matches.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def remove_contaminated(
    documents: DataFrame, matches: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Drop the documents listed in ``matches``, the output of :func:`find_contamination`.

    All rows with a matched ID are dropped. Rows with a null ID are kept.
    """
    return SideTable(matches.select(F.col("doc_id").alias(doc_id))).missing(
        documents, doc_id
    )


class ItemIndex:
    """Search index over one block of :func:`_hash_items` output, grouped by shingle width."""

    def __init__(self, items: pa.Table, settings: ContainmentSettings):
        widths = items["width"].to_numpy()
        self._groups = [
            _ShingleWidthGroup(items.filter(pa.array(widths == width)), width, settings)
            for width in sorted({*widths[widths > 0].tolist(), settings.shingle_words})
        ]

    def search(self, doc_ids: pa.Array, texts: pa.Array) -> dict:
        """Return the verified matches for a batch of documents as a dict of columns."""
        words = tokenize_words(texts)
        results = [group.search(doc_ids, words) for group in self._groups]
        return {
            name: pa.concat_arrays([result[name] for result in results])
            for name in results[0]
        }


class _ShingleWidthGroup:
    """Item shingle sets for one shingle ``width``, with a MinHash index per size partition."""

    def __init__(self, items: pa.Table, width: int, settings: ContainmentSettings):
        self._ids = items["item_id"].combine_chunks()
        self._width = width
        self._settings = settings
        self._sets = Ragged.of_lists(items["shingles"].combine_chunks())
        minima = Ragged.of_lists(items["minima"].combine_chunks())
        sizes = self._sets.sizes
        window_sizes = _compute_window_sizes(sizes)
        self._partitions = []
        for window_size in np.unique(window_sizes).tolist():
            item_indices = np.flatnonzero(window_sizes == window_size)
            multipliers = _multipliers(
                int(sizes[item_indices].min()), window_size, settings
            )
            self._partitions.append(
                _MinHashPartition(minima, item_indices, window_size, multipliers)
            )

    def search(self, doc_ids: pa.Array, words: Ragged) -> dict:
        doc_shingles = shingles(words, self._width)
        hits = [partition.hits(doc_shingles) for partition in self._partitions]
        hit_counts = sum((hit.sizes for hit in hits), np.zeros(len(doc_shingles)))
        matches = [np.empty((3, 0), np.int64)]
        for row in np.flatnonzero(hit_counts):
            partition_candidates = [
                partition.items(hit[row])
                for partition, hit in zip(self._partitions, hits)
            ]
            candidates = np.unique(np.concatenate(partition_candidates))
            candidate_sets = self._sets.take(candidates)
            overlap = candidate_sets.sums(
                find(np.sort(doc_shingles[row]), candidate_sets.values) >= 0
            )
            is_match = (
                100 * overlap >= self._settings.threshold_percent * candidate_sets.sizes
            )
            matches.append(
                np.stack([np.full_like(overlap, row), candidates, overlap])[:, is_match]
            )
        doc_indices, item_indices, overlap = np.concatenate(matches, axis=1)
        return {
            "doc_id": doc_ids.take(doc_indices),
            "item_id": self._ids.take(item_indices),
            "item_shingles": pa.array(self._sets.sizes[item_indices]),
            "shared_shingles": pa.array(overlap),
        }


class _MinHashPartition:
    """Inverted index from (hash function, MinHash) to items of at most ``window_size`` shingles."""

    def __init__(
        self,
        minima: Ragged,
        item_indices: np.ndarray,
        window_size: int,
        multipliers: np.ndarray,
    ):
        self._window = window_size
        self._multipliers = multipliers
        num_hashes = len(multipliers)
        values = minima.values.view(np.uint32)
        starts = minima.offsets[item_indices]
        keys = np.concatenate([_keys(i, values[starts + i]) for i in range(num_hashes)])
        self._keys, counts = np.unique(keys, return_counts=True)
        self._holders = Ragged.of_sizes(
            np.tile(item_indices, num_hashes)[np.argsort(keys)], counts
        )
        # This bitmap prefilter skips the binary search for most windows.
        self._may_be_key = np.zeros(1 << min(len(keys).bit_length() + 6, 24), bool)
        self._may_be_key[keys & len(self._may_be_key) - 1] = True

    def hits(self, doc_shingles: Ragged) -> Ragged:
        """Return, for each document, the index entries that match its windows' MinHash values."""
        window_counts = -(-doc_shingles.sizes // self._window)
        windows = Ragged.of_sizes(
            concat_ranges(np.zeros_like(window_counts), window_counts) * self._window,
            window_counts,
        )
        doc_indices = windows.owners
        positions = (
            doc_shingles.offsets[doc_indices]
            + windows.values
            + np.arange(self._window)[:, None]
        )
        # Pad a partial final window by repeating the document's last shingle.
        np.minimum(positions, doc_shingles.offsets[doc_indices + 1] - 1, out=positions)
        window_hashes = doc_shingles.values.astype(np.uint32)[positions]

        encoded_hits = []
        permuted = np.empty_like(window_hashes)
        for hash_index, multiplier in enumerate(self._multipliers):
            minima = np.multiply(window_hashes, multiplier, out=permuted).min(axis=0)
            candidates = np.flatnonzero(
                self._may_be_key[minima & len(self._may_be_key) - 1]
            )
            entries = find(self._keys, _keys(hash_index, minima[candidates]))
            encoded_hits.append(
                (doc_indices[candidates] * len(self._keys) + entries)[entries >= 0]
            )
        rows, entries = np.divmod(
            np.unique(np.concatenate(encoded_hits)), len(self._keys)
        )
        return Ragged.of_sizes(entries, np.bincount(rows, minlength=len(doc_shingles)))

    def items(self, entries: np.ndarray) -> np.ndarray:
        return self._holders.take(entries).values


def _hash_items(settings: ContainmentSettings, ids: pa.Array, texts: pa.Array) -> dict:
    """Compute each item's shingle width, shingle set and all MinHashes its partition may need."""
    words = tokenize_words(texts)
    widths = np.minimum(words.sizes, settings.shingle_words)
    row_indices, shingle_sets, minima = [], [], []
    for width in np.unique(widths).tolist():
        group_indices = np.flatnonzero(widths == width)
        group_sets = shingles(words.take(group_indices), max(width, 1)).distinct()
        window_sizes = _compute_window_sizes(group_sets.sizes)
        for window_size in np.unique(window_sizes).tolist():
            member_indices = np.flatnonzero(window_sizes == window_size)
            min_size = window_size // 2 + 1 if window_size > _MIN_WINDOW_SIZE else 1
            row_indices.append(group_indices[member_indices])
            shingle_sets.append(group_sets.take(member_indices))
            minima.append(
                _compute_minhashes(
                    shingle_sets[-1], _multipliers(min_size, window_size, settings)
                )
            )
    order = np.concatenate(row_indices)
    return {
        "item_id": ids.take(order),
        "width": widths[order],
        "shingles": reduce(Ragged.followed_by, shingle_sets).to_lists(),
        "minima": reduce(Ragged.followed_by, minima).to_lists(),
    }


def _compute_window_sizes(sizes: np.ndarray) -> np.ndarray:
    return 2 ** np.ceil(np.log2(np.maximum(sizes, _MIN_WINDOW_SIZE))).astype(np.int64)


def _multipliers(
    min_size: int, window_size: int, settings: ContainmentSettings
) -> np.ndarray:
    """Return hash multipliers for items of ``min_size`` shingles; larger items use a prefix."""
    min_collision_prob = (
        settings.threshold_percent / 100 * min_size / (min_size + window_size)
    )
    num_hashes = math.ceil(
        math.log(settings.miss_rate) / math.log1p(-min_collision_prob)
    )
    # Shingles are already hashed; an odd multiplier permutes their low 32 bits.
    return mix64(np.arange(num_hashes)).astype(np.uint32) | np.uint32(1)


def _compute_minhashes(shingle_sets: Ragged, multipliers: np.ndarray) -> Ragged:
    low_bits = shingle_sets.values.astype(np.uint32)
    is_nonempty = shingle_sets.sizes > 0
    starts = shingle_sets.offsets[:-1][is_nonempty]
    minima = np.column_stack(
        [
            np.minimum.reduceat(low_bits * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    return Ragged.of_sizes(
        minima.ravel().view(np.int32), is_nonempty * len(multipliers)
    )


def _keys(hash_index: int, minima: np.ndarray) -> np.ndarray:
    return minima.astype(np.int64) | hash_index << 32
