"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similarity edges are computed by :mod:`clickforge.llm.tiles`. Tiling a whole corpus would be
quadratic, so three lossless steps first split it into small *candidate groups* (the ``family``
column) with no edges between them:

1. Prune documents that have too many unshared shingles to reach the threshold. Counting these
   within a fixed range of hash values is enough to rule out nearly all isolated documents.
2. Deduplicate the remaining documents by shingle set, keeping one representative per set.
3. Apply prefix filtering: with shingles ordered from rare to frequent, two similar sets share one
   of their first few. The sets connected by these prefix shingles form a candidate group.

Every count by shingle is pre-aggregated, and every join on a shingle, set or group is salted.
"""

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.llm.components import connected_components
from clickforge.llm.keyed import SideTable
from clickforge.llm.text import map_texts, shingles, split_on_whitespace
from clickforge.llm.tiles import find_tile_edges
from clickforge.runtime import briefly_written, checkpoint_dataframe

# Shingle sampling fraction, as a multiple of the fraction that a matching document may lack.
_PROBE_MARGIN = 1.6


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. ``block_rows`` (sets per tile side) affects task size but not results."""

    shingle_words: int = 5
    threshold_percent: int = 80
    block_rows: int = 1024

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold lies from 1 to 100."
            )


def jaccard_join(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased, into distinct word shingles that are
    compared by 64-bit hash. A text shorter than a shingle is treated as one shingle. Two documents
    share an edge when their Jaccard similarity is at or above the threshold. ``component_id`` is
    the smallest ID in the connected component, and ``n_links`` counts the adjacent documents.

    Null texts and texts without words have no edges. Rows with a null ID are dropped. Rows with the
    same ID are treated as one document, using the largest of their shingle sets.
    """
    return _groups(documents, settings, doc_id, text, count_links=True).drop("n_rows")


def remove_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest ID in each component of :func:`jaccard_join`.

    Rows with the same ID and text are deduplicated, and all rows with a null ID are kept. Because
    edges are not counted here, a large cluster of near-duplicates of one text is compared with that
    text rather than pairwise.
    """
    groups = checkpoint_dataframe(
        _groups(documents, settings, doc_id, text, count_links=False)
    )

    def select_ids(condition: str) -> SideTable:
        return SideTable(groups.filter(condition).select(F.col("doc_id").alias(doc_id)))

    unique_docs = select_ids("doc_id != component_id OR n_rows > 1").missing(
        documents, doc_id
    )
    duplicate_ids = select_ids("doc_id = component_id AND n_rows > 1")
    if not duplicate_ids.bytes:
        return unique_docs
    return unique_docs.union(
        duplicate_ids.matching(documents, doc_id).dropDuplicates([doc_id, text])
    )


def _groups(
    documents: DataFrame,
    settings: JaccardSettings,
    doc_id: str,
    text: str,
    count_links: bool,
) -> DataFrame:
    texts = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    texts = texts.filter("doc_id IS NOT NULL")
    doc_stats = _prefilter_candidates(texts, settings)
    digest_groups = SideTable(
        doc_stats.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    representatives = SideTable(
        digest_groups.rows.selectExpr("node AS doc_id")
    ).matching(texts, "doc_id")
    representative_sets = digest_groups.attach(
        _build_shingle_sets(representatives, settings, 1), "digest"
    ).filter("doc_id = node")
    distinct_sets = representative_sets.dropDuplicates(["doc_id"]).select(
        "doc_id", "copies", "size", "shingles"
    )
    with briefly_written(distinct_sets) as shingle_sets, briefly_written(
        _group_candidates(shingle_sets, settings)
    ) as candidates:
        edges = checkpoint_dataframe(
            _find_similarity_edges(candidates, settings, count_links)
        )

    components = connected_components(edges.select("doc_id", "reaches"))
    degrees = edges.groupBy(F.col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    node_stats = digest_groups.rows.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    return (
        SideTable(node_stats)
        .attach(doc_stats, "digest")
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, node, doc_id) AS component_id",
            "coalesce(links, 0) + coalesce(copies - 1, 0) AS n_links",
            "n_rows",
        )
    )


def _build_shingle_sets(
    texts: DataFrame, settings: JaccardSettings, fraction: float
) -> DataFrame:
    """Return each set's ``size``, ``digest`` and sampled ``shingles``.

    Only shingles in the lowest ``fraction`` of the hash range are included in the sample.
    """
    width = settings.shingle_words
    max_hash = int(min(fraction, 1) * 2**64) - 2**63 - 1

    def shingle_batch(ids: pa.Array, batch: pa.Array) -> dict:
        shingle_sets = shingles(split_on_whitespace(batch), width).distinct()
        digests = [
            hashlib.sha256(shingle_sets[row]).digest()[:16]
            for row in range(len(shingle_sets))
        ]
        sampled = shingle_sets.keep(shingle_sets.values <= max_hash).to_lists()
        return {
            "doc_id": ids,
            "size": shingle_sets.sizes,
            "digest": digests,
            "shingles": sampled,
        }

    schema = "doc_id long, size long, digest binary, shingles array<long>"
    return map_texts(texts, "doc_id", "text", shingle_batch, schema)


def _min_overlap(settings: JaccardSettings) -> Column:
    return F.expr(f"(size * {settings.threshold_percent} + 99) DIV 100")


def _prefilter_candidates(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return ``doc_id``, ``n_rows``, ``size`` and ``digest`` (null if no match is possible)."""
    fraction = _PROBE_MARGIN * (1 - settings.threshold_percent / 100)
    with briefly_written(_build_shingle_sets(texts, settings, fraction)) as sampled:
        by_shingle = sampled.select(
            "doc_id", F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        unshared_counts = (
            by_shingle.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
            )
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("private"))
        )
        largest_sets = sampled.groupBy("doc_id").agg(
            F.max(F.struct("size", "digest")).alias("set"), F.count("*").alias("n_rows")
        )
        doc_stats = largest_sets.select("doc_id", "n_rows", "set.*").join(
            unshared_counts, "doc_id", "left"
        )
        max_overlap = F.expr("size - if(n_rows = 1, coalesce(private, 0), 0)")
        is_candidate = (F.col("size") > 0) & (max_overlap >= _min_overlap(settings))
        digest = F.when(is_candidate, F.col("digest")).alias("digest")
        return checkpoint_dataframe(
            doc_stats.select("doc_id", "n_rows", "size", digest)
        )


def _group_candidates(shingle_sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return the candidate sets, with ``family`` set to the smallest ID in each one's group."""
    postings = shingle_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    prefix_postings = checkpoint_dataframe(
        SideTable(shared_shingles)
        .attach(postings, "shingle")
        .filter("holders IS NOT NULL")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") >= _min_overlap(settings))
        .select("shingle", "doc_id")
    )
    min_doc_ids = SideTable(
        prefix_postings.groupBy("shingle").agg(F.min("doc_id").alias("hub"))
    )
    components = connected_components(
        min_doc_ids.attach(prefix_postings, "shingle").select("doc_id", "hub")
    )
    assignments = components.union(
        components.select("component", "component").distinct()
    )
    grouped_sets = SideTable(assignments.toDF("doc_id", "family")).attach(
        shingle_sets, "doc_id"
    )
    return grouped_sets.filter("family IS NOT NULL")


def _find_similarity_edges(
    candidates: DataFrame, settings: JaccardSettings, count_links: bool
) -> DataFrame:
    """Return enough edges to connect every component, in the schema of :func:`find_tile_edges`.

    Unless ``count_links`` is set, members of a large group that match its lowest-ID document are
    marked ``settled``. They are already connected, so comparisons between them can be skipped.
    """
    percent = settings.threshold_percent
    block_rows = settings.block_rows
    if count_links:
        return find_tile_edges(
            candidates.withColumn("settled", F.lit(False)), percent, block_rows
        )
    large_groups = (
        candidates.groupBy(F.col("family").alias("doc_id"))
        .count()
        .filter(F.col("count") > block_rows)
    )
    root_sets = (
        SideTable(large_groups)
        .matching(candidates, "doc_id")
        .selectExpr("family", "shingles AS first")
    )
    overlap = F.array_size(F.array_intersect("shingles", "first")).cast("long")
    matches_root = (100 + percent) * overlap >= percent * (
        F.col("size") + F.size("first")
    )
    with_roots = SideTable(root_sets).attach(candidates, "family")
    flagged = with_roots.withColumn("settled", matches_root.eqNullSafe(True))
    root_edges = flagged.filter("settled").selectExpr(
        "doc_id", "family AS reaches", "0L AS links"
    )
    return find_tile_edges(flagged.drop("first"), percent, block_rows).union(root_edges)
