import random
import re
from itertools import combinations

import numpy as np
import pytest

from clickforge.llm import jobs, tables, tiles
from clickforge.llm.arrays import Ragged
from clickforge.llm.components import connected_components
from clickforge.llm.jaccard import JaccardSettings, jaccard_join, remove_near_duplicates
from tests.llm import samples


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(documents, shingle_size, threshold_percent):
    shingles_by_doc = {}
    for doc_id, text in documents:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles_by_doc[doc_id] = {
            b" ".join(words[i : i + shingle_size]) for i in starts
        }
    edges = []
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingles_by_doc.items(), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            edges.append((left_id, right_id))
    components = find_connected_components(shingles_by_doc, edges)
    return sorted(
        (
            doc_id,
            len(shingles),
            components[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id, shingles in shingles_by_doc.items()
    )


def corpus():
    """Generate duplicates, near-threshold edits, a transitive chain, shared passages and short texts."""
    rng = random.Random(5)

    def apply_random_edits(words, edit_count):
        words = list(words)
        for _ in range(edit_count):
            offset = rng.randrange(len(words))
            words[offset : offset + rng.randrange(2)] = [f"e{rng.randrange(50)}"]
        return words

    word_lists = [
        samples.generate_words(rng.randrange(1, 300), seed) for seed in range(40)
    ]
    word_lists += [
        apply_random_edits(rng.choice(word_lists), rng.randrange(6)) for _ in range(80)
    ]
    word_lists += [
        apply_random_edits(samples.generate_words(150, 99), rng.randrange(4))
        for _ in range(90)
    ]
    word_lists += [
        samples.generate_words(900, 98)[i : i + 100] for i in range(0, 300, 6)
    ]
    word_lists += [samples.generate_words(900, 97)[:size] for size in range(20, 200, 9)]
    word_lists += [
        samples.generate_words(100, 96) + samples.generate_words(size, 200 + size)
        for size in range(30)
    ]
    word_lists += [
        samples.generate_words(rng.randrange(1, 9), seed, vocabulary=2)
        for seed in range(40)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + samples.EDGE_CASE_TEXTS * 2
        + ["X\t", "É", "é"]
    )
    rng.shuffle(texts)
    return texts


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 50), (4, 100)])
def test_jaccard_join_matches_brute_force(spark, width, percent):
    texts = corpus()
    clusters_df = jaccard_join(
        samples.create_documents_df(spark, texts), JaccardSettings(width, percent, 16)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        enumerate(texts), width, percent
    )


def test_keeps_one_document_per_cluster_on_large_table_code_paths(spark, as_if_large):
    texts = corpus()
    deduplicated_df = remove_near_duplicates(
        samples.create_documents_df(spark, texts), JaccardSettings(block_rows=16)
    )
    clusters = brute_force_clusters(enumerate(texts), 5, 80)
    assert collect_sorted_rows(deduplicated_df) == [
        (doc_id, texts[doc_id])
        for doc_id, _, component_id, _ in clusters
        if doc_id == component_id
    ]


def test_handles_duplicate_and_null_ids_long_texts_and_column_name_collisions(spark):
    long_doc_words = samples.generate_words(600_000, 1, vocabulary=10**6)
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "A  B C"),
        (None, "a b c"),
        (3, None),
        (3, "z"),
    ]
    rows += [
        (-5, " ".join(long_doc_words)),
        (6, " ".join(long_doc_words[50_000:])),
        (7, "z"),
    ]
    documents_df = spark.createDataFrame(rows, "number long, body string").selectExpr(
        "0 AS doc_id", "*", "1 AS component_id", "2 AS size", "3 AS text"
    )
    assert collect_sorted_rows(
        jaccard_join(documents_df, doc_id="number", text="body")
    ) == [
        (-5, 599_996, -5, 1),
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 3, 1),
        (6, 549_996, -5, 1),
        (7, 1, 3, 1),
    ]
    deduplicated_df = remove_near_duplicates(documents_df, doc_id="number", text="body")
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.number or 0 for row in deduplicated_df.collect()) == [
        -5,
        0,
        1,
        3,
        3,
    ]


def test_handles_empty_input(spark):
    assert jaccard_join(samples.create_documents_df(spark, [])).count() == 0


def test_bitmap_lower_bounds_never_exceed_symmetric_difference():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(-300, 300, rng.integers(1, 900))) for _ in range(30)]
    ragged = Ragged.of_sizes(np.concatenate(sets) * 7919, list(map(len, sets)))
    indices = np.arange(30)
    exact_sizes = np.array(
        [[len(np.setxor1d(left, right)) for right in sets] for left in sets]
    )
    assert (
        tiles.symmetric_difference_sizes(
            ragged, indices.repeat(30), np.tile(indices, 30)
        )
        == exact_sizes.ravel()
    ).all()
    assert (
        tiles.symmetric_difference_lower_bounds(ragged, indices, indices) <= exact_sizes
    ).all()


def test_connected_components_of_shuffled_path_and_sparse_graph(spark):
    rng = random.Random(7)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *(rng.choices(range(200, 500), k=2) for _ in range(200)),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    expected = find_connected_components(range(500), edges)
    assert collect_sorted_rows(components_df) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_clustering_job_matches_brute_force(spark, small_dir):
    documents = (
        tables.read(spark, small_dir, tables.DOCUMENTS)
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted_rows(
        jobs.cluster_similar_documents(spark, small_dir)
    ) == brute_force_clusters(documents, 4, 85)
