import random
import re

import pytest
from pyspark import Broadcast, SparkContext

from clickforge.llm import jobs, tables
from clickforge.llm.contamination import (
    ContainmentSettings,
    find_contamination,
    remove_contaminated,
)
from tests.llm import samples

ITEMS_SCHEMA = "item_id long, text string"


def get_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_overlaps(documents, items):
    shingled_items = [(item_id, get_shingles(text)) for item_id, text in items]
    return {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in documents
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= 80 * len(item_shingles)
    }


def collect_overlaps(matches_df):
    return {tuple(row[:4]) for row in matches_df.collect()}


def generate_contaminated_corpus():
    """Generate items of varying length and documents with full, truncated, edited or split copies."""
    rng = random.Random(4)
    items = [samples.generate_words(size, size) for size in (*range(5, 70), 150, 700)]
    texts = []
    for doc_id in range(600):
        item, doc_words = list(rng.choice(items)), samples.generate_words(
            rng.randrange(900), 1000 + doc_id
        )
        midpoint = len(item) // 2
        match doc_id % 5:
            case 1:
                item = item[: int(len(item) * rng.uniform(0.7, 1))]
            case 2:
                item[rng.randrange(len(item))] = "edited"
            case 3:
                item = [
                    *item[: midpoint + 4],
                    *samples.generate_words(200, -doc_id),
                    *item[midpoint:],
                ]
            case 4:
                item = []
        offset = rng.randrange(len(doc_words) + 1)
        texts.append(" ".join([*doc_words[:offset], *item, *doc_words[offset:]]))
    texts.append(f"{samples.generate_text(300_000, 7)} {', '.join(items[9]).upper()}!")
    return texts, [(item_id, " ".join(item)) for item_id, item in enumerate(items)]


@pytest.mark.parametrize("block_bytes", [16 << 20, 9000])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    texts, items = generate_contaminated_corpus()
    matches_df = find_contamination(
        samples.create_documents_df(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        ContainmentSettings(block_bytes=block_bytes),
    )
    expected = brute_force_overlaps(enumerate(texts), items)
    assert len(expected) > 300 and collect_overlaps(matches_df) == expected


def test_each_broadcast_is_destroyed_before_the_next_is_created(spark, monkeypatch):
    calls = []

    def spy_on(cls, name):
        method = getattr(cls, name)
        monkeypatch.setattr(
            cls, name, lambda *args: calls.append(name) or method(*args)
        )

    spy_on(SparkContext, "broadcast")
    spy_on(Broadcast, "destroy")
    texts = [samples.generate_text(20, seed) for seed in range(3)]
    items_df = spark.createDataFrame(list(enumerate(texts)), ITEMS_SCHEMA)
    settings = ContainmentSettings(block_bytes=100)
    matches_df = find_contamination(
        samples.create_documents_df(spark, texts), items_df, settings
    )
    assert calls == ["broadcast", "destroy"] * 3
    assert collect_overlaps(matches_df) == {(i, i, 16, 16) for i in range(3)}


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    passage = "one two three four five six"
    items = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, "?!"),
        (4, "X"),
    ]
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS),
        (20, f"«{passage}»"),
        (20, passage),
        (None, passage),
    ]
    documents_df = spark.createDataFrame(rows, "doc_id long, text string")
    documents_df = documents_df.selectExpr(
        "1 AS item_id", "*", "2 AS key", "3 AS containment"
    )
    matches_df = find_contamination(
        documents_df, spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert matches_df.count() == 7 and collect_overlaps(
        matches_df
    ) == brute_force_overlaps(rows, items)
    clean_df = remove_contaminated(documents_df, matches_df)
    assert (
        clean_df.columns == documents_df.columns and clean_df.count() == len(rows) - 3
    )


def test_detects_items_shorter_than_a_shingle_in_longer_documents(spark):
    phrases = ["red", "old oak", "deep blue sea", "over the far hill", "a b c d e"]
    texts = [
        f"{samples.generate_text(40, 1)} {phrase.upper()}, {samples.generate_text(33, 2)}"
        for phrase in phrases
    ]
    texts += [
        "oak old reddish deep blue calm sea over the far",
        "old oak red",
        "deep blue",
        None,
    ]
    items_df = spark.createDataFrame(list(enumerate(phrases)), ITEMS_SCHEMA)
    expected_pairs = [*zip(range(5), range(5)), (6, 0), (6, 1)]
    matches_df = find_contamination(samples.create_documents_df(spark, texts), items_df)
    assert collect_overlaps(matches_df) == {
        (doc_id, item_id, 1, 1) for doc_id, item_id in expected_pairs
    }


def test_handles_empty_inputs(spark):
    documents_df = samples.create_documents_df(spark, ["a b"])
    items_df = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert find_contamination(documents_df.limit(0), items_df).count() == 0
    assert find_contamination(documents_df, items_df.limit(0)).count() == 0


def test_contamination_job_matches_brute_force(spark, medium_dir):
    documents = (
        tables.read(spark, medium_dir, tables.DOCUMENTS)
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_overlaps(
        documents, tables.read(spark, medium_dir, tables.BENCHMARK).collect()
    )
    assert (
        expected
        and collect_overlaps(jobs.detect_benchmark_contamination(spark, medium_dir))
        == expected
    )
