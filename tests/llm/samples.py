"""Synthetic text samples for the corpus tests."""

import random

from clickforge.llm import tables

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00",
    "12345 !!!",
    "ΟΔΟΣ İstanbul Straße é    wide　gap",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff",
    "  leading and trailing  ",
    "same same same same same same same same",
]


def generate_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(generate_words(word_count, seed))


def create_documents_df(spark, texts):
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def documents(spark, texts):
    """Create a DataFrame with the full documents schema."""
    rows = [
        (doc_id, text, "en", "made-up", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, tables.SCHEMAS[tables.DOCUMENTS])


def apply_column_function(spark, texts, column_fn):
    """Apply ``column_fn`` to each text and return the results in input order."""
    rows = (
        create_documents_df(spark, texts).select("doc_id", column_fn("text")).collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
