"""Parquet table schemas for a corpus, and vocabulary file path resolution."""

import os

from pyspark.sql import DataFrame, SparkSession

from clickforge.sources.inputs import get_table_path

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"
CONVERSATIONS = "conversations"

SCHEMAS = {
    DOCUMENTS: "doc_id bigint, text string, lang string, source string, n_chars bigint",
    LABELS: "doc_id bigint, quality int, toxic int",
    BENCHMARK: "item_id bigint, text string",
    PAGES: "page_id bigint, url string, html string",
    CONVERSATIONS: "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"Pass the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return os.path.join(directory, file_name)
