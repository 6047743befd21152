"""The documents here, including their toxic language and addresses, are synthetic test data."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickforge.llm import jobs, tables
from clickforge.runtime import materialize_to_parquet
from tests.llm import samples

QUESTION = samples.generate_text(30, 500)
RETAINED_TEXTS = [
    *(samples.generate_text(80, seed) for seed in range(60)),
    *samples.EDGE_CASE_TEXTS,
]
PII_TEXT = "Write to ann@example.com today"
DROPPED_TEXTS = [
    *(f"{samples.generate_text(80, 100 + seed)} stupid idiot" for seed in range(15)),
    RETAINED_TEXTS[0].upper(),
    RETAINED_TEXTS[1] + " and more",
    f"{samples.generate_text(900, 501)} {QUESTION}.",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [*RETAINED_TEXTS, PII_TEXT, *DROPPED_TEXTS]
    labels = [
        (doc_id, 1, int("idiot" in str(text))) for doc_id, text in enumerate(texts)
    ][::2]
    samples.documents(spark, texts).write.parquet(
        f"{data_dir}/{tables.DOCUMENTS}.parquet"
    )
    for name, rows in {
        tables.LABELS: labels,
        tables.BENCHMARK: [(0, QUESTION)],
    }.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_only_clean_masked_documents_are_tokenized(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(
        tables.resolve_vocabulary_path(jobs.WORD_VOCABULARY)
    )
    texts = [*RETAINED_TEXTS, "Write to [EMAIL] today"]
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    actual = (
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "token_ids").collect()
    )
    assert sorted(map(tuple, actual)) == list(enumerate(expected))


def test_all_stages_handle_empty_table_with_column_name_collisions(spark, corpus_dir):
    documents_df = samples.documents(spark, []).selectExpr(
        "*", "1 AS score", "2 AS spans", "3 AS coded"
    )
    input_columns = documents_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == input_columns
        documents_df = materialize_to_parquet(stage(spark, documents_df, corpus_dir))
    assert documents_df.count() == 0
