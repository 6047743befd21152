"""Training corpus pipeline: filter raw documents, mask PII, then tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve the input columns. Null text is treated as empty: it never
matches as a duplicate or as contaminated, stays null when masked and produces no tokens. Every
stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import contamination, jaccard, pii, tables, toxicity
from clickforge.llm.bpe import BytePairCodec
from clickforge.llm.jobs import WORD_VOCABULARY
from clickforge.runtime import materialize_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and their labels, then drop the rows it flags."""
    model = toxicity.fit_toxicity_model(docs, tables.read(spark, sf_dir, tables.LABELS))
    return toxicity.remove_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles."""
    matches_df = contamination.find_contamination(
        docs, tables.read(spark, sf_dir, tables.BENCHMARK)
    )
    return contamination.remove_contaminated(docs, matches_df)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``, keeping every row."""
    masked_df = pii.mask_pii(docs)
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, with a digest of the decoded text for verification."""
    round_trip_col = BytePairCodec(
        tables.resolve_vocabulary_path(WORD_VOCABULARY)
    ).round_trip("text")
    return docs.select(
        "doc_id", "lang", "source", round_trip_col.alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing each stage's output to Parquet."""
    docs = tables.read(spark, sf_dir, tables.DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
