"""Corpus processing jobs. Each applies one operator to whole tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.llm import lattice, pii, tables, toxicity
from clickforge.llm.bpe import BytePairCodec
from clickforge.llm.contamination import find_contamination
from clickforge.llm.jaccard import JaccardSettings, jaccard_join
from clickforge.llm.language import fit_language_model
from clickforge.llm.urls import ALLOW, BLOCK, apply_url_rules
from clickforge.llm.word_counts import count_words, compute_unigram_scores

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# URL filtering rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    codec = BytePairCodec(
        tables.resolve_vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    documents = tables.read(spark, data_dir, tables.DOCUMENTS)
    serialized_ids = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return documents.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    raw_rules = spark.range(1).select(
        F.explode(F.lit(list(map(list, URL_RULES)))).alias("rule")
    )
    rules = raw_rules.selectExpr(
        "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
    )
    return apply_url_rules(tables.read(spark, data_dir, tables.PAGES), rules)


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII spans in each document."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    seed_kinds = [kind.name for kind in pii.SEED_KINDS]
    documents = tables.read(spark, data_dir, tables.DOCUMENTS).select("doc_id", "text")
    return pii.with_pii_spans(documents).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in seed_kinds
        ),
        F.sha2(format_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    documents = tables.read(spark, data_dir, tables.DOCUMENTS)
    held_out = _is_in_fold(2, 4)
    model = fit_language_model(documents.filter(~held_out))
    return documents.withColumn("guess", model.predict("text")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the corpus from training."""
    documents = tables.read(spark, data_dir, tables.DOCUMENTS)
    held_out = _is_in_fold(0, 5)
    labels = tables.read(spark, data_dir, tables.LABELS)
    model = toxicity.fit_toxicity_model(
        documents.filter(~held_out), labels.filter(~held_out)
    )
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def cluster_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    settings = JaccardSettings(shingle_words=4, threshold_percent=85)
    return jaccard_join(tables.read(spark, data_dir, tables.DOCUMENTS), settings)


def score_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document with a subword model and a word unigram baseline.

    A seventh of the corpus is held out from training for both models.
    """
    documents = tables.read(spark, data_dir, tables.DOCUMENTS)
    held_out = _is_in_fold(2, 7)
    prior = lattice.read_vocabulary(
        tables.resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    counts = count_words(documents.filter(~held_out))
    score = lattice.adapt_to_corpus(prior, counts).score("text").alias("score")
    return compute_unigram_scores(documents, counts, "doc_id", score).select(
        "doc_id",
        held_out.alias("held_out"),
        "unigram.n_tokens",
        "unigram.n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        F.col("unigram.score").alias("base_score"),
        "score",
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items that each document contains."""
    documents = tables.read(spark, data_dir, tables.DOCUMENTS)
    return find_contamination(documents, tables.read(spark, data_dir, tables.BENCHMARK))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold
