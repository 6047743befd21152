"""The toxic texts here are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickforge.llm import jobs, tables
from clickforge.llm.label_model import fit_label_model
from clickforge.llm.lexicon import induce_terms
from clickforge.llm.toxicity import fit_toxicity_model, remove_toxic
from tests import support
from tests.llm import samples

LABELS_SCHEMA = "doc_id long, toxic int"


def generate_texts_with_toxic_words(count, toxic_words):
    """Generate texts, appending three words sampled from ``toxic_words`` to every fifth one."""
    rng = random.Random(10)
    suffixes = (rng.choices(toxic_words, k=0 if i % 5 else 3) for i in range(count))
    return [
        " ".join(samples.generate_words(60, i) + suffix)
        for i, suffix in enumerate(suffixes)
    ]


def test_held_out_auc_recall_and_false_positive_rate(spark, medium_dir):
    labels_df = tables.read(spark, medium_dir, tables.LABELS)
    scores = (
        jobs.score_toxicity(spark, medium_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    held_out = scores[scores.held_out].dropna()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert support.pairwise_auc(held_out.toxic, held_out.score) > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.7
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03


def test_learns_out_of_lexicon_stem_despite_invalid_and_duplicate_rows(spark):
    texts = generate_texts_with_toxic_words(
        400, [f"zorg{suffix}" for suffix in "abcdefghijklmnop"]
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    labels += [(1, 1), (2, None), (3, 7), (None, 1), (9999, 1), (0, 1)]
    documents_df = samples.create_documents_df(spark, texts + samples.EDGE_CASE_TEXTS)
    documents_df = documents_df.union(documents_df).selectExpr(
        "*", "1 AS label", "2 AS votes", "3 AS toxic"
    )
    model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.panel.induced == ("zorg+",)

    filtered_df = remove_toxic(documents_df, model)
    clean_ids = [doc_id for doc_id in range(410) if doc_id % 5 or doc_id >= 400]
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(clean_ids * 2)
    long_text = samples.generate_text(300_000, 1)
    clean_score, toxic_score = samples.apply_column_function(
        spark, [long_text, long_text + " Zorgzz!" * 3000], model.score
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize("edits", [0, 2])
def test_heavily_duplicated_toxic_text_does_not_suppress_other_toxic_terms(
    spark, edits
):
    texts = generate_texts_with_toxic_words(
        400, [f"zorg{suffix}" for suffix in "abcdefgh"]
    )
    rng = random.Random(12)
    for i in range(200):
        duplicate_words = samples.generate_words(500, 7777) + ["stupid", "idiot"] * 12
        for word in samples.generate_words(edits, 1000 + i):
            duplicate_words[rng.randrange(500)] = word
        texts.append(" ".join(duplicate_words))
    labels = [(i, int(i % 5 == 0 or i >= 400)) for i in range(600)]
    documents_df = samples.create_documents_df(spark, texts)
    model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.panel.induced == ("zorg+",)
    retained_ids = sorted(
        row.doc_id for row in remove_toxic(documents_df, model).collect()
    )
    assert retained_ids == [i for i, toxic in labels if not toxic]


def test_induces_thousands_of_discriminative_terms(spark):
    toxic_words = [chr(0x4E00 + i) * 2 for i in range(3200)]
    rows = [
        (position, 1, f"{word} " * 4) for position, word in enumerate(toxic_words, 1)
    ]
    rows += [
        (position, 0, samples.generate_text(3000, position))
        for position in range(1, 101)
    ]
    sample_df = spark.createDataFrame(rows, "place int, label int, text string")
    assert sorted(induce_terms(sample_df)) == toxic_words


@pytest.mark.parametrize("count", [300, 0])
def test_lexicons_detect_toxicity_without_labels_or_documents(spark, count):
    documents_df = samples.create_documents_df(
        spark, generate_texts_with_toxic_words(count, ["idiot", "stupid", "bastard"])
    )
    model = fit_toxicity_model(documents_df, spark.createDataFrame([], LABELS_SCHEMA))
    texts = ["Shut up, you stupid idiot", "Thank you for the report", None]
    assert [
        score >= 0.5
        for score in samples.apply_column_function(spark, texts, model.score)
    ] == [1, 0, 0]


def test_label_model_estimates_precisions_and_correlations_without_labels(spark):
    rng = np.random.default_rng(11)
    y_true = rng.random(20_000) < 0.3
    vote_rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.05, 0.1, 0.02, 0.1, 0.3]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    bitmasks = [(int(mask),) for mask in votes @ (1 << np.arange(7))]
    votes_df = support.create_df(spark, "votes long", bitmasks).withColumn(
        "label", F.lit(None).cast("int")
    )
    model = fit_label_model(votes_df, np.ones(7, bool))
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.precisions == pytest.approx(
        [y_true[voted].mean() for voted in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    posterior = support.to_pandas(
        votes_df.select(model.posterior(F.col("votes")).alias("p"))
    ).p
    assert ((posterior > 0.5) == y_true).mean() > (
        (votes.sum(axis=1) > 3) == y_true
    ).mean() + 0.03
