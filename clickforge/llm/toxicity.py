"""Toxicity scoring with weak supervision.

1. Abusive terms are induced from any available labels (:mod:`clickforge.llm.lexicon`).
2. Word lists and patterns act as labeling functions that vote on every document
   (:mod:`clickforge.llm.voters`).
3. A label model estimates their accuracies and correlations from the votes, and assigns each
   unlabeled document a probability of being toxic (:mod:`clickforge.llm.label_model`).
4. A logistic regression is fitted to those probabilities. It uses bag-of-words features as well as
   the labeling function outputs, so it also learns words that are not in any list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.copies import sketch_texts, deduplicate_within_label
from clickforge.llm.keyed import SideTable
from clickforge.llm.label_model import LabelModel, fit_label_model
from clickforge.llm.lexicon import induce_terms
from clickforge.llm.sgd import Example, averaged_sgd, sample_per_class
from clickforge.llm.text import tokenize_words, map_texts, hash_strings, make_text_udf
from clickforge.llm.voters import VoterEnsemble
from clickforge.runtime import briefly_written

THRESHOLD = 0.5

_WORD_BUCKETS = 1 << 18
_LEARNING_RATE = 0.3
# With the initial weights, it takes about three toxic votes to classify a text as toxic.
_START_BIAS, _START_WEIGHT = -3.0, 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``weights`` holds the bias, voter weights, then hashed word weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of the full ``text``. Nulls are treated as empty."""
        panel, weights = self.panel, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            examples = _build_examples(panel, texts, np.zeros(len(texts)))
            return pa.array(
                [_predict_probability(weights, example) for example in examples],
                pa.float64(),
            )

        return make_text_udf(score_batch, "double")(text)


def fit_toxicity_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    texts_per_class: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model. ``labels_df`` may label some, all or none of the documents 0 or 1.

    The label model is fitted on the votes for all documents. Term induction and the classifier each
    use at most ``texts_per_class`` documents per class, sampled after exact and near-duplicate
    removal. Documents with a null ID are excluded; null, out-of-range and conflicting labels are
    treated as missing.
    """
    join_key = F.col(id_col).cast("long").alias("doc_id")
    texts = documents_df.select(
        join_key, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    texts = texts.filter("doc_id IS NOT NULL")
    resolved_labels_df = (
        labels_df.select(join_key, F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
    )
    with briefly_written(sketch_texts(texts)) as sketches_df:
        return _fit(texts, sketches_df, resolved_labels_df, texts_per_class)


def _fit(
    texts: DataFrame, sketches_df: DataFrame, labels_df: DataFrame, texts_per_class: int
) -> ToxicityModel:
    def sample_texts(ids_df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_within_label(ids_df, sketches_df)
        sampled_ids = SideTable(
            sample_per_class(deduplicated_df, "label", "doc_id", texts_per_class)
        )
        return (
            sampled_ids.attach(texts, "doc_id").filter("label IS NOT NULL").distinct()
        )

    with briefly_written(sample_texts(labels_df)) as labeled_df:
        panel = VoterEnsemble(induce_terms(labeled_df))

    def compute_votes(ids: pa.Array, batch: pa.Array) -> dict:
        has_vote = panel.evidence(batch, tokenize_words(batch)) > 0
        return {"doc_id": ids, "votes": has_vote @ (1 << np.arange(len(panel.names)))}

    votes_df = map_texts(
        texts, "doc_id", "text", compute_votes, "doc_id long, votes long"
    )
    with briefly_written(
        votes_df.distinct().join(labels_df, "doc_id", "left")
    ) as votes_with_labels_df:
        label_model = fit_label_model(votes_with_labels_df, panel.says_toxic)
        target = F.coalesce("label", label_model.posterior(F.col("votes")))
        weak_labels_df = votes_with_labels_df.select(
            "doc_id", target.alias("target"), (target >= THRESHOLD).alias("label")
        )
        with briefly_written(sample_texts(weak_labels_df)) as train_df:
            voter_weights = np.where(panel.says_toxic, _START_WEIGHT, -_START_WEIGHT)
            initial_weights = np.concatenate(
                [[_START_BIAS], voter_weights, np.zeros(_WORD_BUCKETS)]
            )
            weights = averaged_sgd(
                train_df, partial(_build_examples, panel), _sgd_step, initial_weights
            )
    return ToxicityModel(panel, label_model, weights)


def remove_toxic(
    documents_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose toxicity score is below ``THRESHOLD``."""
    return documents_df.filter(model.score(text_col) < THRESHOLD)


def _build_examples(
    panel: VoterEnsemble, texts: pa.Array, targets: np.ndarray
) -> Iterator[Example]:
    words = tokenize_words(texts)
    dense_values = np.column_stack(
        [np.ones(len(texts)), np.log1p(panel.evidence(texts, words))]
    )
    dense_indices = np.arange(dense_values.shape[1], dtype=np.int32)
    buckets = (hash_strings(words.values) % _WORD_BUCKETS).astype(np.int32) + len(
        dense_indices
    )
    word_features = words.holding(buckets).distinct()
    for row, target in enumerate(targets):
        word_indices = word_features[row]
        word_values = np.full(len(word_indices), max(len(word_indices), 1) ** -0.5)
        yield Example(
            np.concatenate([dense_indices, word_indices]),
            np.concatenate([dense_values[row], word_values]),
            target,
        )


def _predict_probability(weights: np.ndarray, example: Example) -> float:
    return 0.5 + 0.5 * math.tanh(weights[example.features] @ example.values / 2)


def _sgd_step(weights: np.ndarray, example: Example, rate: float) -> None:
    error = _predict_probability(weights, example) - example.target
    weights[example.features] -= _LEARNING_RATE * rate * error * example.values
