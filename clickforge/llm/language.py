"""Language identification by averaged hashed subword embeddings and a linear softmax.

Each character n-gram of length one to four is hashed to a row of an embedding table. A text is
represented by the mean of its rows, and a linear layer maps that to one logit per language. Logits
are calibrated on held-out rows, with lower confidence for short texts; a prediction below the
confidence threshold is marked as rejected. Unseen subwords have zero embeddings, so text in an
unknown script tends towards a uniform distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.arrays import Ragged
from clickforge.llm.sgd import Example, averaged_sgd, sample_per_class
from clickforge.llm.text import (
    tokenize_words,
    map_texts,
    make_struct_array,
    make_text_udf,
)
from clickforge.runtime import briefly_written

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Augment each text with an excerpt of each of these lengths so the model also learns short texts.
_EXCERPT_CHARS = (12, 48)
_CALIBRATION_SHARE = 8
_OUTPUT_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class LanguageSettings:
    """The model is fitted on at most ``texts_per_language`` distinct texts of each language."""

    texts_per_language: int = 2500
    least_confidence: float = 0.8
    bucket_bits: int = 16
    dimensions: int = 16


@dataclass(frozen=True)
class LanguageModel:
    """Logits are scaled by ``sharpness * n / (n + half_trust)`` for ``n`` distinct subwords."""

    languages: tuple[str, ...]
    settings: LanguageSettings
    parameters: np.ndarray | None = None
    sharpness: float = 1.0
    half_trust: float = 0.0

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang``, its probability ``score``, and ``rejected``.

        Ties are broken by language name. A text that is null or has no letters is ``und`` with
        score 0, as is every text if the model has no languages.
        """
        return make_text_udf(
            self._predict, "lang string, score double, rejected boolean"
        )(text)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(rows):
            bags = [
                self._subwords(code_points)
                for code_points in _iter_normalized_code_points(texts.take(rows))
            ]
            probs = self.probabilities(*self.raw_scores(bags))
            lang_ids[rows], scores[rows] = probs.argmax(axis=1), probs.max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return make_struct_array(
            lang=names, score=scores, rejected=scores < self.settings.least_confidence
        )

    def raw_scores(self, bags: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-language logits and the size of each bag of subwords."""
        embeddings, output = self.layers(self.parameters)
        means = np.array(
            [weights @ embeddings[buckets] for buckets, weights, *_ in bags], float
        )
        return means @ output.T, np.array([len(bag[0]) for bag in bags])

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * sizes / (sizes + self.half_trust))[:, None]
        )

    def layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        """Return views of the embedding table and the output layer."""
        rows = parameters.reshape(-1, self.settings.dimensions)
        return [rows[: -len(self.languages)], rows[-len(self.languages) :]]

    def examples(self, texts: pa.Array, targets: np.ndarray) -> Iterator[Example]:
        for code_points, target in zip(_iter_normalized_code_points(texts), targets):
            yield Example(*self._subwords(code_points), target)
            for i, size in enumerate(_EXCERPT_CHARS, 1):
                start = max(len(code_points) - size, 0) * i // 3
                yield Example(
                    *self._subwords(code_points[start : start + size]), target
                )

    def step(
        self, parameters: np.ndarray, example: Example, learning_rate: float
    ) -> None:
        """Take an SGD step on the log loss, scaled so the mean's update is length-independent."""
        (embeddings, output), (buckets, weights, target) = (
            self.layers(parameters),
            example,
        )
        vectors = embeddings[buckets]
        mean = weights @ vectors
        error = _softmax(output @ mean)
        error[target] -= 1
        embeddings[buckets] = vectors - np.outer(
            weights, learning_rate / (weights @ weights) * error @ output
        )
        output -= np.outer(_OUTPUT_LEARNING_RATE * learning_rate * error, mean)

    def _subwords(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets of a text's subwords and each bucket's relative frequency."""
        hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(1, _MAX_SUBWORD_LENGTH):
            hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
        all_buckets = np.concatenate(hashes) >> np.uint32(
            32 - self.settings.bucket_bits
        )
        buckets, counts = np.unique(all_buckets, return_counts=True)
        return buckets, counts.astype(np.float32) / len(all_buckets)


def fit_language_model(
    documents: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on the deduplicated rows that have a language label and at least one letter."""
    labelled = documents.select(
        F.col(text).cast("string").alias("text"),
        F.col(lang).cast("string").alias("lang"),
    )
    raw_sample = sample_per_class(labelled, "lang", "text", settings.texts_per_language)
    with briefly_written(raw_sample.filter(F.col("text").rlike(r"\p{L}"))) as sample:
        languages = tuple(
            sorted(row.lang for row in sample.select("lang").distinct().collect())
        )
        model = LanguageModel(languages, settings)
        if not languages:
            return model
        lang_id = F.array_position(F.lit([*languages]), F.col("lang")) - 1
        indexed = sample.withColumn("target", lang_id)
        num_vectors = 2**settings.bucket_bits + len(languages)
        initial_params = np.zeros(num_vectors * settings.dimensions, np.float32)
        output = model.layers(initial_params)[1]
        output[:] = np.random.default_rng(0).normal(
            0, settings.dimensions**-0.5, output.shape
        )

        is_holdout = F.col("place") % _CALIBRATION_SHARE == 0
        fitted = averaged_sgd(
            indexed.filter(~is_holdout), model.examples, model.step, initial_params
        )
        return _calibrate(replace(model, parameters=fitted), indexed.filter(is_holdout))


def _calibrate(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    """Grid-search the scaling that minimises log loss on ``holdout``, part of the bounded sample."""
    num_languages = len(model.languages)

    def score_batch(targets: pa.Array, texts: pa.Array) -> dict:
        examples = list(model.examples(texts, targets.to_numpy()))
        logits, sizes = model.raw_scores(examples)
        logit_lists = Ragged.of_sizes(
            logits.ravel(), [num_languages] * len(examples)
        ).to_lists()
        return {
            "target": [example.target for example in examples],
            "size": sizes,
            "scores": logit_lists,
        }

    schema = "target long, size long, scores array<double>"
    table = map_texts(holdout, "target", "text", score_batch, schema).toArrow()
    if not len(table):
        return model
    logits = pc.list_flatten(table["scores"]).to_numpy()
    sizes = table["size"].to_numpy()
    # Smooth labels with one pseudo-count so sharpness stays finite on a perfectly classified sample.
    soft_labels = (
        len(table) * np.eye(num_languages)[table["target"].to_numpy()]
        + 1 / num_languages
    ) / (len(table) + 1)

    def log_loss(candidate: LanguageModel) -> float:
        probs = candidate.probabilities(logits.reshape(-1, num_languages), sizes)
        return -np.sum(soft_labels * np.log(probs + 1e-300))

    grid = product(np.geomspace(0.125, 8, 19).tolist(), (0, 10, 30, 100, 300))
    return min(
        (replace(model, sharpness=a, half_trust=b) for a, b in grid), key=log_loss
    )


def _iter_normalized_code_points(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the code points of each tokenized text, with a single space around every word."""
    for words in pc.binary_join(tokenize_words(texts).to_lists(), " ").to_pylist():
        yield np.frombuffer(f" {words} ".encode("utf-32-le"), "<u4")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
