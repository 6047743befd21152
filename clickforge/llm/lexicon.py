"""Lexicons of words and stems: matching them in texts and inducing them from labelled texts."""

import math
import re
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.arrays import Ragged
from clickforge.llm.text import BATCH_BYTES, tokenize_words, map_texts
from clickforge.runtime import briefly_written

_WILDCARD_SUFFIXES = {"*": "", "+": "."}
_STEM_LENGTHS = range(3, 8)
_MAX_TERM_LENGTH = 40
# Regular expressions have a size limit, so long term lists are split across several patterns.
_TERMS_PER_PAGE = 3000
# A term must be this many times more frequent in positive texts than in negative ones.
_MIN_LIFT = 50
# Minimum surprisal, in nats, of a term's occurrences falling in positive texts by chance.
_MIN_SIGNIFICANCE = 10
_MAX_OCCURRENCES_PER_TEXT = 4
# Among terms with at least this fraction of the best gain, the most specific is selected.
_NEAR_BEST_RATIO = 0.95


class Lexicon:
    """Lower-case terms. A trailing ``*`` matches zero or more characters, ``+`` one or more."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(dict.fromkeys(terms))
        self._numbers = {term: term_id for term_id, term in enumerate(self.terms)}
        regexes = sorted(
            re.escape(_strip_wildcard(term)) + _WILDCARD_SUFFIXES.get(term[-1], "$")
            for term in self.terms
        )
        pages = [
            regexes[start : start + _TERMS_PER_PAGE]
            for start in range(0, len(regexes), _TERMS_PER_PAGE)
        ]
        self._patterns = [f"^(?:{'|'.join(page)})" for page in pages or [["$"]]]

    def find(self, words: Ragged) -> Ragged:
        """Return the ids of the terms found in each text, one per occurrence."""
        masks = (
            pc.match_substring_regex(words.values, pattern)
            for pattern in self._patterns
        )
        hits = words.keep(reduce(pc.or_, masks).to_numpy(zero_copy_only=False))
        encoded = hits.values.dictionary_encode()
        term_ids = pa.array(
            map(self._matching, encoded.dictionary.to_pylist()), pa.list_(pa.int64())
        )
        return Ragged.of_lists(term_ids).take(encoded.indices.to_numpy()).joined(hits)

    def covering(self, term: str) -> list[int]:
        """Return the ids of the terms that match every word that ``term`` does."""
        stem = _strip_wildcard(term)
        wildcards = {
            stem[:length] + suffix
            for length in range(len(stem) + 1)
            for suffix in _WILDCARD_SUFFIXES
        }
        candidates = (other for other in wildcards | {term} if other in self._numbers)
        return sorted(
            self._numbers[other] for other in candidates if subsumes(other, term)
        )

    def _matching(self, word: str) -> list[int]:
        prefixes = (
            word[:length] for length in range(1, min(len(word), _MAX_TERM_LENGTH))
        )
        terms = (
            word,
            word + "*",
            *(prefix + suffix for prefix in prefixes for suffix in _WILDCARD_SUFFIXES),
        )
        return [self._numbers[term] for term in terms if term in self._numbers]


def induce_terms(sample: DataFrame) -> list[str]:
    """Select the words and stems that predict ``label`` 1 in a materialized, bounded ``sample``.

    Terms that are far more frequent in positive texts become candidates and are selected greedily
    by gain. Each occurrence of a selected term halves the weight of its text, so words that merely
    co-occur with it lose their gain and are excluded. Every row counts as evidence, so the sample
    should be deduplicated.
    """
    candidates, positive_rate = _select_candidate_terms(sample)
    if not candidates.terms:
        return []

    def count_occurrences(text_ids: pa.Array, texts: pa.Array) -> dict:
        matches = candidates.find(tokenize_words(texts))
        (rows, term_ids), counts = np.unique(
            [matches.owners, matches.values], axis=1, return_counts=True
        )
        return {"text": text_ids.take(rows), "term": term_ids.copy(), "uses": counts}

    schema = "text long, term long, uses long"
    table = map_texts(
        sample.filter("label = 1"), "place", "text", count_occurrences, schema
    ).toArrow()
    table = table.sort_by([("term", "ascending"), ("text", "ascending")])
    text_ids, term_ids, counts = (column.to_numpy() for column in table.columns)
    surprisal = np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT) * -math.log(positive_rate)
    weights = np.ones(text_ids.max() + 1)
    selected = []
    lengths = np.array([len(_strip_wildcard(term)) for term in candidates.terms])
    overlapping = [[] for _ in candidates.terms]
    for term_id, term in enumerate(candidates.terms):
        for broader_id in candidates.covering(term):
            overlapping[term_id].append(broader_id)
            overlapping[broader_id].append(term_id)
    while (
        gains := np.bincount(term_ids, surprisal * weights[text_ids])
    ).max() >= _MIN_SIGNIFICANCE:
        near_best = np.flatnonzero(gains >= _NEAR_BEST_RATIO * gains.max())
        best = near_best[lengths[near_best].argmax()]
        selected.append(candidates.terms[best])
        weights[text_ids[term_ids == best]] *= 0.5 ** counts[term_ids == best]
        surprisal[np.isin(term_ids, overlapping[best])] = 0
    return selected


def subsumes(term: str, other: str) -> bool:
    """Return whether ``term`` matches every word that ``other`` does."""
    if term == other or term[-1] not in _WILDCARD_SUFFIXES:
        return term == other
    return other.startswith(_strip_wildcard(term)) and (
        term[-1] == "*" or _strip_wildcard(other) != _strip_wildcard(term)
    )


def _strip_wildcard(term: str) -> str:
    return term.rstrip("*+")


def _select_candidate_terms(sample: DataFrame) -> tuple[Lexicon, float]:
    """Return the high-lift terms, best first, and the fraction of all words in positive texts."""
    schema = "term string, marked double, other double"
    partial_counts = map_texts(
        sample, "label", "text", _count_terms, schema, 3 * BATCH_BYTES
    )
    sums = (F.sum(name).alias(name) for name in ("marked", "other"))
    with briefly_written(
        partial_counts.groupBy("term").agg(*sums).filter("marked > 1")
    ) as counts:
        totals = counts.filter("term = '+'").first()
        if not totals or not totals.other:
            return Lexicon([]), 1.0
        positive_rate = totals.marked / (totals.marked + totals.other)
        pos, neg = F.col("marked"), F.col("other") + 0.5
        pos_lift = pos / (pos + neg) / positive_rate
        neg_lift = neg / (pos + neg) / (1 - positive_rate)
        candidates = counts.filter(
            (pos_lift >= _MIN_LIFT * neg_lift) & (F.length("term") <= _MAX_TERM_LENGTH)
        )
        log_likelihood_ratio = pos * F.log(pos_lift) + neg * F.log(neg_lift)
        tie_breakers = F.col("term").endswith("+"), -F.length("term"), "term"
        ranked = candidates.orderBy(log_likelihood_ratio.desc(), *tie_breakers).select(
            "term"
        )
        return Lexicon(ranked.toArrow()["term"].to_pylist()), positive_rate


def _count_terms(labels: pa.Array, texts: pa.Array) -> dict:
    """Count a batch's words and stems per class. The empty stem ``+`` counts all words."""
    words = tokenize_words(texts)
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_positive = np.repeat(labels.to_numpy() == 1, words.sizes)
    class_masks = {"marked": is_positive, "other": ~is_positive}
    counts = {
        name: np.bincount(codes, mask).astype(float)
        for name, mask in class_masks.items()
    }
    tables = [pa.table({"term": encoded.dictionary, **counts})]
    for length in (0, *_STEM_LENGTHS):
        stems = pc.utf8_replace_slice(encoded.dictionary, length, 2**31 - 1, "+")
        is_long_enough = pc.greater(pc.utf8_length(encoded.dictionary), length)
        tables.append(pa.table({"term": stems, **counts}).filter(is_long_enough))
    grouped = pa.concat_tables(tables).group_by("term", use_threads=False)
    totals = grouped.aggregate([(name, "sum") for name in class_masks])
    names = (name.removesuffix("_sum") for name in totals.column_names)
    return {
        name: column.combine_chunks() for name, column in zip(names, totals.columns)
    }
