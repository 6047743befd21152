import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickforge.llm import jobs, lattice, tables
from clickforge.llm.word_counts import (
    END,
    most_frequent_words,
    count_words,
    compute_unigram_scores,
)
from tests.llm import samples

TOY_MODEL = lattice.LatticeModel.of(
    {b" a": 5, b"a": 3, b"b": 2, b"ab": 4, b"aba": 1, "é".encode(): 0.5}
)


def tokens(text):
    return [*re.findall(rb"\S+", (text or "").encode().lower()), b""]


def enumerate_segmentations(data, weights):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in weights:
            yield from (
                [data[:length], *rest]
                for rest in enumerate_segmentations(data[length:], weights)
            )


def get_weighted_segmentations(word, model):
    weights = dict(zip(model.pieces.spellings, np.exp(model.log_weights)))
    paths = enumerate_segmentations(b" " + word, weights) if word else [[b""]]
    return [(path, math.prod(map(weights.get, path))) for path in paths]


def reference_unigram_score(text, counts):
    smoothed_total = counts.total() + len(counts) + 1
    token_counts = [counts[token] for token in tokens(text)]
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((count + 1) / smoothed_total) for count in token_counts),
    )


def test_score_sums_over_all_segmentations(spark):
    texts = [*samples.EDGE_CASE_TEXTS, "ABabab aab\nbébé abaaba"]
    expected = [
        sum(
            math.log10(
                sum(weight for _, weight in get_weighted_segmentations(word, TOY_MODEL))
            )
            for word in tokens(text)
        )
        for text in texts
    ]
    assert samples.apply_column_function(
        spark, texts, TOY_MODEL.score
    ) == pytest.approx(expected)


def test_long_words_and_texts_do_not_underflow(spark):
    texts = ["", "b", "bb", "b" * 20_001, "b " * 1_000_000]
    empty_score, b_score, bb_score, long_word_score, long_text_score = (
        samples.apply_column_function(spark, texts, TOY_MODEL.score)
    )
    assert long_word_score == pytest.approx(b_score + 20_000 * (bb_score - b_score))
    assert long_text_score == pytest.approx(
        empty_score + 1_000_000 * (b_score - empty_score)
    )


def test_text_without_spaces_avoids_per_byte_iteration(monkeypatch):
    depths, original_arcs = [], lattice.Lattices._arcs
    monkeypatch.setattr(
        lattice.Lattices,
        "_arcs",
        lambda self, depth: depths.append(depth) or original_arcs(self, depth),
    )
    words = pa.array(["語", "語abaé語", "語" + "abaé語" * 100_000])
    prefix_score, single_score, repeated_score = lattice.Lattices(
        words, TOY_MODEL.pieces, TOY_MODEL.log_weights
    ).log_likelihoods()
    assert repeated_score == pytest.approx(
        prefix_score + 100_000 * (single_score - prefix_score)
    )
    assert depths == [1, 2, 3]


@pytest.mark.parametrize(
    ("most", "kept"), [(0, ""), (1, "a"), (2, "a"), (3, "abc"), (9, "abcd")]
)
def test_most_frequent_words_respects_limit_without_splitting_ties(spark, most, kept):
    counts_df = count_words(
        samples.create_documents_df(spark, ["a a a b b c c d " + f"{'x' * 99} " * 5])
    )
    assert {row.word for row in most_frequent_words(counts_df, most).collect()} == {
        END,
        *kept,
    }


def test_expected_piece_counts_match_brute_force():
    word_counts = {"abab": 3, "aébaba": 2, "x": 1}
    expected = Counter()
    for word, count in word_counts.items():
        paths = get_weighted_segmentations(word.encode(), TOY_MODEL)
        for path, weight in paths:
            for piece in path:
                expected[piece] += (
                    count * weight / sum(path_weight for _, path_weight in paths)
                )
    lattices = lattice.Lattices(
        pa.array(list(word_counts)), TOY_MODEL.pieces, TOY_MODEL.log_weights
    )
    actual = lattices.expected_uses(np.array(list(word_counts.values())))
    assert actual == pytest.approx(
        [expected[piece] for piece in TOY_MODEL.pieces.spellings]
    )


@pytest.mark.parametrize(
    "training", [[], [*samples.EDGE_CASE_TEXTS, "a b b c c c " + "x" * 99]]
)
def test_unigram_scores_match_reference_for_frequent_and_rare_words(spark, training):
    counts_df = count_words(samples.create_documents_df(spark, training))
    reference_counts = Counter(token for text in training for token in tokens(text))
    documents_df = samples.create_documents_df(
        spark, [*samples.EDGE_CASE_TEXTS, "A b new " + "x" * 99]
    )
    documents_df = documents_df.union(documents_df).selectExpr(
        "*", "7 AS id", "8 AS n_known"
    )
    rows = compute_unigram_scores(
        documents_df, counts_df, "text", "id", "n_known", frequent_words=2
    ).collect()
    assert len(rows) == 22
    for row in rows:
        assert row[1:3] == (7, 8) and row.unigram == pytest.approx(
            reference_unigram_score(row.text, reference_counts)
        )
    assert np.exp(
        lattice.adapt_to_corpus(TOY_MODEL, counts_df).log_weights
    ).sum() == pytest.approx(1)
    assert compute_unigram_scores(documents_df.limit(0), counts_df, "id").count() == 0


def test_likelihood_job_fits_on_training_split(spark, small_dir):
    documents_df = tables.read(spark, small_dir, tables.DOCUMENTS)
    prior = lattice.read_vocabulary(
        tables.resolve_vocabulary_path(jobs.PIECE_VOCABULARY)
    )
    prior_scores_df = documents_df.select(
        "doc_id", "text", prior.score("text").alias("before")
    )
    rows = (
        jobs.score_likelihood(spark, small_dir)
        .join(prior_scores_df, "doc_id")
        .collect()
    )
    train_counts = Counter(
        token for row in rows if not row.held_out for token in tokens(row.text)
    )
    assert len(rows) == documents_df.count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        assert row.train_tokens == train_counts.total()
        expected = reference_unigram_score(row.text, train_counts)
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(expected)
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        0.8 * sum(row.before for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )
