"""A subword language model: the probability of a text summed over all its segmentations.

Pieces are drawn independently from a fixed SentencePiece vocabulary, so a segmentation's
probability is the product of its piece probabilities. The forward algorithm sums these in log
space. Every single byte is also a piece, so no text has zero probability. No piece crosses a space,
so a text's lattice factorises by word, and each distinct word's lattice is built once per batch.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from clickforge.llm.arrays import Ragged, batch_slices
from clickforge.llm.text import map_texts, split_on_whitespace, make_text_udf
from clickforge.llm.word_counts import COUNT_BATCH_BYTES, END, WordCounts

_END_PIECE, _NO_PIECE = 0, -1
# Lattices use about 100 bytes per input byte and are fastest when they fit in the CPU cache.
_LATTICE_BYTES = 1 << 17


class PieceTrie:
    """A double-array trie over the bytes of pieces. A word's first piece starts with a space.

    The child of ``node`` for ``byte`` is ``bases[node] + byte``, if ``node`` is that slot's parent.
    """

    def __init__(self, spellings: list[bytes]):
        transitions = defaultdict(set)
        for spelling in spellings:
            for length, byte in enumerate(spelling):
                transitions[spelling[:length]].add(byte)
        nodes, bases, next_free = {b"": 0}, {}, 256
        for prefix, next_bytes in transitions.items():
            bases[prefix] = next_free - min(next_bytes)
            nodes |= {
                prefix + bytes([byte]): bases[prefix] + byte for byte in next_bytes
            }
            next_free = bases[prefix] + max(next_bytes) + 1

        def build_table(values: dict[bytes, int], default: int) -> np.ndarray:
            table = np.full(next_free + 256, default, np.int32)
            table[[nodes[prefix] for prefix in values]] = list(values.values())
            return table

        self.spellings = spellings
        self._bases = build_table(bases, 0)
        self._parents = build_table(
            {prefix: nodes[prefix[:-1]] for prefix in nodes if prefix}, -1
        )
        self._piece_at = build_table(
            {piece: n for n, piece in enumerate(spellings)}, _NO_PIECE
        )

    def ending_at(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix: ``[n, i]`` is the ``n + 1``-byte piece ending at byte ``i``, if any."""
        padded = np.append(data, np.uint8(ord(" ")))
        rows = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(positions):
            children = self._bases.take(nodes) + padded.take(positions)
            matched = np.flatnonzero(self._parents.take(children) == nodes)
            positions = positions.take(matched)
            nodes = children.take(matched)
            rows.append(np.full(len(data), _NO_PIECE, np.int32))
            rows[-1][positions] = self._piece_at.take(nodes)
            positions += 1
        return np.array(rows)


class Lattices:
    """Segmentation lattices for a batch of words, processed together one byte at a time.

    Words are first split into *chunks* at offsets that no piece crosses. This leaves the sums
    unchanged and lets the computation be vectorized even for text without spaces.
    """

    def __init__(self, words: pa.Array, pieces: PieceTrie, log_weights: np.ndarray):
        word_bytes = Ragged.of_bytes(pc.binary_join_element_wise(" ", words, ""))
        self._ending_at = pieces.ending_at(word_bytes.values)
        split_offsets = _find_split_offsets(self._ending_at)
        chunks = Ragged(word_bytes.values, split_offsets)
        self._by_word = Ragged(
            split_offsets[:-1], np.searchsorted(split_offsets, word_bytes.offsets)
        )
        self._log_weights = np.append(log_weights, -np.inf)
        longest_first = np.argsort(-chunks.sizes, kind="stable")
        self._first_bytes = split_offsets[longest_first]
        # A chunk of n bytes has n + 1 nodes.
        self._first_nodes = self._first_bytes + longest_first
        self._last_nodes = split_offsets[1:] + np.arange(len(chunks))
        self._at_least = np.cumsum(np.bincount(chunks.sizes)[::-1])[::-1]

        self._forward = np.zeros(len(chunks.values) + len(chunks))
        for depth in range(1, len(self._at_least)):
            nodes, _, _, path_scores = self._arcs(depth)
            max_scores = path_scores.max(axis=0)
            self._forward[nodes] = max_scores + np.log(
                np.exp(path_scores - max_scores).sum(axis=0)
            )

    def log_likelihoods(self) -> np.ndarray:
        return self._by_word.sums(self._forward[self._last_nodes])

    def expected_uses(self, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``counts``."""
        piece_counts = np.zeros(len(self._log_weights))
        flow = np.zeros(len(self._forward))
        flow[self._last_nodes] = counts[self._by_word.owners]
        for depth in range(len(self._at_least) - 1, 0, -1):
            nodes, sources, pieces, path_scores = self._arcs(depth)
            arc_counts = np.exp(path_scores - self._forward[nodes]) * flow[nodes]
            flow[sources] += arc_counts
            np.add.at(piece_counts, pieces.ravel(), arc_counts.ravel())
        return piece_counts[:-1]

    def _arcs(self, depth: int) -> tuple[np.ndarray, ...]:
        """Return the nodes at byte ``depth`` and each incoming arc's source, piece and log score."""
        num_chunks = self._at_least[depth]
        max_length = min(depth, len(self._ending_at))
        nodes = self._first_nodes[:num_chunks] + depth
        sources = nodes - np.arange(1, max_length + 1)[:, None]
        pieces = self._ending_at[:max_length].take(
            self._first_bytes[:num_chunks] + depth - 1, axis=1
        )
        return (
            nodes,
            sources,
            pieces,
            self._forward[sources] + self._log_weights[pieces],
        )


def _find_split_offsets(ending_at: np.ndarray) -> np.ndarray:
    """Return the byte offsets that no piece crosses, including the start and the end."""
    is_crossed = np.zeros(ending_at.shape[-1] + 1, bool)
    # Going from longest to shortest, propagate each flag one byte towards the start of its piece.
    for pieces in ending_at[:0:-1]:
        is_crossed[:-1] |= is_crossed[1:] | (pieces != _NO_PIECE)
    return np.flatnonzero(~is_crossed)


@dataclass(frozen=True)
class LatticeModel:
    """A vocabulary of pieces and their natural-log probabilities. Piece 0 marks end of text."""

    pieces: PieceTrie
    log_weights: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> "LatticeModel":
        """Normalise ``weights``. The end marker and missing single bytes get the minimum weight."""
        required = [b"", *(bytes([byte]) for byte in range(256))]
        valid_weights = {
            piece: weight for piece, weight in weights.items() if b" " not in piece[1:]
        }
        all_weights = (
            dict.fromkeys(required, min(valid_weights.values(), default=1.0))
            | valid_weights
        )
        values = np.array(list(all_weights.values()))
        return cls(PieceTrie(list(all_weights)), np.log(values / values.sum()))

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattices]]:
        """Yield the slice and the lattices for each batch of ``words``."""
        for batch in batch_slices(Ragged.of_bytes(words).sizes, _LATTICE_BYTES):
            yield batch, Lattices(words[batch], self.pieces, self.log_weights)

    def score(self, text: Column | str) -> Column:
        """Return the log10 probability of the words of ``text`` followed by the end marker.

        A-Z is lower-cased first. A text that is null or has no words scores as the marker alone.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            words = split_on_whitespace(texts)
            encoded = words.values.dictionary_encode()
            log_probs = np.empty(len(encoded.dictionary))
            for batch, lattices in self.lattices(encoded.dictionary):
                log_probs[batch] = lattices.log_likelihoods()
            totals = (
                words.sums(log_probs[encoded.indices.to_numpy()])
                + self.log_weights[_END_PIECE]
            )
            return pa.array(totals / math.log(10))

        return make_text_udf(score_batch, "double", COUNT_BATCH_BYTES)(text)


def read_vocabulary(path: str) -> LatticeModel:
    """Build a model from the scores in a SentencePiece file.

    Unigram scores are log probabilities. BPE scores are negated ranks, which are converted to
    probabilities using Zipf's law.
    """
    scores = dict(_iter_scored_pieces(SentencePieceProcessor(model_file=path)))
    if not all(score.is_integer() for score in scores.values()):
        return LatticeModel.of(
            {piece: math.exp(score) for piece, score in scores.items()}
        )
    ranked = sorted(scores, key=scores.get, reverse=True)
    return LatticeModel.of({piece: 1 / rank for rank, piece in enumerate(ranked, 1)})


def _iter_scored_pieces(
    processor: SentencePieceProcessor,
) -> Iterator[tuple[bytes, float]]:
    for piece_id in range(processor.get_piece_size()):
        if not (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_byte(piece_id)
        ):
            yield processor.id_to_piece(piece_id).replace(
                "▁", " "
            ).encode(), processor.get_score(piece_id)


def adapt_to_corpus(
    prior: LatticeModel, counts: WordCounts, passes: int = 2
) -> LatticeModel:
    """Adapt the weights to a corpus by expectation maximisation over all its distinct words.

    The vocabulary is unchanged, and ``prior`` adds an average of one pseudo-count per piece. Tasks
    return one sum per piece, so only a vocabulary-sized table is collected to the driver.
    """
    base_counts = np.exp(prior.log_weights) * len(prior.log_weights)
    if end_row := counts.table.filter(F.col("word") == END).first():
        base_counts[_END_PIECE] += end_row["count"]
    model = prior
    for _ in range(passes):
        totals = base_counts + _expected_piece_counts(model, counts)
        model = replace(model, log_weights=np.log(totals / totals.sum()))
    return model


def _expected_piece_counts(model: LatticeModel, counts: WordCounts) -> np.ndarray:
    def count_batch(word_counts: pa.Array, words: pa.Array) -> dict:
        frequencies = word_counts.to_numpy()
        piece_counts = sum(
            lattices.expected_uses(frequencies[batch])
            for batch, lattices in model.lattices(words)
        )
        return {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts > 0],
        }

    words = counts.table.filter(F.col("word") != END)
    partial_counts = map_texts(
        words,
        "count",
        "word",
        count_batch,
        "piece long, uses double",
        COUNT_BATCH_BYTES,
    )
    totals = partial_counts.groupBy("piece").sum("uses").toArrow()
    pieces, piece_counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(pieces, piece_counts, len(model.log_weights))
