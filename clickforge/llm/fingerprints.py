"""Document fingerprints based on polynomial prefix hashes.

Entry ``i`` of a prefix array is the sum of ``(code point j + 1) * base**j`` over ``j < i``, modulo
a prime. The hash of any span is a difference of two entries, so comparing spans takes constant
time, and the longest common extension of two positions is found by binary search over such tests.
Three 31-bit primes make accidental collisions negligible. The bases are fixed, so the hashes do not
resist deliberate collisions.

All functions work row by row, without a shuffle. Null text is treated as empty, and positions are
zero-based code point offsets.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickforge.llm.arrays import sizes_to_offsets
from clickforge.llm.text import make_struct_array, make_text_udf

# One prime below 2**31 and one arbitrary base for each of the three hashes.
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1234567891, 987654323, 1357924681)

_MODULI = np.array(PRIMES, np.uint64)[:, None]


class PrefixHashes:
    """Prefix hash arrays for a batch of texts. All methods are vectorized over the batch."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        offsets = sizes_to_offsets([len(text) for text in strings])
        self.origins = offsets[:-1]
        self.lengths = np.diff(offsets)
        symbols = (
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(np.uint64)
            + 1
        )
        self._powers = np.ones((len(PRIMES), len(symbols) + 1), np.uint64)
        self._prefixes = np.zeros_like(self._powers)
        for prime, base, powers, prefixes in zip(
            PRIMES, BASES, self._powers, self._prefixes
        ):
            _fill_powers(powers, base, prime)
            # Sums of 31-bit terms fit in uint64, so the modulo is deferred until they are read.
            np.cumsum(symbols * powers[:-1] % prime, out=prefixes[1:])

    def digests(self) -> pa.StringArray:
        """Return a hex digest of each text, made of its length and whole-text hashes."""
        digests = [f"{length:08x}" for length in self.lengths.tolist()]
        for prime, base, sums in zip(
            PRIMES, BASES, self._span_sums(0, self.lengths).tolist()
        ):
            for row, offset in enumerate(self.origins.tolist()):
                digests[row] += f"{sums[row] * pow(base, -offset, prime) % prime:08x}"
        return pa.array(digests, pa.string())

    def spans_equal(
        self,
        start: np.ndarray,
        other: "PrefixHashes",
        other_start: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return whether two spans have the same content. Both must be within bounds."""
        left_hashes = (
            self._span_sums(start, length)
            * other._powers[:, other.origins + other_start]
        )
        right_hashes = (
            other._span_sums(other_start, length)
            * self._powers[:, self.origins + start]
        )
        return (left_hashes % _MODULI == right_hashes % _MODULI).all(axis=0)

    def extension(
        self,
        start: np.ndarray,
        other: "PrefixHashes",
        other_start: np.ndarray,
        back: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension in code points, searching backward if ``back``."""
        start = np.clip(start, 0, self.lengths)
        other_start = np.clip(other_start, 0, other.lengths)
        max_lengths = (
            (start, other_start)
            if back
            else (self.lengths - start, other.lengths - other_start)
        )
        low = np.zeros_like(self.lengths)
        high = np.minimum(*max_lengths)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if back else 0
            is_equal = self.spans_equal(start - shift, other, other_start - shift, mid)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def _span_sums(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return unnormalized span hashes, scaled by ``base**offset`` for their batch offset."""
        offset = self.origins + start
        return (
            self._prefixes[:, offset + length] - self._prefixes[:, offset]
        ) % _MODULI


def _fill_powers(powers: np.ndarray, base: int, prime: int) -> None:
    filled = 1
    while filled < len(powers):
        count = min(filled, len(powers) - filled)
        powers[filled : filled + count] = (
            powers[:count] * pow(base, filled, prime) % prime
        )
        filled += count


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic 32-character hex fingerprint of ``text``."""
    return make_text_udf(lambda texts: PrefixHashes(texts).digests(), "string")(text)


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the ``fingerprint`` of ``text`` and a comparison per keyword argument.

    Each comparison holds the other text's ``fingerprint``, the lengths of the non-overlapping
    common ``prefix`` and ``suffix``, and ``likeness``, the fraction of the longer text they cover.
    This similarity score is 1 only for equal texts, including two empty texts.
    """
    names = list(others)

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.StructArray:
        hashes = PrefixHashes(texts)
        comparisons = (
            _build_comparison(hashes, PrefixHashes(other)) for other in other_texts
        )
        return make_struct_array(
            fingerprint=hashes.digests(), **dict(zip(names, comparisons))
        )

    comparison_type = (
        "struct<fingerprint: string, prefix: long, suffix: long, likeness: double>"
    )
    fields = ["fingerprint string", *(f"`{name}` {comparison_type}" for name in names)]
    return make_text_udf(compare_batch, ", ".join(fields))(text, *others.values())


def _build_comparison(left: PrefixHashes, right: PrefixHashes) -> pa.StructArray:
    starts = np.zeros_like(left.lengths)
    prefix = left.extension(starts, right, starts)
    suffix = left.extension(left.lengths, right, right.lengths, back=True)
    suffix = np.minimum(suffix, np.minimum(left.lengths, right.lengths) - prefix)
    max_length = np.maximum(left.lengths, right.lengths)
    similarity = np.where(
        max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
    )
    return make_struct_array(
        fingerprint=right.digests(), prefix=prefix, suffix=suffix, likeness=similarity
    )


def longest_common_extension(
    text: Column | str,
    start: Column | int,
    other: Column | str,
    other_start: Column | int,
) -> Column:
    """Return the number of consecutive code points that match from the given positions.

    Null positions are treated as 0, and out-of-range positions are clamped to the text. Two spans
    of length ``n`` are equal if and only if the extension of their starts is at least ``n``.
    """

    def compute_extensions(
        texts: pa.Array, other_texts: pa.Array, *positions: pa.Array
    ) -> pa.Array:
        starts, other_starts = (
            position.cast(pa.int64()).to_numpy() for position in positions
        )
        return pa.array(
            PrefixHashes(texts).extension(
                starts, PrefixHashes(other_texts), other_starts
            )
        )

    positions = (
        F.coalesce(F.lit(value).cast("long"), F.lit(0))
        for value in (start, other_start)
    )
    return make_text_udf(compute_extensions, "long")(text, other, *positions)
