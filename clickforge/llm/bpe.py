"""Byte-pair encoding (BPE) and decoding with the vocabulary from a ``tokenizer.json``.

Output matches the ``tokenizers`` library when special tokens are neither added nor skipped. The
file's own normalizer, pre-tokenizer and decoder are reused because they include the Unicode tables
that the vocabulary was built with; merges are applied by :mod:`clickforge.llm.merges`. Each task
caches encoded words, so a repeated word costs one hash lookup.

All functions work row by row, without a shuffle. A null text or id list is treated as empty.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickforge.llm.arrays import Ragged, batch_slices
from clickforge.llm.merges import MergeRules
from clickforge.llm.text import (
    BATCH_BYTES,
    as_column,
    make_struct_array,
    release_memory,
    make_text_udf,
)

_MAX_CACHE_BYTES = 6 << 20
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_WORD_START = np.array(
    [byte > 32 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([chr(byte) in ascii_letters for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b".,;:!?" for byte in range(256)])
_SPLIT_TEST_CHUNKS = (
    "It's",
    " 12",
    " 3, ",
    " (or)\n",
    " Öl",
    ".",
    " so",
    ",a",
    ":(",
    " ?",
)
# ASCII and Latin-1 letters. The sequence includes lower-to-upper and upper-to-lower transitions.
_PLAIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^ [{_PLAIN_LETTERS}]{{1,{len(_PLAIN_LETTERS)}}}$"


class BytePairCodec:
    """BPE column functions for one vocabulary. Executors do not need the tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._vocabulary = _Vocabulary(json.load(file))
        release_memory()

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as token ids. Special token strings map to their special token ids."""
        encoder = _Encoder(self._vocabulary)
        return make_text_udf(encoder, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids."""
        vocabulary = self._vocabulary

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for rows in batch_slices(
                    batch.value_lengths().fill_null(0).to_numpy(), BATCH_BYTES
                ):
                    yield vocabulary.decode(batch[rows])

        return F.arrow_udf(decode_batches, "string")(
            F.array_compact(as_column(ids).cast("array<long>"))
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode ``text`` in one pass, returning a struct of ``ids`` and ``decoded``."""
        encoder = _Encoder(self._vocabulary)
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encoder(texts)
            return make_struct_array(ids=ids, decoded=vocabulary.decode(ids))

        return make_text_udf(encode_and_decode, "ids array<int>, decoded string")(text)


class _Vocabulary:
    """The pre-tokenization, merge and decoding rules of a ``tokenizer.json``."""

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description["added_tokens"]
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            key
            for key in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[key] for token in added_tokens)
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"Only plain BPE is supported, not {unsupported or model['type']}."
            )
        empty_vocab_config = description | {
            "model": model | {"vocab": {}, "merges": []}
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        if not self._splitter or self._words("".join(_SPLIT_TEST_CHUNKS)) != [
            word for chunk in _SPLIT_TEST_CHUNKS for word in self._words(chunk)
        ]:
            raise ValueError(
                "The pre-tokenizer must cut a text at spaces and before punctuation."
            )
        self._plain_spelling = self._learn_plain_spelling()

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._rules = MergeRules.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        self._inner_ids = _build_letter_id_lookup(vocab, "")
        self._final_ids = _build_letter_id_lookup(vocab, suffix)
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

    def encode(self, chunks: pa.Array) -> Ragged:
        """Encode text chunks, already split at word boundaries, as token ids.

        Most chunks are a single plain word and take a vectorized fast path. Only the rest go
        through the normalizer and the pre-tokenizer, one at a time.
        """
        is_plain = np.asarray(pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN))
        if self._plain_spelling is None or not is_plain.any():
            return self._encode_each(chunks)
        plain_rows = np.flatnonzero(is_plain)
        other_rows = np.flatnonzero(~is_plain)
        code_points = _to_code_points(chunks.take(plain_rows))
        plain_ids = self._merged(
            self._plain_spelling.take(code_points.values).joined(code_points)
        )
        all_ids = plain_ids.followed_by(self._encode_each(chunks.take(other_rows)))
        return all_ids.take(
            np.argsort(np.concatenate([plain_rows, other_rows]), kind="stable")
        )

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        ids = Ragged.of_lists(id_lists)
        unknown_id = len(self._tokens) - 1
        indices = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = ids.holding(self._tokens.take(indices))
        if tokens.values.null_count:
            tokens = tokens.keep(
                tokens.values.is_valid().to_numpy(zero_copy_only=False)
            )
        if self._decoder is None:
            return pc.binary_join(tokens.to_lists(), " ")
        return pa.array(
            map(self._decoder.decode, tokens.to_lists().to_pylist()), pa.string()
        )

    def _words(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _learn_plain_spelling(self) -> Ragged | None:
        """Build the fast-path lookup from each code point to its pre-tokenized form.

        Returns None unless the normalizer and pre-tokenizer map plain words character by character.
        """
        prefix = "".join(self._words(" a")).removesuffix("a")
        char_map = {
            char: "".join(self._words(f" {char}"))[len(prefix) :]
            for char in _PLAIN_LETTERS
        }
        if self._words(f" {_PLAIN_LETTERS}") != [prefix + "".join(char_map.values())]:
            return None
        char_map[" "] = prefix
        return _to_code_points(
            pa.array([char_map.get(chr(code), "") for code in range(0x100)])
        )

    def _encode_each(self, chunks: pa.Array) -> Ragged:
        splits = [self._words(chunk) for chunk in chunks.to_pylist()]
        words = Ragged.of_sizes(
            pa.array([*chain(*splits)], pa.string()), [*map(len, splits)]
        )
        return self._merged(_to_code_points(words.values)).joined(words)

    def _merged(self, code_points: Ragged) -> Ragged:
        """Apply BPE merges to pre-tokenized words, dropping out-of-vocabulary characters."""
        symbols = self._inner_ids.take(code_points.values, mode="clip")
        word_ends = code_points.offsets[1:][code_points.sizes > 0] - 1
        symbols[word_ends] = self._final_ids.take(
            code_points.values[word_ends], mode="clip"
        )
        return self._rules.apply(code_points.holding(symbols).keep(symbols >= 0))


def _to_code_points(strings: pa.Array) -> Ragged:
    utf32_bytes = Ragged.of_bytes(strings).values.tobytes().decode().encode("utf-32-le")
    return Ragged.of_sizes(
        np.frombuffer(utf32_bytes, "<i4"), pc.utf8_length(strings).to_numpy()
    )


def _build_letter_id_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Build a lookup from code point to the token id of that character followed by ``suffix``.

    Missing characters map to -1, as does a trailing sentinel entry for clipped lookups.
    """
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token[1:] == suffix
    }
    lookup = np.full(max(char_ids, default=0) + 2, -1, np.int32)
    lookup[list(char_ids)] = list(char_ids.values())
    return lookup


class _StringCache:
    """Memoizes ``compute`` per string, clearing the cache when its keys exceed the size limit."""

    def __init__(self, compute: Callable[[pa.Array], Ragged]):
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._results = Ragged.of_sizes(np.empty(0, np.int32), [])

    def __call__(self, strings: pa.Array) -> Ragged:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, strings]).dictionary_encode()
        self._known = encoded.dictionary
        self._results = self._results.followed_by(
            self._compute(encoded.dictionary[num_cached:])
        )
        return self._results.take(encoded.indices[num_cached:].to_numpy())


class _Encoder:
    """Per-task encoder that splits texts into chunks, pre-tokenizes them and returns token ids."""

    def __init__(self, vocabulary: _Vocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    @cached_property
    def _chunk_ids(self) -> _StringCache:
        return _StringCache(self._vocabulary.encode)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # Splitting puts plain text segments at even indices and special tokens at odd indices.
        splits = [self._special.split(text) for text in texts.to_pylist()]
        segments = pa.array(
            [part for parts in splits for part in parts[::2]], pa.string()
        )
        special_ids = [
            self._vocabulary.special_ids[part]
            for parts in splits
            for part in parts[1::2]
        ]
        chunks = _split_into_chunks(segments)
        plain_ids = self._chunk_ids(chunks.values).joined(chunks)

        by_text = Ragged.of_sizes(segments, [len(parts) // 2 + 1 for parts in splits])
        follows_special = by_text.places > 0
        ids = np.insert(
            plain_ids.values, plain_ids.offsets[:-1][follows_special], special_ids
        )
        return Ragged.of_sizes(
            ids, by_text.sums(plain_ids.sizes + follows_special)
        ).to_lists()


def _split_into_chunks(texts: pa.Array) -> Ragged:
    """Split at word boundaries: before a leading space and between a letter and punctuation."""
    raw = Ragged.of_bytes(texts)
    is_boundary = np.zeros(len(raw.values) + 1, bool)
    is_boundary[:-2] = (raw.values[:-1] == ord(" ")) & _IS_WORD_START.take(
        raw.values[1:]
    )
    is_boundary[1:-1] |= _IS_LETTER.take(raw.values[:-1]) & _IS_PUNCTUATION.take(
        raw.values[1:]
    )
    is_boundary[raw.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(
        Ragged(raw.values, offsets).to_strings(), np.searchsorted(offsets, raw.offsets)
    )
