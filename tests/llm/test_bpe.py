import hashlib
import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickforge.llm import jobs, tables
from clickforge.llm.arrays import Ragged
from clickforge.llm.bpe import BytePairCodec
from clickforge.llm.merges import MergeRules
from tests.llm import samples

FRAGMENTS = [
    *"aeiou thn'sld019.,!É\n\t\x1c\x85  ß語😀Σ́",
    *[
        "  ",
        " ",
        " ",
        "the",
        "ing",
        "'ll",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|END",
    ],
]


def generate_edge_case_texts():
    rng = random.Random(3)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)
    ]
    unicode_texts = [
        "".join(chr(rng.randrange(0xD800)) for _ in range(40)) for _ in range(200)
    ]
    single_words = [
        "".join(rng.choices("aenthr", k=size)) for size in (*range(1, 140), 5000)
    ]
    latin_texts = [
        f" {chr(codepoint)} Ab{chr(codepoint)}cD {chr(codepoint) * 2}e"
        for codepoint in range(0x180)
    ]
    long_texts = ["a" * 200_000, "the cat " * 500_000]
    return [
        *samples.EDGE_CASE_TEXTS,
        *mixed_texts,
        *unicode_texts,
        *single_words,
        *latin_texts,
        *long_texts,
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = tables.resolve_vocabulary_path(name)
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(path)
    for text, actual in zip(
        texts,
        samples.apply_column_function(spark, texts, BytePairCodec(path).round_trip),
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual.ids == ids, ascii(text[:80])
        assert actual.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark):
    codec = BytePairCodec(tables.resolve_vocabulary_path("byte_bpe_50k.json"))
    actual = samples.apply_column_function(
        spark, samples.EDGE_CASE_TEXTS, lambda text: codec.decode(codec.encode(text))
    )
    assert actual == [text or "" for text in samples.EDGE_CASE_TEXTS]


def test_decode_skips_null_and_unknown_ids(spark):
    codec = BytePairCodec(tables.resolve_vocabulary_path(jobs.WORD_VOCABULARY))
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**7, 2],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "",
        "! #",
    ]
    assert samples.apply_column_function(spark, [], codec.encode) == []


@pytest.mark.parametrize("length", [3, 129])
def test_merge_breaks_ties_by_leftmost_pair(length):
    merged = MergeRules.of([(0, 0, 1)]).apply(
        Ragged.of_sizes(np.zeros(length, int), [length])
    )
    assert merged.values.tolist() == [1] * (length // 2) + [0]


@pytest.mark.parametrize(
    "change", [{"pre_tokenizer": None}, {"model": {"dropout": 0.1}}]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    with open(
        tables.resolve_vocabulary_path(jobs.WORD_VOCABULARY), encoding="utf-8"
    ) as file:
        config = json.load(file)
    for key, value in change.items():
        config[key] = value and config[key] | value
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        BytePairCodec(str(tmp_path / "changed.json"))


def test_job_computes_token_digests_for_every_document(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        tables.resolve_vocabulary_path(jobs.WORD_VOCABULARY)
    )
    expected = []
    for row in tables.read(spark, small_dir, tables.DOCUMENTS).collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, jobs.compute_token_digests(spark, small_dir).collect())
    ) == sorted(expected)
