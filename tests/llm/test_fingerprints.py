import os
import random

from pyspark.sql import functions as F

from clickforge.llm import fingerprints
from tests.llm import samples


def reference_fingerprint(text):
    hashes = (
        sum((ord(char) + 1) * pow(base, i, prime) for i, char in enumerate(text))
        % prime
        for prime, base in zip(fingerprints.PRIMES, fingerprints.BASES)
    )
    return f"{len(text):08x}" + "".join(f"{value:08x}" for value in hashes)


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def generate_text_pairs():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(12))) for _ in range(600)]
    edge_case_pairs = [
        (left, right)
        for left in samples.EDGE_CASE_TEXTS
        for right in samples.EDGE_CASE_TEXTS
    ]
    return [
        *zip(texts[::2], texts[1::2]),
        *edge_case_pairs,
        ("a" * 2_000_000 + "bc", "a" * 1_500_000 + "c"),
    ]


def test_fingerprint_matches_reference_polynomial_hash(spark):
    texts = samples.EDGE_CASE_TEXTS * 2 + [samples.generate_text(500, 1)]
    expected = [reference_fingerprint(text or "") for text in texts]
    assert (
        samples.apply_column_function(spark, texts, fingerprints.fingerprint)
        == expected
    )


def test_compare_texts_matches_brute_force(spark):
    pairs_df = spark.createDataFrame(
        generate_text_pairs(), "a string, fingerprint string"
    )
    compared_df = pairs_df.withColumn(
        "result", fingerprints.compare_texts("a", other="fingerprint")
    )
    for left, right, result in compared_df.collect():
        left, right = left or "", right or ""
        prefix_len = common_prefix_length(left, right)
        suffix_len = common_prefix_length(
            left[prefix_len:][::-1], right[prefix_len:][::-1]
        )
        assert (result.other.prefix, result.other.suffix) == (prefix_len, suffix_len)
        assert (result.fingerprint == result.other.fingerprint) == (left == right)
        expected = (
            1
            if left == right
            else (prefix_len + suffix_len) / max(len(left), len(right))
        )
        assert result.other.likeness == expected


def test_longest_common_extension_at_arbitrary_offsets(spark):
    rng = random.Random(2)
    offsets = [None, *range(-1, 14)]
    rows = [
        (a, rng.choice(offsets), b, rng.choice(offsets))
        for a, b in generate_text_pairs()
    ]
    pairs_df = spark.createDataFrame(rows, "a string, i int, b string, j int")
    extension = fingerprints.longest_common_extension("a", F.col("i"), "b", F.col("j"))
    for a, i, b, j, actual in pairs_df.withColumn("found", extension).collect():
        assert actual == common_prefix_length(
            (a or "")[max(i or 0, 0) :], (b or "")[max(j or 0, 0) :]
        )


def test_handles_empty_input(spark):
    assert samples.apply_column_function(spark, [], fingerprints.fingerprint) == []


def test_invalid_utf8_is_hashed_as_replacement_character(spark):
    fingerprint_col = fingerprints.fingerprint(F.lit(b"a\xffb").cast("string"))
    assert spark.range(1).select(fingerprint_col).first()[0] == reference_fingerprint(
        "a\ufffdb"
    )
