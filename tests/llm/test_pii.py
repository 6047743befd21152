"""All addresses, card numbers, phone numbers and identifiers here are synthetic test data."""

import hashlib
import random
import re

from clickforge.llm import jobs, pii, tables
from clickforge.llm.bootstrap import BootstrapSettings, discover_instances
from tests.llm import samples

FRAGMENTS = [
    *"a.@+- ()7é😀\n",
    "4111111111111111",
    "4111-1111-1111-1111",
    "1.2.3.4",
    "255.256.0.1",
    "0000000000001.1.1.1",
    "ann@example.com",
    "b.c",
    "+1 (555) 555-0100",
    "99999999999",
    " or ",
]


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) << position % 2) for position, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **settings):
    spans_df = pii.with_pii_spans(
        samples.create_documents_df(spark, texts), BootstrapSettings(**settings)
    )
    rows = sorted(spans_df.select("doc_id", "spans").collect())
    return [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]


def collect_detected_identifiers(spark, texts, **settings):
    return {
        text[start:end]
        for text, spans in zip(texts, collect_spans(spark, texts, **settings))
        for kind, start, end in spans
        if kind == "identifier"
    }


def test_builtin_pii_types_match_reference_patterns(spark, as_if_large):
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(800)]
    texts += [
        *samples.EDGE_CASE_TEXTS,
        "a@b.c+d@e.f_g@h.i",
        *["mail ann@example.com"] * 400,
    ]
    for text, spans in zip(texts, collect_spans(spark, texts, passes=1), strict=True):
        assert [span for span in spans if span[0] != "identifier"] == brute_force_spans(
            text
        ), text


def test_bootstrapping_discovers_identifiers_and_new_patterns_from_seeds(spark):
    texts = [f"Contact: user{i}@example.com" for i in range(200)]
    texts += [f"Contact: AB-{i:05}" for i in range(20)]
    texts += [f"Contact: AB-{i:05} (verified)" for i in range(20)]
    texts += ["ZZ-77777 verified", *(f"order {i:08} shipped" for i in range(30))]
    first_pass_identifiers = {f"AB-{i:05}" for i in range(20)}
    assert (
        collect_detected_identifiers(spark, texts, passes=1) == first_pass_identifiers
    )
    assert collect_detected_identifiers(spark, texts) == first_pass_identifiers | {
        "ZZ-77777"
    }


def test_discovery_traverses_entire_pattern_chain(spark):
    # Each value has its own pattern, shared with all values one hop closer to the seeds.
    levels = [[f"{depth}-{i}" for i in range(60)] for depth in range(6)]
    rows = [
        (value, level is levels[0], [f"{token} _" for token in (value, *next_level)])
        for level, next_level in zip(levels, [*levels[1:], []])
        for value in level
    ]
    contexts_df = spark.createDataFrame(
        rows, "value string, is_seed boolean, patterns array<string>"
    )
    accepted = {row.value for row in discover_instances(contexts_df).rows.collect()}
    assert accepted == {value for level in levels[1:] for value in level}


def test_duplicates_of_one_seed_do_not_promote_a_pattern(spark):
    texts = [f"{'x' * i}. See ann@example.com" for i in range(50)] + ["See ISO-9001"]
    assert collect_detected_identifiers(spark, texts) == set()


def test_masking_handles_overlaps_long_texts_and_column_name_collisions(spark):
    cases = {
        None: None,
        "": "",
        "é😀 ann@example.com, 1.2.3.4.": "é😀 [EMAIL], [IP].",
        "x 1.2.3.4@example.com+1 555 555 0100": "x [EMAIL][PHONE]",
        "ß 1.2.3.4 4111111111111111 ß": "ß [IP] [IDENTIFIER] ß",
        "é 1.2.3.4, " * 30_000: "é [IP], " * 30_000,
    }
    cases |= {
        text: text for text in ("a" * 500_000 + " @", "1" * 500_000, "1 " * 200_000)
    }
    cases["a@b" + ".c" * 200_000] = "[EMAIL]"
    documents_df = samples.create_documents_df(spark, [*cases, *cases]).selectExpr(
        "*", "1 AS spans", "2 AS digest", "3 AS row"
    )
    masked_df = pii.mask_pii(documents_df)
    assert masked_df.columns == documents_df.columns
    assert [row.text for row in sorted(masked_df.collect())] == [*cases.values()] * 2


def test_empty_table_yields_no_spans(spark):
    assert collect_spans(spark, []) == []


def test_job_counts_and_hashes_builtin_pii_spans(spark, medium_dir):
    documents_df = tables.read(spark, medium_dir, tables.DOCUMENTS)
    texts = dict(documents_df.select("doc_id", "text").collect())
    rows = jobs.detect_pii(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        spans = brute_force_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
