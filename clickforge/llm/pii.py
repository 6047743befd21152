"""Detection and masking of personal data (PII), using only DataFrame operations.

E-mail addresses, IP addresses, card numbers and phone numbers are recognised by their format. They
are the seeds from which :mod:`clickforge.llm.bootstrap` learns the context words around PII in this
corpus; other tokens that contain digits and appear in those contexts also become spans.

Only mentions are shuffled while the corpus is analysed, once per distinct text, and processing is
linear in text length regardless of the number of mentions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickforge.functions.sql import quoted
from clickforge.llm.bootstrap import BootstrapSettings, discover_instances
from clickforge.llm.keyed import SideTable
from clickforge.runtime import materialize_to_parquet

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PiiKind:
    """A PII type: the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    needed_text: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_term), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


# Possessive quantifiers and lookbehinds do not change the matches, but keep Java's regex engine at
# linear time and constant stack depth on long runs of letters or digits.
SEED_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        needed_text="@",
    ),
    PiiKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        needed_text="+",
    ),
)
DISCOVERED_KIND = PiiKind(
    "identifier",
    r"(?<![\p{L}0-9_-])[\p{L}_-]*+[0-9][\p{L}0-9_-]*+(?:[./][0-9][\p{L}0-9_-]*+)*+",
    lambda value: F.length(value) >= 6,
)
_KINDS = (*SEED_KINDS, DISCOVERED_KIND)
_SPANS_TYPE = "array<struct<start long, rank int, end long, kind string, byte_start int, bytes int>>"


def with_pii_spans(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    text: str = "text",
    spans: str = "spans",
) -> DataFrame:
    """Add or replace the column ``spans`` with the PII in ``text``, sorted by start and then kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and its UTF-8
    ``byte_start`` and ``bytes``. Spans of different kinds may overlap. All rows are preserved,
    including duplicates, and a null text has no spans.
    """
    mentions = materialize_to_parquet(
        _extract_mentions(documents.select(F.col(text).cast("string").alias("text")))
    )
    accepted = discover_instances(mentions, settings)
    span = F.struct("start", "rank", "end", "kind", "byte_start", "bytes")
    spans_by_text = (
        accepted.attach(mentions, "value")
        .filter("is_seed OR confidence IS NOT NULL")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    packed = documents.select(
        F.struct("*").alias("row"), _digest(F.col(text)).alias("digest")
    )
    passthrough_cols = [
        f"row.{quoted(name)}"
        for name in documents.columns
        if name.lower() != spans.lower()
    ]
    spans_col = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias(spans)
    return (
        SideTable(spans_by_text)
        .attach(packed, "digest")
        .select(*passthrough_cols, spans_col)
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans in ``text`` with its first kind, e.g. ``[EMAIL]``."""

    def mask_bytes(text_bytes: Column) -> Column:
        def render_segment(span: Column, gap_start: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            gap_end = F.coalesce(span.byte_start, F.octet_length(text_bytes))
            gap = F.substring(text_bytes, gap_start + 1, gap_end - gap_start).cast(
                "string"
            )
            return F.when(gap_end >= gap_start, F.concat_ws("", gap, tag))

        # With starts and ends each sorted, unmasked text lies between end i and start i + 1.
        ends = F.sort_array(
            F.transform(spans, lambda span: span.byte_start + span.bytes)
        )
        return F.array_join(
            F.zip_with(spans, F.array_prepend(ends, 0), render_segment), ""
        )

    # Bind the bytes once in a lambda; a plain expression would cast the text again for every span.
    masked = F.transform(F.array(text.cast("binary")), mask_bytes)[0]
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def mask_pii(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    text: str = "text",
) -> DataFrame:
    """Return ``documents`` with the PII in ``text`` masked. A null text stays null."""
    spans = "_" * max(map(len, documents.columns)) + "spans"
    annotated = with_pii_spans(documents, settings, text, spans)
    return annotated.withColumn(text, mask_spans(F.col(text), F.col(spans))).drop(spans)


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text.cast("string"), 256)), 1, 16)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Extract each distinct text's seeds and uncovered candidates, with their context patterns."""
    matches = texts.filter(F.col("text").rlike("[0-9@]")).select(
        _digest(F.col("text")).alias("digest"),
        F.concat(
            *(_find_matches(rank, kind) for rank, kind in enumerate(_KINDS))
        ).alias("matches"),
    )
    # With a non-outer generator, Spark would rerun the regexes to filter out texts with no match.
    exploded = (
        matches.select("digest", F.inline_outer("matches"))
        .filter("rank IS NOT NULL")
        .distinct()
    )

    running_window = Window.partitionBy("digest", "rank").orderBy("number")
    value = F.col("value")
    with_offsets = exploded.withColumns(
        {
            "end": F.sum(F.col("gap_chars") + F.length(value)).over(running_window),
            "byte_end": F.sum(F.col("gap_bytes") + F.octet_length(value)).over(
                running_window
            ),
        }
    ).filter(
        reduce(
            or_,
            ((F.col("kind") == kind.name) & kind.is_valid(value) for kind in _KINDS),
        )
    )

    is_seed_kind = F.col("kind") != DISCOVERED_KIND.name
    start = F.col("end") - F.length(value)
    text_window = Window.partitionBy("digest").orderBy(start, "rank")
    max_seed_end = F.max(F.when(is_seed_kind, F.col("end")).otherwise(0)).over(
        text_window
    )
    # An adjacent number can prevent a seed from matching, so also check each value in isolation.
    has_seed_format = reduce(
        or_,
        (
            value.rlike(rf"^{kind.pattern}\z") & kind.is_valid(value)
            for kind in SEED_KINDS
        ),
    )
    return (
        with_offsets.withColumn("covered", max_seed_end)
        .filter(is_seed_kind | (F.col("end") > F.col("covered")))
        .select(
            "digest",
            "rank",
            "kind",
            "value",
            start.alias("start"),
            "end",
            F.expr("int(byte_end - octet_length(value)) AS byte_start"),
            F.octet_length(value).alias("bytes"),
            (is_seed_kind | has_seed_format).alias("is_seed"),
            _patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
    )


def _find_matches(rank: int, kind: PiiKind) -> Column:
    """Find the matches in ``text``. Spark returns no offsets, so each records its preceding gap."""

    def to_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            index.alias("number"),
            match["value"].alias("value"),
            F.length(match["before"]).alias("gap_chars"),
            F.octet_length(match["before"]).alias("gap_bytes"),
            F.right(match["before"], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(match["after"], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    def extract_with_context(gaps: Column) -> Column:
        values = F.regexp_extract_all("text", F.lit(kind.pattern), 0)
        contexts = (F.slice(gaps, start, F.size(gaps) - 1) for start in (1, 2))
        schema = "array<struct<value: string, before: string, after: string>>"
        return F.transform(
            F.arrays_zip(values, *contexts).cast(schema), to_match_struct
        )

    gaps = F.when(
        F.col("text").contains(kind.needed_text), F.split("text", kind.pattern)
    )
    return F.flatten(
        F.transform(
            F.filter(F.array(gaps), lambda parts: F.size(parts) > 1),
            extract_with_context,
        )
    )


def _patterns(before: Column, after: Column) -> Column:
    """Build context patterns: previous word, previous two words, next word, and both neighbours."""

    def word_at(context: Column, index: int) -> Column:
        words = F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        return F.try_element_at(words, F.lit(index))

    left = F.concat(word_at(before, -1), F.lit(" "))
    slot = F.lit("_")
    far_left = F.concat(word_at(before, -2), F.lit(" "))
    right = F.concat(F.lit(" "), word_at(after, 1))
    templates = (
        [left, slot],
        [far_left, left, slot],
        [slot, right],
        [left, slot, right],
    )
    return F.array_compact(F.array(*(F.concat(*template) for template in templates)))
