"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickforge.llm.keyed import SideTable
from clickforge.llm.templates import Template
from clickforge.operators.ordered import positions
from clickforge.runtime import materialize_to_parquet

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# The delimiters above, plus the special tokens of other common chat formats.
CONTROL_STRINGS = (
    START,
    SEPARATOR,
    END,
    "<|startoftext|>",
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
DEFAULT_CHAT_TEMPLATE = Template(
    """
    {%- for message in messages -%}
        {{ start }}{{ message.role }}{{ separator }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        {{ end ~ '\\n' }}
    {%- endfor -%}
    """,
    {"start": START, "separator": SEPARATOR, "end": END},
)

_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL
)
_PARTS_PER_BATCH = 64


@dataclass(frozen=True)
class ControlStringEscaper:
    """Escapes control strings by inserting ``mark`` after their first character.

    A literal ``mark`` in the text is escaped by doubling it.
    """

    control_strings: Sequence[str] = CONTROL_STRINGS
    mark: str = "␛"

    def __post_init__(self):
        if len(self.mark) != 1 or any(
            len(s) < 2 or self.mark in s for s in self.control_strings
        ):
            raise ValueError(
                "The mark is one character; control strings are longer and lack it."
            )

    def escape(self, text: str) -> str:
        lookahead = "|".join(map(re.escape, (self.mark, *self.control_strings)))
        return re.sub(f"(?s)(?={lookahead}).", lambda match: match[0] + self.mark, text)

    def unescape(self, text: str) -> str:
        mark = re.escape(self.mark)
        return re.sub(f"{mark}({mark}?)", r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: Template = DEFAULT_CHAT_TEMPLATE,
    escaper: ControlStringEscaper = ControlStringEscaper(),
    part_turns: int = 512,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, escaping the role and text.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``, whose ``start`` and exclusive
    ``end`` are code point offsets within the part. A conversation with more than ``part_turns``
    turns is split into parts, numbered from 0 and rendered by different tasks. Concatenating their
    texts gives the full conversation.

    Rows are ordered by turn (nulls first), then by role and text; duplicates are kept. A null role
    or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    normalized = turns.selectExpr(
        "struct(bigint(conv_id) AS id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    sort_cols = ["turn", "role", "text"]
    turn_counts = normalized.groupBy("conversation").agg(F.count("*").alias("total"))
    oversized = SideTable(turn_counts.where(F.col("total") > part_turns))
    with_counts = oversized.attach(normalized, "conversation")
    indexed = with_counts.where("total IS NULL").withColumn("place", F.lit(0))
    if oversized.bytes:
        rows_to_split = materialize_to_parquet(with_counts.where("total IS NOT NULL"))
        indexed = indexed.unionByName(
            positions(rows_to_split, ["conversation"], sort_cols, "place")
        )
    keys = map(
        F.expr,
        ("conversation.id AS conv_id", f"place DIV {part_turns} AS part", "total"),
    )
    parts = indexed.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    )

    def render_part(part: dict) -> dict:
        messages = [
            {
                "role": escaper.escape(turn["role"]),
                "content": escaper.escape(turn["text"]),
            }
            for turn in part["turns"]
        ]
        rendered = template.render(messages, part["part"] * part_turns, part["total"])
        return {"text": rendered.text, "loss_spans": rendered.spans}

    return _map_parts(
        parts,
        render_part,
        "text string, loss_spans array<struct<start: int, end: int>>",
    )


def parse_conversations(
    formatted: DataFrame, escaper: ControlStringEscaper = ControlStringEscaper()
) -> DataFrame:
    """Parse text rendered with :data:`DEFAULT_CHAT_TEMPLATE`, to audit the training data.

    Returns ``conv_id``, ``part``, the ``turns`` as ``role`` and ``text``, the unescaped
    ``loss_text`` selected by the loss mask, and ``formatted_chars``.
    """

    def parse_part(part: dict) -> dict:
        text, spans = part["text"], part["loss_spans"]
        return {
            "turns": [
                tuple(map(escaper.unescape, turn))
                for turn in _TURN_PATTERN.findall(text)
            ],
            "loss_text": "".join(
                escaper.unescape(text[s["start"] : s["end"]]) for s in spans
            ),
            "formatted_chars": len(text),
        }

    turns_ddl = "turns array<struct<role: string, text: string>>"
    return _map_parts(
        formatted, parse_part, f"{turns_ddl}, loss_text string, formatted_chars long"
    )


def _map_parts(
    parts: DataFrame, func: Callable[[dict], dict], output_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(f"conv_id long, part long, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                rows = batch.slice(start, _PARTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [row | func(row) for row in rows], arrow_schema
                )

    return parts.mapInArrow(map_batches, schema)
