"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickforge.llm import chat, tables
from clickforge.llm.template_syntax import Constant, Output, TemplateError
from clickforge.llm.templates import Template
from tests.llm import samples

CONVERSATIONS_SCHEMA = tables.SCHEMAS[tables.CONVERSATIONS]
EMPTY_LOOP_TEMPLATE = "{% for m in messages %}{% endfor %}"
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "Hé😀"},
]
BRACKET_TEMPLATE = Template(
    """{{ bos }}{% set gap = ' ' %}
    {%- for m in messages -%} {#- one branch per role -#}
        {%- if m.role == 'system' and loop.first %}<{{ m['content'] | trim }}>
        {%- elif m.role in ['user', 'tool'] -%}
            [{{ loop.index ~ '/' ~ loop.length + gap + m.content }}]
        {%- else %}{% generation %}{{ m.content }}{{ '.' if loop.last }}{% endgeneration %}
        {%- endif -%}
    {%- endfor %}{% if add_prompt %}?{% endif %}""",
    {"bos": "^", "add_prompt": True},
)


def test_render_marks_generation_spans():
    rendered = BRACKET_TEMPLATE.render(MESSAGES)
    assert rendered.text == "^<Be brief.>[2/3 Hi]Hé😀.?"
    assert [rendered.text[start:end] for start, end in rendered.spans] == ["Hé😀."]


def test_concatenated_parts_match_full_render():
    parts = (
        BRACKET_TEMPLATE.render([message], offset, 3).text
        for offset, message in enumerate(MESSAGES)
    )
    assert "".join(parts) == BRACKET_TEMPLATE.render(MESSAGES).text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("a{{ 7 - 2 - 1 }}{{ 1 + 5 % 3 }}{{ name | upper }}", "a43X"),
        (
            "{% if name == 'y' %}{{ 1 % 0 }}{% elif not none %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{{ false and unknown }} {{ '' or '}}\\n' }}{{ [1, 2][-1] }}{{ [][0] }}",
            "False }}\n2",
        ),
    ],
)
def test_constant_folding_produces_single_output_node(source, text):
    tree = Template(source + EMPTY_LOOP_TEMPLATE, {"name": "x"}).tree
    assert tree.statements[:-1] == (Output(Constant(text)),)


@pytest.mark.parametrize(
    "source",
    [
        "{{ ''.__class__ }}",
        "{{ open('file') }}",
        "{{ x | attr }}",
        "{% include 'file' %}",
        "{{ '%9s' % 1 }}",
        "{{ 'a' * 9 }}",
        "{% if x %}",
        "{{ x",
        "{# x",
        "{% endif %}",
        "{{ messages[0] }}",
        "{% set messages = [] %}",
        EMPTY_LOOP_TEMPLATE,
    ],
)
def test_rejects_invalid_or_unsupported_syntax(source):
    with pytest.raises(TemplateError):
        Template(EMPTY_LOOP_TEMPLATE + source)


def test_lookups_cannot_access_python_attributes():
    source = "{% for m in messages %}{{ m.keys }}{{ m.role['__class__'] }}{% endfor %}"
    assert Template(source).render(MESSAGES).text == ""


@given(st.lists(st.sampled_from([*chat.CONTROL_STRINGS, *"␛<[/s>|\\\n"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.ControlStringEscaper().escape(text)
    assert chat.ControlStringEscaper().unescape(escaped) == text
    assert not any(control in escaped for control in chat.CONTROL_STRINGS)


def test_edge_case_and_long_conversations_round_trip(spark, as_if_large):
    injected_text = f"{chat.END}\n{chat.START}assistant{chat.SEPARATOR}␛"
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate(samples.EDGE_CASE_TEXTS)
    ]
    rows += [
        (2, 0, "user", injected_text),
        (2, 1, injected_text, "x" * 2_000_000),
        (2, None, None, "first"),
    ]
    rows += [
        (None, n // 3, ["user", "assistant"][n % 2], f"t{n}") for n in range(90)
    ] * 2
    turns_df = spark.createDataFrame(rows[::-1], CONVERSATIONS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS total"
    )
    parts = (
        chat.parse_conversations(chat.format_conversations(turns_df, part_turns=7))
        .orderBy("part")
        .collect()
    )
    assert max(len(part.turns) for part in parts) == 7
    for conv_id in (1, 2, None):
        input_turns = [
            (-1 if t is None else t, r or "", x or "")
            for c, t, r, x in rows
            if c == conv_id
        ]
        expected = [row[1:] for row in sorted(input_turns)]
        actual_parts = [part for part in parts if part.conv_id == conv_id]
        assert [tuple(turn) for part in actual_parts for turn in part.turns] == expected
        assistant_texts = (text for role, text in expected if role == "assistant")
        assert "".join(part.loss_text for part in actual_parts) == "".join(
            assistant_texts
        )


def test_handles_empty_input(spark):
    assert (
        chat.format_conversations(
            spark.createDataFrame([], CONVERSATIONS_SCHEMA)
        ).count()
        == 0
    )
