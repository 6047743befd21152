"""Lexer, parser and AST for the chat template language, a safe subset of Jinja.

``{{ value }}`` outputs a value and ``{# ... #}`` is a comment. Supported tags are ``if``, ``elif``,
``else``, ``for``, ``set`` and ``generation``, which marks the text a model is trained to generate.
A ``-`` inside a tag's delimiters strips adjacent whitespace. Expressions support strings, integers,
lists, ``true``, ``false``, ``none``, dot and bracket lookups, ``a if test else b``, and the
operators and filters below. Nothing else can be called, and lookups never access Python attributes.
"""

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox or gets incompatible values."""


def as_text(value: object) -> str:
    return "" if value is None else str(value)


def _item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = isinstance(container, str | list) and key in range(
        -len(container), len(container)
    )
    return container[key] if in_bounds else None


# Ordered from lowest to highest precedence.
OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda item, container: item in container,
    },
    {"+": operator.add, "-": operator.sub},
    {"~": lambda left, right: as_text(left) + as_text(right)},
    {"%": lambda left, right: operator.index(left) % right},
)
FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "length": len,
}

_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_TAG_OPEN_PATTERN = re.compile(r"(\{[{%#])(-?)")
_TOKEN_PATTERN = re.compile(
    r"""\s*(?:(?P<close>-?[}%]\})|(?P<string>'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")"""
    r"|(?P<integer>[0-9]+)|(?P<name>[A-Za-z]\w*)|(?P<sign>[=!<>]=|[-+~%<>=|.,()\[\]]))",
    re.DOTALL,
)


class Node:
    """Base class for AST nodes."""


@dataclass(frozen=True)
class Constant(Node):
    value: object


@dataclass(frozen=True)
class Variable(Node):
    name: str


@dataclass(frozen=True)
class Call(Node):
    """A pure function call: an operator, filter, lookup or list literal."""

    function: object
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional(Node):
    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Output(Node):
    value: Node


@dataclass(frozen=True)
class Assign(Node):
    name: str
    value: Node


@dataclass(frozen=True)
class Loop(Node):
    name: str
    items: Node
    body: Node


@dataclass(frozen=True)
class Generation(Node):
    body: Node


@dataclass(frozen=True)
class Block(Node):
    statements: tuple[Node, ...] = ()


def parse(source: str) -> Block:
    """Parse a template into an AST."""
    return _Parser(source).block()


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize a template into ``(kind, text)`` pairs."""
    while tag_open := _TAG_OPEN_PATTERN.search(source):
        text = source[: tag_open.start()]
        source = source[tag_open.end() :]
        yield "text", text.rstrip() if tag_open[2] else text
        if tag_open[1] == "{#":
            comment, tag_close, source = source.partition("#}")
            if not tag_close:
                raise TemplateError("A comment is not closed.")
            source = source.lstrip() if comment.endswith("-") else source
            continue
        yield "sign", tag_open[1]
        while (token := _TOKEN_PATTERN.match(source)) and not token["close"]:
            yield token.lastgroup, token[token.lastgroup]
            source = source[token.end() :]
        if not token:
            raise TemplateError(f"Cannot read {source[:20]!r}.")
        yield "sign", token["close"][-2:]
        source = source[token.end() :]
        source = source.lstrip() if token["close"].startswith("-") else source
    yield "text", source
    yield "end", "the end"


class _Parser:
    """Recursive descent parser with one method per grammar rule."""

    def __init__(self, source: str):
        self._pending = list(_tokens(source))[::-1]

    def block(self, *end_tags: str) -> Block:
        """Parse statements up to one of ``end_tags`` (not consumed), or to EOF if none is given."""
        statements = []
        while not any(self._sees("{%", end_tag) for end_tag in end_tags):
            if self._pending[-1][0] == "end" and not end_tags:
                break
            statements.append(self._statement())
        return Block(tuple(statements))

    def _sees(self, *tokens: str) -> bool:
        lookahead = self._pending[: -len(tokens) - 1 : -1]
        return [text for kind, text in lookahead if kind in ("name", "sign")] == list(
            tokens
        )

    def _accept(self, *tokens: str) -> bool:
        if matched := self._sees(*tokens):
            del self._pending[-len(tokens) :]
        return matched

    def _expect(self, *tokens: str) -> None:
        if not self._accept(*tokens):
            raise TemplateError(
                f"Expected {' '.join(tokens)} before {self._pending[-1][1]}."
            )

    def _take(self, kind: str) -> str | None:
        return self._pending.pop()[1] if self._pending[-1][0] == kind else None

    def _name(self) -> str:
        if not (name := self._take("name")):
            raise TemplateError(f"Expected a name before {self._pending[-1][1]}.")
        return name

    def _expression_until(self, delimiter: str) -> Node:
        value = self._expression()
        self._expect(delimiter)
        return value

    def _body(self, end_tag: str) -> Block:
        body = self.block(end_tag)
        self._expect("{%", end_tag, "%}")
        return body

    def _statement(self) -> Node:
        if (text := self._take("text")) is not None:
            return Output(Constant(text))
        if self._accept("{{"):
            return Output(self._expression_until("}}"))
        self._expect("{%")
        match self._name():
            case "if":
                return self._branches()
            case "for":
                name = self._name()
                self._expect("in")
                return Loop(name, self._expression_until("%}"), self._body("endfor"))
            case "set":
                name = self._name()
                self._expect("=")
                return Assign(name, self._expression_until("%}"))
            case "generation":
                self._expect("%}")
                return Generation(self._body("endgeneration"))
            case tag:
                raise TemplateError(f"There is no tag {tag} here.")

    def _branches(self) -> Conditional:
        test = self._expression_until("%}")
        then = self.block("elif", "else", "endif")
        if self._accept("{%", "elif"):
            return Conditional(test, then, self._branches())
        self._accept("{%", "else", "%}")
        return Conditional(test, then, self._body("endif"))

    def _expression(self) -> Node:
        value = self._either()
        if not self._accept("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self._accept("else") else Constant(None)
        )

    def _either(self) -> Node:
        left = self._both()
        return Conditional(left, left, self._either()) if self._accept("or") else left

    def _both(self) -> Node:
        left = self._negation()
        return Conditional(left, self._both(), left) if self._accept("and") else left

    def _negation(self) -> Node:
        return (
            Call(operator.not_, (self._negation(),))
            if self._accept("not")
            else self._binary(0)
        )

    def _binary(self, precedence: int) -> Node:
        if precedence == len(OPERATORS):
            return self._postfix()
        left = self._binary(precedence + 1)
        while op := next(filter(self._accept, OPERATORS[precedence]), None):
            left = Call(OPERATORS[precedence][op], (left, self._binary(precedence + 1)))
        return left

    def _postfix(self) -> Node:
        value = self._atom()
        while op := next(filter(self._accept, ".[|"), None):
            if op != "|":
                key = (
                    Constant(self._name()) if op == "." else self._expression_until("]")
                )
                value = Call(_item, (value, key))
            elif (name := self._name()) in FILTERS:
                value = Call(FILTERS[name], (value,))
            else:
                raise TemplateError(f"There is no filter {name}.")
        return value

    def _atom(self) -> Node:
        if quoted := self._take("string"):
            return Constant(
                re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted[1:-1])
            )
        if digits := self._take("integer"):
            return Constant(int(digits))
        if self._accept("-"):
            return Call(operator.neg, (self._postfix(),))
        if self._accept("("):
            return self._expression_until(")")
        if self._accept("["):
            items = []
            while not self._sees("]") and (not items or self._accept(",")):
                items.append(self._expression())
            self._expect("]")
            return Call(lambda *values: list(values), tuple(items))
        name = self._name()
        return Constant(_LITERALS[name]) if name in _LITERALS else Variable(name)
