"""Chat template compiler: parse, fold constants, and compile each node to a Python closure.

A template iterates over ``messages`` once, in a top-level loop. As in Jinja, assignments inside a
loop are scoped to one iteration. A conversation of any length can therefore be rendered in
independent chunks and concatenated. See :mod:`clickforge.llm.template_syntax` for the language.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from clickforge.llm.template_syntax import (
    Assign,
    Block,
    Call,
    Conditional,
    Constant,
    Generation,
    Loop,
    Node,
    Output,
    TemplateError,
    Variable,
    as_text,
    parse,
)

MESSAGES = Variable("messages")


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans of its ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Closure = Callable[[dict, RenderBuffer], object]


class Template:
    """A compiled template. ``constants`` holds the values shared by all conversations."""

    def __init__(self, source: str, constants: Mapping[str, object] | None = None):
        self.tree = fold(parse(source), constants or {})
        statements = self.tree.statements
        loops = [
            node
            for node in statements
            if isinstance(node, Loop) and node.items == MESSAGES
        ]
        if not loops:
            raise TemplateError(
                "A template needs a loop over messages at its top level."
            )
        loop_index = statements.index(loops[0])
        self._opening = _compile_node(Block(statements[:loop_index]))
        self._turns = _compile_loop(loops[0])
        self._closing = _compile_node(Block(statements[loop_index + 1 :]))

    def render(
        self, messages: Sequence[dict], offset: int = 0, total_turns: int | None = None
    ) -> RenderBuffer:
        """Render a conversation, or a chunk starting at turn ``offset`` of ``total_turns``."""
        total_turns = len(messages) if total_turns is None else total_turns
        scope, out = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if offset else out)
        self._turns(scope, out, messages, offset, total_turns)
        if offset + len(messages) == total_turns:
            self._closing(scope, out)
        return out


def fold(node: Node, constants: Mapping[str, object]) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literal text."""

    def fold_all(*nodes: Node) -> tuple[Node, ...]:
        return tuple(fold(child, constants) for child in nodes)

    match node:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Assign(name) | Loop(name) if name in constants or name == MESSAGES.name:
            raise TemplateError(f"{name} cannot be assigned.")
        case Call(function, arguments):
            arguments = fold_all(*arguments)
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(
                    _call(function, [argument.value for argument in arguments])
                )
            return Call(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test, constants), Constant):
                return fold(then if test.value else otherwise, constants)
            return Conditional(test, *fold_all(then, otherwise))
        case Output(child) | Generation(child):
            return type(node)(*fold_all(child))
        case Assign(name, value):
            return Assign(name, *fold_all(value))
        case Loop(name, items, body):
            return Loop(name, *fold_all(items, body))
        case Block(statements):
            return _flatten_statements(fold_all(*statements))
    return node


def _flatten_statements(statements: Sequence[Node]) -> Block:
    flattened = []
    for node in statements:
        for statement in node.statements if isinstance(node, Block) else [node]:
            match flattened[-1:], statement:
                case [Output(Constant(previous))], Output(Constant(value)):
                    flattened[-1] = Output(Constant(as_text(previous) + as_text(value)))
                case _ if statement != Output(Constant("")):
                    flattened.append(statement)
    return Block(tuple(flattened))


def _call(function: Callable, args: list) -> object:
    try:
        return function(*args)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(
            f"An expression does not fit its values: {error}"
        ) from error


def _compile_node(node: Node) -> Closure:
    """Compile ``node`` to a closure that takes a variable scope and an output buffer."""
    match node:
        case Constant(value):
            return lambda scope, out: value
        case Variable(name):
            if node == MESSAGES:
                raise TemplateError(
                    "messages can only be walked, once and at the top level."
                )
            return lambda scope, out: scope.get(name)
        case Call(function, arguments):
            compiled_args = list(map(_compile_node, arguments))
            return lambda scope, out: _call(
                function, [arg(scope, out) for arg in compiled_args]
            )
        case Conditional(test, then, otherwise):
            test, then, otherwise = map(_compile_node, (test, then, otherwise))
            return lambda scope, out: (then if test(scope, out) else otherwise)(
                scope, out
            )
        case Output(value):
            value = _compile_node(value)
            return lambda scope, out: out.write(as_text(value(scope, out)))
        case Assign(name, value):
            value = _compile_node(value)
            return lambda scope, out: scope.update({name: value(scope, out)})
        case Loop(_, items):
            items = _compile_node(items)
            run_loop = _compile_loop(node)

            def run(scope: dict, out: RenderBuffer) -> None:
                values = _call(list, [items(scope, out) or ()])
                run_loop(scope, out, values, 0, len(values))

        case Generation(body):
            body = _compile_node(body)

            def run(scope: dict, out: RenderBuffer) -> None:
                start, span_index = out.length, len(out.spans)
                body(scope, out)
                out.spans[span_index:] = [(start, out.length)]

        case Block(statements):
            steps = list(map(_compile_node, statements))

            def run(scope: dict, out: RenderBuffer) -> None:
                for step in steps:
                    step(scope, out)

    return run


def _compile_loop(
    loop: Loop,
) -> Callable[[dict, RenderBuffer, Sequence, int, int], None]:
    name, body = loop.name, _compile_node(loop.body)

    def run_loop(
        scope: dict, out: RenderBuffer, items: Sequence, offset: int, total: int
    ) -> None:
        for index, item in enumerate(items, offset):
            loop_context = {"index0": index, "index": index + 1, "length": total}
            loop_context |= {"first": index == 0, "last": index == total - 1}
            body(scope | {name: item, "loop": loop_context}, out)

    return run_loop
