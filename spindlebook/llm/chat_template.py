"""A chat template compiler: parses source into an AST, folds constants, and compiles the AST to Python closures.

Supports the subset of Jinja that chat templates need:

    {{ expression }}    {# comment #}    a `-` inside a tag delimiter strips the whitespace on that side
    {% if ... %} {% elif ... %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}    exactly once, at the top level
    {% generation %} {% endgeneration %}          marks what the model is trained to produce

Expressions support strings, integers, `true`, `false`, the constants passed to the compiler, `+`, `%`, comparisons,
`in`, `and`, `or`, `not`, `a if test else b` and the `FUNCTIONS`. Within the loop they can read `message.role`,
`message.content`, `loop.index0`, `loop.first` and `loop.last`.

Templates are sandboxed by construction: every name is resolved at compile time, so rendering performs no attribute
lookups or code evaluation, and the only loop makes a single pass over the turns.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
WHITESPACE_CONTROL_PATTERN = re.compile(r"\s*(\{[{%#])-|-([}%#]\})\s*")
FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
}
OPERATORS = {
    ast.Add: operator.add,
    # Unlike `%`, divmod does not format strings.
    ast.Mod: lambda left, right: divmod(left, right)[1],
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
    ast.Not: operator.not_,
    ast.And: lambda *values: next((value for value in values if not value), values[-1]),
    ast.Or: lambda *values: next((value for value in values if value), values[-1]),
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct that the sandbox does not allow."""


class Turn(NamedTuple):
    """The message fields and loop variables available to a template."""

    role: str
    content: str
    index0: int
    first: bool
    last: bool


class Constant(NamedTuple):
    value: object


class Field(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: tuple


class Output(NamedTuple):
    value: Constant | Field | Call


class Branch(NamedTuple):
    test: Constant | Field | Call
    then: tuple
    otherwise: tuple


class Generation(NamedTuple):
    body: tuple


class Loop(NamedTuple):
    body: tuple


Expression = Constant | Field | Call
Node = Output | Branch | Generation | Loop


class RenderBuffer:
    """Accumulates rendered text and the code point spans of its generation blocks."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Writer = Callable[[Turn | None, RenderBuffer], None]


class CompiledTemplate(NamedTuple):
    """Closures that render the sections before, inside and after the message loop."""

    opening: Writer
    each_turn: Writer
    closing: Writer

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive turns to text and generation spans. A conversation's parts concatenate to its full text."""
        buffer = RenderBuffer()
        for turn in turns:
            if turn.first:
                self.opening(None, buffer)
            self.each_turn(turn, buffer)
            if turn.last:
                self.closing(None, buffer)
        return "".join(buffer.pieces), buffer.generated


def compile_template(
    source: str, constants: Mapping[str, str | int | bool] | None = None
) -> CompiledTemplate:
    """Parse, constant-fold and compile a template. Raises `TemplateError` for invalid or unsupported syntax."""
    nodes = fold_constants(parse(source, constants or {}))
    loop_indices = [index for index, node in enumerate(nodes) if isinstance(node, Loop)]
    if len(loop_indices) != 1:
        raise TemplateError("A template needs exactly one loop over the messages.")
    return CompiledTemplate(
        *map(
            _compile_nodes,
            (
                nodes[: loop_indices[0]],
                nodes[loop_indices[0]].body,
                nodes[loop_indices[0] + 1 :],
            ),
        )
    )


def parse(source: str, constants: Mapping[str, str | int | bool]) -> tuple[Node, ...]:
    """Parse a template into an AST, resolving every name to a constant or a `Turn` field."""
    symbols = {
        name: Constant(value)
        for name, value in {"true": True, "false": False, **constants}.items()
    }
    tokens = iter(TAG_PATTERN.split(WHITESPACE_CONTROL_PATTERN.sub(r"\1\2", source)))
    return _parse_block(tokens, symbols, ends=())[0]


def fold_constants(nodes: Sequence[Node]) -> tuple[Node, ...]:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent literals."""
    folded = []
    for node in (simplified for node in nodes for simplified in _fold_node(node)):
        match folded[-1:], node:
            case [Output(Constant(previous))], Output(Constant(current)):
                folded[-1] = Output(Constant(f"{previous}{current}"))
            case _:
                folded.append(node)
    return tuple(folded)


def _parse_block(
    tokens: Iterator[str], symbols: dict, ends: tuple[str, ...]
) -> tuple[tuple[Node, ...], str, str]:
    """Parse up to a tag whose keyword is in `ends`. Return the nodes, that keyword, and the rest of the tag."""
    nodes = []
    for token in tokens:
        if not TAG_PATTERN.fullmatch(token):
            if re.search(r"\{[{%#]", token):
                raise TemplateError(f"A tag is not closed in {token!r}.")
            nodes += [Output(Constant(token))] if token else []
        elif token.startswith("{{"):
            nodes.append(Output(_parse_expression(token[2:-2], symbols)))
        elif token.startswith("{%"):
            keyword, rest = re.fullmatch(
                r"\s*(\w*)(.*)", token[2:-2], re.DOTALL
            ).groups()
            if keyword in ends:
                return tuple(nodes), keyword, rest
            nodes.append(
                _parse_statement(keyword, rest, tokens, symbols, is_nested=bool(ends))
            )
    if ends:
        raise TemplateError(f"The template ends before {ends[-1]}.")
    return tuple(nodes), "", ""


def _parse_statement(
    keyword: str, rest: str, tokens: Iterator[str], symbols: dict, is_nested: bool
) -> Node:
    match keyword, rest.split():
        case "if", _:
            test = _parse_expression(rest, symbols)
            then, end_tag, next_test = _parse_block(
                tokens, symbols, ("elif", "else", "endif")
            )
            if end_tag == "elif":
                return Branch(
                    test,
                    then,
                    (
                        _parse_statement(
                            "if", next_test, tokens, symbols, is_nested=True
                        ),
                    ),
                )
            return Branch(
                test,
                then,
                (
                    _parse_block(tokens, symbols, ("endif",))[0]
                    if end_tag == "else"
                    else ()
                ),
            )
        case "generation", []:
            return Generation(_parse_block(tokens, symbols, ("endgeneration",))[0])
        case "for", [loop_var, "in", "messages"] if not is_nested:
            namespaces = {
                "role": loop_var,
                "content": loop_var,
                "index0": "loop",
                "first": "loop",
                "last": "loop",
            }
            fields = {
                f"{namespace}.{field}": Field(field)
                for field, namespace in namespaces.items()
            }
            return Loop(_parse_block(tokens, symbols | fields, ("endfor",))[0])
    raise TemplateError(f"The tag {keyword + rest.rstrip()!r} is not allowed here.")


def _parse_expression(source: str, symbols: dict) -> Expression:
    def convert(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(node) in symbols:
                return symbols[ast.unparse(node)]
            case ast.Subscript(ast.Name(namespace), ast.Constant(key)) if (
                f"{namespace}.{key}" in symbols
            ):
                return symbols[f"{namespace}.{key}"]
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATORS
            ):
                return build_call(OPERATORS[type(op)], left, right)
            case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
                return build_call(OPERATORS[type(op)], operand)
            case ast.BoolOp(op, operands):
                return build_call(OPERATORS[type(op)], *operands)
            case ast.IfExp(test, then, otherwise):
                return build_call(
                    lambda cond, if_true, if_false: if_true if cond else if_false,
                    test,
                    then,
                    otherwise,
                )
            case ast.List(items) | ast.Tuple(items):
                return build_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
                return build_call(FUNCTIONS[name], argument)
        raise TemplateError(f"{ast.unparse(node)!r} is not allowed in a template.")

    def build_call(function: Callable, *operands: ast.expr) -> Call:
        return Call(function, tuple(map(convert, operands)))

    try:
        return convert(ast.parse(source.strip().replace("\n", " "), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source.strip()!r} is no expression.") from error


def _fold_node(node: Node) -> tuple[Node, ...]:
    match node:
        case Output(value):
            return (Output(_fold_expression(value)),)
        case Branch(test, then, otherwise):
            test = _fold_expression(test)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise)
            return (Branch(test, fold_constants(then), fold_constants(otherwise)),)
    return (node._replace(body=fold_constants(node.body)),)


def _fold_expression(expression: Expression) -> Expression:
    if not isinstance(expression, Call):
        return expression
    arguments = tuple(map(_fold_expression, expression.arguments))
    if not all(isinstance(argument, Constant) for argument in arguments):
        return Call(expression.function, arguments)
    try:
        return Constant(
            expression.function(*[argument.value for argument in arguments])
        )
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(
            f"A constant expression cannot be computed: {error}"
        ) from error


def _compile_nodes(nodes: Sequence[Node]) -> Writer:
    writers = [_compile_node(node) for node in nodes]

    def write_all(turn: Turn | None, buffer: RenderBuffer) -> None:
        for writer in writers:
            writer(turn, buffer)

    return write_all


def _compile_node(node: Output | Branch | Generation) -> Writer:
    if isinstance(node, Output):
        evaluate = _compile_expression(node.value)
        return lambda turn, buffer: buffer.write(str(evaluate(turn)))
    if isinstance(node, Branch):
        test = _compile_expression(node.test)
        then = _compile_nodes(node.then)
        otherwise = _compile_nodes(node.otherwise)
        return lambda turn, buffer: (then if test(turn) else otherwise)(turn, buffer)
    write_body = _compile_nodes(node.body)

    def write_generation(turn: Turn | None, buffer: RenderBuffer) -> None:
        start = buffer.length
        span_index = len(buffer.generated)
        write_body(turn, buffer)
        # The outer span replaces the spans of any nested generation blocks.
        buffer.generated[span_index:] = [(start, buffer.length)]

    return write_generation


def _compile_expression(expression: Expression) -> Callable[[Turn | None], object]:
    if isinstance(expression, Constant):
        return lambda _, value=expression.value: value
    if isinstance(expression, Field):
        return operator.itemgetter(Turn._fields.index(expression.name))
    function = expression.function
    arguments = [_compile_expression(argument) for argument in expression.arguments]
    return lambda turn: function(*[argument(turn) for argument in arguments])
