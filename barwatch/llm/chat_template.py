"""A small template language for conversations, compiled to Python closures.

Templates hold text, ``{{ expression }}`` and the tags ``for``, ``if``,
``elif``, ``else`` and ``generation``, each with its ``end`` tag. What stands
in a ``generation`` block is marked as written by the model. Expressions know
strings, numbers, names, ``name.field``, ``==``, ``!=``, ``not``, ``and``,
``or``, ``+`` and the filters in ``FILTERS``. They can't call functions or
reach Python attributes, so a template can't do anything but produce text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

Fragment = tuple[str, bool]
Names = dict[str, Any]

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")


def escape_controls(text: str) -> str:
    r"""Put one backslash more between ``<`` and ``|``, so that no control string like ``<|end|>`` is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def restore_controls(text: str) -> str:
    """Undo ``escape_controls``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_lines(text: str) -> str:
    """Write line ends as backslash and n, and backslashes twice."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def restore_lines(text: str) -> str:
    """Undo ``escape_lines``."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape_controls,
    "one_line": escape_lines,
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}


class TemplateError(ValueError):
    """The template is not well formed."""


class Constant(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str
    field: str | None


class Operation(NamedTuple):
    """An operator or filter on one or two expressions."""

    name: str
    parts: tuple[Any, ...]


class Output(NamedTuple):
    value: Any


class Choice(NamedTuple):
    condition: Any
    then: list[Any]
    other: list[Any]


class Loop(NamedTuple):
    item: str
    source: str
    body: list[Any]


class Generated(NamedTuple):
    body: list[Any]


OPERATIONS: dict[str, Callable[..., Any]] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: as_text(a) + as_text(b),
    "not": lambda a: not a,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


class ExpressionParser:
    """Reads one expression; the loosest operators first."""

    BINARY = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.strip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastindex, found[found.lastindex]))
            at = found.end()

    def next(self, *wanted: str) -> str | None:
        """Take the next token if it is one of ``wanted`` and no string."""
        if self.tokens and self.tokens[0][0] != 1 and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def parse(self) -> Any:
        node = self.binary(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return node

    def binary(self, level: int) -> Any:
        if level == len(self.BINARY):
            return self.filtered()
        if level == 2 and self.next("not"):
            return fold(Operation("not", (self.binary(level),)))
        node = self.binary(level + 1)
        while sign := self.next(*self.BINARY[level]):
            node = fold(Operation(sign, (node, self.binary(level + 1))))
        return node

    def filtered(self) -> Any:
        node = self.single()
        while self.next("|"):
            kind, name = self.tokens.pop(0) if self.tokens else (0, "")
            if kind != 3 or name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = fold(Operation(name, (node,)))
        return node

    def single(self) -> Any:
        if self.next("("):
            node = self.binary(0)
            if not self.next(")"):
                raise TemplateError("a bracket isn't closed")
            return node
        kind, text = self.tokens.pop(0) if self.tokens else (0, "end of expression")
        if kind == 1:
            return Constant(text[1:-1])
        if kind == 2:
            return Constant(int(text))
        if kind != 3:
            raise TemplateError(f"unexpected {text!r}")
        field = None
        if self.next("."):
            kind, field = self.tokens.pop(0) if self.tokens else (0, "")
            if kind != 3:
                raise TemplateError(f"{text} has no field {field!r}")
        return Name(text, field)


def fold(node: Operation) -> Any:
    """The value of an operation whose parts are all constant, or else the operation."""
    if all(isinstance(p, Constant) for p in node.parts):
        return Constant(apply(node.name, [p.value for p in node.parts]))
    return node


def apply(name: str, values: list[Any]) -> Any:
    return FILTERS[name](as_text(values[0])) if name in FILTERS else OPERATIONS[name](*values)


def parse_template(source: str) -> list[Any]:
    """The syntax tree of a template, constants folded."""
    parts: list[tuple[str, str]] = []
    at = 0
    for found in TAG.finditer(source):
        parts.append(("text", source[at : found.start()]))
        parts.append(("value", found[1]) if found[1] is not None else ("tag", found[2].strip()))
        at = found.end()
    parts.append(("text", source[at:]))
    parts.reverse()
    tree, closing = parse_block(parts)
    if closing:
        raise TemplateError(f"unexpected tag {closing!r}")
    return tree


def parse_block(parts: list[tuple[str, str]]) -> tuple[list[Any], str]:
    """Nodes up to a tag that ends or divides the block, and that tag."""
    nodes: list[Any] = []
    while parts:
        kind, source = parts.pop()
        word, _, rest = source.partition(" ")
        if kind == "text":
            add(nodes, Output(Constant(source)))
        elif kind == "value":
            add(nodes, Output(ExpressionParser(source).parse()))
        elif word == "if":
            for node in parse_choice(rest, parts):
                add(nodes, node)
        elif word == "for":
            found = re.fullmatch(r"(\w+) +in +(\w+)", rest.strip())
            if not found:
                raise TemplateError(f"can't read the loop {source!r}")
            nodes.append(Loop(found[1], found[2], closed(parts, "endfor")))
        elif source == "generation":
            nodes.append(Generated(closed(parts, "endgeneration")))
        elif word in ("elif", "else", "endif", "endfor", "endgeneration"):
            return nodes, source
        else:
            raise TemplateError(f"unknown tag {source!r}")
    return nodes, ""


def closed(parts: list[tuple[str, str]], end: str) -> list[Any]:
    body, closing = parse_block(parts)
    if closing != end:
        raise TemplateError(f"expected {end!r}, found {closing!r}")
    return body


def parse_choice(condition: str, parts: list[tuple[str, str]]) -> list[Any]:
    """A choice, or only the branch that a constant condition leaves."""
    test = ExpressionParser(condition).parse()
    then, closing = parse_block(parts)
    other: list[Any] = []
    if closing.startswith("elif "):
        other = parse_choice(closing[5:], parts)
    elif closing == "else":
        other = closed(parts, "endif")
    elif closing != "endif":
        raise TemplateError(f"expected 'endif', found {closing!r}")
    if isinstance(test, Constant):
        return then if test.value else other
    return [Choice(test, then, other)]


def add(nodes: list[Any], node: Any) -> None:
    """Append a node; neighbouring constant texts become one, empty ones vanish."""
    if isinstance(node, Output) and isinstance(node.value, Constant):
        text = as_text(node.value.value)
        if nodes and isinstance(nodes[-1], Output) and isinstance(nodes[-1].value, Constant):
            text = nodes.pop().value.value + text
        if text:
            nodes.append(Output(Constant(text)))
    else:
        nodes.append(node)


def compile_expression(node: Any) -> Callable[[Names], Any]:
    if isinstance(node, Constant):
        return lambda names: node.value
    if isinstance(node, Name):
        if node.field is None:
            return lambda names: names.get(node.name)

        def read_field(names: Names) -> Any:
            owner = names.get(node.name)
            return owner.get(node.field) if isinstance(owner, dict) else None

        return read_field
    parts = [compile_expression(p) for p in node.parts]
    if node.name in ("and", "or"):
        left, right = parts
        return (lambda names: left(names) and right(names)) if node.name == "and" else (lambda names: left(names) or right(names))
    return lambda names: apply(node.name, [p(names) for p in parts])


def compile_nodes(nodes: list[Any], generated: bool = False) -> Callable[[Names], Iterator[Fragment]]:
    """A function from names to fragments of text, each with its generation mark."""
    steps = [compile_node(node, generated) for node in nodes]

    def run(names: Names) -> Iterator[Fragment]:
        for step in steps:
            yield from step(names)

    return run


def compile_node(node: Any, generated: bool) -> Callable[[Names], Iterator[Fragment]]:
    if isinstance(node, Output):
        value = compile_expression(node.value)
        return lambda names: iter([(as_text(value(names)), generated)])
    if isinstance(node, Generated):
        return compile_nodes(node.body, True)
    if isinstance(node, Choice):
        test = compile_expression(node.condition)
        then, other = compile_nodes(node.then, generated), compile_nodes(node.other, generated)
        return lambda names: then(names) if test(names) else other(names)
    body = compile_nodes(node.body, generated)

    def repeat(names: Names) -> Iterator[Fragment]:
        # One item is read ahead to know the last; the items needn't fit into memory.
        items = iter(names.get(node.source) or ())
        item, index = next(items, None), 0
        while item is not None:
            after = next(items, None)
            loop = {"index": index + 1, "first": index == 0, "last": after is None}
            yield from body({**names, node.item: item, "loop": loop})
            item, index = after, index + 1

    return repeat


class Template:
    """A compiled template."""

    def __init__(self, source: str):
        self.run = compile_nodes(parse_template(source))

    def render(self, messages: Iterable[Names]) -> Iterator[Fragment]:
        """Fragments of the formatted conversation in order; the mark tells what the model is to learn."""
        return self.run({"messages": messages})
