"""Compiler for chat templates.

A template is text with tags:

* ``{{ expression }}`` writes a value, and none as nothing;
* ``{% for x in expression %} ... {% endfor %}``, in which ``loop.index``,
  ``loop.index0``, ``loop.first`` and ``loop.last`` tell the place;
* ``{% if a %} ... {% elif b %} ... {% else %} ... {% endif %}``;
* ``{% set name = expression %}``;
* ``{% generation %} ... {% endgeneration %}`` marks what a model learns to write;
* ``{# comment #}``.

A dash beside a tag's bracket removes the white space on that side.

Expressions are Python's literals, names, ``+``, comparisons, ``and``, ``or``,
``not``, ``a if b else c``, ``x.key`` and ``x[key]``, and ``value | filter``.
That is all: ``x.key`` only looks up keys of data, and there are no calls, so a
template of unknown origin can do no harm.

The template becomes a syntax tree.  Its constant parts are worked out once, and
each remaining node becomes a Python closure.  Loops take their items one at a
time, so rendering needs no more memory than a message.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

#: Written text, and whether it is to be learned.
Piece = tuple[str, bool]
Scope = dict

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_WORDS = {"true": True, "false": False, "none": None}
_COMPARE = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """The template is not well-formed, or uses something that the language lacks."""


def escape(text: str) -> str:
    """``text`` without control strings: every ``<|`` gets a backslash inside, as does ``<\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "<" in text else text


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "<" in text else text


FILTERS: dict[str, Callable] = {
    "escape": lambda x: escape(_text(x)),
    "trim": lambda x: _text(x).strip(),
    "lower": lambda x: _text(x).lower(),
    "upper": lambda x: _text(x).upper(),
}


def _text(value) -> str:
    return "" if value is None else str(value)


@dataclass
class Write:
    """Writes the value of ``value``, an expression's syntax tree."""

    value: ast.expr


@dataclass
class Assign:
    name: str
    value: ast.expr


@dataclass
class Loop:
    name: str
    items: ast.expr
    body: list = field(default_factory=list)


@dataclass
class Choice:
    """The first body whose condition holds."""

    branches: list[tuple[ast.expr, list]]


@dataclass
class Learned:
    body: list = field(default_factory=list)


def parse(source: str) -> list:
    """The syntax tree of a template."""
    root: list = []
    bodies, open_tags = [root], []
    parts = _TAG.split(source)
    for i, part in enumerate(parts):
        if i % 2 == 0:
            part = part.lstrip() if i and parts[i - 1][-3] == "-" else part
            part = part.rstrip() if i + 1 < len(parts) and parts[i + 1][2] == "-" else part
            if part:
                bodies[-1].append(Write(ast.Constant(part)))
            continue
        inner = part[2:-2].strip("-").strip()
        if part[1] == "{":
            bodies[-1].append(Write(_expression(inner)))
        elif part[1] == "%":
            _statement(inner, bodies, open_tags)
    if open_tags:
        raise TemplateError(f"{open_tags[-1]} is never closed")
    return root


def _statement(source: str, bodies: list[list], open_tags: list[str]) -> None:
    """Add a statement to the innermost of ``bodies``, or open or close one."""
    word, _, rest = source.partition(" ")
    if word == "set":
        name, _, value = rest.partition("=")
        bodies[-1].append(Assign(_name(name), _expression(value)))
    elif word in ("for", "if", "generation"):
        if word == "for":
            name, found, items = rest.partition(" in ")
            if not found:
                raise TemplateError(f"no 'in': {source}")
            node = Loop(_name(name), _expression(items))
        else:
            node = Learned() if word == "generation" else Choice([(_expression(rest), [])])
        bodies[-1].append(node)
        bodies.append(node.branches[0][1] if word == "if" else node.body)
        open_tags.append(word)
    elif word in ("elif", "else") and open_tags[-1:] == ["if"]:
        bodies.pop()
        branches = bodies[-1][-1].branches
        branches.append((_expression(rest) if word == "elif" else ast.Constant(True), []))
        bodies.append(branches[-1][1])
    elif word[:3] == "end" and open_tags[-1:] == [word[3:]]:
        bodies.pop()
        open_tags.pop()
    else:
        raise TemplateError(f"unexpected tag: {source}")


def _name(source: str) -> str:
    if not source.strip().isidentifier():
        raise TemplateError(f"not a name: {source}")
    return source.strip()


def _expression(source: str) -> ast.expr:
    try:
        return _fold(ast.parse(source.strip(), mode="eval").body)
    except (SyntaxError, RecursionError) as e:
        raise TemplateError(f"not an expression: {source}") from e


def _fold(node: ast.expr) -> ast.expr:
    """The tree with constant parts replaced by their values; an error names what the language lacks."""
    if isinstance(node, ast.Name):
        return ast.Constant(_WORDS[node.id]) if node.id in _WORDS else node
    parts = [(node, "value")] if isinstance(node, ast.Attribute | ast.Subscript) else []
    if isinstance(node, ast.Subscript):
        parts.append((node, "slice"))
    elif isinstance(node, ast.BinOp) and isinstance(node.op, ast.Add):
        parts = [(node, "left"), (node, "right")]
    elif isinstance(node, ast.BinOp) and isinstance(node.op, ast.BitOr):
        if not isinstance(node.right, ast.Name) or node.right.id not in FILTERS:
            raise TemplateError(f"no such filter: {ast.unparse(node.right)}")
        parts = [(node, "left")]
    elif isinstance(node, ast.Compare) and len(node.ops) == 1 and type(node.ops[0]) in _COMPARE:
        node.comparators = [_fold(node.comparators[0])]
        parts = [(node, "left")]
    elif isinstance(node, ast.BoolOp):
        node.values = [_fold(x) for x in node.values]
    elif isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.Not):
        parts = [(node, "operand")]
    elif isinstance(node, ast.IfExp):
        parts = [(node, "test"), (node, "body"), (node, "orelse")]
    elif not isinstance(node, ast.Constant | ast.Attribute):
        raise TemplateError(f"not part of the language: {ast.unparse(node)}")
    for owner, name in parts:
        setattr(owner, name, _fold(getattr(owner, name)))
    inner = [x for x in ast.iter_child_nodes(node) if isinstance(x, ast.expr)]
    names_filter = isinstance(node, ast.BinOp) and isinstance(node.op, ast.BitOr)
    constant = inner and all(isinstance(x, ast.Constant) for x in (inner[:1] if names_filter else inner))
    return ast.Constant(_value(node)({})) if constant else node


def _value(node: ast.expr) -> Callable[[Scope], object]:
    """A closure that gives an expression's value."""
    match node:
        case ast.Constant(value=value):
            return lambda scope: value
        case ast.Name(id=name):
            return lambda scope: scope.get(name)
        case ast.Attribute(value=owner, attr=key):
            owner = _value(owner)
            return lambda scope: _item(owner(scope), key)
        case ast.Subscript(value=owner, slice=key):
            owner, key = _value(owner), _value(key)
            return lambda scope: _item(owner(scope), key(scope))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)):
            left, change = _value(left), FILTERS[name]
            return lambda scope: change(left(scope))
        case ast.BinOp(left=left, right=right):
            left, right = _value(left), _value(right)
            return lambda scope: left(scope) + right(scope)
        case ast.Compare(left=left, ops=[op], comparators=[right]):
            left, right, compare = _value(left), _value(right), _COMPARE[type(op)]
            return lambda scope: compare(left(scope), right(scope))
        case ast.BoolOp(op=op, values=values):
            return _either([_value(x) for x in values], isinstance(op, ast.Or))
        case ast.UnaryOp(operand=operand):
            operand = _value(operand)
            return lambda scope: not operand(scope)
        case ast.IfExp(test=test, body=body, orelse=other):
            test, body, other = _value(test), _value(body), _value(other)
            return lambda scope: body(scope) if test(scope) else other(scope)
    raise TemplateError(f"not part of the language: {ast.unparse(node)}")


def _either(values: list[Callable], stop: bool) -> Callable[[Scope], object]:
    """The first value whose truth is ``stop``, else the last."""

    def value(scope: Scope) -> object:
        for own in values:
            out = own(scope)
            if bool(out) == stop:
                return out
        return out

    return value


def _item(owner, key):
    """``owner[key]`` of a mapping or list; none where there is no such item."""
    if isinstance(owner, Mapping):
        return owner.get(key)
    if isinstance(owner, list | tuple | str) and isinstance(key, int) and -len(owner) <= key < len(owner):
        return owner[key]
    return None


def _body(nodes: list) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that writes all ``nodes``; constant neighbours are joined, and branches never taken left out."""
    steps: list = []
    for node in _settled(nodes):
        text = node.value.value if isinstance(node, Write) and isinstance(node.value, ast.Constant) else None
        if isinstance(node, Write) and isinstance(node.value, ast.Constant):
            if steps and isinstance(steps[-1], str):
                steps[-1] += _text(text)
            else:
                steps.append(_text(text))
        else:
            steps.append(_node(node))
    steps = [_constant(s) if isinstance(s, str) else s for s in steps if s != ""]
    if len(steps) == 1:
        return steps[0]

    def write(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return write


def _settled(nodes: list) -> Iterator:
    """``nodes`` with choices between constants made."""
    for node in nodes:
        if isinstance(node, Choice):
            open_branches = []
            for test, body in node.branches:
                if not isinstance(test, ast.Constant) or test.value:
                    open_branches.append((test, body))
                if isinstance(test, ast.Constant) and test.value:
                    break
            if open_branches and isinstance(open_branches[0][0], ast.Constant):
                yield from _settled(open_branches[0][1])
            elif open_branches:
                yield Choice(open_branches)
        else:
            yield node


def _constant(text: str) -> Callable[[Scope], Iterable[Piece]]:
    piece = ((text, False),)
    return lambda scope: piece


def _node(node) -> Callable[[Scope], Iterable[Piece]]:
    match node:
        case Write(value=value):
            value = _value(value)
            return lambda scope: ((_text(value(scope)), False),)
        case Assign(name=name, value=value):
            value = _value(value)

            def assign(scope: Scope) -> Iterable[Piece]:
                scope[name] = value(scope)
                return ()

            return assign
        case Learned(body=body):
            body = _body(body)
            return lambda scope: ((text, True) for text, _ in body(scope))
        case Choice(branches=branches):
            closures = [(_value(test), _body(body)) for test, body in branches]

            def choose(scope: Scope) -> Iterable[Piece]:
                return next((body(scope) for test, body in closures if test(scope)), ())

            return choose
        case Loop(name=name, items=items, body=body):
            return _loop(name, _value(items), _body(body))
    raise TemplateError(f"unknown node: {node}")


def _loop(name: str, items: Callable, body: Callable) -> Callable[[Scope], Iterator[Piece]]:
    def repeat(scope: Scope) -> Iterator[Piece]:
        left = iter(items(scope) or ())
        end = object()
        item, i = next(left, end), 0
        while item is not end:
            after = next(left, end)
            place = {"index0": i, "index": i + 1, "first": i == 0, "last": after is end}
            yield from body({**scope, name: item, "loop": place})
            item, i = after, i + 1

    return repeat


def compile_template(source: str) -> Callable[[Scope], Iterator[Piece]]:
    """A function that renders the template with the given names, piece by piece."""
    write = _body(parse(source))
    return lambda names: iter(write(dict(names)))
