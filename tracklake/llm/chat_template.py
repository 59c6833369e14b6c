"""A small, sandboxed template language for conversations.

A template is parsed into a syntax tree, its constant parts are folded, and each node
becomes a Python closure. Nothing but the given names, dictionary entries, operators
and the filters below can be reached. Rendering yields (text, trained) pieces while
the messages come in, so a conversation of any length needs the memory of one turn.

    {{ expression }}                            a value; None is empty
    {% for m in messages %} ... {% endfor %}    with loop.index0, loop.first, loop.last
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}    text that the model is trained on

Expressions have strings, numbers, true, false, none, names, ``m.role``, ``m['role']``,
``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, parentheses and filters: ``x | trim``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any


class TemplateError(ValueError):
    """A template that is not well-formed, or uses what it may not."""


@dataclass(frozen=True)
class Node:
    kind: str
    value: Any = None
    parts: tuple = field(default=())


_BLOCK = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|(\w+)|(==|!=|[+|.()\[\]=]))""", re.S)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_CONSTANTS = {"true": True, "false": False, "none": None}
_WORDS = {"and", "or", "not", "in", "if", "elif", "else", "for", "set"}


class _Expression:
    """A recursive-descent parser of one tag's inside."""

    def __init__(self, source: str) -> None:
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            found = _TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((("string", "number", "name", "sign")[found.lastindex - 1], found[found.lastindex]))
            at = found.end()
        self.tokens.append(("end", ""))

    def next_is(self, *values: str) -> bool:
        return self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in values

    def take(self, *values: str) -> str:
        kind, value = self.tokens[0]
        if values and value not in values or kind == "end":
            raise TemplateError(f"expected {' or '.join(values) or 'more'}, found {value!r}")
        self.tokens.pop(0)
        return value

    def name(self) -> str:
        if self.tokens[0][0] != "name" or self.tokens[0][1] in _WORDS:
            raise TemplateError(f"expected a name, found {self.tokens[0][1]!r}")
        return self.take()

    def done(self) -> None:
        if self.tokens[0][0] != "end":
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")

    def whole(self) -> Node:
        node = self.either()
        self.done()
        return node

    def _chain(self, signs: tuple[str, ...], below: Callable[[], Node]) -> Node:
        node = below()
        while self.next_is(*signs):
            node = Node(self.take(), parts=(node, below()))
        return node

    def either(self) -> Node:
        return self._chain(("or",), lambda: self._chain(("and",), self.negation))

    def negation(self) -> Node:
        if self.next_is("not"):
            self.take()
            return Node("not", parts=(self.negation(),))
        return self._chain(("==", "!="), lambda: self._chain(("+",), self.filtered))

    def filtered(self) -> Node:
        node = self.atom()
        while self.next_is("|", ".", "["):
            sign = self.take()
            if sign == "|":
                node = Node("filter", self.name(), (node,))
            elif sign == ".":
                node = Node("entry", parts=(node, Node("constant", self.name())))
            else:
                node = Node("entry", parts=(node, self.either()))
                self.take("]")
        return node

    def atom(self) -> Node:
        kind, value = self.tokens[0]
        if self.next_is("("):
            self.take()
            node = self.either()
            self.take(")")
            return node
        if kind == "string":
            self.take()
            return Node("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), value[1:-1], flags=re.S))
        if kind == "number":
            return Node("constant", int(self.take()))
        if kind == "name" and value in _CONSTANTS:
            return Node("constant", _CONSTANTS[self.take()])
        return Node("name", self.name())


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    tags, at = [], 0
    for found in _BLOCK.finditer(source):
        tags.append(("text", source[at : found.start()]))
        tags.append(("value", found[1]) if found[1] is not None else ("tag", found[2]))
        at = found.end()
    tags.append(("text", source[at:]))

    def body(*ends: str) -> tuple[Node, str, _Expression | None]:
        parts: list[Node] = []
        while tags:
            kind, text = tags.pop(0)
            if kind == "text":
                parts.append(Node("constant", text))
            elif kind == "value":
                parts.append(Node("value", parts=(_Expression(text).whole(),)))
            else:
                inside = _Expression(text)
                word = inside.take()
                if word in ends:
                    return Node("body", parts=tuple(parts)), word, inside
                parts.append(statement(word, inside))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Node("body", parts=tuple(parts)), "", None

    def statement(word: str, inside: _Expression) -> Node:
        if word == "generation":
            inside.done()
            return Node("generation", parts=(body("endgeneration")[0],))
        if word == "set":
            name = inside.name()
            inside.take("=")
            return Node("set", name, (inside.whole(),))
        if word == "for":
            name = inside.name()
            inside.take("in")
            return Node("for", name, (inside.whole(), body("endfor")[0]))
        if word == "if":
            test = inside.whole()
            then, end, more = body("elif", "else", "endif")
            if end == "elif":
                return Node("if", parts=(test, then, statement("if", more)))
            return Node("if", parts=(test, then, body("endif")[0] if end == "else" else Node("body")))
        raise TemplateError(f"unknown tag {word!r}")

    return body()[0]


def fold(node: Node, filters: dict[str, Callable[[str], str]]) -> Node:
    """The same template with constant expressions worked out and neighbouring texts joined."""
    node = Node(node.kind, node.value, tuple(fold(p, filters) for p in node.parts))
    constant = all(p.kind == "constant" for p in node.parts)
    if node.kind == "if" and node.parts[0].kind == "constant":
        return node.parts[1] if node.parts[0].value else node.parts[2]
    if node.kind == "value" and constant:
        return Node("constant", _text(node.parts[0].value))
    if node.kind in ("+", "==", "!=", "not", "and", "or", "filter") and constant:
        return Node("constant", expression(node, filters)({}))
    if node.kind == "body":
        parts: list[Node] = []
        for part in node.parts:
            for p in part.parts if part.kind == "body" else (part,):
                if p.kind == "constant" and parts and parts[-1].kind == "constant":
                    parts[-1] = Node("constant", parts[-1].value + p.value)
                elif p != Node("constant", ""):
                    parts.append(p)
        return Node("body", parts=tuple(parts))
    return node


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def expression(node: Node, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], Any]:
    """A closure that gives an expression's value for a dictionary of names."""
    kind, value = node.kind, node.value
    parts = [expression(p, filters) for p in node.parts]
    if kind == "constant":
        return lambda names: value
    if kind == "name":
        return lambda names: names.get(value)
    if kind == "filter":
        if value not in filters:
            raise TemplateError(f"unknown filter {value!r}")
        return lambda names, f=filters[value], of=parts[0]: f(_text(of(names)))
    if kind == "not":
        return lambda names, of=parts[0]: not of(names)
    a, b = parts
    if kind == "entry":
        return lambda names: entries.get(b(names)) if isinstance(entries := a(names), dict) else None
    if kind == "+":
        return lambda names: x + y if isinstance(x := a(names), int) & isinstance(y := b(names), int) else _text(x) + _text(y)
    return {
        "==": lambda names: a(names) == b(names),
        "!=": lambda names: a(names) != b(names),
        "and": lambda names: a(names) and b(names),
        "or": lambda names: a(names) or b(names),
    }[kind]


Render = Callable[[dict, bool], Iterator[tuple[str, bool]]]


def statements(node: Node, filters: dict[str, Callable[[str], str]]) -> Render:
    """A closure that yields a statement's pieces for a dictionary of names."""
    kind, value = node.kind, node.value
    if kind == "constant":
        return lambda names, trained: iter(((value, trained),))
    if kind == "body":
        inner = [statements(p, filters) for p in node.parts]

        def body(names, trained):
            for part in inner:
                yield from part(names, trained)

        return body
    if kind == "generation":
        inside = statements(node.parts[0], filters)
        return lambda names, trained: inside(names, True)
    of = expression(node.parts[0], filters)
    if kind == "value":
        return lambda names, trained: iter(((_text(of(names)), trained),))
    if kind == "set":

        def put(names, trained):
            names[value] = of(names)
            return iter(())

        return put
    if kind == "if":
        then, other = (statements(p, filters) for p in node.parts[1:])
        return lambda names, trained: (then if of(names) else other)(names, trained)

    inside = statements(node.parts[1], filters)

    def loop(names, trained):
        rows = iter(() if (found := of(names)) is None or isinstance(found, (str, int, dict)) else found)
        row, at, missing = next(rows, rows), 0, rows
        while row is not missing:
            following = next(rows, missing)
            names[value] = row
            names["loop"] = {"index0": at, "first": at == 0, "last": following is missing}
            yield from inside(names, trained)
            row, at = following, at + 1

    return loop


class Template:
    """A compiled template; ``control`` are strings that only the template itself may write.

    The filter ``escape`` puts a backslash into such strings within a text, and doubles
    its backslashes; ``unescape`` gives back the text.
    """

    def __init__(self, source: str, control: tuple[str, ...]) -> None:
        if any(len(c) < 2 or "\\" in c for c in control):
            raise TemplateError("a control string has two characters or more and no backslash")
        self.control = re.compile("|".join(map(re.escape, sorted(control, key=len, reverse=True))) or r"(?!)")
        filters = {"trim": str.strip, "escape": self.escape}
        self.tree = fold(parse(source), filters)
        self._render = statements(self.tree, filters)

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        while True:  # a string may begin inside another one
            safe = self.control.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)
            if safe == text:
                return text
            text = safe

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def render(self, **names: Any) -> Iterator[tuple[str, bool]]:
        """Pieces of the text with whether the model is trained on them; empty ones are left out."""
        return ((text, trained) for text, trained in self._render(names, False) if text)
