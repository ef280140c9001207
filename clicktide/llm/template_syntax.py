"""AST nodes and parser for chat templates, which use a small subset of Jinja.

Statements are ``{{ value }}``, ``if`` with ``elif`` and ``else``, ``for``, ``set``, and ``generation``, which marks
what a model is trained to produce. ``{# #}`` is a comment, and a ``-`` just inside a tag strips the whitespace on
that side. Expressions support literals, lists, ``a.b``, ``a[b]``, filters, ``% + - ~``, comparisons, ``in``, ``not``,
``and``, ``or`` and ``a if b else c``. Calls, imports and macros are not supported.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass


class TemplateError(ValueError):
    """Raised when a template is malformed or violates a sandbox restriction."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    operation: str
    operands: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional. A ``None`` branch evaluates to the test's value, as in ``and`` and ``or``."""

    test: Expression
    then: Expression | None
    otherwise: Expression | None


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Name | Apply | Conditional
Statement = Output | Assign | If | For | Generation
Block = tuple[Statement, ...]

MAX_LOOP_DEPTH = 2
KEYWORD_VALUES = {"true": True, "false": False, "none": None}
TAG_START = re.compile(r"(\{[{%#])(-?)")
COMMENT_END = re.compile(r"-#\}\s*|#\}")
TOKEN = re.compile(
    r"""\s*(?:
        -(?P<stripping_end>[%}]\})\s* | (?P<end>[%}]\})
        | (?P<literal>0|[1-9][0-9]* | '(?:[^'\\\n]|\\.)*' | "(?:[^"\\\n]|\\.)*")
        | (?P<name>[A-Za-z][A-Za-z0-9_]*)
        | (?P<symbol>[=!<>]= | [-+~%|.,=<>()\[\]])
    )""",
    re.VERBOSE,
)


def parse(source: str) -> Block:
    """Parse a template into an AST."""
    try:
        return _Parser(source).block()
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None
    except SyntaxError as error:
        raise TemplateError(f"a literal is malformed: {error.msg}") from None


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    pos = 0
    while tag_start := TAG_START.search(source, pos):
        text = source[pos : tag_start.start()]
        yield "text", text.rstrip() if tag_start[2] else text
        pos = tag_start.end()
        if tag_start[1] == "{#":
            if not (comment_end := COMMENT_END.search(source, pos)):
                raise TemplateError("a comment is not closed")
            pos = comment_end.end()
            continue
        yield "symbol", tag_start[1]
        kind = ""
        while not kind.endswith("end"):
            if not (token := TOKEN.match(source, pos)):
                raise TemplateError(
                    f"cannot read {source[pos : pos + 20]!r} at character {pos}"
                )
            kind, pos = token.lastgroup, token.end()
            yield kind, token[kind]
    yield "text", source[pos:]
    yield "finish", "the end of the template"


class _Parser:
    """Recursive descent parser with one method per precedence level."""

    def __init__(self, source: str):
        self._tokens = list(_tokens(source))[::-1]
        self._loop_depth = 0

    def block(self, *end_tags: str) -> Block:
        """Parse statements up to the end of the template, or up to a tag keyword in ``end_tags``."""
        statements = []
        while end_tags or self._kind() != "finish":
            if self._kind() == "text":
                statements.append(Output(Constant(self._tokens.pop()[1])))
            elif self._expect("{{", "{%") == "{{":
                statements.append(Output(self._expression()))
                self._expect("}}")
            elif self._tokens[-1][1] in end_tags:
                break
            else:
                parsers = {
                    "if": self._if,
                    "for": self._for,
                    "set": self._set,
                    "generation": self._generation,
                }
                statements.append(parsers[self._expect(*parsers)]())
                self._expect("%}")
        return tuple(statements)

    def _body(self, *end_tags: str) -> tuple[Block, str]:
        self._expect("%}")
        return self.block(*end_tags), self._expect(*end_tags)

    def _if(self) -> If:
        test = self._expression()
        then, end_tag = self._body("elif", "else", "endif")
        if end_tag == "elif":
            return If(test, then, (self._if(),))
        return If(test, then, self._body("endif")[0] if end_tag == "else" else ())

    def _for(self) -> For:
        if self._loop_depth == MAX_LOOP_DEPTH:
            raise TemplateError(f"loops may be nested {MAX_LOOP_DEPTH} deep")
        name = self._name()
        self._expect("in")
        self._loop_depth += 1
        loop = For(name, self._expression(), self._body("endfor")[0])
        self._loop_depth -= 1
        return loop

    def _set(self) -> Assign:
        name = self._name()
        self._expect("=")
        return Assign(name, self._expression())

    def _generation(self) -> Generation:
        return Generation(self._body("endgeneration")[0])

    def _expression(self) -> Expression:
        value = self._either()
        if not self._accept("if"):
            return value
        test = self._either()
        return Conditional(
            test, value, self._expression() if self._accept("else") else Constant(None)
        )

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, None, self._either()) if self._accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), None) if self._accept("and") else left

    def _negation(self) -> Expression:
        return (
            Apply("not", (self._negation(),))
            if self._accept("not")
            else self._comparison()
        )

    def _comparison(self) -> Expression:
        left = self._sum()
        if self._accept("not"):
            return Apply("not", (Apply(self._expect("in"), (left, self._sum())),))
        operation = self._accept("==", "!=", "<", "<=", ">", ">=", "in")
        return Apply(operation, (left, self._sum())) if operation else left

    def _sum(self) -> Expression:
        return self._chain(self._remainder, "+", "-", "~")

    def _remainder(self) -> Expression:
        return self._chain(self._postfix, "%")

    def _chain(
        self, parse_operand: Callable[[], Expression], *operations: str
    ) -> Expression:
        left = parse_operand()
        while operation := self._accept(*operations):
            left = Apply(operation, (left, parse_operand()))
        return left

    def _postfix(self) -> Expression:
        value = self._atom()
        while symbol := self._accept(".", "[", "|"):
            if symbol == ".":
                value = Apply("[]", (value, Constant(self._name())))
            elif symbol == "[":
                value = Apply("[]", (value, self._expression()))
                self._expect("]")
            else:
                name = self._name()
                value = Apply(
                    f"|{name}", (value, *(self._list(")") if self._accept("(") else ()))
                )
        return value

    def _atom(self) -> Expression:
        if self._kind() == "literal":
            return Constant(ast.literal_eval(self._tokens.pop()[1]))
        if self._accept("-"):
            return Apply("-", (Constant(0), self._postfix()))
        if self._accept("["):
            return Apply("list", self._list("]"))
        if self._accept("("):
            value = self._expression()
            self._expect(")")
            return value
        name = self._name()
        return (
            Constant(KEYWORD_VALUES[name.lower()])
            if name.lower() in KEYWORD_VALUES
            else Name(name)
        )

    def _list(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self._accept(end_token):
            if items:
                self._expect(",")
            items.append(self._expression())
        return tuple(items)

    def _name(self) -> str:
        if self._kind() != "name":
            raise TemplateError(f"expected a name but found {self._tokens[-1][1]!r}")
        return self._tokens.pop()[1]

    def _kind(self) -> str:
        return self._tokens[-1][0]

    def _accept(self, *expected: str) -> str | None:
        kind, token = self._tokens[-1]
        return self._tokens.pop()[1] if kind != "text" and token in expected else None

    def _expect(self, *expected: str) -> str:
        if token := self._accept(*expected):
            return token
        raise TemplateError(
            f"expected {' or '.join(expected)} but found {self._tokens[-1][1]!r}"
        )
