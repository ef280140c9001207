"""Compile a chat template's AST into Python closures, with constant folding.

Templates are sandboxed by construction. Values are strings, integers, lists and mappings; lookups read keys,
never attributes; and a template can only invoke ``OPERATIONS``. No source text is passed to ``eval``.
"""

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from clicktide.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Conditional,
    Constant,
    Expression,
    For,
    Generation,
    If,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)

# Guard against exponential growth from repeatedly doubling a value. Output length itself is not limited.
MAX_JOINED_CHARS = 2**26
MAX_LIST_ITEMS = 256

# Constant-folding sentinel for a variable whose value is only known at render time.
NON_CONSTANT = object()


def _to_text(value: object) -> str:
    if isinstance(value, tuple | dict):
        raise TypeError("a list or mapping is not text")
    return "" if value is None else str(value)


def _concat(left: object, right: object) -> str:
    left, right = _to_text(left), _to_text(right)
    if len(left) + len(right) > MAX_JOINED_CHARS:
        raise TemplateError(
            f"a joined value exceeds {MAX_JOINED_CHARS} characters; print its parts one by one"
        )
    return left + right


def _add(left: object, right: object) -> object:
    return (
        _concat(left, right) if isinstance(left, str) else operator.index(left) + right
    )


def _list(*items: object) -> tuple:
    all_items = list(items)
    for item in all_items:
        if len(all_items) > MAX_LIST_ITEMS:
            raise TemplateError(
                f"a list exceeds {MAX_LIST_ITEMS} items, counting those of the lists within it"
            )
        if isinstance(item, tuple):
            all_items += item
    return items


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    in_bounds = (
        isinstance(container, tuple | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_bounds else None


OPERATIONS: dict[str, Callable] = {
    "[]": _get_item,
    "list": _list,
    "~": _concat,
    "+": _add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "|trim": lambda value: _to_text(value).strip(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": len,
    "|default": lambda value, fallback: fallback if value is None else value,
}


@dataclass
class Rendering:
    """Rendered text and the character spans produced inside ``generation`` tags."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.parts)


Renderer = Callable[[dict, Rendering], None]


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[[dict, int, bool], Rendering]:
    """Compile a template into a ``render(message, index, is_last)`` function, where ``index`` is zero-based.

    The template must contain one top-level loop over ``messages`` and no other reference to that name. The prefix
    before the loop is rendered with the first message and the suffix after it with the last, so the messages of a
    conversation can be rendered on different executors and then concatenated.
    """
    tree = fold_constants(parse(source), {**constants, "messages": NON_CONSTANT})
    loop_indices = [
        i
        for i, node in enumerate(tree)
        if isinstance(node, For) and node.items == Name("messages")
    ]
    if len(loop_indices) != 1 or _count_references(tree, "messages") != 1:
        raise TemplateError(
            "a template must use messages exactly once, in a loop at its top level"
        )
    loop = tree[loop_indices[0]]
    prefix = _block(tree[: loop_indices[0]])
    body = _block(loop.body)
    suffix = _block(tree[loop_indices[0] + 1 :])

    def render(message: dict, index: int, is_last: bool) -> Rendering:
        scope, out = dict(constants), Rendering()
        # Always run the prefix, because later messages also need the variables it sets.
        prefix(scope, out if index == 0 else Rendering())
        body(_loop_scope(scope, loop.name, message, index, is_last), out)
        if is_last:
            suffix(scope, out)
        return out

    return render


def fold_constants(block: Block, bindings: dict[str, object]) -> Block:
    """Evaluate constant expressions using ``bindings``, eliminate dead branches and merge adjacent text.

    ``bindings`` is updated in place with the block's assignments. An unbound name raises ``TemplateError``.
    """
    folded: list[Statement] = []
    for node in (
        node for statement in block for node in _fold_statement(statement, bindings)
    ):
        match folded[-1:], node:
            case _, Output(Constant(None | "")):
                pass
            case [Output(Constant(previous))], Output(Constant(current)):
                folded[-1] = Output(Constant(_apply("~", previous, current)))
            case _:
                folded.append(node)
    return tuple(folded)


def _fold_statement(node: Statement, bindings: dict[str, object]) -> Block:
    match node:
        case Output(value):
            return (Output(_fold_expression(value, bindings)),)
        case Assign(name, value):
            value = _fold_expression(value, bindings)
            bindings[name] = (
                value.value if isinstance(value, Constant) else NON_CONSTANT
            )
            return (Assign(name, value),)
        case Generation(body):
            return (Generation(fold_constants(body, bindings)),)
        case For(name, items, body):
            return (
                For(
                    name,
                    _fold_expression(items, bindings),
                    fold_constants(
                        body, {**bindings, name: NON_CONSTANT, "loop": NON_CONSTANT}
                    ),
                ),
            )
        case If(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, bindings)
            then_bindings = dict(bindings)
            else_bindings = dict(bindings)
            node = If(
                test,
                fold_constants(then, then_bindings),
                fold_constants(otherwise, else_bindings),
            )
            for name in then_bindings | else_bindings:
                value = then_bindings.get(name, NON_CONSTANT)
                bindings[name] = (
                    value
                    if value is else_bindings.get(name, NON_CONSTANT)
                    else NON_CONSTANT
                )
            return (node,)


def _fold_expression(
    node: Expression | None, bindings: Mapping[str, object]
) -> Expression | None:
    match node:
        case Name(name):
            if name not in bindings:
                raise TemplateError(f"unknown name {name!r}")
            return node if bindings[name] is NON_CONSTANT else Constant(bindings[name])
        case Apply(operation, operands):
            if operation not in OPERATIONS:
                raise TemplateError(f"unknown filter {operation[1:]!r}")
            operands = tuple(
                _fold_expression(operand, bindings) for operand in operands
            )
            if all(isinstance(operand, Constant) for operand in operands):
                return Constant(
                    _apply(operation, *(operand.value for operand in operands))
                )
            return Apply(operation, operands)
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, bindings)
            if isinstance(test, Constant):
                return (
                    _fold_expression(then if test.value else otherwise, bindings)
                    or test
                )
            return Conditional(
                test,
                _fold_expression(then, bindings),
                _fold_expression(otherwise, bindings),
            )
    return node


def _count_references(node: object, name: str) -> int:
    if isinstance(node, Name | Constant | str | None):
        return int(node == Name(name))
    return sum(
        _count_references(child, name)
        for child in (node if isinstance(node, tuple) else vars(node).values())
    )


def _apply(operation: str, *values: object) -> object:
    try:
        return OPERATIONS[operation](*values)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"cannot apply {operation}: {error}") from error


def _loop_scope(
    scope: dict, name: str, item: object, index: int, is_last: bool
) -> dict:
    return {
        **scope,
        name: item,
        "loop": {
            "index0": index,
            "index": index + 1,
            "first": index == 0,
            "last": is_last,
        },
    }


def _block(block: Block) -> Renderer:
    compilers = {
        Output: _compile_output,
        Assign: _compile_assign,
        If: _compile_if,
        For: _compile_for,
        Generation: _generation,
    }
    renderers = [compilers[type(node)](node) for node in block]

    def render(scope: dict, out: Rendering) -> None:
        for renderer in renderers:
            renderer(scope, out)

    return render


def _compile_output(node: Output) -> Renderer:
    evaluate = _expression(node.value)

    def render(scope: dict, out: Rendering) -> None:
        text = evaluate(scope)
        out.parts.append(text if isinstance(text, str) else _apply("~", text, ""))
        out.length += len(out.parts[-1])

    return render


def _compile_assign(node: Assign) -> Renderer:
    evaluate = _expression(node.value)
    return lambda scope, out: scope.update({node.name: evaluate(scope)})


def _compile_if(node: If) -> Renderer:
    test = _expression(node.test)
    then = _block(node.then)
    otherwise = _block(node.otherwise)
    return lambda scope, out: (then if test(scope) else otherwise)(scope, out)


def _compile_for(node: For) -> Renderer:
    items = _expression(node.items)
    body = _block(node.body)

    def render(scope: dict, out: Rendering) -> None:
        values = items(scope)
        if not isinstance(values, tuple):
            raise TemplateError("only lists can be looped over")
        for index, item in enumerate(values):
            body(
                _loop_scope(scope, node.name, item, index, index == len(values) - 1),
                out,
            )

    return render


def _generation(node: Generation) -> Renderer:
    body = _block(node.body)

    def render(scope: dict, out: Rendering) -> None:
        start, span_count = out.length, len(out.generated)
        body(scope, out)
        out.generated[span_count:] = [(start, out.length)]

    return render


def _expression(node: Expression) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Apply(operation, operands):
            evaluators = [_expression(operand) for operand in operands]
            return lambda scope: _apply(
                operation, *[evaluate(scope) for evaluate in evaluators]
            )
        case Conditional():
            test, then, otherwise = (
                child and _expression(child)
                for child in (node.test, node.then, node.otherwise)
            )

            def evaluate_conditional(scope: dict) -> object:
                test_value = test(scope)
                branch = then if test_value else otherwise
                return branch(scope) if branch else test_value

            return evaluate_conditional
