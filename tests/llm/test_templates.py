"""Tests for template parsing, constant folding, rendering and sandboxing. All chat turns are synthetic."""

import pytest

from clicktide.llm.template_compiler import (
    NON_CONSTANT,
    compile_template,
    fold_constants,
)
from clicktide.llm.template_syntax import Constant, Name, Output, TemplateError, parse

MESSAGE = {"role": "user", "content": " hi "}


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ '<' + m.content | trim | upper + '>' }}", "<HI>"),
        ("{{ m['role'][0] ~ m.role[-1] ~ m.missing }}", "ur"),
        ("{{ 1 + 7 % 4 - 2 }} {{ m.role | length }}", "2 4"),
        (
            "{% if m.role == 'a' %}1{% elif m.role in ['b', 'user'] %}2{% else %}3{% endif %}",
            "2",
        ),
        ("{{ 'x' if m.role not in ['user'] else 'y' }}{{ 'z' if not m.role }}", "y"),
        (
            "{{ m.missing or 'fallback' }} {{ m.missing and 1 % m.missing }}{{ m.missing | default(3) }}",
            "fallback 3",
        ),
        ("{% set x = 'a' %}{% if m.role %}{% set x = 'b' %}{% endif %}{{ x }}", "b"),
        (
            "{% set x = 1 %}{% for n in [5, 6] %}{% set x = n %}{{ loop.index ~ x }}{% endfor %}{{ x }}",
            "15261",
        ),
        ("a  {#- note -#}  b \n{{- '}}' -}}\n c", "ab}}c"),
        ("{{ m['__class__'] }}{{ m.role.upper }}", ""),
    ],
)
def test_rendering(body, expected):
    assert (
        compile_template(wrap_in_message_loop(body), {})(MESSAGE, 0, True).text
        == expected
    )


def test_folds_constants_and_eliminates_dead_branches():
    tree = parse(
        "a{{ 'b' ~ 1 + 'c' }}{% if flag %}{{ x }}{% else %}{{ bos | upper }}{% endif %}{{ x }}"
    )
    assert fold_constants(tree, {"flag": False, "bos": "s", "x": NON_CONSTANT}) == (
        Output(Constant("ab1cS")),
        Output(Name("x")),
    )


def test_prefix_and_suffix_render_with_first_and_last_message():
    body = "{{ mark }}{% generation %}{{ loop.index }}{% generation %}!{% endgeneration %}{% endgeneration %}"
    render = compile_template(
        "{% set mark = '#' %}{{ bos }}" + wrap_in_message_loop(body) + "]", {"bos": "["}
    )
    outputs = [render(MESSAGE, index, index == 2) for index in range(3)]
    assert [output.text for output in outputs] == ["[#1!", "#2!", "#3!]"]
    assert [output.generated for output in outputs] == [[(2, 4)], [(1, 3)], [(1, 3)]]


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.role.upper() }}",
        "{{ open }}",
        "{{ m.role | eval }}",
        "{{ 'a' * 9 }}",
        "{{ '%9999999999s' % 1 }}",
        "{{ 1 % 0 }}",
        "{{ m }}",
        "{{ messages[0] }}",
        "{% import os %}",
        "{% if m %}",
        "{{ 1",
        "{# open",
        "{{ " + "(" * 2000 + " }}",
        "{% for a in [1] %}{% for b in [1] %}{% endfor %}{% endfor %}",
        "{% set x = 'abcdefgh' %}" + "{% set x = x ~ x %}" * 40,
        "{% set a = 1 %}{% set b = 1 %}"
        + "{% set a = [a, a] %}{% set b = [b, b] %}" * 60
        + "{{ a == b }}",
        "{% set key = m.role %}" + "{% set key = [key, key] %}" * 60 + "{{ m[key] }}",
        r"{{ '\x' }}",
    ],
    ids=lambda body: body[:30],
)
def test_rejects_invalid_or_unsafe_templates(body):
    with pytest.raises(TemplateError):
        compile_template(wrap_in_message_loop(body), {})(MESSAGE, 0, True)
