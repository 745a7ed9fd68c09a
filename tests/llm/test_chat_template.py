"""Tests for the template compiler: rendering, constant folding and validation. All chat turns are synthetic."""

import pytest

from spindlebook.llm.chat_template import (
    Constant,
    Field,
    Loop,
    Output,
    TemplateError,
    Turn,
    compile_template,
    fold_constants,
    parse,
)

TURNS = [
    Turn("system", " s ", 0, True, False),
    Turn("user", "u", 1, False, False),
    Turn("assistant", "😀", 2, False, True),
]


def in_loop(body):
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            "{{ upper(m.role) + ':' + trim(m['content']) }};",
            "SYSTEM:s;USER:u;ASSISTANT:😀;",
        ),
        (
            "{% if loop.first %}a{% elif m.role == 'user' %}b{% else %}c{% endif %}",
            "abc",
        ),
        ("{{ loop.index0 + 1 }}{{ '' if loop.last else ', ' }}", "1, 2, 3"),
        (
            "{% if m.role in ['user', 'x'] or not loop.index0 % 2 and length(m.content) > 1 %}y{% endif %}",
            "yy",
        ),
        ("  {#- a comment -#}\n [ {{- m.content -}} ]", "[ s ][u][😀]"),
    ],
)
def test_renders_expressions_and_conditionals(body, expected):
    assert compile_template(in_loop(body)).render(TURNS) == (expected, [])


def test_generation_spans_use_code_point_offsets_and_parts_match_full_render():
    generation_block = "{% generation %}{% generation %}{{ m.content }}{% endgeneration %}.{% endgeneration %}"
    template = compile_template(
        "{{ begin }}" + in_loop(f"|{generation_block}") + "END", {"begin": "😀😀"}
    )
    assert template.render(TURNS) == (
        "😀😀| s .|u.|😀.END",
        [(3, 7), (8, 10), (11, 13)],
    )
    assert [template.render([turn])[0] for turn in TURNS] == [
        "😀😀| s .",
        "|u.",
        "|😀.END",
    ]


def test_constants_are_folded_and_dead_branches_removed():
    source = in_loop(
        "<{{ upper(tag) + '>' }}{% if 1 + 1 == limit %}{{ m.content }}{% else %}{{ m.role }}{% endif %}"
    )
    folded = fold_constants(
        parse(source + "{% if false %}never{% endif %}", {"tag": "b", "limit": 2})
    )
    assert repr(folded) == repr(
        (Loop((Output(Constant("<B>")), Output(Field("content")))),)
    )


@pytest.mark.parametrize(
    "source",
    [
        *map(
            in_loop,
            [
                "{{ m.__class__ }}",
                "{{ m.role.upper() }}",
                "{{ open('f') }}",
                "{{ m }}",
                "{{ 'a' * 9 }}",
            ],
        ),
        *map(
            in_loop,
            [
                "{{ [x for x in 'a'] }}",
                "{{ '%9d' % 1 }}",
                "{{ 1 + }}",
                "{{ m.role",
                "{% include 'x' %}",
            ],
        ),
        *map(in_loop, ["{% if true %}", "{% else %}", in_loop("")]),
        "{{ m.role }}" + in_loop(""),
        in_loop("") * 2,
        "no loop",
    ],
)
def test_unsupported_syntax_is_rejected_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source)
