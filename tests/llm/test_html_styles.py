"""Test that CSS rules hide exactly the text that a browser would hide."""

import random
import re
from itertools import count

import pytest

from brinkwatch.llm.html_text import render

CASES = {
    "two classes": (
        ".tab{display:none} .tab.on{display:block}",
        "<p class='on tab'>yes<p class=tab>no",
    ),
    "later rule": (
        ".a{display:none} .b{display:block}",
        "<p class='b a'>yes<p class=a>no",
    ),
    "id before classes": (
        "#x{display:block} p.a.b{display:none}",
        "<p id=x class='a b'>yes<p class='a b'>no",
    ),
    "inline before id": ("#x{display:none}", "<p id=x style='display:block'>yes"),
    "important": (
        ".a{display:none !important} .a{display:block}",
        "yes<p class=a style='display:block'>no",
    ),
    "ancestor": (
        "b{display:none} .open b{display:inline}",
        "<p class=open><i><b>yes</b></i><p><b>no</b>",
    ),
    "parent": ("body > P>b{display:none}", "<p><i><b>yes</b></i><b>no</b>"),
    "outer parent": (
        ".a > i b{display:none}",
        "<p class=a><i><i><b>no</b></i></i><b>yes</b>",
    ),
    "any element": (".a *{visibility:hidden}", "<p class=a>yes<b>no</b>"),
    "case of classes": (".Gone{display:none}", "<p class=gone>yes<p class=Gone>no"),
    "conditions": (
        "p:hover, a:not(i, p, u), b{display:none} @media print{p{display:none}}",
        "<p>yes<b>no</b>",
    ),
    "broken sheet": ("}} > p, p >, ..a, {display:none} p{", "<p>yes"),
    "repeated rules": ("b{display:none}" * 5000, "yes" + "<b>no</b>" * 5000),
}


@pytest.mark.parametrize("case", CASES)
def test_css_cascade_determines_visibility(case):
    stylesheet, body = CASES[case]
    assert render(f"<style>{stylesheet}</style>{body}") == (None, "yes")


def test_applies_only_screen_stylesheets():
    hide_rule = "p{display:none}</style>"
    assert render(
        f"<style media=print>{hide_rule}<template><style>{hide_rule}</template><p>yes"
    ) == (None, "yes")
    assert render(f"<style media='print, Screen'>{hide_rule}<p>no") == (None, "")


def test_svg_title_is_not_used_as_page_title():
    assert render("<svg><title>icon</title></svg><title>Page</title>text") == (
        "Page",
        "text",
    )


@pytest.mark.parametrize(
    "source, text",
    [
        ("<body hidden>no", ""),
        ("<html style='display: none'><p>no", ""),
        ("<style>.js .m {display: none}</style><body class=js>yes<p class=m>no", "yes"),
        (
            "<style>html.a > #b i {display: none}</style>yes<i>no</i><html class=a><body id=b><body id=c>",
            "yes",
        ),
        ("<template><body hidden></template>yes", "yes"),
    ],
)
def test_html_and_body_attributes_affect_visibility(source, text):
    assert render(source)[1] == text


def fits(steps, element_path):
    *ancestor_steps, (is_child, simple_selectors) = steps
    prefix_lengths = [len(element_path) - 1] if is_child else range(len(element_path))
    return (
        bool(element_path)
        and set(simple_selectors) <= element_path[-1]
        and (
            not ancestor_steps
            or any(fits(ancestor_steps, element_path[:n]) for n in prefix_lengths)
        )
    )


def random_page(rng):
    """Return HTML with random CSS rules and nesting, and its visible words according to brute-force rule matching."""
    tags = ["div", "span", "section"]
    classes = [".a", ".b", ".c"]
    word_ids = count()
    declarations = [
        ("display", "none"),
        ("display", "block"),
        ("visibility", "hidden"),
        ("visibility", "visible"),
    ]

    def make_selector_step():
        return rng.random() < 0.3, rng.sample(tags, rng.randint(0, 1)) + rng.sample(
            classes, rng.randint(1, 2)
        )

    def build_subtree(element_path, displayed, visible):
        markup, words = f" w{(word_id := next(word_ids))} ", [f"w{word_id}"] * (
            displayed and visible
        )
        for _ in range(rng.randint(1, 2) if len(element_path) < 7 else 0):
            tag = rng.choice(tags)
            child_classes = rng.sample(classes, rng.randint(0, 2))
            child_path = [*element_path, {tag, *child_classes}]
            style = dict(
                declaration
                for steps, declaration in sorted_rules
                if fits(steps, child_path)
            )
            child_visible = {"hidden": False, "visible": True}.get(
                style.get("visibility"), visible
            )
            child_markup, child_words = build_subtree(
                child_path, displayed and style.get("display") != "none", child_visible
            )
            markup += f"<{tag} class='{''.join(child_classes).replace('.', ' ')}'>{child_markup}</{tag}>"
            words += child_words
        return markup, words

    def get_specificity(rule):
        parts = [part for _, simple_selectors in rule[0] for part in simple_selectors]
        return sum(part in classes for part in parts), len(parts)

    rules = [
        (
            [make_selector_step() for _ in range(rng.randint(1, 3))],
            rng.choice(declarations),
        )
        for _ in range(8)
    ]
    sorted_rules = sorted(rules, key=get_specificity)
    stylesheet = ""
    for steps, (name, value) in rules:
        selector = "".join(
            (">" if is_child else " ") + "".join(simple_selectors)
            for is_child, simple_selectors in steps
        )
        stylesheet += f"{selector[1:]} {{{name}: {value}}}"
    markup, words = build_subtree([], True, True)
    return f"<style>{stylesheet}</style>{markup}", words


def test_visibility_matches_brute_force_on_random_pages():
    for seed in range(300):
        source, expected_words = random_page(random.Random(seed))
        assert re.findall(r"w\d+", render(source)[1]) == expected_words, source
