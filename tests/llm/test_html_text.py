"""Test that HTML-to-text rendering matches browser layout, even for malformed markup."""

import random
import re
import sys
from itertools import count

import pytest

from brinkwatch.llm.html_text import extract_text, render
from tests.llm.support import sort_rows, pages

LAYOUTS = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div><div>five</div>": "Title\n\none two\n\nthree\n\nfour\nfive",
    "in<b>line</b> <i> and </i> more<br>next<br><br>last": "inline and more\nnext\n\nlast",
    "a &amp; b&nbsp;&nbsp;c &#x41;&eacute; &bogus; 1 < 2": "a & b  c Aé &bogus; 1 < 2",
    "<pre>  keep\n    this</pre>not   this": "  keep\n    this\n\nnot this",
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>": "* a\n  * b\n  * c\n    d\n* e",
    "<ol start=9><li>a<li>b<li value=3>c<li hidden>x<li>d</ol>": "9. a\n10. b\n3. c\n4. d",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "<table><tr><th>Name<th>n<tr><td>x<td>100</table>": "Name  n\nx     100",
    "<table><caption>Cap</caption>stray<td>漢字<td>b<tr><td>c<td>d</table>": "Cap\nstray\n漢字  b\nc     d",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d</table>": "a  b  c\n   d",
    "<table><tr><td>a<br>bbb<td><table><tr><td>c<td>d</table></table>": "a    c  d\nbbb",
    f"<table><tr><td>{'x' * 300}<td>y<tr><td>a<td>b</table>": f"{'x' * 300}  y\n{'a':302}b",
    "<b><p>one</b> two</p></div></span>three</p>four": "one two\n\nthree\n\nfour",
    "<p title='a>b'>x</body></html>y<td>z": "xyz",
}
HIDDEN = (
    "<script>var p = '</p><p>no';</script>",
    "<style>p {color: red}</style><!-- <p>no --><?no?><![CDATA[no]]>",
    "<template><p>no<template>no</template>no</template>",
    "<div hidden><div>no</div>no</div>",
    "<SPAN STYLE='color: red; DISPLAY: None'>no</SPAN>",
    "<style>/* x */ .ad, #top {display: none}</style><i class='big ad'>no</i><i id=top>no</i>",
    "<p hidden>no<p></p><dialog>no</dialog><details>no</details>",
    "<svg><defs/><desc>no</desc></svg><noscript>no</noscript>",
)


@pytest.mark.parametrize(("html", "text"), LAYOUTS.items(), ids=range(len(LAYOUTS)))
def test_layout(html, text):
    assert render(html) == (None, text)


@pytest.mark.parametrize("html", HIDDEN)
def test_omits_hidden_content(html):
    assert render(f"{html}shown")[1] == "shown"


def test_renders_visible_content_of_partially_or_conditionally_hidden_elements():
    html = """<style>@media print {.a {display: none}}</style><div class=a>one</div>
        <div style="visibility: hidden">no <b style="visibility: visible">two</b></div>
        <details><summary>three</summary>no</details><details open>four</details>"""
    assert render(html)[1] == "one\ntwo\nthree\nfour"


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><tbody><td>", "<blockquote>"]
)
def test_deep_nesting_preserves_text(opening):
    assert render(f"{opening}x " * 3000)[1].count("x") == 3000


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<table><tr><td>"])
@pytest.mark.parametrize("depth", [126, 130, 20_000])
def test_nesting_depth_does_not_affect_visibility_or_table_alignment(opening, depth):
    inner_html = "<div hidden><p>HIDDEN</p></div><table><tr><td>name<td>n<tr><td>x<td>100</table>"
    assert render(opening * depth + inner_html)[1] == "name  n\nx     100"


SCALING_CASES = {
    "rules by ancestor": lambda n: f"<style>.c{n} span {{display: none}}</style><p class=c{n}>a<span>b</span>",
    "rules by descendant": lambda n: f"<style>div .c{n} {{display: none}}</style><div>a<b class=c{n}>b</b></div>",
    "rules by two classes": lambda n: f"<style>.a.c{n} {{display: none}}</style><b class='a c{n}'>b</b>",
    "deep with rules": lambda n: "<style>div b {display: none}</style><div>a<b>b</b>",
    "misnested": lambda n: (
        "<b>" if n % 3 == 0 else "<div>x" if n % 3 == 1 else "</i></li><img/>"
    ),
    "nested lists": lambda n: "<ul><li>x",
    "nested tables": lambda n: "<table><td>x<td>",
    "tall cells": lambda n: "<table>" * (n == 0) + "<tr><td rowspan=0>x",
}


@pytest.mark.parametrize("kind", SCALING_CASES)
def test_rendering_scales_linearly_with_page_size(kind):
    def count_trace_events(n_fragments):
        source = "".join(map(SCALING_CASES[kind], range(n_fragments)))
        event_counter = count()

        def trace(*_):
            next(event_counter)
            return trace

        previous_trace = sys.gettrace()
        sys.settrace(trace)
        try:
            render(source)
        finally:
            sys.settrace(previous_trace)
        return next(event_counter)

    assert count_trace_events(800) < 2.2 * count_trace_events(400)


def test_malformed_html_preserves_all_words():
    rng = random.Random(1)
    tags = "p div b a ul ol li table tr td th tbody caption h1 h2 pre br dl dd select option button".split()
    for _ in range(300):
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{word_id} "
            for word_id in range(60)
        )
        assert sorted(map(int, re.findall(r"w(\d+)", render(html)[1]))) == list(
            range(60)
        ), html


def test_extract_text_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (None, None, ""),
        (2, "u", "<title>A &amp;\n B</title>x<a href='"),
    ]
    rows += [(3, "u", "&#" + "1" * 9000)] + [(4, "u", "<p>long" * 100_000)] * 2
    expected = [(1, None, ""), (None, None, ""), (2, "A & B", "x"), (3, None, "\ufffd")]
    expected += [(4, None, "\n\n".join(["long"] * 100_000))] * 2
    assert sort_rows(extract_text(pages(spark, rows)).collect()) == sort_rows(expected)
