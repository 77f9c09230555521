"""Test that list markers, table sections, form controls and preformatted text render as they do in a browser."""

import pytest

from brinkwatch.llm.html_tables import PAGE_WIDTH
from brinkwatch.llm.html_text import render
from tests.llm.support import make_prose


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "<ol reversed><li>bronze<li>silver<li>gold</ol>",
            "3. bronze\n2. silver\n1. gold",
        ),
        ("<ol reversed start=1 type=a><li>x<li>y</ol>", "a. x\n0. y"),
        ("<ol type=A start=26><li>x<li>y<li value=703>z</ol>", "Z. x\nAA. y\nAAA. z"),
        (
            "<ol type=i start=4><li>x<li type=I value=1994>y<li value=4000>z</ol>",
            "iv. x\nMCMXCIV. y\n4000. z",
        ),
        ("<ol><li>x<ol type=a><li>y</ol><li>z</ol>", "1. x\n   a. y\n2. z"),
    ],
)
def test_ordered_list_numbering_respects_attributes(source, text):
    assert render(source)[1] == text


def test_renders_table_header_first_and_footer_last():
    source = "<table><tfoot><tr><td>sum<td>3<tbody><tr><td>a<td>1<tr><td>b<td>2<thead><tr><th>name<th>n</table>"
    assert render(source)[1] == "name  n\na     1\nb     2\nsum   3"


def test_rowspan_zero_extends_to_end_of_row_group():
    source = "<table><tbody><tr><td rowspan=0>all<td>1<tr><td>2<tr><td>3<tbody><tr><td>new<td>4</table>"
    assert render(source)[1] == "all  1\n     2\n     3\nnew  4"


def test_renders_input_values_except_hidden_and_password():
    hidden_inputs = "<input type=hidden value=state><input type=PASSWORD value=dots><input hidden value=gone>"
    source = f"Name<input placeholder='your name'>{hidden_inputs}<input type=submit value='Save &amp; go'>"
    assert render(source)[1] == "Name your name Save & go"


def test_strips_only_leading_newline_from_preformatted_text():
    assert render("<p>before<pre>\n  code\n\nend</pre>")[1] == "before\n\n  code\n\nend"


def to_html_table(rows):
    return f"<table>{''.join('<tr><td>' + '<td>'.join(row) for row in rows)}</table>"


def test_wide_table_wraps_within_columns_and_separates_rows():
    rows = [
        [f"row{i}", make_prose(i, 60).upper(), make_prose(i + 9, 90)] for i in range(3)
    ]
    rendered_rows = [
        block.split("\n") for block in render(to_html_table(rows))[1].split("\n\n")
    ]
    assert max(len(line) for lines in rendered_rows for line in lines) <= PAGE_WIDTH
    col_slices = (
        slice(0, 6),
        slice(6, last_col_start := rendered_rows[0][0].rindex("  ") + 2),
        slice(last_col_start, None),
    )
    actual = [
        [
            " ".join(line[col_slice] for line in lines).split()
            for col_slice in col_slices
        ]
        for lines in rendered_rows
    ]
    assert actual == [[cell.split() for cell in row] for row in rows]


def test_preserves_alignment_with_many_columns_and_large_colspan():
    cells = "".join(f"<td>{i}" for i in range(160))
    first_line, second_line = render(
        f"<table><tr>{cells}<tr><td colspan=150>a<td>b</table>"
    )[1].split("\n")
    assert second_line.index("b") == first_line.index("150")


def test_wrapping_preserves_nested_table_and_blockquote_indent():
    nested_table = to_html_table([["a b c d e f g h i j", "k"], ["l", "m"]])
    lines = render(
        to_html_table([[nested_table, f"<blockquote>{make_prose(1, 100)}"]])
    )[1].split("\n")
    assert [line[:26] for line in lines[:3]] == [
        "a b c d e f g h i j  k    ",
        f"{'l':21}m    ",
        " " * 26,
    ]
