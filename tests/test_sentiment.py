"""Test each sentiment rule against titles with hand-computed scores."""

from math import sqrt

import pytest

from brinkwatch.operators.sentiment import with_full_sentiment, with_sentiment
from brinkwatch.plans import news
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import LANDING_SCHEMAS
from tests.support import (
    assert_same_rows,
    copy_landing_tables,
    append_landing_file,
    records,
    tuples,
)

LEXICON = [
    ("good", "word", 2.0),
    ("bad", "word", -2.0),
    ("faint", "word", 0.1),
    ("death", "word", -3.0),
    ("very", "booster", 0.0),
    ("slightly", "dampener", 0.0),
    ("not", "negation", 0.0),
    ("never", "negation", 0.0),
    ("without", "negation", 0.0),
    ("no", "word", -1.2),
    *((emoticon, "word", 1.5) for emoticon in ("^_^", "(:", ":-))", "\\o/")),
    (">:(", "emoticon", -3.0),
    ("📉", "emoticon", -1.0),
    ("in the red", "idiom", -1.7),
    ("in the red zone", "idiom", -1.1),
    ("anything but", "negation", 0.0),
    ("by far", "booster", 0.0),
]

# Expected valence sum for each title, before normalization to [-1, 1].
CORE_RULE_CASES = {
    None: 0,
    "": 0,
    "nothing known!!!": 0,
    "good bad!": 0,
    "(good),": 2,
    "GOOD": 2,
    "GOOD news": 2.733,
    "very bad": -2.293,
    "very much good": 2 + 0.293 * 0.95,
    "slightly a b good": 2 - 0.293 * 0.9,
    "very a b c good": 2,
    "not good": -1.48,
    "not very good": 2.293 * -0.74,
    "very not good": -1.48 - 0.293 * 0.95,
    "very slightly faint": 0.1 - 0.293 - 0.293 * 0.95,
    "good BUT bad but bad": 1 - 3 - 3,
    "bad!!!!!!": -2 - 4 * 0.292,
    "good?": 2,
    "good??": 2.36,
    "good????": 2.96,
    "filler " * 20_000 + "bad": -2,
}

FULL_RULE_CASES = {
    "kind of good": 2 - 0.293,
    "mankind of good": 2,
    "a Kiss\nof  death.": -1.5,
    "not the bomb": 3 * -0.74,
    "the bombardment": 0,
    "profit :) up": 2,
    "see:) here": 0,
    "wasn't good": -1.48,
    "wasn\N{RIGHT SINGLE QUOTATION MARK}t good": -1.48,
    "least good": -1.48,
    "at least good": 2,
    "never so good": 2.5,
    "without doubt good": 2,
    "VERY good": 2 + 0.293 + 0.733,
    "^_^ (: :-)) \\o/ >:(": 4 * 1.5 - 3,
    ";-) =)": 1 + 2,
    ":-D": 2.3,
    ":)!": 2 + 0.292,
    'said ":(".': -1.9,
    "sales📉📉": -2,
    "(in the red)": -1.7,
    "in the red zone": -1.1,
    "anything but good": -1.48,
    "by far good": 2.293,
    "no good": -1.48,
    "no": -1.2,
    "no real good": -1.2 - 1.48,
    "no faint or good": 0.1 * -0.74 - 1.48,
}


@pytest.mark.parametrize(
    "scorer, sums",
    [
        (with_sentiment, CORE_RULE_CASES),
        (with_full_sentiment, CORE_RULE_CASES | FULL_RULE_CASES),
    ],
)
def test_sentiment_rules_produce_expected_scores(spark, scorer, sums):
    titles = create_local_dataframe(
        spark, enumerate(sums), {"id": "int", "title": "string"}
    )
    scored = records(
        scorer(
            titles,
            create_local_dataframe(spark, LEXICON, LANDING_SCHEMAS["lexicon"]),
            ["id"],
        )
    )
    expected = {
        title: round(total / sqrt(total**2 + 15), 4) for title, total in sums.items()
    }
    assert {row["title"]: row["sentiment"] for row in scored} == expected


def test_lexicon_overrides_built_in_entries(spark):
    titles = create_local_dataframe(
        spark, [(1, ":)")], {"id": "int", "title": "string"}
    )
    lexicon = create_local_dataframe(
        spark, [(":)", "word", -1.0)], LANDING_SCHEMAS["lexicon"]
    )
    assert [
        row["sentiment"]
        for row in records(with_full_sentiment(titles, lexicon, ["id"]))
    ] == [-0.25]


def test_extra_entries_override_the_lexicon_for_informal_titles(spark, tmp_path):
    append_landing_file(
        tmp_path, "lexicon", [{"token": "meh", "kind": "word", "valence": 3.0}]
    )
    append_landing_file(
        tmp_path, "lexicon_extras", [{"token": "meh", "kind": "word", "valence": -1.0}]
    )
    append_landing_file(
        tmp_path,
        "informal_headlines",
        [{"headline_id": 1, "ticker": "A", "title": "meh"}] * 2,
    )
    assert tuples(
        news.informal_headline_sentiment(spark, tmp_path), "ticker", "sentiment"
    ) == [("A", -0.25)]


def test_full_and_core_rules_mostly_agree_on_ordinary_titles_with_same_lexicon(
    spark, small_dir, tmp_path
):
    copy_landing_tables(small_dir, tmp_path, "headlines", "lexicon")
    core_scores = news.headline_sentiment(spark, tmp_path)
    full_scores = news.headline_sentiment_full_rules(spark, tmp_path)
    assert_same_rows(full_scores, core_scores, tolerance=0.2)
    assert full_scores.exceptAll(core_scores).count() < 0.05 * core_scores.count()
