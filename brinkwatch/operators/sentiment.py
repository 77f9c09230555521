"""Lexicon- and rule-based sentiment scoring for titles, following VADER (Hutto and Gilbert, ICWSM 2014).

Titles are exploded into one row per token, with neighbouring tokens as columns. Lexicon joins look up each word's
valence and preceding modifiers, and the results are summed per title. All steps run in the JVM, without Python UDFs.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs, literal
from brinkwatch.functions.text import is_uppercase, tokens
from brinkwatch.operators.joins import with_join_hint
from brinkwatch.runtime import checkpointed, create_local_dataframe
from brinkwatch.schemas import LANDING_SCHEMAS

# Published VADER rule weights.
CAPITALS_BOOST = 0.733
DEGREE_SHIFT = 0.293
DISTANCE_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST_FACTOR = 0.5
AFTER_CONTRAST_FACTOR = 1.5
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_BOOSTS = (0.0, 0.0, 0.36, 0.54, 0.96)
NORMALIZATION_ALPHA = 15
NEVER_SO_FACTOR = 1.25

# Phrases whose valence overrides that of their individual words.
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "to die for": 3.0,
    "yeah right": -2.0,
}

# Phrases treated as a single degree modifier, and phrases that contain a negation word but do not negate.
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
NEUTRAL_PHRASES = (
    "at least",
    "no doubt",
    "very least",
    "without a doubt",
    "without doubt",
)

# Fallback valences for common emoticons missing from the lexicon.
EMOTICONS = {
    ":)": 2.0,
    ":-)": 1.3,
    ":d": 2.3,
    ":-d": 2.3,
    ";)": 0.9,
    ";-)": 1.0,
    "=)": 2.0,
    "<3": 1.9,
    ":(": -1.9,
    ":-(": -1.5,
    ":/": -1.4,
    ":'(": -2.2,
}

_LOOKBACK_OFFSETS = range(1, len(DISTANCE_DECAY) + 1)


def _count_occurrences(char: str) -> str:
    return f"(octet_length(title) - octet_length(replace(title, '{char}', '')))"


def _explode_tokens(
    titles: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode ``tokens``, keeping one row for empty titles. Only a title's first row holds ``passthrough_cols``."""
    question_boosts = f"array({', '.join(map(literal, QUESTION_BOOSTS))})"
    emphasis = (
        f"least({_count_occurrences('!')}, {MAX_EXCLAMATIONS}) * {literal(EXCLAMATION_BOOST)}"
        f" + {question_boosts}[least({_count_occurrences('?')}, {len(QUESTION_BOOSTS) - 1})]"
    )
    contrast = f"""CASE
        WHEN contrast_pos < 0 OR pos = contrast_pos THEN 1D
        WHEN pos < contrast_pos THEN {literal(BEFORE_CONTRAST_FACTOR)}
        ELSE {literal(AFTER_CONTRAST_FACTOR)} END"""
    return (
        titles.selectExpr("*", "transform(tokens, t -> lower(t)) AS words")
        .selectExpr(
            "*",
            f"exists(tokens, t -> NOT {is_uppercase('t')}) AS mixed_case",
            "array_position(words, 'but') - 1 AS contrast_pos",
            f"{emphasis} AS emphasis",
        )
        .selectExpr("*", "posexplode_outer(words) AS (pos, word)")
        .selectExpr(
            *keys,
            *(
                f"IF(pos > 0, NULL, {column}) AS {column}"
                for column in passthrough_cols
            ),
            "coalesce(pos, 0) = 0 AS is_first",
            "emphasis",
            f"{contrast} AS contrast",
            "mixed_case",
            "word",
            "get(tokens, pos) AS token",
            "get(words, pos + 1) AS next_word",
            *(f"get(words, pos - {back}) AS word_{back}" for back in _LOOKBACK_OFFSETS),
            *(
                f"get(tokens, pos - {back}) AS token_{back}"
                for back in _LOOKBACK_OFFSETS
            ),
        )
    )


def _with_lexicon(token_rows: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Keep words with a ``valence`` plus each title's first row, and look up the ``kind`` of the preceding tokens."""
    words = lexicon.where("kind = 'word'").selectExpr("token AS word", "valence")
    modifiers = lexicon.where("kind != 'word'").selectExpr("token", "kind")
    joined = token_rows.join(words, "word", "left").where(
        "valence IS NOT NULL OR is_first"
    )
    for back in _LOOKBACK_OFFSETS:
        joined = joined.join(
            modifiers.toDF(f"word_{back}", f"kind_{back}"), f"word_{back}", "left"
        )
    return joined


def _all_caps_boost(token_col: str) -> str:
    return (
        f"IF(mixed_case AND {is_uppercase(token_col)}, {literal(CAPITALS_BOOST)}, 0D)"
    )


def _core_modifier(back: int) -> tuple[str, str]:
    """Return SQL for the valence multiplier and magnitude shift applied by the token ``back`` positions earlier."""
    factor = f"IF(kind_{back} = 'negation', {literal(NEGATION_FACTOR)}, 1D)"
    return factor, literal(DEGREE_SHIFT)


def _full_modifier(back: int) -> tuple[str, str]:
    """Like ``_core_modifier``, but also handle contractions, "no", "least", "never so" and all-caps modifiers."""
    has_intensifier = " OR ".join(
        [f"word_{offset} IN ('so', 'this')" for offset in range(1, back)] or ["false"]
    )
    in_negation_scope = (
        "true" if back <= 2 else "word_1 IN ('or', 'nor') AND NOT kind_1 <=> 'negation'"
    )
    factor = rf"""CASE
        WHEN word_{back} = 'no' AND {in_negation_scope} THEN {literal(NEGATION_FACTOR)}
        WHEN word_{back} = 'never' AND ({has_intensifier}) THEN {literal(NEVER_SO_FACTOR)}
        WHEN kind_{back} = 'negation' OR word_{back} RLIKE r'n[\x27\u2019]t\z' OR ({back} = 1 AND word_1 = 'least')
        THEN {literal(NEGATION_FACTOR)}
        ELSE 1D END"""
    return factor, f"({literal(DEGREE_SHIFT)} + {_all_caps_boost(f'token_{back}')})"


def _with_no_as_negation(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Null out the valence of "no" when it precedes a scored word, so that it acts only as a negation."""
    scored_words = lexicon.where("kind = 'word'").selectExpr(
        "token AS next_word", "true AS before_scored"
    )
    flagged = words.join(scored_words, "next_word", "left")
    return flagged.withColumn(
        "valence", F.expr("IF(word = 'no' AND before_scored, NULL, valence)")
    )


def _score_titles(
    titles: DataFrame, lexicon: DataFrame, keys: Sequence[str], full_rules: bool
) -> DataFrame:
    output_cols = [column for column in titles.columns if column != "tokens"]
    passthrough_cols = [column for column in output_cols if column not in keys]
    lexicon = with_join_hint(lexicon)
    words = _with_lexicon(_explode_tokens(titles, keys, passthrough_cols), lexicon)
    if full_rules:
        words = _with_no_as_negation(words, lexicon)
    modifiers = map(_full_modifier if full_rules else _core_modifier, _LOOKBACK_OFFSETS)
    words = words.withColumn(
        "valence", F.expr(f"valence + {_all_caps_boost('token')} * sign(valence)")
    )
    for back, decay, (factor, shift) in zip(
        _LOOKBACK_OFFSETS, DISTANCE_DECAY, modifiers
    ):
        direction = (
            f"CASE kind_{back} WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END"
        )
        adjusted_valence = f"valence * {factor} + {shift} * {literal(decay)} * sign(valence) * {direction}"
        words = words.withColumn("valence", F.expr(adjusted_valence))

    totals = words.groupBy(*keys).agg(
        *exprs(
            "sum(valence * contrast) AS total",
            *(
                f"max({column}) AS {column}"
                for column in ["emphasis", *passthrough_cols]
            ),
        )
    )
    raw_score = "(total + sign(total) * emphasis)"
    score = f"round({raw_score} / sqrt({raw_score} * {raw_score} + {NORMALIZATION_ALPHA}), 4)"
    return totals.selectExpr(
        *output_cols, f"IF(abs(total) >= 1e-9, {score}, 0D) AS sentiment"
    )


def with_sentiment(
    titles: DataFrame, lexicon: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``sentiment`` score in [-1, 1] for each ``title``. ``keys`` must uniquely identify a row.

    Each word starts with its lexicon valence. It is boosted if written in all caps in a mixed-case title, then adjusted
    by degree modifiers and negations in the previous three tokens. "But" halves the weight of the words before it and
    increases the weight of those after it. Exclamation and question marks amplify the total.
    """
    tokenized = titles.selectExpr("*", f"{tokens('title')} AS tokens")
    return _score_titles(tokenized, lexicon, keys, full_rules=False)


def _build_full_lexicon(lexicon: DataFrame, extras: DataFrame | None) -> DataFrame:
    """Merge ``extras``, ``lexicon`` and the built-in entries by token, in that order of precedence.

    Idioms and emoticons are relabelled as words, so all scored entries have the same ``kind``.
    """
    builtin_entries = [
        *((text, "word", valence) for text, valence in (IDIOMS | EMOTICONS).items()),
        *((text, "dampener", 0.0) for text in DAMPENING_PHRASES),
        *((text, "neutral", 0.0) for text in NEUTRAL_PHRASES),
    ]
    merged = create_local_dataframe(
        lexicon.sparkSession, builtin_entries, LANDING_SCHEMAS["lexicon"]
    )
    for overrides in (lexicon,) if extras is None else (lexicon, extras):
        merged = overrides.unionByName(merged.join(overrides, "token", "anti"))
    return checkpointed(merged.replace(["idiom", "emoticon"], "word", "kind"))


def _build_token_pattern(lexicon: DataFrame) -> str:
    """Build a tokenizer regex that preserves lexicon entries with spaces or leading or trailing punctuation.

    Longer entries match first. Phrases may be surrounded by any punctuation; emoticons may only be quoted or followed
    by sentence punctuation.
    """
    special_tokens = (
        lexicon.where(r"token RLIKE r' |^\p{Punct}|\p{Punct}\z'")
        .selectExpr("collect_list(token)")
        .first()[0]
    )
    special_tokens.sort(key=len, reverse=True)
    phrases = "|".join(re.escape(entry) for entry in special_tokens if " " in entry)
    emoticons = "|".join(
        re.escape(entry) for entry in special_tokens if " " not in entry
    )
    emoticon_pattern = rf"""(?<![^\s"'])(?:{emoticons})(?=["'.,;!?]*+(?!\S))"""
    phrase_pattern = rf"(?:{phrases})(?=\p{{Punct}}*+(?!\S))"
    return rf"(?iu){emoticon_pattern}|{phrase_pattern}|[^\s\p{{Punct}}](?:\S*[^\s\p{{Punct}}])?"


def with_full_sentiment(
    titles: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str],
    extras: DataFrame | None = None,
) -> DataFrame:
    """Like ``with_sentiment``, but also handle idioms, degree phrases, emoticons and special cases of negation.

    Each phrase and emoticon in ``extras``, ``lexicon`` or the built-in lists becomes a single token. Emoji are separate
    tokens even when adjacent to a word. Titles that trigger none of the additional rules get the same score as from
    ``with_sentiment``.
    """
    lexicon = _build_full_lexicon(lexicon, extras)
    emoji_padded = r"regexp_replace(replace(coalesce(title, ''), '’', '\''), r'[\x{1F300}-\x{1FAFF}]', ' $0 ')"
    normalized = rf"regexp_replace({emoji_padded}, r'\s+', ' ')"
    tokenized = titles.selectExpr(
        "*",
        f"regexp_extract_all({normalized}, {literal(_build_token_pattern(lexicon))}, 0) AS tokens",
    )
    return _score_titles(tokenized, lexicon, keys, full_rules=True)
