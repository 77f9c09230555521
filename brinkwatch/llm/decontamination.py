"""Find benchmark passages in documents with a prefix-filtered set join, using only DataFrame operations.

Benchmark items are split into sliding windows, each represented as a set of word shingles with their offsets. If a
document span must contain ``k`` of a window's ``n`` shingles, it contains one of any ``n - k + 1`` of them (Chaudhuri
et al., 2006). Only that prefix is indexed, using the shingles that are rarest in the corpus, so common phrases generate
no candidates. Candidates that pass the length and position filters are verified against the actual words.

Documents are never shuffled: the scan emits only the positions that pass a fixed-size Bloom filter.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import array, exprs
from brinkwatch.llm.tables import join_on_row_key, row_key, to_valid_utf8
from brinkwatch.operators.joins import lookup_join
from brinkwatch.runtime import written

# Java's regex engine uses a lookup table for individually listed characters, but tests ranges sequentially.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(0x80) if not chr(code).isalnum())
    + "]+"
)

# The Bloom filter is a bitmap of shingle hashes with at most this many 64-bit rows, regardless of benchmark size.
_BLOOM_FILTER_SLOTS = 1 << 20
_BLOOM_SLOT_EXPR = f"pmod(shiftright(shingle, 6), {_BLOOM_FILTER_SLOTS}) AS slot"
_BLOOM_BIT_EXPR = "shiftleft(1L, int(shingle & 63))"

# Number of words covered by the union of a document's sorted spans (``stretches``).
_COVERED_WORDS_EXPR = """
    aggregate(stretches, struct(0L AS words, 0 AS until), (seen, next) -> struct(
        seen.words + greatest(0, next.end - greatest(next.start, seen.until)) AS words,
        greatest(seen.until, next.end) AS until
    )).words
"""


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine when a document counts as contaminated by benchmark text.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches a document span
    of equal length that has at least a ``containment`` fraction of its shingles at the same offsets; 1 requires an
    exact match. A document is contaminated if matches cover at least one word in ``words_per_hit``.
    """

    window: int = 13
    shingle: int = 3
    containment: float = 1.0
    words_per_hit: int = 20

    def __post_init__(self) -> None:
        if min(self.window, self.shingle) < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "Windows and shingles need a word at least, and the containment must lie in (0, 1]"
            )


EXACT_MATCH = MatchConfig()


def tokenize_words(text: Column) -> Column:
    """Split text into runs of digits, ASCII letters (lowercased) and non-ASCII characters."""
    ascii_lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(ascii_lowercased)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _shingle_hash(position: str, width: str | int, max_width: int) -> str:
    """Build SQL that hashes ``width`` of the ``words``. Short shingles are null-padded, as the hash ignores nulls."""
    return f"xxhash64({', '.join(f'IF({i} < {width}, get(words, {position} + {i}), NULL)' for i in range(max_width))})"


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return distinct ``(item_id, phrase)`` rows, where a phrase is a window's words joined by spaces."""
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            tokenize_words(to_valid_utf8()).alias("words"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, size(words) - {config.window - 1}))) AS start",
        )
        .selectExpr(
            "item_id",
            f"array_join(slice(words, start, {config.window}), ' ') AS phrase",
        )
        .where("phrase != ''")
        .distinct()
    )


def _window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Return a row per distinct phrase and ``offset``, with how many shingles are ``needed`` and may be ``missed``."""
    return (
        windows.select("phrase")
        .distinct()
        .selectExpr("phrase", "split(phrase, ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {config.shingle}) AS width",
        )
        .selectExpr(
            "*", f"int(ceil({config.containment}BD * (length - width + 1))) AS needed"
        )
        .selectExpr(
            "*",
            "length - width + 1 - needed AS missed",
            "explode(sequence(0, length - width)) AS offset",
        )
        .selectExpr(
            "* EXCEPT (words)",
            f"{_shingle_hash('offset', 'width', config.shingle)} AS shingle",
        )
    )


def _find_candidate_positions(
    docs: DataFrame, target_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the document positions whose ``shingle`` may be in ``target_shingles``, with no false negatives."""
    bloom_filter = target_shingles.groupBy(F.expr(_BLOOM_SLOT_EXPR)).agg(
        F.expr(f"bit_or({_BLOOM_BIT_EXPR}) AS bits")
    )
    hash_exprs = [_shingle_hash("position", width, width) for width in widths]
    return (
        docs.select(
            row_key().alias("key"), tokenize_words(to_valid_utf8()).alias("words")
        )
        .selectExpr("*", "posexplode_outer(words) AS (position, word)")
        .selectExpr(
            "key",
            "words",
            "position",
            f"explode_outer({array(*hash_exprs)}) AS shingle",
        )
        .selectExpr("*", _BLOOM_SLOT_EXPR)
        .join(F.broadcast(bloom_filter), "slot")
        .where(f"bits & {_BLOOM_BIT_EXPR} != 0")
    )


def _build_prefix_index(
    docs: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Index just enough of each phrase's rarest shingles that any match must contain one."""
    observed = (
        _find_candidate_positions(docs, shingles, widths)
        .select("shingle")
        .unionByName(shingles.select("shingle"))
    )
    return (
        lookup_join(shingles, written(observed.groupBy("shingle").count()), ["shingle"])
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY phrase ORDER BY count, offset) AS rarity",
        )
        .where("rarity <= missed + 1")
        .select("shingle", "offset", "phrase", "length", "width", "needed")
    )


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return verified matches: the document's ``key`` and ``n_words``, the ``phrase``, its ``start`` and ``end``."""
    shingles = written(_window_shingles(windows, config))
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [
        config.shingle
    ]
    prefix_index = written(_build_prefix_index(docs, shingles, widths))

    context_radius = config.window - 1
    probes = _find_candidate_positions(docs, prefix_index, widths).selectExpr(
        "key",
        "shingle",
        "position",
        "size(words) AS n_words",
        f"slice(words, greatest(0, position - {context_radius}) + 1, {2 * context_radius + 1}) AS near",
    )
    candidate_span = f"slice(near, greatest(1, least(position, {context_radius}) - offset + 1), length)"
    is_match = f"array_join({candidate_span}, ' ') = phrase"
    if config.containment < 1:
        shingle_matches = f"at -> slice({candidate_span}, at, width) = slice(split(phrase, ' '), at, width)"
        is_match = f"size(filter(sequence(1, length - width + 1), {shingle_matches})) >= needed"
    return (
        lookup_join(probes, prefix_index, ["shingle"])
        .where("length <= n_words AND position - offset BETWEEN 0 AND n_words - length")
        .where(is_match)
        .selectExpr(
            "key",
            "n_words",
            "phrase",
            "position - offset AS start",
            "position - offset + length AS end",
        )
    )


def _compute_coverage(occurrences: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``key``, ``n_hit`` and ``contaminated`` for each document with at least one match."""
    return (
        occurrences.groupBy("key", "n_words")
        .agg(F.expr("sort_array(collect_set(struct(start, end))) AS stretches"))
        .selectExpr("key", "n_words", f"{_COVERED_WORDS_EXPR} AS n_hit")
        .selectExpr(
            "key", "n_hit", f"{config.words_per_hit} * n_hit >= n_words AS contaminated"
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = EXACT_MATCH
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings) and ``contaminated`` for every row.

    In either table, null texts and texts without words have zero words and never match. An item with a null id can
    match but is not listed, and duplicate items count once. Duplicate documents each get an output row. An empty
    benchmark matches nothing. Texts are never truncated, other columns are ignored, and empty ``docs`` yields no rows.
    """
    windows = written(_item_windows(benchmark, config))
    occurrences = written(_find_occurrences(docs, windows, config))
    items = (
        lookup_join(occurrences, windows, ["phrase"])
        .groupBy("key")
        .agg(*exprs("collect_set(item_id) AS item_ids"))
    )
    return (
        docs.select(
            row_key().alias("key"),
            F.regexp_count(to_valid_utf8(), F.lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("n_words"),
        )
        .join(_compute_coverage(occurrences, config).join(items, "key"), "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(sort_array(item_ids), array()) AS item_ids",
            "coalesce(contaminated, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = EXACT_MATCH
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated.

    Null texts and texts without words are kept, and duplicate rows are kept or dropped together. Other columns pass
    through regardless of their names, and empty ``docs`` yields no rows.
    """
    occurrences = _find_occurrences(
        docs, written(_item_windows(benchmark, config)), config
    )
    return join_on_row_key(
        docs, _compute_coverage(occurrences, config).where("contaminated"), "anti"
    )
