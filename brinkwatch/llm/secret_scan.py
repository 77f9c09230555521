"""Detect and redact credentials.

Three regexes match well-known formats. Other secrets are detected by a compression-based novelty score: given the
surrounding text and a dictionary of the corpus's common identifiers, names, paths and placeholders compress well. A key
of any length costs as many bytes as a random string of the same alphabet and length in the same position.
High-novelty strings are reported only when they appear in a sensitive context.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from statistics import fmean
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from brinkwatch.llm.tables import to_valid_utf8, texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")
MIN_NOVELTY = 0.82

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_LENGTH = 8
_AWS_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_SENSITIVE_STEMS = (
    "pass|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie"
)
_SENSITIVE_KEYWORD = re.compile(
    rf"(?i:(?:{_SENSITIVE_STEMS})(?:word|wd|phrase|orization)?s?)(?![a-z])", re.ASCII
)
_MIN_CANDIDATE_LENGTH = 16

# A key may contain JSON-escaped slashes, or URL-encoded slashes, plus signs and padding.
_CANDIDATE = re.compile(
    rf"""(?=[A-Za-z0-9+/_.%\\-]{{{_MIN_CANDIDATE_LENGTH}}}) (?!\.|(?<=\\)[nrt])
         ( (?: \.*+ (?:[A-Za-z0-9+/_-]++|\\/|%2[BFbf]) )++ ) (?:=|%3[Dd]){{0,2}}""",
    re.VERBOSE,
)
_URL_USER = re.compile(r"://[^\s/:@]+:$")

# Match a line break that precedes a value, and the separator between list items or concatenated strings.
_VALUE_ON_NEXT_LINE = re.compile(r"""(?:[:=(\[\\]|[>|]-?)[\t\r\x20]*+\n[\s"'-]*+\Z""")
_LIST_ITEM_SEPARATOR = re.compile(
    r"""["'][\s,+]++["']|["']?[\t\r\x20]*+\n\s*+-\x20++["']?"""
)

# A key may be a substring of a candidate, so split on dots first and then on all separators.
_CANDIDATE_PART_PATTERNS = [
    re.compile(rf"[A-Za-z0-9{extra_chars}]{{{_MIN_CANDIDATE_LENGTH},}}={{0,2}}")
    for extra_chars in ("+/_-", "+")
]

# Short leading segments of a dotted candidate. Like the preceding text, they may contain a sensitive keyword.
_DOTTED_PREFIX = re.compile(rf"(?:[^.]{{0,{_MIN_CANDIDATE_LENGTH - 1}}}\.)*+")

# Match the lines of a private key body, after any header fields. Line breaks may be escaped, quoted or written as tags
# in source code, JSON and HTML, and each line starts with a marker in comments and quoted emails.
_COMMENT_MARKERS = r"(?:[\t\x20]*+(?:[#>*;]++|(?://++|--)(?=\s)))*+"
_LINE_SEPARATOR = (
    rf"""(?:\s\+(?=\s)|(?:\n|\\++[rn]|<br\x20?/?>){_COMMENT_MARKERS}|[\s"',])++"""
)
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_PRIVATE_KEY = re.compile(
    rf"""-----BEGIN\ [A-Z0-9\ ]*PRIVATE\ KEY(?:\ BLOCK)?-----
         (?:{_LINE_SEPARATOR} [A-Za-z-]++:\ (?:(?!-----|<br)[^\n\\])*+)*+ (?:{_LINE_SEPARATOR})?
         ( {_BASE64}{{{_MIN_CANDIDATE_LENGTH},}}+ (?:{_LINE_SEPARATOR} {_BASE64}{{{_MIN_CANDIDATE_LENGTH},}}+)*+
           (?: (?:{_LINE_SEPARATOR} {_BASE64}++){{1,2}} (?=(?:{_LINE_SEPARATOR})?-----END) )? )""",
    re.VERBOSE,
)

# Common key alphabets, narrower ones first: decimal, hexadecimal, letters, base 32, 36 and 62.
_ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_letters,
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits,
)
_ALPHANUMERIC = re.compile("[A-Za-z0-9]+")
_N_RANDOM_SAMPLES = 3

# Floor for the random baseline. Strings that cost less even when randomised, such as a line of dashes, are not keys.
_MIN_SECRET_BYTES = 8

# Matches every text that could contain a span, so the rest can skip the conversion from Arrow to Python.
_PREFILTER_PATTERN = (
    rf"(?i:{_SENSITIVE_STEMS})|://[^\s/:@]+:|{_AWS_ACCESS_KEY.pattern}|{_HEX.pattern}"
)

# Window sizes in characters: the keyword search before a candidate, and the compression context on each side.
_MAX_KEYWORD_DISTANCE = 40
_CONTEXT_CHARS = 400

# Words commonly used in identifiers and placeholders.
CODE_WORDS = """
    abcdefghijklmnopqrstuvwxyz 0123456789 1234567890 access account address admin application authentication
    authorization backend bearer bucket cache callback certificate change client cloud config configuration connection
    context controller create credentials current data database default delete deploy development directory dummy
    encryption endpoint environment example expiration factory file from generate get goes handler header here home
    host identifier insert internal key load local location login manager message name options parameter password
    path placeholder private production project provider public read refresh replace repository request resource
    response sample secret security server service session settings signature signing staging storage store string
    system test this token update user username validate value variable version with your
""".split()

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "novelty": pa.float64(),
    }
)


class Span(NamedTuple):
    """A match at code point offsets ``[start, end)``. ``novelty`` is set only for spans of kind ``novel``."""

    start: int
    end: int
    kind: str
    novelty: float | None = None


def _normalize_text(text: str) -> bytes:
    """Encode and lowercase the text, replacing separators with spaces to normalise naming conventions."""
    return text.encode().lower().translate(bytes.maketrans(b"_-/", b"   "))


class NoveltyScorer:
    """Scores a string by how much it adds to the compressed size of its context."""

    def __init__(self, identifiers: Sequence[str]) -> None:
        vocabulary = _normalize_text(" ".join([*CODE_WORDS, *identifiers]))
        dictionary = zstandard.ZstdCompressionDict(
            vocabulary, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Matches shorter than min_match would occur in random keys by chance.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            16, source_size=4096, dict_size=len(dictionary), min_match=4
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=parameters
        ).compress
        # Prepended to every input to prime the letter frequencies when the context is too short. It is reversed because
        # it would otherwise compress to a single dictionary match and contribute no letter counts.
        self._preamble = " ".join(CODE_WORDS)[::-1]

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the marginal compressed size of ``text[start:end]`` relative to random strings of its alphabet and format.

        A key of any length scores about 1. The context is truncated at any duplicate, or repeated keys would be missed.
        """
        candidate = text[start:end]
        window_size = _CONTEXT_CHARS + len(candidate)
        before = (
            self._preamble
            + text[max(0, start - window_size) : start].rpartition(candidate)[2][
                -_CONTEXT_CHARS:
            ]
        )
        after = text[end : end + window_size].partition(candidate)[0][:_CONTEXT_CHARS]
        used_chars = set(candidate) & set(_ALPHABETS[-1])
        rng = random.Random(len(candidate))
        alphabet = next(chars for chars in _ALPHABETS if used_chars.issubset(chars))

        def compressed_size(value: str) -> int:
            return len(self._compress(_normalize_text(before + value + after)))

        def randomize_candidate() -> str:
            return _ALPHANUMERIC.sub(
                lambda match: "".join(rng.choices(alphabet, k=len(match[0]))), candidate
            )

        context_size = compressed_size("")
        random_size = fmean(
            compressed_size(randomize_candidate()) for _ in range(_N_RANDOM_SAMPLES)
        )
        return (compressed_size(candidate) - context_size) / max(
            random_size - context_size, _MIN_SECRET_BYTES
        )


def _find_base_spans(text: str) -> Iterator[Span]:
    assignments = (
        match
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    )
    for kind, matches in zip(
        BASE_KINDS, (assignments, _AWS_ACCESS_KEY.finditer(text), _HEX.finditer(text))
    ):
        yield from (Span(*match.span(), kind) for match in matches)


def _iter_novelty_scores(
    text: str, start: int, end: int, scorer: NoveltyScorer
) -> Iterator[float]:
    """Score a candidate and then each of its parts. A token with readable claims is still a secret as a whole."""
    parts = (
        part.span()
        for pattern in _CANDIDATE_PART_PATTERNS
        for part in pattern.finditer(text, start, end)
    )
    return (
        scorer.novelty(text, *bounds)
        for bounds in dict.fromkeys([(start, end), *parts])
    )


def _has_sensitive_context(text: str, start: int, end: int, last_span_end: int) -> bool:
    """Check whether a candidate is in a sensitive context. Keywords before the last reported span are ignored."""
    context_start = max(last_span_end, start - 3 * _MAX_KEYWORD_DISTANCE)
    if 0 < context_start == last_span_end and _LIST_ITEM_SEPARATOR.fullmatch(
        text, context_start, start
    ):
        return True
    prefix = _VALUE_ON_NEXT_LINE.sub(" ", text[context_start:start])[
        -_MAX_KEYWORD_DISTANCE:
    ].rpartition("\n")[2]
    return bool(
        _SENSITIVE_KEYWORD.search(
            f"{prefix} {_DOTTED_PREFIX.match(text, start, end)[0]}"
        )
        or _URL_USER.search(prefix)
    )


def _find_novel_spans(
    text: str, scorer: NoveltyScorer, min_novelty: float
) -> Iterator[Span]:
    """Find high-novelty private key bodies and strings after a sensitive keyword, a URL username or a secret in a list.

    The keyword must be on the same line as the string, or on the previous line if the line break precedes its value.
    """
    key_bodies = [(*match.span(1), True) for match in _PRIVATE_KEY.finditer(text)]
    strings = [
        (*match.span(), False)
        for match in _CANDIDATE.finditer(text)
        if len(match[1]) >= _MIN_CANDIDATE_LENGTH
    ]
    last_span_end = 0
    for start, end, in_private_key in sorted(
        key_bodies + strings, key=lambda candidate: (candidate[0], not candidate[2])
    ):
        if start >= last_span_end and (
            in_private_key or _has_sensitive_context(text, start, end, last_span_end)
        ):
            novelty = next(
                (
                    score
                    for score in _iter_novelty_scores(text, start, end, scorer)
                    if score >= min_novelty
                ),
                None,
            )
            if novelty is not None:
                last_span_end = end
                yield Span(start, end, "novel", novelty)


def _scan(
    batch: pa.Array, scorer: NoveltyScorer, min_novelty: float
) -> Iterator[list[Span]]:
    for row, passes_prefilter in enumerate(
        pc.match_substring_regex(batch, _PREFILTER_PATTERN).to_pylist()
    ):
        if not passes_prefilter:
            yield []
            continue
        text = batch[row].as_py()
        spans = [*_find_base_spans(text), *_find_novel_spans(text, scorer, min_novelty)]
        yield sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_common_identifiers(
    docs: DataFrame, limit: int = 2000, min_documents: int = 3
) -> list[str]:
    """Return the top ``limit`` camel-case and snake-case identifiers by document frequency, most frequent last."""
    identifier_pattern = r"(?<![A-Za-z0-9_])[A-Za-z][a-z]{1,15}+(?:[_A-Z][a-z]{2,15}+){1,7}(?![A-Za-z0-9_])"
    # Prefilter on a case or underscore boundary: every match has one, it is much cheaper to find, and it is rare in prose.
    docs = docs.where(
        to_valid_utf8().rlike(f"[_{string.ascii_uppercase}](?<=[a-z].)[a-z]{{2}}")
    )
    names = docs.select(
        F.explode(
            F.array_distinct(
                F.regexp_extract_all(to_valid_utf8(), F.lit(identifier_pattern), 0)
            )
        ).alias("name")
    )
    doc_counts = names.groupBy("name").count().where(F.col("count") >= min_documents)
    return [
        row.name
        for row in reversed(doc_counts.orderBy(F.desc("count"), "name").take(limit))
    ]


def detect_secret_spans(
    text: Column, identifiers: Sequence[str], min_novelty: float = MIN_NOVELTY
) -> Column:
    """Return the secret spans of a non-null text column, sorted by start and then ``KINDS`` order. Kinds may overlap."""

    @F.arrow_udf(from_arrow_type(pa.list_(_SPAN_TYPE)))
    def scan_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NoveltyScorer(identifiers)
        for batch in batches:
            yield pa.array(_scan(batch, scorer, min_novelty), pa.list_(_SPAN_TYPE))

    return scan_secrets(text)


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` of each row. By default, ``identifiers`` are derived from the corpus.

    ``min_novelty`` is inclusive. Null and empty texts have no spans, and texts and keys are scanned without
    truncation. Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    identifiers = find_common_identifiers(docs) if identifiers is None else identifiers
    return texts(docs).select(
        "doc_id",
        detect_secret_spans(F.col("text"), identifiers, min_novelty).alias("spans"),
    )


def _mask_spans(text: str, spans: Sequence[Span], mask: str) -> str:
    unmasked_parts, last_span_end = [], 0
    for span in spans:
        if span.start >= last_span_end:
            unmasked_parts.append(text[last_span_end : span.start])
        last_span_end = max(last_span_end, span.end)
    return mask.join([*unmasked_parts, text[last_span_end:]])


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    identifiers: Sequence[str] | None = None,
    min_novelty: float = MIN_NOVELTY,
) -> DataFrame:
    """Replace each group of overlapping secret spans with one ``mask``, and update ``n_chars`` if present.

    Rows without spans, including those with null text, are unchanged, as are all other columns regardless of name.
    Texts are scanned without truncation, duplicate rows are preserved, and empty input gives an empty result.
    """
    identifiers = find_common_identifiers(docs) if identifiers is None else identifiers

    @F.arrow_udf("string")
    def redact_or_null(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NoveltyScorer(identifiers)
        for batch in batches:
            scan_results = zip(batch, _scan(batch, scorer, min_novelty))
            yield pa.array(
                [
                    _mask_spans(text.as_py(), spans, mask) if spans else None
                    for text, spans in scan_results
                ],
                pa.utf8(),
            )

    redacted_text = redact_or_null(to_valid_utf8())
    updates = {"text": F.coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(redacted_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)
