"""Recover headlines from feed responses that fail strict parsing.

The payload is split on entry opening tags and each field is extracted independently,
so malformed markup only affects the field that contains it.
"""

import json
from html.entities import html5

from pyspark.sql import DataFrame

from brinkwatch.functions.dates import parse_iso_timestamp, parse_rfc2822_timestamp
from brinkwatch.functions.sql import literal
from brinkwatch.functions.text import trim_whitespace
from brinkwatch.sources.feeds import parse_feeds
from brinkwatch.sources.xml_text import decode_code_point

# Feeds use HTML entities without declaring them. Map lookup is a linear scan, so the most common entity comes first.
_ENTITIES = {"&amp;": "&"} | {
    f"&{name}": text for name, text in html5.items() if name.endswith(";")
}

# Offsets of the time zone names that RFC 2822 dates may use besides GMT and UTC.
_TIMEZONE_OFFSETS = {
    "UT": "+0000",
    "Z": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

# Entry timestamp elements in RSS, Atom and RDF feeds, in order of preference.
_DATE_ELEMENTS = ("pubDate", "published", "dc:date", "updated")

_SECTION = r"(?s)<!\[CDATA\[(?:[^\]<]++|\](?!\]>)|<(?!!\[CDATA\[))*+\]\]>|<!--.*?-->|(?:[^<]++|<(?!!))++|."
_SOURCE_BLOCK = r"(?i)<source(?:\s[^>]*)?(?<!/)>(?:[^<]++|<(?!/?(?:item|entry|source)\b))*+(?:</source\s*>|\z)"
_TEXT_TOKEN = r"(?s)</?[A-Za-z][^<>]*>|&#?\w+;|[^<&]+|."
_ATOM_LINK = (
    r"""(?i)<link(?![^>]*\srel=["'](?!alternate))[^>]*\shref=["']([^"']*)["']"""
)


def _lookup(mapping: dict[str, str], key: str) -> str:
    """Look up ``key`` in ``mapping``, falling back to the key itself."""
    return f"coalesce(try_element_at(from_json({literal(json.dumps(mapping))}, 'map<string, string>'), {key}), {key})"


def _sanitize_payload(payload: str) -> str:
    """Escape CDATA and remove comments and ``source`` blocks, whose tags could be mistaken for entry fields."""
    sanitized_section = """CASE
        WHEN startswith(p, '<![CDATA[') THEN replace(replace(substr(p, 10, length(p) - 12), '&', '&amp;'), '<', '&lt;')
        WHEN startswith(p, '<!--') THEN ''
        ELSE p END"""
    sanitized = f"array_join(transform(regexp_extract_all({payload}, r'{_SECTION}', 0), p -> {sanitized_section}), '')"
    return f"regexp_replace({sanitized}, r'{_SOURCE_BLOCK}', '')"


def _strip_markup(markup: str) -> str:
    """Strip tags and decode entities. A bare ``&`` or ``<`` is preserved."""
    decoded = rf"""CASE
        WHEN startswith(p, '<') AND length(p) > 1 THEN ''
        WHEN NOT startswith(p, '&') THEN p
        WHEN p RLIKE r'^&#\d{{1,7}};' THEN {decode_code_point("int(substr(p, 3, length(p) - 3))")}
        WHEN p RLIKE r'^&#[xX]\p{{XDigit}}{{1,6}};' THEN {decode_code_point("int(conv(substr(p, 4, length(p) - 4), 16, 10))")}
        ELSE {_lookup(_ENTITIES, "p")} END"""
    return trim_whitespace(
        f"array_join(transform(regexp_extract_all({markup}, r'{_TEXT_TOKEN}', 0), p -> {decoded}), '')"
    )


def _extract_element(name: str) -> str:
    """Extract the content of the entry's first complete ``name`` element, or an empty string if there is none."""
    return trim_whitespace(
        rf"regexp_extract(entry, r'(?is)<{name}(?:\s[^>]*)?(?<!/)>(.*?)</{name}\s*>')"
    )


def _parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 or RFC 2822 timestamp from any date element, allowing named time zones and missing seconds."""
    local_datetime = rf"regexp_replace(regexp_replace({text}, r'\S+\z', ''), r'( \d\d:\d\d) \z', '$1:00 ')"
    offset = _lookup(_TIMEZONE_OFFSETS, f"substring_index({text}, ' ', -1)")
    return f"coalesce({parse_iso_timestamp(text)}, {parse_rfc2822_timestamp(f'concat({local_datetime}, {offset})')})"


def salvage_entries(responses: DataFrame) -> DataFrame:
    """Recover entries that have a title or a link from responses that are not well-formed RSS.

    Returns the ``feed_entries`` columns plus ``defect``: ``other_format`` for Atom and RDF, ``truncated`` for
    incomplete RSS, otherwise ``ill_formed``. A truncated field is left empty rather than partially parsed.
    """
    defect = r"""CASE
        WHEN NOT payload RLIKE r'(?i)<rss[\s>]' THEN 'other_format'
        WHEN NOT payload RLIKE r'(?i)</rss\s*>' THEN 'truncated'
        ELSE 'ill_formed' END"""
    metadata_cols = ("response_id", "entry_pos", "ticker", "pulled_at")
    rejected_payload = f"IF(items IS NULL, {_sanitize_payload('payload')}, NULL)"
    raw_timestamps = (
        f"array_remove(array({', '.join(map(_extract_element, _DATE_ELEMENTS))}), '')"
    )
    return (
        parse_feeds(responses.dropDuplicates(["response_id"]))
        .selectExpr(
            "response_id",
            "ticker",
            "pulled_at",
            f"explode(array({rejected_payload})) AS payload",
        )
        .where("payload IS NOT NULL")
        .selectExpr("*", f"{defect} AS defect")
        .selectExpr(
            "*",
            r"posexplode(split(payload, r'(?i)<(?:item|entry)(?=[\s/>])')) AS (entry_pos, rest)",
        )
        .where("entry_pos > 0")
        .selectExpr(
            *metadata_cols,
            "defect",
            r"split(rest, r'(?i)</(?:item|entry)\s*>', 2)[0] AS entry",
        )
        .selectExpr(
            *metadata_cols,
            "defect",
            f"{_extract_element('title')} AS title",
            f"coalesce(nullif({_extract_element('link')}, ''), regexp_extract(entry, {literal(_ATOM_LINK)})) AS link",
            f"{raw_timestamps} AS stamps",
        )
        .where("title != '' OR link != ''")
        .selectExpr(
            *metadata_cols,
            f"{_strip_markup('title')} AS title",
            f"{_strip_markup('link')} AS link",
            f"get(array_compact(transform(stamps, stamp -> {_parse_timestamp('stamp')})), 0) AS published_utc",
            "defect",
        )
    )
