"""Landed RSS responses, parsed strictly: a response is read whole or not at all."""

from pyspark.sql import DataFrame

from brinkwatch.functions.dates import parse_iso_timestamp, parse_rfc2822_timestamp
from brinkwatch.functions.text import trim_whitespace
from brinkwatch.sources.xml_text import (
    extract_field_text,
    has_root,
    read_document,
    rename_case_conflicts,
    escape_document_text,
    resolve_doctype,
)

_FIELDS = ("title", "link", "pubDate", "updated")

# Every element is declared as a list, because a feed may repeat any of them.
_ITEM_SCHEMA = f"struct<{', '.join(f'{name}: array<string>' for name in _FIELDS)}>"
_DOCUMENT_SCHEMA = f"channel array<struct<item: array<{_ITEM_SCHEMA}>>>"

# The root, a channel, an item and a field.
_SCHEMA_DEPTH = 4


def _extract_item_field(name: str) -> str:
    """The text of an item's first element of that name."""
    return trim_whitespace(extract_field_text(f"get(item.{name}, 0)"))


def parse_feeds(responses: DataFrame) -> DataFrame:
    """Add ``items``: the items of all channels in document order, or null unless the payload is well-formed RSS.

    Names are case-sensitive, entities that the feed declares are expanded, and elements may have any depth and any
    attributes. A feed counts as ill-formed if it uses an external entity, which is never read, or if its entities would
    multiply its size beyond the limits in ``xml_text``.
    """
    text = r"trim(LEADING '\uFEFF' FROM payload)"
    is_rss = has_root(text, "rss")
    prepared = rename_case_conflicts(
        escape_document_text(resolve_doctype(text)), ("channel", "item", *_FIELDS)
    )
    document = read_document(prepared, _DOCUMENT_SCHEMA, _SCHEMA_DEPTH)
    items = "flatten(array_compact(coalesce(document.channel.item, array())))"
    return responses.selectExpr(
        "*", f"IF({is_rss}, {document}, NULL) AS document"
    ).selectExpr(
        *responses.columns, f"IF(document IS NOT NULL, {items}, NULL) AS items"
    )


def feed_entries(responses: DataFrame, limit: int | None = None) -> DataFrame:
    """One row per item of each readable response, or per each of its first ``limit`` items.

    An item is dated by its ``pubDate``, failing that by its ``updated``, and otherwise stays undated.
    """
    items = "items" if limit is None else f"slice(items, 1, {limit})"
    fields = (f"{_extract_item_field(name)} AS {name}" for name in _FIELDS)
    return (
        parse_feeds(responses.dropDuplicates(["response_id"]))
        .selectExpr(
            "response_id",
            "ticker",
            "pulled_at",
            f"posexplode_outer({items}) AS (pos, item)",
        )
        # A plain explode would infer a filter on the items, and pushing that down parses every payload again.
        .where("pos IS NOT NULL")
        .selectExpr("response_id", "pos", "ticker", "pulled_at", *fields)
        .selectExpr(
            "response_id",
            "pos + 1 AS entry_pos",
            "ticker",
            "pulled_at",
            "coalesce(title, '') AS title",
            "coalesce(link, '') AS link",
            f"coalesce({parse_rfc2822_timestamp('pubDate')}, {parse_iso_timestamp('updated')}) AS published_utc",
        )
    )
