"""Parse HTML into an element tree as browsers do, inferring missing tags and ignoring unmatched ones."""

import html
import re
from collections.abc import Set

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(["td", "th"])
ROW_GROUPS = frozenset(["tbody", "tfoot", "thead"])
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
BLOCKS = HEADINGS.union(
    LISTS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header
    hgroup hr legend li listing main nav p pre search section summary table xmp""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)

_SKIP_FIRST_NEWLINE_TAGS = frozenset(["listing", "pre", "textarea"])
_IGNORED_START_TAGS = frozenset(["body", "colgroup", "head", "html"])
_SCOPE = CELLS | {"button", "caption", "object", "table", "template"}
_ITEM_SCOPE = _SCOPE | LISTS | {"dl"}
_TABLE_SCOPE = frozenset(["table", "template"])

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "optgroup": {"option", "optgroup"},
    "rp": {"rp", "rt"},
    "rt": {"rp", "rt"},
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"|'[^']*+')? )*+) >?
           | !-- (?: -?> | .*? (?:--!?>|\Z) )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Element:
    """An HTML element with a tag, attributes and children (elements or strings)."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str]) -> None:
        self.tag = tag
        self.attributes = attributes
        self.children: list[Element | str] = []


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _matches_all_screens(media: str) -> bool:
    return any(
        query.strip() in ("", "all", "screen", "only screen")
        for query in media.lower().split(",")
    )


class Tree:
    """A parsed page with its ``root`` element, ``title`` and ``style_sheets``. Accepts any string as input.

    The stack of open elements is also indexed by tag, so the cost per tag is independent of nesting depth.
    """

    def __init__(self, source: str) -> None:
        self.root = Element("html", {})
        body = Element("body", {})
        self.root.children.append(body)
        self.title: str | None = None
        self.style_sheets: list[str] = []
        # An inline element closed before its nested blocks leaves a None placeholder in the stack.
        self._open: list[Element | None] = [body]
        self._depths: dict[str, list[int]] = {}
        self._inline_depths: list[int] = []

        source = (
            source.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .removeprefix("\ufeff")
        )
        position = 0
        while match := _MARKUP.search(source, position):
            self._add_text(_unescape(source[position : match.start()]))
            position = match.end()
            closing_slash, tag, raw_attributes = match.groups()
            if tag is None or (tag := tag.lower()) in _IGNORED_START_TAGS:
                if (
                    tag in ("html", "body")
                    and not closing_slash
                    and "template" not in self._depths
                ):
                    implied_element = self.root if tag == "html" else body
                    for name, value in _parse_attributes(raw_attributes).items():
                        implied_element.attributes.setdefault(name, value)
                continue
            if closing_slash:
                self._end(tag)
                continue
            self._start(
                tag, _parse_attributes(raw_attributes) if raw_attributes else {}
            )
            if tag in _SKIP_FIRST_NEWLINE_TAGS and source.startswith("\n", position):
                position += 1
            if raw_attributes.endswith("/") and (
                "svg" in self._depths or "math" in self._depths
            ):
                self._close({tag}, _SCOPE)
            elif tag in _RAW_TEXT_ENDS:
                start = position
                position = _RAW_TEXT_ENDS[tag].search(source, position).start()
                self._add_raw_text(tag, source[start:position])
        self._add_text(_unescape(source[position:]))

    def _add_text(self, text: str) -> None:
        if text:
            self._open[-1].children.append(text)

    def _add_raw_text(self, tag: str, text: str) -> None:
        if "template" in self._depths:
            return
        if tag == "style" and _matches_all_screens(
            self._open[-1].attributes.get("media", "")
        ):
            self.style_sheets.append(text)
        elif tag == "title" and self.title is None and "svg" not in self._depths:
            self.title = " ".join(_unescape(text).split())
        elif tag in ("textarea", "xmp"):
            self._add_text(_unescape(text) if tag == "textarea" else text)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = Element(tag, attributes)
        self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            if tag not in BLOCKS:
                self._inline_depths.append(len(self._open))
            self._open.append(element)

    def _remove(self, depth: int = -1) -> None:
        """Close the innermost open element, or the innermost inline element if given its ``depth``."""
        tag, self._open[depth] = self._open[depth].tag, None
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]
        if tag not in BLOCKS:
            self._inline_depths.pop()
        while self._open[-1] is None:
            self._open.pop()

    def _remove_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._remove()

    def _innermost(self, tags: Set[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )

    def _depth_of(self, tags: Set[str], scope: Set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none in ``scope``."""
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope) else 0

    def _close(self, tags: Set[str], scope: Set[str]) -> bool:
        if depth := self._depth_of(tags, scope):
            self._remove_from(depth)
        return depth > 0

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in TABLE_PARTS:
            self._start_table_part(tag, attributes)
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(_IMPLIED_END_TAGS[tag], _ITEM_SCOPE)
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in HEADINGS and self._open[-1].tag in HEADINGS:
            self._remove()
        elif tag == "table":
            self._close({"table"}, _SCOPE)
        elif tag == "a":
            self._end("a")
        self._push(tag, attributes)

    def _start_table_part(self, tag: str, attributes: dict[str, str]) -> None:
        parent_tags = (
            {"tr", *ROW_GROUPS} if tag in CELLS else ROW_GROUPS if tag == "tr" else ()
        )
        if depth := self._depth_of({"table", *parent_tags}, _TABLE_SCOPE):
            self._remove_from(depth + 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self._push("tr", {})
            self._push(tag, attributes)

    def _end(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._remove()
        elif tag == "br":
            self._push("br", {})
        elif tag == "table" or tag in TABLE_PARTS:
            self._close({tag}, _TABLE_SCOPE)
        elif tag == "p":
            if not self._close({"p"}, _SCOPE):
                self._open[-1].children.append(Element("p", {}))
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag in BLOCKS or tag in _SCOPE:
            self._close(
                HEADINGS if tag in HEADINGS else {tag},
                _ITEM_SCOPE if tag in _IMPLIED_END_TAGS else _SCOPE,
            )
        elif depth := self._depth_of({tag}, _SCOPE):
            # A misnested inline end tag does not close the blocks opened inside that element.
            while self._inline_depths and self._inline_depths[-1] >= depth:
                self._remove(self._inline_depths[-1])
