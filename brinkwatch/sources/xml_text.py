"""SQL expression builders that make Spark's XML reader behave like a conforming parser.

The reader ignores declared entities, does not expose the root element's name or check content after it, matches names
case-insensitively, limits nesting depth and attributes, and returns tags nested in a field as text. These expressions
work around each limitation by processing the document text inside the JVM.
"""

from collections.abc import Callable, Sequence

# Entity expansion may grow a document by this factor or up to this size, whichever is larger. Parsers commonly use
# these limits to prevent entity expansion attacks (billion laughs).
MAX_EXPANSION_FACTOR = 100
MIN_EXPANSION_LIMIT_BYTES = 8 << 20

# Spark's XML reader limits: the first caps nesting depth and attributes per element, the second attribute value length.
_READER_COUNT_LIMIT = 1000
_READER_MAX_VALUE_LENGTH = 1 << 19

_QUOTED = r"\x22[^\x22]*+\x22|\x27[^\x27]*+\x27"
_NAME = r"[\p{L}_:][\p{L}\p{M}\p{N}\xB7_:.-]*+"
_COMMENT_OR_PI = r"<!--.*?-->|<\?.*?\?>"
_CDATA = r"<!\[CDATA\[.*?\]\]>"
_TAG = rf"</?{_NAME}(?:[^<>&\x22\x27]++|{_QUOTED})*+>"
_CHARACTER_REFERENCE = r"&#(?:\d++|x\p{XDigit}++);"

_ENTITY = rf"<!ENTITY\s++({_NAME})\s++({_QUOTED}|(?:SYSTEM|PUBLIC)(?:[^<>\x22\x27]++|{_QUOTED})*+)\s*+>"
_PARAMETER_ENTITY = rf"\A<!ENTITY\s++%\s++({_NAME})\s++({_QUOTED})?"
_OTHER_DECLARATION = (
    rf"<!(?:ELEMENT|ATTLIST|NOTATION|ENTITY\s++%)\s(?:[^<>\x22\x27]++|{_QUOTED})*+>"
)
_DOCTYPE_CONTENT = rf"{_ENTITY}|{_OTHER_DECLARATION}|{_COMMENT_OR_PI}|%{_NAME};|\s++"
_DOCTYPE = rf"<!DOCTYPE\s(?:[^<>\[\x22\x27]++|{_QUOTED})*+(?:\[((?:{_DOCTYPE_CONTENT})*+)\]\s*+)?>"
_PROLOG = rf"(?s)\A((?:\s++|{_COMMENT_OR_PI})*+){_DOCTYPE}"

# Spec-compliant patterns for comments and processing instructions, used where the reader does not validate them.
_VALID_CHAR = r"[^\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_VALID_COMMENT_OR_PI = rf"<!--(?>{_VALID_CHAR}*?--)>|(?:\A<\?|<\?(?!(?i:xml)[\s?])){_NAME}(?:\s{_VALID_CHAR}*?)??\?>"

_PREDEFINED_ENTITIES = "'amp', 'lt', 'gt', 'quot', 'apos'"

# Sentinel text that makes any document ill-formed.
_ILL_FORMED = "'<<'"


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _pieces(text: str, *patterns: str) -> str:
    """Tokenize ``text`` using ``patterns``, falling back to single characters where none matches."""
    return f"regexp_extract_all({text}, r'(?s){'|'.join(patterns)}|.', 0)"


def _transform_and_join(tokens: str, transform_fn: Callable[[str], str]) -> str:
    return f"array_join(transform({tokens}, piece -> {transform_fn('piece')}), '')"


def decode_code_point(code_point: str, default: str = "''") -> str:
    """Decode a Unicode code point, falling back to ``default`` if it is invalid."""
    is_valid = f"{code_point} BETWEEN 1 AND {0x10FFFF} AND {code_point} NOT BETWEEN {0xD800} AND {0xDFFF}"
    return f"IF({is_valid}, decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32'), {default})"


def _decode_character_reference(piece: str) -> str:
    digits = rf"regexp_extract({piece}, r'^&#x?0*(\p{{XDigit}}{{1,7}});')"
    code_point = f"int(conv({digits}, IF(startswith({piece}, '&#x'), 16, 10), 10))"
    return f"IF(startswith({piece}, '&#'), {_let('code', code_point, decode_code_point('code', _ILL_FORMED))}, {piece})"


def _tokenize_markup(text: str) -> str:
    return _pieces(
        text,
        _CDATA,
        _COMMENT_OR_PI,
        _TAG,
        f"&{_NAME};",
        _CHARACTER_REFERENCE,
        "[^<&]++",
    )


def _is_balanced_markup(tokens: str) -> str:
    """Check that all markup tokens are complete and that opening and closing tags are balanced."""
    depth = """CASE
        WHEN piece IN ('<', '&') THEN NULL
        WHEN startswith(piece, '</') THEN nullif(depth, 0) - 1
        WHEN piece RLIKE '^<[^!?]' AND NOT endswith(piece, '/>') THEN depth + 1
        ELSE depth END"""
    return f"aggregate({tokens}, 0, (depth, piece) -> {depth}) <=> 0"


def _escape_text(piece: str) -> str:
    """Escape plain-text characters that could end an attribute value or combine into a CDATA terminator."""
    escaped = piece
    for char in "\"'>]":
        escaped = f"replace({escaped}, char({ord(char)}), '&#{ord(char)};')"
    return (
        f"IF(startswith({piece}, '<') OR contains({piece}, ']]>'), {piece}, {escaped})"
    )


def _decode_entity_value(value: str) -> str:
    """Strip the quotes from an entity value and decode its numeric character references."""
    tokens = _pieces(
        f"substr({value}, 2, length({value}) - 2)", _CHARACTER_REFERENCE, "[^&]++"
    )
    return _transform_and_join(tokens, _decode_character_reference)


def _entity_replacement_text(value: str) -> str:
    """Build an entity's replacement text from its declared value. External entities are never loaded."""
    markup = _tokenize_markup(_decode_entity_value(value))
    internal = _let(
        "markup",
        markup,
        f"IF({_is_balanced_markup('markup')}, {_transform_and_join('markup', _escape_text)}, NULL)",
    )
    return f"coalesce(IF({value} RLIKE '^[A-Z]', NULL, {internal}), {_ILL_FORMED})"


def _split_on_references(text: str) -> str:
    return _pieces(text, f"&{_NAME};", f"(?:[^<&]++|{_CDATA}|{_COMMENT_OR_PI}|<|&#)++")


def _parse_entities(declarations: str) -> str:
    """Parse entity declarations into a struct of ``references`` and their single-level ``expansions``."""
    names, values = (
        f"regexp_extract_all({declarations}, r'(?s){_DOCTYPE_CONTENT}', {group})"
        for group in (1, 2)
    )
    declared = f"zip_with({names}, {values}, (name, value) -> named_struct('name', name, 'value', value))"
    references = "transform(declared, entity -> concat('&', entity.name, ';'))"
    expansions = f"transform(declared, entity -> {_split_on_references(_entity_replacement_text('entity.value'))})"
    return _let(
        "declared",
        f"filter({declared}, entity -> entity.name NOT IN ('', {_PREDEFINED_ENTITIES}))",
        f"named_struct('references', {references}, 'expansions', {expansions})",
    )


def _expand_one_level() -> str:
    """Expand references to ``entities`` in ``parts`` by one level, or return null if that exceeds ``room`` bytes."""
    index = "nullif(int(array_position(entities.references, part)), 0)"
    size = f"aggregate(parts, 0L, (total, part) -> total + coalesce(element_at(sizes, {index}), octet_length(part)))"
    expanded = f"flatten(transform(parts, part -> coalesce(element_at(entities.expansions, {index}), array(part))))"
    return f"CASE WHEN NOT arrays_overlap(parts, entities.references) THEN parts WHEN {size} <= room THEN {expanded} END"


def _bind_entities(entities: str, body: str) -> str:
    """Bind ``entities`` and their expansion sizes within ``body`` for use by ``_expand_one_level``."""
    sizes = "transform(entities.expansions, expansion -> octet_length(array_join(expansion, '')))"
    return _let("entities", entities, _let("sizes", sizes, body))


def _parse_parameter_entities(tokens: str) -> str:
    """Like ``_parse_entities``, but for parameter entities. External ones are never loaded and expand to nothing."""
    name, value = (
        f"regexp_extract(entity, r'{_PARAMETER_ENTITY}', {group})" for group in (1, 2)
    )
    is_valid = rf"held RLIKE r'(?s)\A(?:{_DOCTYPE_CONTENT})*+\z'"
    expansion = _let(
        "held",
        _decode_entity_value(value),
        f"IF({is_valid}, {_pieces('held', _DOCTYPE_CONTENT)}, array({_ILL_FORMED}))",
    )
    references = f"transform(declared, entity -> concat('%', {name}, ';'))"
    return _let(
        "declared",
        f"filter({tokens}, part -> part RLIKE r'{_PARAMETER_ENTITY}')",
        f"named_struct('references', {references}, 'expansions', transform(declared, entity -> {expansion}))",
    )


def _expand_parameter_entities(declarations: str) -> str:
    """Expand parameter entities, or return null if they are malformed, circular or exceed ``room`` bytes.

    An expansion may declare new parameter entities, so declarations are parsed again at each level.
    """
    entities = _parse_parameter_entities("parts")
    step = f"IF(exists(parts, part -> startswith(part, '%')), {_bind_entities(entities, _expand_one_level())}, parts)"
    is_invalid = f"array_contains(parts, {_ILL_FORMED}) OR arrays_overlap(parts, {entities}.references)"
    return f"""aggregate(
        sequence(0, regexp_count({declarations}, 'ENTITY')),
        {_pieces(declarations, _DOCTYPE_CONTENT)},
        (parts, unused) -> {step},
        parts -> IF({is_invalid}, NULL, array_join(parts, '')))"""


def _expand_entities(body: str, declarations: str, max_bytes: str) -> str:
    """Expand entity references in ``body`` level by level, or return null if a level would exceed ``max_bytes``.

    Runs one pass per declared entity. Any reference left after that is part of a cycle, and the reader rejects it.
    If a name is declared more than once, the first declaration takes precedence.
    """
    tokens = f"aggregate(entities.references, {_split_on_references(body)}, (parts, unused) -> {_expand_one_level()})"
    entities = _let(
        "declarations",
        _expand_parameter_entities(declarations),
        _parse_entities("declarations"),
    )
    expanded = _let(
        "room", max_bytes, _bind_entities(entities, f"array_join({tokens}, '')")
    )
    return f"IF({_is_balanced_markup(_tokenize_markup(body))}, {expanded}, NULL)"


def resolve_doctype(text: str) -> str:
    """Remove the DOCTYPE declaration and expand the entities it declares.

    Entities may be of any length, contain markup, reference each other and be declared through parameter entities.
    Only the total expanded size is limited.
    """
    body = f"regexp_replace({text}, r'{_PROLOG}', '$1 ')"
    declarations = f"regexp_extract({text}, r'{_PROLOG}', 2)"
    max_bytes = f"greatest({MIN_EXPANSION_LIMIT_BYTES}L, {MAX_EXPANSION_FACTOR}L * octet_length({text}))"
    return f"""CASE
        WHEN NOT contains({text}, '<!DOCTYPE') THEN {text}
        WHEN NOT contains({text}, '<!ENTITY') THEN {body}
        ELSE {_expand_entities(body, declarations, max_bytes)} END"""


def has_root(text: str, name: str) -> str:
    """Check that the document has a single root element called ``name``, assuming its first element is well-formed.

    Only whitespace, comments and processing instructions may follow the root. Nested elements may share its name.
    """
    # Remove comments and processing instructions, and replace each CDATA section with placeholder text.
    non_element_pattern = rf"(?s)<!\[(CDATA)\[.*?(?:\]\]>|\z)|{_VALID_COMMENT_OR_PI}"
    stripped = f"regexp_replace(regexp_replace({text}, r'{_PROLOG}', ' '), r'{non_element_pattern}', '$1')"
    tag_pattern = rf"{name}(?=[\s/>])(?:[^<>\x22\x27]++|{_QUOTED})*+"
    root_pattern = (
        rf"(?s)\A\s*+<{tag_pattern}(?:(?<=/)>|(?<!/)>.*</{name}\s*>)[ \t\r\n]*+\z"
    )
    tags = f"regexp_extract_all(bare, r'</?{tag_pattern}>', 0)"
    inner_tags_balanced = _let(
        "tags", tags, _is_balanced_markup("slice(tags, 2, greatest(size(tags) - 2, 0))")
    )
    return _let(
        "bare", stripped, f"bare RLIKE r'{root_pattern}' AND {inner_tags_balanced}"
    )


def _escape_token(piece: str) -> str:
    return rf"""CASE
        WHEN startswith({piece}, '<![CDATA[') THEN concat('<', replace(substr({piece}, 2), '<', '<!'))
        WHEN {piece} RLIKE r'^<[^!?<>][^<>\x22\x27]*+[\x22\x27]'
            THEN regexp_replace({piece}, r'>(?!\z)|&(?:gt|#0*62|#x0*3[eE]);', '-')
        WHEN NOT contains({piece}, '&lt;') AND NOT contains({piece}, '&#') THEN {piece}
        ELSE regexp_replace({piece}, r'&(?:lt|#0*60|#x0*3[cC]);', '$0!') END"""


def escape_document_text(text: str) -> str:
    """Append ``!`` to every ``<`` in text content and replace any ``>`` in attribute values.

    In the fields that the reader returns, any unescaped ``<`` then starts a real tag that ends at the next ``>``.
    """
    return _transform_and_join(
        _pieces(
            text, r"(?:[^<]++|<[^!?<>][^<>\x22\x27]*+>)++", _CDATA, _COMMENT_OR_PI, _TAG
        ),
        _escape_token,
    )


def rename_case_conflicts(escaped_xml: str, names: Sequence[str]) -> str:
    """Rename elements that differ from one of ``names`` only by case, in the output of ``escape_document_text``.

    These elements get an underscore suffix, as do any elements that the new names could collide with.
    """
    pattern = "|".join(names)
    return rf"regexp_replace({escaped_xml}, r'</?+(?!(?:{pattern})[\s/>])(?iu:{pattern})_*+(?=[\s/>])', '$0_')"


def _may_exceed_reader_limits(text: str) -> str:
    """Check whether the document is large enough to hit a reader limit. False positives are possible."""
    count_checks = (
        f"regexp_count({text}, '{pattern}') >= {_READER_COUNT_LIMIT}"
        for pattern in ("</", "=")
    )
    return f"(octet_length({text}) >= {_READER_MAX_VALUE_LENGTH} OR {' OR '.join(count_checks)})"


def _strip_attributes(piece: str) -> str:
    """Strip a tag's attributes if they are well-formed. Other tokens are left unchanged."""
    space = r"[ \t\r\n]"
    valid_chars = r"\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}"
    reference = rf"&(?:amp|lt|gt|quot|apos);|{_CHARACTER_REFERENCE}"
    values = (
        rf"{quote}(?:[{valid_chars}&&[^<&{quote}]]++|{reference})*+{quote}"
        for quote in (r"\x22", r"\x27")
    )
    attribute = rf"{space}++({_NAME}){space}*+={space}*+(?:{'|'.join(values)})"
    names = f"regexp_extract_all({piece}, r'{attribute}', 1)"
    references = (
        f"array_distinct(regexp_extract_all({piece}, r'{_CHARACTER_REFERENCE}', 0))"
    )
    is_well_formed = rf"""{piece} RLIKE r'\A<{_NAME}(?:{attribute})*+{space}*+/?>\z'
        AND {_let("names", names, "size(names) = size(array_distinct(names))")}
        AND forall({references}, named -> {_decode_character_reference("named")} RLIKE r'\A[{valid_chars}]\z')"""
    stripped_tag = f"concat(regexp_extract({piece}, r'^<{_NAME}', 0), IF(endswith({piece}, '/>'), '/>', '>'))"
    return f"IF(startswith({piece}, '<') AND contains({piece}, '=') AND {is_well_formed}, {stripped_tag}, {piece})"


def _sort_tags_by_depth(tags: str, closing: bool) -> str:
    """Return the opening or closing tags as ``(depth, place, piece)`` structs, sorted by depth and then position.

    Depth is derived from a tag's rank among all tags and among tags of the same kind, so no running sum is needed.
    """
    ranked = f"transform({tags}, (tag, rank) -> named_struct('rank', rank, 'place', tag.place, 'piece', tag.piece))"
    filtered = f"filter({ranked}, tag -> startswith(tag.piece, '</') = {closing})"
    depth = "tag.rank - 2 * own" if closing else "2 * own - tag.rank + 1"
    tag_struct = (
        f"named_struct('depth', {depth}, 'place', tag.place, 'piece', tag.piece)"
    )
    return f"sort_array(transform({filtered}, (tag, own) -> {tag_struct}))"


def simplify_document(text: str, max_depth: int) -> str:
    """Strip attributes and flatten elements deeper than ``max_depth`` so the document fits the reader's limits.

    Text keeps its ancestors down to ``max_depth``, and an ill-formed document stays ill-formed. To ensure this, tags
    are matched here: at each depth, the opening and closing tag names must appear in the same order.
    """
    token_struct = f"named_struct('depth', 0, 'place', place, 'piece', {_strip_attributes('piece')})"
    tokens = f"transform({_tokenize_markup(text)}, (piece, place) -> {token_struct})"
    is_paired = "part.piece RLIKE '^<[^!?]' AND NOT endswith(part.piece, '/>')"
    tag_key = (
        f"tag -> concat(tag.depth, ' ', regexp_extract(tag.piece, r'^</?({_NAME})'))"
    )
    is_matched = rf"""transform(opening, {tag_key}) = transform(closing, {tag_key})
        AND forall(closing, tag -> tag.piece RLIKE r'\A</{_NAME}\s*+>\z')"""
    self_closing = r"regexp_replace(part.piece, r'(?s)\A</?(.*)>\z', '<$1/>')"
    flattened = f"""transform(
        concat(opening, closing, filter(pieces, part -> NOT ({is_paired}))),
        part -> named_struct('place', part.place, 'piece', IF(part.depth > {max_depth}, {self_closing}, part.piece)))"""
    body = f"IF({is_matched}, array_join(sort_array({flattened}).piece, ''), {_ILL_FORMED})"
    body = _let(
        "opening",
        _sort_tags_by_depth("tags", closing=False),
        _let("closing", _sort_tags_by_depth("tags", closing=True), body),
    )
    return _let(
        "pieces", tokens, _let("tags", f"filter(pieces, part -> {is_paired})", body)
    )


def read_document(preprocessed_xml: str, schema: str, max_depth: int) -> str:
    """Parse the document into a ``schema`` struct nested ``max_depth`` levels deep, or null if it is ill-formed.

    Only large documents that the reader rejects are passed through ``simplify_document`` and retried.
    """
    fields = f"{schema}, _damage string"
    text = f"IF(is_retry, {simplify_document('prepared', max_depth)}, prepared)"
    is_valid = "(found IS NOT NULL AND found._damage IS NULL)"
    attempt = f"""IF(
        is_retry AND ({is_valid} OR NOT {_may_exceed_reader_limits("prepared")}),
        found,
        from_xml({text}, '{fields}', map('columnNameOfCorruptRecord', '_damage')))"""
    attempts = f"""aggregate(
        array(false, true),
        CAST(NULL AS struct<{fields}>),
        (found, is_retry) -> {attempt},
        found -> IF({is_valid}, found, NULL))"""
    return _let("prepared", preprocessed_xml, attempts)


def extract_field_text(field: str) -> str:
    """Extract the text content of a field parsed from the output of ``escape_document_text``."""
    return f"regexp_replace({field}, '(<)!|<[^>]*>', '$1')"
