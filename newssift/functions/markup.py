"""Extract text from HTML and XML that may be malformed or truncated.

Spark's XML functions reject an entire feed at the first unescaped ampersand, so this module uses regular expressions.
Their loops are possessive, which keeps matching linear and avoids stack overflows regardless of input length.
"""

from collections import defaultdict
from collections.abc import Callable
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from newssift.functions.binding import bind
from newssift.functions.charsets import C1_CONTROLS, C1_IN_WINDOWS_1252
from newssift.functions.text import literal_map

# Matches everything between a tag name and its ">" or "/>". Quotes are only significant around a value, and a trailing
# slash in an unquoted value is part of that value.
ATTRIBUTES = r"""(?:[^>=/]+|/(?!>)|=\s*+(?:"[^"]*"?|'[^']*'?|[^\s>]*))*+"""
# Unterminated comments and sections extend to the end of the input.
COMMENT = r"<!--(?:[^-]+|-(?!->))*+(?:-->)?"
_CDATA = r"<!\[CDATA\[(?:[^\]]+|\](?!\]>))*+(?:\]\]>)?"
# The XML declaration is matched as a tag instead, because some feeds omit its closing question mark.
_PROCESSING_INSTRUCTION = r"<\?(?!xml\s)\p{L}(?:[^?]+|\?(?!>))*+(?:\?>)?"
_HTML_TAG = rf"<[A-Za-z/!]{ATTRIBUTES}/?>?"
# An XML tag cannot contain "<", so a stray one in the text never consumes the next tag.
_XML_ATTRIBUTES = r"""(?:[^<>"']+|"[^<"]*"|'[^<']*')*+"""
_XML_TAG = rf"<[\p{{L}}_/?]{_XML_ATTRIBUTES}>"
_ENTITY = r"&(?:#[0-9]++|#[xX]\p{XDigit}++|\p{Alnum}++);"
# Entities that browsers also accept without a semicolon. The longest match takes precedence.
_LEGACY_ENTITIES = {
    f"&{name}": characters
    for name, characters in html5.items()
    if not name.endswith(";")
}
_LEGACY_ENTITY = "|".join(sorted(_LEGACY_ENTITIES, key=len, reverse=True))

_XML_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def html_to_text(html: Column, *, lenient: bool = False) -> Column:
    """Strip comments and tags without adding separators, then decode semicolon-terminated entities in a single pass.

    If ``lenient`` is set, also decode the legacy entities that browsers accept without a semicolon.
    """
    decoders = (
        [_decode_named_entity, _decode_legacy_entity]
        if lenient
        else [_decode_named_entity]
    )

    def decode(piece: Column) -> Column:
        return (
            F.when(~piece.startswith("&"), piece)
            .when(
                piece.startswith("&#"),
                _apply_html_replacements(_decode_numeric_entity(piece)),
            )
            .otherwise(F.coalesce(*(decoder(piece) for decoder in decoders), piece))
        )

    def decode_entities(text: Column) -> Column:
        pieces = F.regexp_extract_all(
            text, F.lit(f"[^&]+|{_ENTITY}{'?' if lenient else ''}|&"), 0
        )
        return F.when(
            text.contains("&"), F.array_join(F.transform(pieces, decode), "")
        ).otherwise(text)

    return bind(F.regexp_replace(html, f"{COMMENT}|{_HTML_TAG}", ""), decode_entities)


def xml_to_text(content: Column) -> Column:
    """Extract the text of an XML element and its children, keeping CDATA verbatim and decoding entities once."""

    def decode(piece: Column) -> Column:
        prefix_len = len("<![CDATA[")
        suffix_len = len("]]>")
        return (
            F.when(
                piece.startswith("&#"), F.coalesce(_decode_numeric_entity(piece), piece)
            )
            .when(
                piece.startswith("&"),
                F.coalesce(F.try_element_at(literal_map(_XML_ENTITIES), piece), piece),
            )
            .when(~piece.startswith("<") | (piece == "<"), piece)
            .when(
                piece.startswith("<!["),
                F.substr(
                    piece,
                    F.lit(prefix_len + 1),
                    F.length(piece) - prefix_len - suffix_len,
                ),
            )
        )

    markup_pattern = (
        f"{_ENTITY}|{_CDATA}|{COMMENT}|{_PROCESSING_INSTRUCTION}|{_XML_TAG}"
    )
    pieces = F.regexp_extract_all(content, F.lit(f"[^<&]+|{markup_pattern}|[<&]"), 0)
    has_markup = content.contains("&") | content.contains("<")
    return F.when(has_markup, F.array_join(F.transform(pieces, decode), "")).otherwise(
        content
    )


def extract_xml_elements(document: Column, name: str, limit: Column) -> Column:
    """Return the first ``limit`` complete ``name`` elements at any depth, in document order and without end tags."""

    def build_elements(pieces: Column) -> Column:
        return F.transform(
            F.slice(_match_tag_pairs(pieces), 1, limit),
            lambda pair: _joined(pieces, pair[0], pair[1]),
        )

    return bind(_split_at_tags(document, name), build_elements)


def extract_first_xml_content(markup: Column, name: str) -> Column:
    """Return the raw content of the first element named exactly ``name``, or null if there is none.

    An unclosed element extends to the end of the input.
    """

    def extract_nested_content(pieces: Column) -> Column:
        balanced_end_indices = F.filter(
            _find_indices(pieces, _is_end_tag), lambda pos, i: pos == 2 * i + 1
        )
        element = _joined(
            pieces, F.lit(0), F.coalesce(F.get(balanced_end_indices, 0), F.size(pieces))
        )
        return F.regexp_replace(element, rf"\A<{start}", "")

    def extract_content(match: Column) -> Column:
        nested = bind(
            _split_at_tags(F.regexp_extract(markup, rf"(?s){prefix}(.*)", 1), name),
            extract_nested_content,
        )
        return F.when(match.endswith(f"<{name}"), nested).when(
            match != "", F.substr(match, F.lit(2))
        )

    start, end = _xml_tag_patterns(name)
    prefix = rf"\A{_xml_content_pattern(start)}"
    # Capture the start tag's ">" to distinguish an empty element from a missing one. Also capture the start of any
    # nested element with the same name.
    pattern = rf"{prefix}<{name}{_XML_ATTRIBUTES}((?<=/)>|>{_xml_content_pattern(f'{start}|{end}')}(?:<{name})?)"
    return bind(F.regexp_extract(markup, pattern, 1), extract_content)


def _xml_tag_patterns(name: str) -> tuple[str, str]:
    """Return patterns for an element's start and end tags, excluding the leading "<"."""
    return rf"{name}(?=[\s/>]){_XML_ATTRIBUTES}>", rf"/{name}\s*+>"


def _xml_content_pattern(stop_tags: str) -> str:
    # Match a plain tag and its trailing text in one step. This is by far the most common case, so it is tried first.
    return rf"(?:<(?![!?]|{stop_tags})[^<]*|[^<]+|{_CDATA}|{COMMENT}|{_PROCESSING_INSTRUCTION}|<(?=[!?]))*+"


def _split_at_tags(document: Column, name: str) -> Column:
    """Split the document before each ``name`` tag, dropping everything before the first.

    The "/>" of a self-closing tag is treated as its end tag.
    """
    start, end = _xml_tag_patterns(name)
    content_pattern = _xml_content_pattern(f"{start}|{end}")
    self_closing_prefix = (
        rf"<(?={start}(?<=/>))(?:[^<>\"'/]+|\"[^\"]*+\"|'[^']*+'|/(?!>))*+"
    )
    # After the first piece, only the remainder of a self-closing tag can start with a slash.
    piece_pattern = (
        rf"{self_closing_prefix}|(?:<{start}|<{end}|(?<!\A)/>){content_pattern}"
    )
    return F.regexp_extract_all(
        document, F.lit(rf"\G(?:\A{content_pattern})?+({piece_pattern})"), 1
    )


def _is_end_tag(piece: Column) -> Column:
    return piece.startswith("</") | piece.startswith("/>")


def _find_indices(pieces: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_compact(
        F.transform(pieces, lambda piece, pos: F.when(predicate(piece), pos))
    )


def _joined(pieces: Column, start: Column, end: Column) -> Column:
    return F.array_join(F.slice(pieces, start + 1, end - start), "")


def _match_tag_pairs(pieces: Column) -> Column:
    """Return the start and end tag indices of each complete element, in document order and at any nesting depth.

    A tag's depth is derived from its index among all tags and its index among tags of the same type (start or end).
    When sorted by depth and then by index, each end tag directly follows its start tag.
    """

    def pair_adjacent_tags(sorted_tags: Column) -> Column:
        def pair_with_end_tag(tag: Column, i: Column) -> Column:
            next_tag = F.get(sorted_tags, i + 1)
            return F.when(
                (next_tag[0] == tag[0]) & ~_is_end_tag(pieces[tag[1]]),
                F.array(tag[1], next_tag[1]),
            )

        return F.array_compact(F.transform(sorted_tags, pair_with_end_tag))

    start_tags = F.transform(
        _find_indices(pieces, lambda piece: ~_is_end_tag(piece)),
        lambda pos, i: F.array(2 * i - pos, pos),
    )
    end_tags = F.transform(
        _find_indices(pieces, _is_end_tag), lambda pos, i: F.array(pos - 2 * i - 1, pos)
    )
    return F.sort_array(
        bind(F.sort_array(F.concat(start_tags, end_tags)), pair_adjacent_tags)
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a decimal or hexadecimal entity, returning null for an invalid code point."""
    decimal = F.btrim(entity, F.lit("&#;")).try_cast("int")
    hexadecimal = F.conv(
        F.regexp_extract(entity, r"[xX]0*+(\p{XDigit}{1,6})\b", 1), 16, 10
    ).try_cast("int")

    def decode_code_point(code_point: Column) -> Column:
        # Prepend a byte order mark for the decoder to consume, so that U+FEFF itself can be decoded.
        utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0")))
        return F.when(
            code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF),
            F.decode(utf32, "utf-32"),
        )

    return bind(F.coalesce(decimal, hexadecimal), decode_code_point)


def _apply_html_replacements(character: Column) -> Column:
    """HTML reads numbers in the C1 control range as windows-1252, and impossible numbers as U+FFFD."""
    replacements = "".join(
        c1 if char == _REPLACEMENT_CHARACTER else char
        for c1, char in zip(C1_CONTROLS, C1_IN_WINDOWS_1252)
    )
    return F.coalesce(
        F.translate(character, C1_CONTROLS, replacements), F.lit(_REPLACEMENT_CHARACTER)
    )


def _decode_named_entity(entity: Column) -> Column:
    """Decode a named HTML entity, returning null if it is unknown or has no semicolon."""
    # Spark map lookups are linear, so the 2,000 entities are bucketed by first letter, as in " &le;≤ &lt;<".
    # Each bucket is searched from the end, so the common HTML 4 entities go last.
    buckets = defaultdict(str)
    for name in sorted(html5, key=lambda name: name[:-1] in name2codepoint):
        if name.endswith(";"):
            buckets[name[0]] += f" &{name}{html5[name]}"
    bucket = F.try_element_at(literal_map(buckets), F.substring(entity, 2, 1))
    # For an unknown entity this returns the whole bucket, which starts with a space.
    remainder = F.call_function("substring_index", bucket, entity, F.lit(-1))
    return F.when(
        entity.endswith(";"),
        F.get(F.array_remove(F.array(F.substring_index(remainder, " ", 1)), ""), 0),
    )


def _decode_legacy_entity(entity: Column) -> Column:
    """Decode a leading legacy entity and keep the remainder unchanged. Return null if there is no such prefix."""
    prefix = F.regexp_extract(entity, _LEGACY_ENTITY, 0)
    return F.concat(
        F.try_element_at(literal_map(_LEGACY_ENTITIES), prefix),
        F.substr(entity, F.length(prefix) + 1),
    )
