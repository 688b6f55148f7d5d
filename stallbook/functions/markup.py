"""Extract elements and text from saved HTML pages using Spark's built-in regex functions.

Pages are the largest input, so parsing stays in the JVM. ``tokenize`` scans a page once and wraps each
real tag in two reserved delimiters. Markup inside a comment, script or attribute is not delimited, so the
other functions, which all expect tokenized HTML, can't mistake it for an element. Their patterns use
possessive quantifiers so that stack usage doesn't grow with page length.

Element boundaries are found by tracking depth, so arbitrary nesting is supported. Entity decoding follows
the HTML standard.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from html import unescape
from html.entities import entitydefs, html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    concat,
    contains,
    decode,
    element_at,
    expr,
    format_string,
    get,
    least,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    startswith,
    str_to_map,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from stallbook.functions.text import WHITE_SPACE, trim_text

# Void elements, elements with no visible text, and elements that cause a line break.
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
_HIDDEN_TAGS = "script|style"
_LINE_BREAK_TAGS = "br|div|p"

# The tag delimiters are Unicode noncharacters, which are reserved for internal use and don't occur in text.
_OPEN, _CLOSE = chr(0xFDD0), chr(0xFDD1)

ANY_TAG_NAME = rf"(?>[a-z][^\s/{_CLOSE}]*)"
_TAG_NAME_END = rf"(?=[\s/{_CLOSE}])"
_TAG_END = f"[^{_CLOSE}]*{_CLOSE}"
_QUOTED_VALUE = r"""(?:"[^"]*"|'[^']*')"""
_TABLE_TAGS = "tr|thead|tbody|tfoot|table"

# Spark map lookups are linear scans, so the more common HTML 4 entities come first.
_NAMED_ENTITIES = {
    f"&{name}": html5[name]
    for name in sorted(html5, key=lambda name: name[:-1] not in entitydefs)
}
_LEGACY_ENTITIES = {
    name: text for name, text in _NAMED_ENTITIES.items() if not name.endswith(";")
}
# Numeric entities that don't decode to their own code point: controls, Windows-1252 characters and noncharacters.
_SPECIAL_CODE_POINTS = [
    *range(0xA0),
    *range(0xFDD0, 0xFDF0),
    *(plane << 16 | offset for plane in range(17) for offset in (0xFFFE, 0xFFFF)),
]
_NUMERIC_ENTITY_OVERRIDES = {
    f"{code:08X}": unescape(f"&#{code};")
    for code in _SPECIAL_CODE_POINTS
    if unescape(f"&#{code};") != chr(code)
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how many times ``body`` references it."""
    return get(transform(array(value), body), 0)


def _until_tag_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes everything up to the first tag whose start matches ``stop_pattern``."""
    return f"[^{_OPEN}]*(?:{_OPEN}(?!{stop_pattern})[^{_OPEN}]*)*+"


def _mark_table_depths(html: Column) -> Column:
    """Insert a marker tag with the table nesting depth after each table tag, except at depth 1."""
    table_start, table_end = (
        f"{_OPEN}{slash}table{_TAG_NAME_END}{_TAG_END}" for slash in ("", "/")
    )
    tag_pattern = f"(?i){_OPEN}/?(?:{_TABLE_TAGS}|td|th){_TAG_NAME_END}{_TAG_END}"

    def opens_table(segment: Column) -> Column:
        return rlike(segment, lit(rf"(?i)\A{table_start}")).cast("int")

    def append_depth(depths: Column, segment: Column) -> Column:
        closes_table = rlike(
            substring_index(segment, _OPEN, -1), lit(rf"(?i)\A{table_end[1:]}")
        ).cast("int")
        return array_append(
            depths, element_at(depths, -1) + opens_table(segment) - closes_table
        )

    def mark_segment(segment: Column, outer_depth: Column) -> Column:
        depth = outer_depth + opens_table(segment)
        with_markers = regexp_replace(
            segment, lit(tag_pattern), format_string(f"$0{_OPEN}#%d{_CLOSE}", depth)
        )
        return when(depth == 1, segment).otherwise(with_markers)

    def mark_and_concat(segments: Column) -> Column:
        depths = aggregate(segments, array(lit(0)).cast("array<int>"), append_depth)
        return array_join(zip_with(segments, depths, mark_segment), "")

    segment_pattern = f"(?i)(?:{table_start})?{_until_tag_pattern('/?table' + _TAG_NAME_END)}(?:{table_end})?"
    return _let(regexp_extract_all(html, lit(segment_pattern), 0), mark_and_concat)


def tokenize(html: Column) -> Column:
    """Wrap tags in delimiters. Comments, scripts and styles become empty tags, which still separate text nodes."""
    hidden_pattern = rf"!--.*?(?:-->|\z)|({_HIDDEN_TAGS})[\s/>].*?(?:</\1\s*>|\z)"
    tag_pattern = rf"([a-z/!?][^>=]*(?:=\s*{_QUOTED_VALUE}?[^>=]*)*+)>?"
    delimited = regexp_replace(
        html,
        f"(?is)<(?:(?=[!s])(?:{hidden_pattern})|{tag_pattern})",
        f"{_OPEN}$2{_CLOSE}",
    )
    # Decode the most common entity up front so that most strings can skip full entity decoding.
    return _mark_table_depths(
        replace(delimited, lit("&nbsp;"), lit("\N{NO-BREAK SPACE}"))
    )


def _attribute_name_pattern(name: str) -> str:
    any_attribute = (
        rf"(?>[\s/]*[^\s/={_CLOSE}]+(?:\s*=\s*(?:{_QUOTED_VALUE}|[^\s{_CLOSE}]*))?)"
    )
    return rf"(?>{any_attribute}*?[\s/]*{re.escape(name)}(?=[\s/={_CLOSE}]))"


def has_attribute(name: str) -> str:
    return f"(?={_attribute_name_pattern(name)})"


def attribute_equals(name: str, value: str) -> str:
    value = re.escape(value)
    return rf"""(?={_attribute_name_pattern(name)}\s*=\s*(?-i:"{value}"|'{value}'|{value}[\s{_CLOSE}]))"""


def has_class(name: str) -> str:
    name = re.escape(name)
    class_list_pattern = "|".join(
        rf"{quote}(?:[^{quote}]*\s)??{name}[\s{quote}]" for quote in "\"'"
    )
    return rf"(?={_attribute_name_pattern('class')}\s*=\s*(?-i:{class_list_pattern}|{name}[\s{_CLOSE}]))"


def selector(name: str, *conditions: str) -> str:
    """Build a regex for elements with this tag name that meet all conditions, such as ``has_class('row')``."""
    return name + (r"(?=[\s/])" + "".join(conditions) if conditions else _TAG_NAME_END)


def extract_table_elements(html: Column, tag_selector: str) -> Column:
    """Extract the inner HTML of each matching table row or cell, in document order. End tags may be omitted."""
    boundary_tags = _TABLE_TAGS + ("" if tag_selector.startswith("tr") else "|td|th")
    depth_marker, same_depth = f"((?:{_OPEN}#{_TAG_END})?+)", rf"\1(?!{_OPEN}#)"
    content = _until_tag_pattern(
        f"/?(?=t)(?:{boundary_tags}){_TAG_NAME_END}{_TAG_END}{same_depth}"
    )
    return regexp_extract_all(
        html,
        lit(f"(?i){_OPEN}{tag_selector}{_TAG_END}{depth_marker}(?=({content}))"),
        2,
    )


def _leading_element(html: Column) -> Column:
    """Extract the element at the start of ``html``, up to its matching end tag."""

    def track_depth(acc: Column, segment: Column) -> Column:
        depth = acc[0] + when(startswith(segment, lit(f"{_OPEN}/")), -1).otherwise(1)
        return when(acc[0] == 0, acc).otherwise(
            array(depth, acc[1] + least(depth, lit(1)))
        )

    def concat_until_end_tag(segments: Column) -> Column:
        depth_and_count = aggregate(
            F.slice(segments, 2, size(segments)), expr("array(1, 1)"), track_depth
        )
        return array_join(F.slice(segments, 1, depth_and_count[1]), "")

    # Split the HTML before each start and end tag with this element's name.
    start_tag = substring_index(html, _CLOSE, 1)
    name = regexp_replace(
        regexp_extract(start_tag, rf"{_OPEN}([^\s/]*)", 1), r"\p{Punct}", r"\\$0"
    )
    segment_pattern = replace(
        lit(f"(?i){_OPEN}{_until_tag_pattern('/?NAME' + _TAG_NAME_END)}"),
        lit("NAME"),
        name,
    )
    segments = regexp_extract_all(html, segment_pattern, 0)
    is_void = rlike(start_tag, lit(rf"(?i){_OPEN}(?:{_VOID_TAGS})(?:[\s/]|\z)"))
    return when(is_void, "").when(html != "", _let(segments, concat_until_end_tag))


def first_element(html: Column, tag_selector: str) -> Column:
    """Return the HTML of the first matching element without its end tag, or null if there is no match."""
    return _let(
        regexp_extract(html, f"(?is){_OPEN}(?={tag_selector}).*", 0), _leading_element
    )


def attribute_values(html: Column, tag_name: str, attribute: str) -> Column:
    """Return the decoded ``attribute`` value of each ``tag_name`` element that has it, in document order."""
    value_pattern = rf"""(?:\s*=\s*["']?((?<=")[^"{_CLOSE}]*|(?<=')[^'{_CLOSE}]*|[^\s{_CLOSE}]*))?"""
    pattern = f"(?i){_OPEN}{selector(tag_name)}{_attribute_name_pattern(attribute)}{value_pattern}"
    return transform(regexp_extract_all(html, lit(pattern), 1), decode_entities)


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    entries = _OPEN.join(f"{name}{_CLOSE}{text}" for name, text in mapping.items())
    return try_element_at(str_to_map(lit(entries), lit(_OPEN), lit(_CLOSE)), key)


def _decode_numeric_entity(piece: Column) -> Column:
    def decode_code_point(hex_code: Column) -> Column:
        # Accept code points up to U+10FFFF, excluding surrogates.
        is_scalar_value = rlike(hex_code, lit(r"\A(?!0000D[89A-F])00(0|10)"))
        decoded = when(
            is_scalar_value,
            decode(concat(lit(b"\0\0\xfe\xff"), unhex(hex_code)), "UTF-32"),
        )
        return coalesce(
            _map_lookup(_NUMERIC_ENTITY_OVERRIDES, hex_code),
            decoded,
            lit("\N{REPLACEMENT CHARACTER}"),
        )

    # Eight significant digits are already out of range in either base, so the rest can be ignored.
    digits = regexp_extract(piece, r"0*(\p{XDigit}{1,8})", 1)
    base = when(rlike(piece, lit("[xX]")), 16).otherwise(10)
    return _let(
        lpad(call_function("conv", digits, base, lit(16)), 8, "0"), decode_code_point
    )


def _decode_legacy_entity(piece: Column) -> Column:
    """Decode a legacy named entity, which needs no semicolon even when followed by more letters."""
    longest_first = "|".join(sorted(_LEGACY_ENTITIES, key=len, reverse=True))
    name = regexp_extract(piece, longest_first, 0)
    return replace(piece, name, _map_lookup(_LEGACY_ENTITIES, name))


def _decode_entity(piece: Column) -> Column:
    named = coalesce(
        _map_lookup(_NAMED_ENTITIES, piece), _decode_legacy_entity(piece), piece
    )
    numeric = when(startswith(piece, lit("&#")), _decode_numeric_entity(piece))
    return numeric.when(startswith(piece, lit("&")), named).otherwise(piece)


def decode_entities(text: Column) -> Column:
    """Decode HTML entities in a single pass: '&amp;lt;' becomes '&lt;'. Unknown entities are left unchanged."""
    tokens = regexp_extract_all(
        text, lit(r"[^&]+|&(?:(?:#[0-9]++|#[xX]\p{XDigit}++|\p{Alnum}++);?)?"), 0
    )
    return when(
        contains(text, lit("&")), array_join(transform(tokens, _decode_entity), "")
    ).otherwise(text)


def joined_text(html: Column) -> Column:
    """Strip whitespace from each text node and concatenate the nodes with no separator."""
    whitespace = f"[{WHITE_SPACE}]"
    boundary_pattern = rf"(?:\A|(?<!{whitespace}){whitespace}*+(?={_OPEN}|\z))(?:{_OPEN}{_TAG_END}|{whitespace})*+"
    return regexp_replace(decode_entities(html), boundary_pattern, "")


def rendered_text(html: Column) -> Column:
    """Extract text as a browser renders it: whitespace collapsed, one line per block, no empty lines."""
    inline_tag = f"(?i){_OPEN}(?!/?(?:{_LINE_BREAK_TAGS}){_TAG_NAME_END}){_TAG_END}"
    collapsed = regexp_replace(
        regexp_replace(decode_entities(html), inline_tag, ""), r"[ \t\n\f\r]+", " "
    )
    rendered = trim_text(
        regexp_replace(collapsed, f" ?(?:{_OPEN}{_TAG_END} ?)++", "\n")
    )
    word = f"[^{WHITE_SPACE}&{_OPEN}]+"
    is_plain_text = rlike(html, lit(rf"\A(?>{word})(?:\p{{Zs}}{word})*+\z"))
    return when(is_plain_text, html).otherwise(rendered)
