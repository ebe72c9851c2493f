"""Minimal HTML parsing for quote pages: table cells and link targets."""

from functools import cache
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_NON_CONTENT_PATTERN = (
    r"(?is)<(?=[!s][-ct])(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*+>|\z))"
)

# Entity names that the HTML standard also accepts without a semicolon, longest first.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((name for name in html5 if name[-1] != ";"), key=len, reverse=True)
)
_NUMERIC_ENTITY = r"#(?:[0-9]++|[xX][0-9a-fA-F]++);?"


def _opening_tag_pattern(tag_names: str) -> str:
    return rf"<(?i:{tag_names})(?=[\s/>]){_ATTRIBUTES}>"


def _strip_non_content(html: Column) -> Column:
    """Remove comments, scripts and styles, whose text may look like markup."""
    return F.regexp_replace(html, _NON_CONTENT_PATTERN, "")


def has_table(html: Column) -> Column:
    """Check whether the page contains a table element."""
    return _strip_non_content(html).rlike(_opening_tag_pattern("table"))


def parse_first_table(html: Column) -> Column:
    """Parse the first table into an array of rows, each an array of trimmed cell texts.

    Returns an empty array if the page has no table or is truncated before the table ends.
    """
    content_pattern = r"(?:[^<]++|<(?!/(?i:table)\s*+>))*+"
    table_html = F.regexp_extract(
        _strip_non_content(html),
        f"{_opening_tag_pattern('table')}({content_pattern})<",
        1,
    )
    # Strip all tags and any text after the end of a cell, keeping only the "<tr", "<td" and "<th"
    # prefixes of opening tags as delimiters.
    tag_pattern = rf"(?i)(<t[rdh])(?=[\s/>]){_ATTRIBUTES}>|</t[rdh]\s*+>[^<]*+|</?[a-z]{_ATTRIBUTES}>"
    delimited_text = F.regexp_replace(table_html, tag_pattern, "$1")
    # Replace the common &nbsp; first so most rows skip full decoding. It cannot form a delimiter.
    normalized_text = F.replace(delimited_text, F.lit("&nbsp;"), F.lit(html5["nbsp;"]))
    return F.transform(_split_and_trim(normalized_text, "<tr"), _parse_cells)


def _parse_cells(row: Column) -> Column:
    """Split a row into cells before decoding them, so no entity is mistaken for a tag."""

    def decode_and_trim(cell: Column) -> Column:
        return F.regexp_extract(decode_entities(cell), r"(?U)\s*+((?:\s*+\S++)*+)", 1)

    cells = _split_and_trim(row, "<t[dh]")
    return F.when(row.contains("&"), F.transform(cells, decode_and_trim)).otherwise(
        cells
    )


def _split_and_trim(text: Column, delimiter: str) -> Column:
    """Return the text after each delimiter, trimmed of surrounding whitespace."""
    segment_pattern = rf"(?iU){delimiter}\s*+((?:\s*+(?:[^\s<]++|(?!{delimiter})<))*+)"
    return F.regexp_extract_all(text, F.lit(segment_pattern), 1)


def extract_cell_link(html: Column, cell_class: str) -> Column:
    """Return the href of the first link directly inside a ``td`` of that class; empty if none."""
    class_list_pattern = rf"""["'](?:[^"'>]*\s)?{cell_class}[\s"']"""
    cell_pattern = rf"<(?i:td)(?=[^>]*\s(?i:class)\s*+=\s*+(?:{class_list_pattern}|{cell_class}[\s>])){_ATTRIBUTES}>"
    element_pattern = r"(?is:<(?!(?:a|td|tr)\b)(\w++).*?</\1\s*+>)"
    siblings_pattern = (
        rf"(?:[^<]++|{_opening_tag_pattern('br|hr|img|input|wbr')}|{element_pattern})*+"
    )
    anchor_tag = F.regexp_extract(
        _strip_non_content(html),
        rf"{cell_pattern}{siblings_pattern}({_opening_tag_pattern('a')})",
        2,
    )
    href = F.regexp_extract(
        anchor_tag, r"""(?i)\shref\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", 1
    )
    return decode_entities(F.btrim(href, F.lit("\"'")))


def decode_entities(text: Column) -> Column:
    """Decode all entities in the text according to the HTML standard."""
    tokens = F.regexp_extract_all(
        text, F.lit(f"&{_NUMERIC_ENTITY}|&[a-zA-Z0-9]*+;?|[^&]++"), 0
    )
    return F.array_join(F.transform(tokens, _decode_entity), "")


def _decode_entity(piece: Column) -> Column:
    entity_map = F.str_to_map(
        F.lit(_build_entity_table()), F.lit("\x01"), F.lit("\x02")
    )
    decimal_value = F.regexp_extract(piece, r"\A&#([0-9]+)", 1).try_cast("int")
    hex_digits = F.regexp_extract(piece, r"\A&#[xX]0*([0-9a-fA-F]+)", 1)
    code_point = F.coalesce(F.hex(decimal_value), F.upper(hex_digits))
    is_valid_code_point = code_point.rlike(r"\A(?!D[89A-F]..\z)(?:.{1,5}|10....)\z")
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(code_point, 8, "0")))
    decoded_numeric = F.coalesce(
        F.try_element_at(entity_map, code_point),
        F.when(is_valid_code_point, F.decode(utf32, "UTF-32")),
        F.lit("\N{REPLACEMENT CHARACTER}"),
    )
    legacy_entity = F.regexp_extract(piece, rf"\A&(?:{_LEGACY_ENTITY_NAMES})", 0)
    decoded_named = F.coalesce(
        F.try_element_at(entity_map, piece),
        F.concat(
            F.try_element_at(entity_map, legacy_entity),
            F.substr(piece, F.length(legacy_entity) + 1),
        ),
        piece,
    )
    return (
        F.when(piece.startswith("&#"), decoded_numeric)
        .when(piece.startswith("&"), decoded_named)
        .otherwise(piece)
    )


@cache
def _build_entity_table() -> str:
    """Build the entity lookup table, serialized for ``str_to_map``.

    It covers all named entities, plus the control characters and noncharacters that need special
    handling, keyed by hex code point.
    """
    plane_ends = (
        plane << 16 | offset for plane in range(17) for offset in (0xFFFE, 0xFFFF)
    )
    code_points = (
        *range(0x20),
        *range(0x7F, 0xA0),
        *range(0xFDD0, 0xFDF0),
        *plane_ends,
    )
    entries = {
        f"{code_point:X}": unescape(f"&#{code_point};") for code_point in code_points
    }
    entries |= {f"&{name}": text for name, text in html5.items()}
    return "\x01".join(map("\x02".join, entries.items()))
