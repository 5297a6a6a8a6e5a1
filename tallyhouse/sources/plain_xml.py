"""Detect plain XML documents, which ``from_xml`` can parse losslessly.

The regex matches only documents that are guaranteed to be well-formed and conform to the schema.
False negatives only cost performance: all other documents fall back to the strict parser.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

from pyspark.sql.types import ArrayType, DataType, StructType

# Listed individually because Java's regex engine matches single characters much faster than ranges.
_CONTROL_CHARS = "".join(
    rf"\x{code:02X}" for code in range(32) if chr(code) not in "\t\r\n"
)
# Characters that XML forbids, plus the replacement character (U+FFFD) produced by invalid UTF-8.
_FORBIDDEN_CHARS = _CONTROL_CHARS + r"\x{FFFD}-\x{FFFF}"

_SPACE = r"[ \t\r\n]"
# Predefined entities, plus numeric character references in ranges where every code point is valid.
_ENTITY = (
    r"&(?:amp|lt|gt|quot|apos|#(?:[1-9]\d{2,3}|[1-4]\d{4}|[1-9]\d{5}|3[2-9]|[4-9]\d));"
)
_TEXT = rf"(?:[^<>&{_FORBIDDEN_CHARS}]++|{_ENTITY}|<!\[CDATA\[[^\]{_FORBIDDEN_CHARS}]++\]\]>)*+"
_QUOTED_VALUE = rf"""(?:"[^"<&{_FORBIDDEN_CHARS}]*+"|'[^'<&{_FORBIDDEN_CHARS}]*+')"""
_BETWEEN_RECORDS = rf"(?:{_SPACE}++|<!--(?:-?[^\-{_FORBIDDEN_CHARS}]++)*+-->)*+"
_DECLARATION = (
    r"""<\?xml version=(?:"1\.0"|'1\.0')(?: encoding=(?i:"UTF-8"|'UTF-8'))?"""
    r"""(?: standalone=(?:"yes"|'yes'|"no"|'no'))? ?\?>"""
)


def build_plain_xml_pattern(root_tag: str, row_tag: str, schema: StructType) -> str:
    """Build a regex that matches contiguous records one at a time, then the root's closing tag.

    A document is plain if and only if matching reaches that closing tag.
    """
    start_pattern = rf"\A\x{{FEFF}}?(?:{_DECLARATION})?{_BETWEEN_RECORDS}<{root_tag}>"
    record_pattern = _build_element_pattern(
        row_tag, schema, declared="|".join([row_tag, *_iter_tag_names(schema)])
    )
    end_pattern = rf"</{root_tag}>(?={_SPACE}*+\z)"
    return rf"\G(?:{start_pattern}|(?!\A)){_BETWEEN_RECORDS}({record_pattern}|{end_pattern})"


def _iter_tag_names(schema: StructType) -> Iterator[str]:
    for field in schema:
        if not field.name.startswith("_"):
            yield field.name
        if isinstance(field.dataType, StructType):
            yield from _iter_tag_names(field.dataType)


def _build_element_pattern(tag: str, kind: DataType, declared: str) -> str:
    """Build a regex for an element of type ``kind`` that rejects misplaced ``declared`` tags."""
    if not isinstance(kind, StructType):
        return rf"<{tag}(?:/>|>{_TEXT}</{tag}>)"

    attribute_names = [
        name[1:] for name in kind.names if name.startswith("_") and name != "_VALUE"
    ]
    attributes_pattern = "|".join(
        "".join(f"(?: {name}={_QUOTED_VALUE})?" for name in order)
        for order in permutations(attribute_names)
    )
    if "_VALUE" in kind.names:
        # from_xml would drop whitespace-only text in an element that has attributes.
        not_blank = rf"(?=</|{_SPACE}*+(?![<&])[!-~])"
        return rf"<{tag}(?:{attributes_pattern})(?:/>|>{not_blank}{_TEXT}</{tag}>)"

    known_field_pattern = "|".join(
        _build_element_pattern(field.name, field.dataType.elementType, declared)
        for field in kind
        if isinstance(field.dataType, ArrayType)
    )

    def build_fields_pattern(group_name: str) -> str:
        unknown_field_pattern = rf"<(?!(?:{declared})>)(?<{group_name}>[a-z]{{1,99}}+)>{_TEXT}</\k<{group_name}>>"
        return rf"(?:{_SPACE}*+(?:{known_field_pattern}|{unknown_field_pattern}))*+{_SPACE}*+"

    # Match each nested struct at most once, because from_xml would keep only the last occurrence.
    structs_pattern = "".join(
        f"(?:{_build_element_pattern(field.name, field.dataType, declared)}{build_fields_pattern('after' + field.name)})?+"
        for field in kind
        if isinstance(field.dataType, StructType)
    )
    return rf"<{tag}(?:{attributes_pattern})>{build_fields_pattern('in' + tag)}{structs_pattern}</{tag}>"
