"""Strict field parsing: delimited text, integers written in text and JSON."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\z`` anchors at the very end of the text.  ``$`` would also match before a
# trailing carriage return, which must make a field invalid.
_SIGNED_INT = r"^-?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def csv_fields(line: Column, sep: str = ",") -> Column:
    """Split on every ``sep``, taken literally, keeping empty and trailing empty fields."""
    return F.split(line, re.escape(sep), -1)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is ASCII digits after an optional minus sign and fits
    a signed 64-bit integer."""
    return text.rlike(_SIGNED_INT) & text.try_cast("bigint").isNotNull()


def is_digits(text: Column) -> Column:
    """True when ``text`` is one or more ASCII digits."""
    return text.rlike(_DIGITS)


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8 text; null for null or invalid byte sequences."""
    return F.try_validate_utf8(data.cast("string"))


def json_document(text: Column) -> Column:
    """Parse ``text`` as exactly one complete JSON value into a VARIANT.

    The parser stops after the first value and would accept trailing text such
    as ``{"a":1} x``.  Embedding the text once as an array element and once as
    an object member makes any trailing non-space text a syntax error in at
    least one of the two, so the result is null unless the whole text is one
    JSON value (surrounding JSON white space allowed).
    """
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    element_ok = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(element_ok, F.try_variant_get(member, "$.v", "variant"))


def json_field_text(doc: Column, path: str) -> Column:
    """The value at ``path`` as text: a string's content, a number's digits,
    null when missing or JSON null."""
    return F.try_variant_get(doc, path, "string")


def json_type(doc: Column, path: str) -> Column:
    """Variant type name at ``path`` (e.g. BIGINT, STRING, OBJECT<...>)."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))
