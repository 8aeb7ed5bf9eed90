"""Column expressions used by the operators.  All are built-in Spark SQL
expressions, so they run inside whole-stage code generation on the JVM."""

from clickstrand.functions.text import first_token, line_tokens
from clickstrand.functions.parsing import (
    csv_fields, is_integer_text, is_digits, json_document, json_field_text,
    utf8_text,
)
from clickstrand.functions.timefmt import epoch_ms, utc_text
from clickstrand.functions.bloom import bloom_positions

__all__ = [
    "first_token", "line_tokens", "csv_fields", "is_integer_text", "is_digits",
    "json_document", "json_field_text", "utf8_text", "epoch_ms", "utc_text",
    "bloom_positions",
]
