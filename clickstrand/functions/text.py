"""Tokenising text lines on the space character U+0020 only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line: Column) -> Column:
    """Array of the space-separated tokens of ``line``.

    An empty line has one token, the empty string; a line of only spaces has
    none; any other line loses its trailing spaces and is split at every single
    space, so leading and repeated spaces give empty tokens.  Tabs, carriage
    returns and all other characters stay inside tokens.
    """
    trimmed = F.rtrim(line)
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def first_token(line: Column) -> Column:
    """Text before the first space, the whole line when it has none; empty for
    empty lines, lines of only spaces and lines starting with a space."""
    return F.substring_index(line, " ", 1)
