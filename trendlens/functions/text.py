"""Text-field helpers for positional log formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed base-10 integer of ASCII digits only.  \z anchors the
# very end: with $ a value ending in a line break would still match.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_trailing_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.when(
        line.endswith("\r"), line.substr(F.lit(1), F.length(line) - F.lit(1))
    ).otherwise(line)


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, null when the line is short."""
    return F.get(fields, index)


def trim_blanks(value: Column) -> Column:
    """Remove surrounding spaces and tabs (and nothing else)."""
    return F.regexp_replace(value, r"^[ \t]+|[ \t]+\z", "")


def strict_integer(value: Column, bits: int = 64) -> Column:
    """Parse an integer field strictly; null when it is not a valid integer.

    Surrounding spaces and tabs are removed first.  The rest must be an
    optionally signed run of ASCII digits that fits in ``bits`` bits; decimals,
    fullwidth digits, NaN and overflow give null.
    """
    target = {64: "bigint", 32: "int"}[bits]
    trimmed = trim_blanks(value)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(target))
