"""Strict parsing of comma-separated edge and label lines as column expressions.

A line is first stripped of one trailing carriage return, then split at
commas. A numeric field is valid only when it is an optional ``+`` or ``-``
followed by one or more ASCII digits and its value fits the target integer
type. Spaces, tabs, quotes, decimal points, hex, empty fields and
out-of-range values are invalid; fields after the second are ignored.

Everything here is a built-in expression, so parsing runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A strict decimal integer: optional sign, ASCII digits, nothing else.
# \A and \z anchor at the absolute ends, so a stray line terminator never matches.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strip_one_cr(line: Column) -> Column:
    """Drop exactly one trailing carriage return, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def fields(line: Column) -> Column:
    """The line's comma-separated fields, after stripping one carriage return."""
    return F.split(strip_one_cr(line), ",", -1)


def strict_integer(field: Column, type_name: str) -> Column:
    """The field's value as ``type_name`` ('bigint' or 'int'), or null when invalid."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(type_name))


def parse_pair(line: Column, second_type: str = "bigint") -> Column:
    """Parse a line into a struct (first BIGINT, second ``second_type``, valid BOOLEAN).

    ``first`` and ``second`` are null unless the line is valid.
    """
    parts = fields(line)
    first = strict_integer(F.get(parts, 0), "bigint")
    second = strict_integer(F.get(parts, 1), second_type)
    valid = first.isNotNull() & second.isNotNull()
    return F.struct(
        F.when(valid, first).alias("first"),
        F.when(valid, second).alias("second"),
        valid.alias("valid"),
    )
