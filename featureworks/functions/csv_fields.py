"""Strict parsing of CSV fields and numbers.

Spark's CSV parser repairs malformed quoting and accepts NaN, Infinity or 1d as numbers. Training
data must not be silently coerced, so these expressions return null for anything outside the strict
grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rpad,
    split,
    substring_index,
    transform,
    when,
)

_INTEGER = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_NUMBER = r"^ *([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))? *\z"

# Patterns for numbers that the parsers below always accept and a plain cast parses identically.
PLAIN_INTEGER = "-?[0-9]{1,18}+"
PLAIN_NUMBER = r"-?[0-9]{1,38}+(?:\.[0-9]++)?+"

# The smallest magnitude that overflows to infinity as a 32-bit float.
FLOAT_OVERFLOW = 2.0**128 - 2.0**103

_LONG_DIGITS = 19


def split_fields(line: Column, delimiter: str = ",", quote: str | None = '"') -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Fields may be quoted, with embedded quotes escaped by doubling. With ``quote=None``, quotes are
    ordinary characters and the line is split on every delimiter.
    """
    sep_re = literal_pattern(delimiter)
    plain_fields = split(line, sep_re, -1)
    if quote is None:
        return plain_fields

    # Possessive quantifiers keep matching iterative, so long fields cannot overflow the stack.
    quote_re = literal_pattern(quote)
    field_re = f"{quote_re}[^{quote_re}]*+(?:{quote_re}{quote_re}[^{quote_re}]*+)*+{quote_re}|[^{quote_re}{sep_re}]*+"
    terminated_line = concat(line, lit(delimiter))
    fields = regexp_extract_all(terminated_line, lit(f"({field_re}){sep_re}"), 1)

    def unquote(text: Column) -> Column:
        inner = replace(
            text.substr(lit(2), length(text) - 2), lit(quote * 2), lit(quote)
        )
        return when(text.startswith(quote), inner).otherwise(text)

    is_valid = terminated_line.rlike(rf"^(?:(?:{field_re}){sep_re})++\z")
    return when(~line.contains(quote), plain_fields).when(
        is_valid, transform(fields, unquote)
    )


def parse_number(field: Column, overflow_threshold: float = FLOAT_OVERFLOW) -> Column:
    """Parse a double. Return null if malformed or its magnitude reaches ``overflow_threshold``."""
    number = field.try_cast("double")
    return when(field.rlike(_NUMBER) & (F.abs(number) < overflow_threshold), number)


def parse_integer(field: Column) -> Column:
    """Parse optionally signed digits as a long. Return null if malformed or out of range."""
    return when(field.rlike(_INTEGER), field.try_cast("long"))


def parse_integer_part(field: Column) -> Column:
    """Parse the integer part of a number as a long. Return null if malformed or out of range.

    The value is truncated as a string and never cast to a float, so large ids keep full precision.
    """
    sign, int_part, fraction, exponent = (
        regexp_extract(field, _NUMBER, i) for i in (1, 2, 3, 4)
    )
    digits = concat(int_part, fraction)
    # Shifting the decimal point any further would overflow unless all digits are zero.
    point_pos = least(
        length(int_part) + exponent.try_cast("double"), length(digits) + _LONG_DIGITS
    )
    shifted = rpad(digits, greatest(point_pos, lit(0)).cast("int"), "0")
    text = when(field.rlike(_DECIMAL), substring_index(field, ".", 1)).when(
        field.rlike(_NUMBER), concat(sign, lit("0"), shifted)
    )
    return text.try_cast("long")


def literal_pattern(text: str) -> str:
    """Escape ``text`` as a regex literal, valid both inside and outside a character class."""
    return "".join(c if c.isalnum() else f"\\{c}" for c in text)
