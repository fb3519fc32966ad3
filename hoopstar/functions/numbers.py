"""Numeric parsing and cleaning.

Spark's casts accept ``1d`` and ``Infinity`` as doubles but reject ``12.0`` as an integer, so
every conversion here validates the string format first.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nanvl,
    regexp_extract,
    regexp_substr,
    rtrim,
    substring,
    when,
)

from hoopstar.functions.text import strip_space, full_match_pattern

# Capture groups: full number, integer digits, fraction digits, exponent.
_NUMBER_PATTERN = full_match_pattern(
    r"([+-]?(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?)"
)
_PLAIN_INTEGER_PATTERN = r"\A[+-]?\d++\z"


def is_number(text: Column) -> Column:
    """Check whether text is a number with an optional sign, decimal point and exponent."""
    return text.rlike(_NUMBER_PATTERN)


def is_plain_integer(text: Column) -> Column:
    """Check whether text is only digits with an optional sign, and fits in 64 bits."""
    return text.rlike(_PLAIN_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Null input returns null."""
    return (value > -math.inf) & (value < math.inf)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return nanvl(value, lit(None))


def coerce_numeric(text: Column) -> Column:
    """Parse text as a finite double, or return null."""
    # For unpadded text ending in a digit, the cast accepts only decimal and hexadecimal numbers.
    ends_in_digit = substring(text, -1, 1).between("0", "9")
    is_safe = (
        text.between("+", ":")
        & ends_in_digit
        & ~(text.contains("x") | text.contains("X"))
    )
    validated = when(is_safe, text).when(
        is_number(text), regexp_extract(text, _NUMBER_PATTERN, 1)
    )
    value = validated.try_cast("double")
    return when(is_finite(value), value)


def coerce_integer(text: Column) -> Column:
    """Parse text as an exact 64-bit integer, or return null.

    ``0021``, ``21.0`` and ``2.1E+1`` all parse as 21. The value is never cast to double, so long
    ids keep full precision and any nonzero fractional part is rejected, however small.
    """
    number, integer_digits, fraction_digits, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    significant_length = length(
        rtrim(concat(integer_digits, fraction_digits), lit("0"))
    )
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    return (
        when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(number == "", None)
        .when(significant_length == 0, 0)
        .when(
            significant_length - length(integer_digits) <= shift,
            number.try_cast("decimal(20,0)").try_cast("bigint"),
        )
    )


def truncate_to_integer(value: Column) -> Column:
    """Truncate a double to a 64-bit integer. NaN and out-of-range values become null."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))


def parse_coded_int(text: Column, codes: Mapping[str, int], default: int = 0) -> Column:
    """Look up text in ``codes`` or parse it as an integer, falling back to ``default``."""
    stripped = strip_space(text)
    decoded = [when(stripped == code, value) for code, value in codes.items()]
    return coalesce(*decoded, coerce_integer(text), lit(default))


def extract_number(text: Column) -> Column:
    """Extract the first unsigned number in text, including any fractional part, as a double."""
    return regexp_substr(text, lit(r"\d+(?:\.\d+)?")).try_cast("double")


def rescale_outliers(value: Column, above: float, divisor: float) -> Column:
    """Fix misplaced decimal points: divide values greater than ``above`` by ``divisor`` once."""
    return value / when(value > above, divisor).otherwise(1)


def height_in_inches(text: Column) -> Column:
    """Convert a feet-and-inches height (``6-10`` or ``6,10``) to inches, or null if invalid."""
    pattern = full_match_pattern(r"(\d)[-,](0?\d|1[01])")
    feet, inches = (
        regexp_extract(text, pattern, group).try_cast("int") for group in (1, 2)
    )
    return when(text.rlike(pattern), feet * 12 + inches)
