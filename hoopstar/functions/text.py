"""Column expressions for cleaning strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, greatest, least, lit, replace, substring, when

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that export tools write for missing values. Matching is case-sensitive.
NULL_TOKENS = ("None", "NULL", "nan", "NaN")


def full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A(?U:\s*+)(?:{pattern})(?U:\s*+)\z"


def _has_printable_ends(text: Column) -> Column:
    """Check for non-space printable ASCII at both ends, which lets most values skip trimming."""
    last_char = substring(text, -1, 1)
    return (least(text, last_char) >= "!") & (greatest(text, last_char) <= "~")


def strip_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return when(_has_printable_ends(text), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def clean_text(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim whitespace, returning null if the result is empty or one of ``tokens``."""
    stripped = btrim(text, lit(WHITE_SPACE))
    is_clean = _has_printable_ends(text) & ~text.isin(*tokens)
    return when(is_clean, text).when(~stripped.isin("", *tokens), stripped)


def replace_separator(text: Column, old: str = "-", new: str = ",") -> Column:
    """Replace a separator so that spreadsheets do not parse a height like ``6-10`` as a date."""
    return replace(text, lit(old), lit(new))
