"""Date parsing and calendar attributes. Parsing is independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    regexp_replace,
    when,
    year,
)

from hoopstar.functions.text import strip_space, full_match_pattern

# Fallback formats tried after ISO 8601. Dates are month-first.
DATE_FORMATS = ("MM/dd/yyyy",)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_PATTERN = full_match_pattern(_YEAR_PATTERN + r"-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?+")
_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def parse_timestamp(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse text in ISO 8601 or one of ``formats`` as ``timestamp_ntz``, or return null.

    Formats consist of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and literal characters.
    Matching text is rewritten as ISO and cast. A cast alone would accept ``2019`` as a date, and
    ``try_to_timestamp`` would shift times that fall in a daylight-saving gap.
    """
    iso = when(text.rlike(_ISO_PATTERN), strip_space(text))
    for date_format in formats:
        pattern, template = _build_iso_rewrite(date_format)
        iso = iso.when(text.rlike(pattern), regexp_replace(text, pattern, template))
    return iso.try_cast("timestamp_ntz")


def _build_iso_rewrite(date_format: str) -> tuple[str, str]:
    """Return the regex and replacement template that convert ``date_format`` text to ISO 8601."""
    tokens = re.split(f"({'|'.join(_FIELDS)})", date_format)
    if not {"yyyy", "MM", "dd"} <= set(tokens):
        raise ValueError(f"date format {date_format!r} needs yyyy, MM and dd")
    groups = {field: rf"(?<{field}>\d\d)" for field in _FIELDS} | {
        "yyyy": f"(?<yyyy>{_YEAR_PATTERN})"
    }
    pattern = "".join(groups.get(token) or re.escape(token) for token in tokens)
    parts = [f"${{{field}}}" if field in tokens else "00" for field in _FIELDS]
    return full_match_pattern(pattern), "{}-{}-{} {}:{}:{}".format(*parts)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the local time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_key(date: Column) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_parts(date: Column) -> dict[str, Column]:
    """Return calendar attributes by column name. Labels are in English, and weekday 1 is Sunday."""
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "month_name": F.date_format(date, "MMMM"),
        "quarter": quarter(date),
        "weekday": dayofweek(date),
        "weekday_name": F.date_format(date, "EEEE"),
    }
