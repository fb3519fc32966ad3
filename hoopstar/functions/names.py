"""Column and table name normalization.

Names appear both in DataFrame schemas and as data, in the headers and listings of landed files.
Each rule therefore has a Python string version and an equivalent column expression.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    transform,
    trim,
    when,
)

RAW_SUFFIX = "_raw"

# Maps key column aliases to their canonical names.
ID_ALIASES = {
    "person_id": "player_id",
    "playerid": "player_id",
    "teamid": "team_id",
    "gameid": "game_id",
}

# A bare ``id`` column is prefixed with the first of these entities found in the table name.
ID_ENTITIES = ("team", "player")

_WORD_BOUNDARY_PATTERN = "(?<=[a-z0-9])(?=[A-Z])"


def quoted(name: str) -> str:
    """Quote a column name for SQL and ``col``, which treat dots and spaces as syntax."""
    if "${" in name:
        raise ValueError(
            f"Spark would take the column name {name!r} for a variable; rename it"
        )
    return "`" + name.replace("`", "``") + "`"


def type_label(data_type: str) -> str:
    """Return the type name for reports, omitting ``_ntz`` as no model timestamp has a time zone."""
    return data_type.removesuffix("_ntz")


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``TeamID`` to ``team_id``."""
    words = re.split(rf"[\W_]+|{_WORD_BOUNDARY_PATTERN}", name)
    return "_".join(filter(None, words)).lower()


def snake_case_of(name: Column) -> Column:
    """Column expression equivalent of :func:`snake_case`."""
    words = regexp_replace(name, rf"[^\p{{L}}\p{{N}}]+|{_WORD_BOUNDARY_PATTERN}", " ")
    return lower(replace(trim(words), lit(" "), lit("_")))


def canonical_name(name: str, table: str) -> str:
    """Return the canonical name of a snake-case column in ``table``. Only key columns change."""
    if name == "id":
        return next((f"{entity}_id" for entity in ID_ENTITIES if entity in table), name)
    return ID_ALIASES.get(name, name)


def canonical_name_expr(name: Column, table: Column) -> Column:
    """Column expression equivalent of :func:`canonical_name`."""
    id_name = coalesce(
        *[when(table.contains(entity), f"{entity}_id") for entity in ID_ENTITIES]
    )
    alias_cases = [
        when(name == alias, canonical) for alias, canonical in ID_ALIASES.items()
    ]
    return coalesce(when(name == "id", id_name), *alias_cases, name)


def standardize_header(header: Column, table: Column) -> Column:
    """Convert every field in a header to its canonical snake-case name."""
    return transform(
        transform(header, snake_case_of), lambda n: canonical_name_expr(n, table)
    )


def table_name(file_name: str, mark: str = RAW_SUFFIX) -> str:
    """The table that a file feeds: ``game_summary.v2_raw.json`` feeds ``game_summary``."""
    return file_name.partition(".")[0].replace(mark, "")


def table_name_of(file_name: Column, mark: str = RAW_SUFFIX) -> Column:
    """Column expression equivalent of :func:`table_name`."""
    return replace(substring_index(file_name, ".", 1), lit(mark))
