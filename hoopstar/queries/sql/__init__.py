"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

Tests compare the Spark results against these statements, which favour clarity over performance
and share no logic with the Spark code. Each file is named after the result it computes. To avoid
repetition, a file can declare dependencies with ``-- uses:`` and read them as CTEs, and can call
the macros in :data:`SQL_MACROS` as ``@name(column)``.
"""

import re
from importlib.resources import files

_SPACE = r"[\t-\r\x85\pZ]"
_STRIP = f"regexp_replace(X, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_IS_NUMBER = rf"regexp_full_match({_STRIP}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
_DOUBLE = f"try_cast({_STRIP} AS DOUBLE)"
_DECIMAL = f"try_cast({_STRIP} AS DECIMAL(38, 18))"
_ISO_DATE = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"

SQL_MACROS = {
    "strip": _STRIP,
    "text": f"CASE WHEN {_STRIP} NOT IN ('', 'None', 'NULL', 'nan', 'NaN') THEN {_STRIP} END",
    # DuckDB's isnan misses NaN in some Parquet files, so check the string representation instead.
    "real": "CASE WHEN X::VARCHAR NOT LIKE '%nan' THEN X END",
    "is_number": _IS_NUMBER,
    "number": f"CASE WHEN {_IS_NUMBER} AND isfinite({_DOUBLE}) THEN {_DOUBLE} END",
    "whole": (
        f"CASE WHEN {_IS_NUMBER} AND {_DECIMAL} = trunc({_DECIMAL})"
        f" THEN try_cast({_DECIMAL} AS BIGINT) END"
    ),
    "time": (
        f"CASE WHEN regexp_matches({_STRIP}, '^0000|/0000$') THEN NULL"
        f" WHEN regexp_full_match({_STRIP}, '{_ISO_DATE}') THEN try_cast({_STRIP} AS TIMESTAMP)"
        rf" WHEN regexp_full_match({_STRIP}, '\d\d/\d\d/\d\d\d\d')"
        f" THEN try_strptime({_STRIP}, '%m/%d/%Y') END"
    ),
    "scaled": "(X - min(X) OVER ()) / nullif(max(X) OVER () - min(X) OVER (), 0)",
    "league_team": "CASE WHEN X BETWEEN 1610612737 AND 1610612766 THEN X ELSE 0 END",
}


def names() -> set[str]:
    """Return the names of all available SQL statements."""
    entries = files(__name__).iterdir()
    return {
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Build a standalone ``SELECT`` for ``name``, with macros expanded and dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[cte_name] = re.sub(r"@(\w+)\(([\w.]+)\)", _expand_macro, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    return "(" + re.sub(r"\bX\b", call[2], SQL_MACROS[call[1]]) + ")"
