"""Checks of primary and foreign keys. They report what they find and change nothing.

Rows are counted per key value within each task before anything is shuffled, so a key that is
repeated a billion times costs no more than one that is not.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from hoopstar.functions.names import quoted
from hoopstar.operators.frames import (
    Tables,
    label_at,
    literal_table,
    session_of,
    union_all,
    union_labelled,
)
from hoopstar.operators.joins import Columns, as_list


class Key(NamedTuple):
    """A column of a table."""

    table: str
    column: str

    def __str__(self) -> str:
        return f"{self.table}.{self.column}"


class ForeignKey(NamedTuple):
    """A column whose values should occur in another. Without a parent, it is only counted."""

    child: Key
    parent: Key | None


class KeyViolation(ValueError):
    """Rows that must be identified by their key are not."""


def _rows_where(condition: Column) -> Column:
    """Aggregate over counts per value: the rows whose value meets ``condition``."""
    return coalesce(F.sum(when(condition, col("n"))), lit(0))


def validate_pk(df: DataFrame, key: Columns) -> DataFrame:
    """One row that says how far ``key`` is from identifying the rows of ``df``.

    Repeats are counted in two ways. ``duplicate_rows`` takes null for a value like any other.
    ``surplus_rows`` is what a database would refuse, so every null key counts. If a key column
    does not exist, the counts are null and the check fails.
    """
    key = as_list(key)
    present = set(key) <= set(df.columns)
    keys = df.select(*map(quoted, key)) if present else df.limit(0).select(lit(0))
    keys = keys.toDF(*[f"part_{i}" for i in range(len(keys.columns))])
    is_null = expr(" OR ".join(f"{part} IS NULL" for part in keys.columns))
    rows = _rows_where(lit(True))
    counts = {
        "row_count": rows,
        "null_keys": _rows_where(is_null),
        "duplicate_rows": rows - F.count("*"),
        "surplus_rows": rows - count_if(~is_null),
        "repeated_groups": count_if(col("n") > 1),
    }
    return (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("n"))
        .agg(*[when(lit(present), count).alias(name) for name, count in counts.items()])
        .withColumn("passed", col("surplus_rows").eqNullSafe(0))
    )


def require_unique(df: DataFrame, key: Columns) -> None:
    """Raise :class:`KeyViolation` if any row repeats a key or lacks one."""
    found = validate_pk(df, key).first()
    if not found.passed:
        raise KeyViolation(
            f"{found.surplus_rows} rows repeat or lack the key {as_list(key)}"
        )


def key_audit(tables: Tables, keys: Mapping[str, str]) -> DataFrame:
    """Null and repeated values of each table's candidate key; see :func:`validate_pk`."""
    return union_labelled(
        {
            name: validate_pk(tables[name], key).select(
                lit(key).alias("key_column"), "*"
            )
            for name, key in keys.items()
        }
    ).drop("repeated_groups")


def grain_check(
    df: DataFrame,
    key: str,
    expected: int = 2,
    split: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keys that do not have ``expected`` rows, with a count for each condition in ``split``."""
    parts = [
        count_if(condition).alias(name) for name, condition in (split or {}).items()
    ]
    counts = df.groupBy(key).agg(F.count("*").alias("fact_rows"), *parts)
    return counts.filter(col("fact_rows") != expected)


def _exists(tables: Tables, link: ForeignKey) -> bool:
    ends = [key for key in link if key]
    return all(
        key.table in tables and key.column in tables[key.table].columns for key in ends
    )


def _match_values(tables: Tables, links: Sequence[ForeignKey]) -> DataFrame:
    """Per link and value: the child's rows ``n``, and whether the parent has it ``listed``.

    Children and parents go through one aggregate instead of a join each. Every table is read
    once, however many links it takes part in. Links with a missing column give no rows.
    """
    ends = [
        (key, index, is_parent)
        for index, link in enumerate(links)
        if _exists(tables, link)
        for key, is_parent in zip(link, (False, True))
        if key
    ]
    types = [tables[key.table].schema[key.column].dataType for key, _, _ in ends]
    common = "bigint" if all(isinstance(t, IntegralType) for t in types) else "string"

    entries: dict[str, list[str]] = {}
    for key, index, is_parent in ends:
        entries.setdefault(key.table, []).append(
            f"struct({index} AS link, CAST({quoted(key.column)} AS {common}) AS value,"
            f" {int(not is_parent)}L AS n, {is_parent} AS listed)"
        )
    scans = [
        tables[name].selectExpr(f"inline(array({', '.join(structs)}))")
        for name, structs in entries.items()
    ]
    every_link = literal_table(
        session_of(tables),
        [(index, None, 0, False) for index in range(len(links))],
        f"link int, value {common}, n bigint, listed boolean",
    )
    return (
        union_all([*scans, every_link])
        .groupBy("link", "value")
        .agg(F.sum("n").alias("n"), F.max("listed").alias("listed"))
    )


def _is_matched() -> Column:
    return col("listed") & isnotnull("value")


def _child_and_parent(links: Sequence[ForeignKey]) -> list[Column]:
    return [
        label_at("link", [str(link.child) for link in links]).alias("child"),
        label_at("link", [str(link.parent) for link in links]).alias("parent"),
    ]


def validate_fk(tables: Tables, links: Sequence[ForeignKey]) -> DataFrame:
    """Per link, the child rows whose value the parent lacks. Null matches a null in the parent.

    A link to a column that does not exist fails with a null count; it does not raise.
    """
    checkable = [index for index, link in enumerate(links) if _exists(tables, link)]
    unmatched = when(col("link").isin(checkable), _rows_where(~col("listed")))
    return (
        _match_values(tables, links)
        .groupBy("link")
        .agg(unmatched.alias("unmatched_rows"))
        .select(*_child_and_parent(links), "unmatched_rows")
        .withColumn("passed", col("unmatched_rows").eqNullSafe(0))
    )


def fk_coverage(
    tables: Tables, links: Sequence[ForeignKey], minimum: float
) -> DataFrame:
    """Per link, the share of child rows that an inner join keeps. An empty child passes."""
    checkable = [index for index, link in enumerate(links) if _exists(tables, link)]
    coverage = try_divide("matched_rows", "row_count")
    return (
        _match_values(tables, links)
        .groupBy("link")
        .agg(
            F.sum("n").alias("row_count"),
            _rows_where(_is_matched()).alias("matched_rows"),
        )
        .select(
            *_child_and_parent(links),
            "row_count",
            "matched_rows",
            coverage.alias("coverage"),
            coalesce(coverage >= minimum, col("link").isin(checkable)).alias("passed"),
        )
    )


def key_usage(tables: Tables, links: Sequence[ForeignKey]) -> DataFrame:
    """Per child column (``origin``) and ``value``: its rows ``n``, and whether they are orphans.

    Null is always an orphan. Every origin has at least one row, if need be with ``n`` 0.
    """
    return _match_values(tables, links).select(
        label_at("link", [str(link.child) for link in links]).alias("origin"),
        "value",
        "n",
        (~_is_matched()).alias("orphan"),
    )


def orphan_keys(tables: Tables, links: Sequence[ForeignKey]) -> DataFrame:
    """The values that each child column uses and its parent lacks, with their rows."""
    return (
        key_usage(tables, links).filter(col("orphan") & (col("n") > 0)).drop("orphan")
    )


def orphan_counts(tables: Tables, links: Sequence[ForeignKey]) -> DataFrame:
    """The number of rows and of orphans in each child column, zeros included."""
    return (
        key_usage(tables, links)
        .groupBy("origin")
        .agg(F.sum("n").alias("row_count"), _rows_where(col("orphan")).alias("orphans"))
    )


def check_constraints(
    tables: Tables, primary_keys: Mapping[str, str], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """The rows that a database would refuse under each constraint. Null foreign keys pass."""
    links = [
        *(ForeignKey(Key(*key), None) for key in primary_keys.items()),
        *foreign_keys,
    ]
    checkable = [index for index, link in enumerate(links) if _exists(tables, link)]
    is_primary = col("link") < len(primary_keys)
    violations = (
        when(~col("link").isin(checkable), None)
        .when(is_primary, F.sum("n") - F.count("value"))
        .otherwise(_rows_where(~col("listed") & isnotnull("value")))
    )
    return (
        _match_values(tables, links)
        .groupBy("link")
        .agg(violations.alias("violations"))
        .select(
            when(is_primary, "PK").otherwise("FK").alias("kind"),
            label_at("link", [child.table for child, _ in links]).alias("table_name"),
            label_at("link", [child.column for child, _ in links]).alias("column_name"),
            label_at("link", [parent and parent.table for _, parent in links]).alias(
                "ref_table"
            ),
            "violations",
            col("violations").eqNullSafe(0).alias("holds"),
        )
    )
