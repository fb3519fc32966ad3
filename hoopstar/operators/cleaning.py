"""Table cleaning: standardize column names, drop empty rows, clean text and cast types.

Cleaning is row-wise and needs no shuffle, so the same functions work on streams. Only
:func:`cast_if_safe`, :func:`infer_types` and :func:`count_coercion_losses` aggregate columns.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from hoopstar.functions.dates import DATE_FORMATS, parse_timestamp
from hoopstar.functions.names import canonical_name, quoted, snake_case, type_label
from hoopstar.functions.numbers import (
    coerce_integer,
    coerce_numeric,
    is_number,
    is_plain_integer,
    nan_to_null,
)
from hoopstar.functions.text import NULL_TOKENS, clean_text
from hoopstar.operators.frames import label_at, create_literal_df

# Substrings of a column name that mark it as an ID or a date. ID markers take precedence.
ID_MARKERS = ("id",)
DATE_MARKERS = ("date", "dt", "fecha")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")
TIME_TYPES = ("date", "timestamp", "timestamp_ntz")

# Constraint propagation copies a filter for every subset of its columns that are later aliased.
# Above this many candidate columns planning would hang, so rows are dropped without a filter.
_MAX_RENAMED_IN_FILTER = 14


@dataclass(frozen=True)
class ParseOptions:
    """Parsing options for a source: null tokens, date formats and columns to keep as text."""

    null_tokens: tuple[str, ...] = NULL_TOKENS
    date_formats: tuple[str, ...] = DATE_FORMATS
    text_columns: tuple[str, ...] = ()


DEFAULT_PARSE_OPTIONS = ParseOptions()


class ColumnNameCollisionError(ValueError):
    """Raised when renaming would produce duplicate column names."""


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to snake case."""
    return _rename_columns(df, [snake_case(name) for name in df.columns])


def canonicalize_id_columns(df: DataFrame, table: str) -> DataFrame:
    """Rename key columns to the canonical ``player_id``, ``team_id`` and ``game_id``."""
    return _rename_columns(df, [canonical_name(name, table) for name in df.columns])


def standardize_columns(df: DataFrame, table: str) -> DataFrame:
    """Apply :func:`snake_case_columns`, then :func:`canonicalize_id_columns`."""
    return canonicalize_id_columns(snake_case_columns(df), table)


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    collisions = [name for name, count in Counter(names).items() if count > 1]
    if collisions:
        raise ColumnNameCollisionError(
            f"several columns would be named {', '.join(collisions)}"
        )
    return df if names == df.columns else df.toDF(*names)


def any_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of ``columns`` is not null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def drop_empty_rows(df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Drop rows that are null in every column, or in all of ``columns``.

    Unlike ``dropna``, a plain OR predicate can be optimized away: a later filter or inner join
    that requires a non-null column makes it redundant, which restores column pruning.
    """
    has_value = any_not_null(columns or df.columns)
    passthrough_cols = [
        name for name, dtype in df.dtypes if dtype not in ("string", *FLOAT_TYPES)
    ]
    if len(passthrough_cols) <= _MAX_RENAMED_IN_FILTER:
        return df.filter(has_value)
    return df.withColumn("_kept", explode(when(has_value, lit([1])))).drop("_kept")


def infer_types_from_names(
    names: Sequence[str], exclude: Collection[str] = ()
) -> dict[str, str]:
    """Infer types from column names: integers for IDs, timestamps for dates.

    Matching is by substring, so list false positives such as ``middle_name`` in ``exclude``.
    """
    names = [name for name in names if name not in exclude]
    date_types = {
        name: "timestamp_ntz" for name in names if any(m in name for m in DATE_MARKERS)
    }
    return date_types | {
        name: "bigint" for name in names if any(m in name for m in ID_MARKERS)
    }


def convert(
    value: Column,
    stored: str,
    target: str,
    spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> Column:
    """Clean a value and cast it from type ``stored`` to ``target``, returning null on failure."""
    if stored in FLOAT_TYPES:
        value = nan_to_null(value)
    if stored == target != "string":
        return value
    if any(
        {stored, target} <= set(family)
        for family in (INTEGER_TYPES, FLOAT_TYPES, TIME_TYPES)
    ):
        return value.try_cast(target)

    text = value if stored == "string" else value.cast("string")
    if target == "string":
        return clean_text(text, spelling.null_tokens)
    if spelling.null_tokens != NULL_TOKENS:
        # Default null tokens cast to null anyway, but custom ones may parse as numbers or dates.
        text = clean_text(text, spelling.null_tokens)
    if target in INTEGER_TYPES:
        return coerce_integer(text).try_cast(target)
    if target in FLOAT_TYPES:
        return coerce_numeric(text).cast(target)
    if target in TIME_TYPES:
        return parse_timestamp(text, spelling.date_formats).cast(target)
    return clean_text(text, spelling.null_tokens).try_cast(target)


@lru_cache(maxsize=4096)
def _convert_column(
    name: str, stored: str, target: str, spelling: ParseOptions
) -> Column:
    """Build a conversion expression. Cached, as dozens of JVM calls per column add up quickly."""
    column = col(quoted(name))
    converted = convert(column, stored, target, spelling)
    return column if converted is column else converted.alias(name)


def clean_values(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
    skip: Collection[str] = (),
) -> DataFrame:
    """Trim text, replace null tokens and NaN with null, and cast the columns in ``types``."""

    def clean_column(name: str, stored: str) -> Column:
        if name in skip:
            return col(quoted(name))
        return _convert_column(name, stored, (types or {}).get(name, stored), spelling)

    return df.select(*[clean_column(name, dtype) for name, dtype in df.dtypes])


def clean_table(
    df: DataFrame,
    table: str = "",
    types: Mapping[str, str] | None = None,
    spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
    keep_empty_rows: bool = False,
) -> DataFrame:
    """Standardize names, drop empty rows, clean values, and cast ID and date columns by name.

    ``types`` extends and overrides the inferred types. Empty rows are dropped before values are
    cleaned, so a row of blanks is kept as a row of nulls. Detecting empty rows reads every column;
    callers that ignore them anyway can set ``keep_empty_rows`` to preserve column pruning.
    """
    renamed_df = standardize_columns(df, table)
    filtered_df = renamed_df if keep_empty_rows else drop_empty_rows(renamed_df)
    inferred_types = infer_types_from_names(
        renamed_df.columns, exclude=spelling.text_columns
    )
    return clean_values(filtered_df, {**inferred_types, **(types or {})}, spelling)


def cast_if_safe(
    df: DataFrame, types: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Cast each column in ``types`` only if none of its values would become null.

    All columns are checked in one aggregation. Returns the DataFrame and the number of failed
    casts per column.
    """
    dtypes = dict(df.dtypes)
    casts = {
        name: convert(df[quoted(name)], dtypes[name], dtype)
        for name, dtype in types.items()
    }
    failure_exprs = [
        (F.count(quoted(name)) - F.count(expr)).alias(name)
        for name, expr in casts.items()
    ]
    failure_counts = df.agg(*failure_exprs).first().asDict()
    safe_casts = {
        name: expr for name, expr in casts.items() if not failure_counts[name]
    }
    return df.withColumns(safe_casts), failure_counts


# Types inferable from text, narrowest first. A column takes the widest type among its values.
TEXT_TYPES = ("empty", "bigint", "double", "string")


def text_type_index(text: Column) -> Column:
    """Return the index in :data:`TEXT_TYPES` of the narrowest type that fits a cleaned value."""
    return (
        when(text.isNull(), 0)
        .when(is_plain_integer(text), 1)
        .when(is_number(text), 2)
        .otherwise(3)
    )


def infer_types(
    df: DataFrame, names: Sequence[str], spelling: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> dict[str, str]:
    """Infer the numeric type of each listed string column whose non-null values are all numeric."""
    if not names:
        return {}
    cells = df.select(posexplode(array(*map(quoted, names))).alias("index", "cell"))
    cleaned = cells.withColumn("cell", clean_text(col("cell"), spelling.null_tokens))
    widest_types = (
        cleaned.groupBy("index").agg(F.max(text_type_index(col("cell")))).collect()
    )
    inferred_types = {
        names[index]: TEXT_TYPES[type_index] for index, type_index in widest_types
    }
    return {
        name: dtype
        for name, dtype in inferred_types.items()
        if dtype in ("bigint", "double")
    }


def count_coercion_losses(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the values that cleaning coerces to null, by cause, per string column in ``types``.

    Only unparseable values are grouped by their text, so the shuffle is a few rows per column and
    task unless those values have high cardinality.
    """
    names = list(types)
    target_types = list(types.values())
    index = col("index")
    cells = df.select(posexplode(array(*map(quoted, names))).alias("index", "stored"))
    cells = cells.withColumn("text", clean_text(col("stored")))
    is_castable = coalesce(
        *[
            when(
                index.isin(
                    [i for i, dtype in enumerate(target_types) if dtype == target]
                ),
                convert(col("text"), "string", target).isNotNull(),
            )
            for target in dict.fromkeys(target_types)
        ]
    )
    outcome = (
        when(isnull("stored"), "null")
        .when(isnull("text"), "token")
        .when(is_castable, "kept")
        .otherwise("junk")
    )
    counts = (
        cells.withColumn("fate", outcome)
        .groupBy(index, "fate", when(col("fate") == "junk", col("text")).alias("junk"))
        .count()
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(i, "kept", None, 0) for i in range(len(names))],
        counts.schema,
    )
    totals = [
        F.sum(when(col("fate") == name, col("count")).otherwise(0)).alias(
            f"{name}_values"
        )
        for name in ("null", "token", "junk", "kept")
    ]
    most_frequent = F.min(when(isnotnull("junk"), struct(-col("count"), "junk")))
    return (
        counts.unionByName(zero_counts)
        .groupBy(
            label_at("index", names).alias("column_name"),
            label_at("index", [type_label(target) for target in target_types]).alias(
                "target_type"
            ),
        )
        .agg(*totals, most_frequent["junk"].alias("top_junk"))
    )
