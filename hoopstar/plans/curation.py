"""Transform raw tables into cleaned, typed curated tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from hoopstar import league
from hoopstar.functions.names import canonical_name, quoted
from hoopstar.functions.numbers import parse_coded_int, rescale_outliers
from hoopstar.functions.text import replace_separator
from hoopstar.operators.cleaning import (
    DEFAULT_PARSE_OPTIONS,
    ParseOptions,
    clean_table,
    convert,
    drop_empty_rows,
    infer_types,
    any_not_null,
    standardize_columns,
    infer_types_from_names,
)

# Maximum plausible player weight in pounds; larger values are missing their decimal point.
MAX_WEIGHT = 500

# Letter codes for seasons of experience: R means rookie.
EXPERIENCE_CODES = {"R": 0}


def declared_types(table: str) -> dict[str, str]:
    """Return the curated name and type of every column the data model declares for ``table``."""
    source_types = {
        canonical_name(n, table): t
        for n, t in league.TABLE_SCHEMAS.get(table, {}).items()
    }
    string_cols = [
        name for name, data_type in source_types.items() if data_type == "string"
    ]
    return (
        source_types
        | infer_types_from_names(string_cols)
        | league.TEXT_MEASURES.get(table, {})
    )


def apply_declared_layout(raw_df: DataFrame, table: str) -> DataFrame:
    """Standardize column names and put declared columns first, in schema order.

    Missing declared columns are added as nulls, so every file format yields the same table.
    """
    standardized_df = standardize_columns(raw_df, table)
    declared_schema = declared_types(table)
    source_cols = standardized_df.columns
    target_cols = list(dict.fromkeys([*declared_schema, *source_cols]))
    exprs = [
        quoted(n) if n in source_cols else f"string(NULL) AS {quoted(n)}"
        for n in target_cols
    ]
    return (
        standardized_df
        if target_cols == source_cols
        else standardized_df.selectExpr(*exprs)
    )


def infer_undeclared_types(
    raw_df: DataFrame, table: str, spelling: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> dict[str, str]:
    """Infer numeric types for undeclared string columns by scanning their values."""
    standardized_df = standardize_columns(raw_df, table)
    known_cols = {
        *declared_types(table),
        *infer_types_from_names(standardized_df.columns),
        *spelling.text_columns,
    }
    undeclared_cols = [
        name
        for name, dtype in standardized_df.dtypes
        if dtype == "string" and name not in known_cols
    ]
    return infer_types(standardized_df, undeclared_cols, spelling)


def curate(
    raw_df: DataFrame,
    table: str,
    keep_empty_rows: bool = False,
    more_types: Mapping[str, str] | None = None,
    spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> DataFrame:
    """Clean a raw table and cast its columns. Deduplicating rows and keys is left to later steps.

    With ``keep_empty_rows``, empty rows are kept as all-null rows, which allows column pruning.
    """
    types = {**declared_types(table), **(more_types or {})}
    if table != "common_player_info":
        return clean_table(raw_df, table, types, spelling, keep_empty_rows)

    # Missing experience defaults to 0 (rookie), but that default must not apply to empty rows.
    input_df = raw_df if keep_empty_rows else drop_empty_rows(raw_df)
    flagged_df = input_df.withColumn("filled_row", any_not_null(raw_df.columns))
    player_types = types | {"season_exp": "string"}
    cleaned_df = clean_table(
        flagged_df, table, player_types, spelling, keep_empty_rows=True
    )
    return normalize_player_info(cleaned_df, where=col("filled_row")).drop("filled_row")


def normalize_player_info(
    players_df: DataFrame, where: Column | bool = True
) -> DataFrame:
    """Normalize height separators, weights inflated 10x and rookie codes, skipping absent columns.

    Experience is only populated for rows that satisfy ``where``.
    """
    experience = parse_coded_int(col("season_exp").cast("string"), EXPERIENCE_CODES)
    source_types = dict(players_df.dtypes)
    weight = convert(col("weight"), source_types.get("weight", "double"), "double")
    repairs = {
        "height": replace_separator(col("height")),
        "weight": rescale_outliers(weight, above=MAX_WEIGHT, divisor=10),
        "season_exp": when(lit(where), experience),
    }
    return players_df.withColumns(
        {name: expr for name, expr in repairs.items() if name in source_types}
    )
