"""Data quality checks on values and row counts. They return reports and never modify the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    try_subtract,
    year,
)

from hoopstar.functions.names import quoted
from hoopstar.operators.frames import Tables, label_at, union_with_source_label
from hoopstar.operators.joins import lookup_join
from hoopstar.operators.profiling import NULL_COUNT, column_stats
from hoopstar.operators.ranking import top_k
from hoopstar.runtime.scratch import materialize


def check_required_columns(
    tables: Tables, required: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the nulls in each required column. A missing column is treated as all null."""

    def select_required(df: DataFrame, names: Sequence[str]) -> DataFrame:
        return df.select(*[n if n in df.columns else lit(None).alias(n) for n in names])

    selected = {
        name: select_required(tables[name], names) for name, names in required.items()
    }
    return column_stats(selected, [NULL_COUNT]).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        (col("null_count") == 0).alias("passed"),
    )


def check_dates_in_season(df: DataFrame, date: Column, season: Column) -> DataFrame:
    """Return rows not dated in their season's start year or the next, adding ``years_off``."""
    years_off = try_subtract(year(date), season.cast("bigint"))
    return df.withColumn("years_off", years_off).filter(~col("years_off").isin(0, 1))


def find_invalid_metric_rows(
    df: DataFrame, column: str, order_by: Sequence[str], n: int = 20
) -> DataFrame:
    """Return the first ``n`` rows with a null or negative metric, adding ``total_invalid``."""
    invalid = materialize(df.filter(isnull(column) | (col(column) < 0)))
    return top_k(invalid, order_by, n).withColumn(
        "total_invalid", invalid.agg(count("*")).scalar()
    )


def row_counts(tables: Tables) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_with_source_label(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )


def snapshot_delta(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the current tables whose :func:`row_counts` changed. New tables are compared to 0."""
    previous_counts = previous.select(
        "table_name", col("row_count").alias("previous_rows")
    )
    return (
        current.join(previous_counts, "table_name", "left")
        .fillna(0, ["previous_rows"])
        .withColumn("row_change", col("row_count") - col("previous_rows"))
        .filter(col("row_change") != 0)
    )


def find_conflicting_columns(df: DataFrame, key: str) -> DataFrame:
    """For each column, count the duplicate keys and how many of them have conflicting values.

    Null conflicts with any non-null value. Only rows with duplicate keys are compared, using
    64-bit hashes.
    """
    value_columns = [name for name in df.columns if name != key]
    hash_exprs = [f"xxhash64({quoted(name)})" for name in value_columns]
    conflicts_sql = ", ".join(f"min({expr}) < max({expr})" for expr in hash_exprs)
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    return (
        lookup_join(df.filter(isnotnull(key)), duplicate_keys, key, "semi")
        .groupBy(key)
        .agg(F.expr(f"array({conflicts_sql}) AS differs"))
        .select(posexplode("differs").alias("index", "differs"))
        .groupBy(label_at("index", value_columns).alias("column_name"))
        .agg(
            count("*").alias("repeated_keys"),
            count_if("differs").alias("conflicting_keys"),
        )
    )
