"""Exact and approximate data profiling queries for the six source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from hoopstar import league
from hoopstar.operators import profiling, sketches
from hoopstar.operators.cleaning import clean_values
from hoopstar.queries.inputs import (
    cleaned,
    load_cleaned_tables,
    load_curated_tables,
    read_raw_table,
)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and columns per data type in each curated table."""
    return profiling.summarize_table_shapes(
        profiling.column_stats(load_curated_tables(spark, data_dir), [])
    )


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three rows of each curated table as JSON, ordered by key, then value."""
    return profiling.table_previews(load_curated_tables(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each curated column's position, type, presence of nulls and maximum string length."""
    return profiling.data_dictionary(load_curated_tables(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns with the most nulls in each curated table."""
    return profiling.null_profile(load_curated_tables(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max, exact quartiles and null rate per numeric column."""
    return profiling.numeric_summary(load_curated_tables(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20 equal-width bins for the first four numeric columns of each curated table."""
    return profiling.histogram(load_cleaned_tables(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values in each curated table's first two string columns."""
    return profiling.top_values(load_cleaned_tables(spark, data_dir))


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per period for each curated column whose name refers to a year or season."""
    return profiling.period_counts(load_cleaned_tables(spark, data_dir))


def id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in each curated table, using its ID columns as a composite key."""
    return profiling.id_duplicates(load_curated_tables(spark, data_dir))


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each box-score measure."""
    measures = profiling.select_columns(
        {"game": cleaned(spark, data_dir, "game")}, DoubleType
    )
    return sketches.approximate_quartiles(measures).drop("table_name")


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each ID column in the raw tables."""

    def read_id_columns(table: str) -> DataFrame:
        schema = league.TABLE_SCHEMAS[table]
        id_cols = [
            c
            for c in schema
            if c == "id" or c.endswith("_id") or c.startswith("team_id_")
        ]
        return read_raw_table(spark, data_dir, table).select(*id_cols)

    return sketches.approximate_distinct(
        {table: read_id_columns(table) for table in league.TABLES}
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in each string column of the game tables, with approximate counts."""
    tables = ("game", "game_summary", "other_stats")
    return sketches.frequent_values(
        {t: clean_values(read_raw_table(spark, data_dir, t)) for t in tables}
    )
