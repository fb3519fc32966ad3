"""Helpers for reading query inputs with their declared schemas and publishing query results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopstar import league
from hoopstar.functions.names import RAW_SUFFIX
from hoopstar.plans.curation import curate
from hoopstar.runtime import folders
from hoopstar.runtime.scratch import create_scratch_folder
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources.files import read_parquet, write_table


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from Parquet with its declared schema."""
    path = folders.join(data_dir, f"{table}{RAW_SUFFIX}.parquet")
    return read_parquet(spark, path, league.get_schema_ddl(table))


def curated(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and curate a raw table."""
    return curate(read_raw_table(spark, data_dir, table), table)


def cleaned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and curate a raw table, keeping empty rows so Spark can prune unused columns."""
    return curate(read_raw_table(spark, data_dir, table), table, keep_empty_rows=True)


def load_curated_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Load curated tables, keyed by name. Defaults to all six tables in the data model."""
    return map_concurrently(
        spark, tables or league.TABLES, partial(curated, spark, data_dir)
    )


def load_cleaned_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load all six tables in the data model with :func:`cleaned`, keyed by name."""
    return map_concurrently(spark, league.TABLES, partial(cleaned, spark, data_dir))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to scratch space and register the result as the temporary view ``name``."""
    stored_df = write_table(
        df, create_scratch_folder(df.sparkSession, "published"), name
    )
    stored_df.createOrReplaceTempView(name)
    return stored_df
