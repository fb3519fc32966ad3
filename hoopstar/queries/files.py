"""Queries for file discovery, ingestion and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopstar.jobs.landing_etl import (
    consolidate_table,
    read_all_versions,
    refresh_changed,
)
from hoopstar.plans import landed
from hoopstar.queries.inputs import curated
from hoopstar.runtime.scratch import create_scratch_folder
from hoopstar.sources import landing
from hoopstar.sources.exports import export_csv, load_final_tables

SUMMARY_COLUMNS = (
    "game_id",
    "game_date_est",
    "game_status_id",
    "game_status_text",
    "gamecode",
    "home_team_id",
    "visitor_team_id",
    "season",
)


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files currently in each landing folder, with their target tables."""
    return landing.discover_files(landing.read_landing(spark, data_dir))


def _read_landed_players(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    out_dir = create_scratch_folder(spark, "players")
    return read_all_versions(spark, data_dir, out_dir, "player", file_format)


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read players from all landed CSV files, skipping corrupt files."""
    return _read_landed_players(spark, data_dir, "csv")


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read players from all landed JSON array and JSON Lines files, skipping corrupt files."""
    return _read_landed_players(spark, data_dir, "json")


def read_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read players from all landed Parquet files regardless of schema, skipping corrupt files."""
    return _read_landed_players(spark, data_dir, "parquet")


def read_xlsx_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read players from the first sheet of each landed workbook, skipping corrupt files."""
    return _read_landed_players(spark, data_dir, "xlsx")


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each landed CSV header field to its standardized name and flag name collisions."""
    return landed.standardize_headers(landing.read_landing(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the landed CSV files from all of its values."""
    return landed.infer_csv_types(landing.read_landing(spark, data_dir))


def consolidate_summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate game summaries from all landing folders into one cleaned, typed table."""
    out_dir = create_scratch_folder(spark, "summaries")
    return consolidate_table(spark, data_dir, out_dir, "game_summary", SUMMARY_COLUMNS)


def refresh_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes an incremental load detects between the file log's midpoint and end."""
    versions = landing.read_landing(spark, data_dir)
    earliest, latest = versions.agg(F.min("modified_at"), F.max("modified_at")).first()
    out_dir = create_scratch_folder(spark, "refreshed")
    if earliest is not None:
        refresh_changed(
            spark, data_dir, out_dir, as_of=earliest + (latest - earliest) // 2
        )
    return refresh_changed(spark, data_dir, out_dir)


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated game summaries to CSV and read them back by table name."""
    out_dir = create_scratch_folder(spark, "exports")
    export_csv(curated(spark, data_dir, "game_summary"), out_dir, "game_summary")
    return load_final_tables(spark, out_dir)["game_summary"]
