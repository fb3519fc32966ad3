"""Data quality checks for keys, values and row counts."""

from pyspark.sql import DataFrame, SparkSession

from hoopstar import league
from hoopstar.jobs.batch_etl import update_snapshot
from hoopstar.operators import checks, keys
from hoopstar.plans import quality
from hoopstar.plans.dimensions import repair_teams
from hoopstar.queries.inputs import cleaned, load_curated_tables
from hoopstar.runtime.scratch import create_scratch_folder


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the candidate key of each of the six tables for nulls and duplicates."""
    return keys.key_audit(load_curated_tables(spark, data_dir), league.PRIMARY_KEYS)


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched rows per foreign key before repair. A missing column fails its check."""
    foreign_keys = [
        *league.FOREIGN_KEYS,
        league.foreign_key("player", "team_id", "team"),
    ]
    return keys.validate_fk(load_curated_tables(spark, data_dir), foreign_keys)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team IDs used in games but missing from the team table, before and after repair."""
    return quality.find_orphan_teams(
        load_curated_tables(spark, data_dir, "game", "other_stats", "team")
    )


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans in each team ID column, before and after repair."""
    tables = load_curated_tables(spark, data_dir, "game", "other_stats", "team")
    return quality.count_orphan_teams(tables)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's primary and foreign key constraints after repairing teams."""
    repaired_tables = repair_teams(load_curated_tables(spark, data_dir))
    return keys.check_constraints(
        repaired_tables, league.PRIMARY_KEYS, league.FOREIGN_KEYS
    )


def fk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reporting join's match rate with the minimum required coverage."""
    tables = load_curated_tables(spark, data_dir)
    return keys.fk_coverage(tables, league.REPORTING_JOINS, league.MINIMUM_COVERAGE)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check required columns for missing values."""
    return checks.check_required_columns(
        load_curated_tables(spark, data_dir), league.REQUIRED_COLUMNS
    )


def date_season_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games and summaries dated outside their season."""
    games, summaries = (
        cleaned(spark, data_dir, table) for table in ("game", "game_summary")
    )
    return quality.find_out_of_season_games(games, summaries)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each curated table, in the snapshot format saved between runs."""
    return checks.row_counts(load_curated_tables(spark, data_dir))


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables whose row counts have changed since the saved snapshot."""
    out_dir = create_scratch_folder(spark, "snapshot")
    return update_snapshot(
        spark, load_curated_tables(spark, data_dir), out_dir, snapshot_dir=data_dir
    )


def reconcile_games_and_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that differ between box scores and summaries or are missing from either."""
    games, summaries = (
        cleaned(spark, data_dir, table) for table in ("game", "game_summary")
    )
    return quality.reconcile(games, summaries)


def win_definition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the recorded win flag and the score, per season."""
    return quality.audit_win_definitions(cleaned(spark, data_dir, "game"))


def repeated_game_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that conflict across duplicate games, where deduplication would lose data."""
    return checks.find_conflicting_columns(cleaned(spark, data_dir, "game"), "game_id")


def box_score_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count team box scores violating each consistency rule, such as shots adding up to points."""
    return quality.check_box_scores(cleaned(spark, data_dir, "game"))
