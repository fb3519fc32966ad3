"""Queries that clean, cast, deduplicate and repair the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopstar import league
from hoopstar.jobs.inputs import load_auxiliary_table
from hoopstar.jobs.warehouse import retype_tables
from hoopstar.operators import repair
from hoopstar.operators.cleaning import (
    canonicalize_id_columns,
    count_coercion_losses,
    drop_empty_rows,
)
from hoopstar.operators.frames import union_with_source_label
from hoopstar.operators.merge import dedupe_by_key
from hoopstar.plans import dimensions
from hoopstar.plans.curation import declared_types
from hoopstar.queries.inputs import cleaned, curated, read_raw_table
from hoopstar.runtime.scratch import create_scratch_folder
from hoopstar.sources.files import write_table, write_tables

_TEAM_COLUMNS = league.TEAM_COLUMNS["game"]


def _with_raw_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({f"raw_{name}": col(name) for name in columns})


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box scores with empty rows dropped, strings cleaned and the date parsed."""
    return curated(spark, data_dir, "game")


def clean_score_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually entered scores with ids, dates and measures parsed from strings."""
    return curated(spark, data_dir, "score_sheet")


def normalize_player_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned player details with height, weight and experience normalized."""
    return curated(spark, data_dir, "common_player_info")


def cast_if_safe(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Cast raw tables to the warehouse types where lossless, write them and return a cast report."""
    tables = {
        t: canonicalize_id_columns(read_raw_table(spark, data_dir, t), t)
        for t in league.TABLES
    }
    typed_tables, report = retype_tables(spark, tables)
    write_tables(typed_tables, out_dir or create_scratch_folder(spark, "retyped"))
    return report


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manually entered values coerced to null during cleaning, by column and cause."""
    sheets = read_raw_table(spark, data_dir, "score_sheet")
    target_types = declared_types("score_sheet").values()
    return count_coercion_losses(
        sheets, dict(zip(sheets.columns, target_types, strict=True))
    )


def dedupe_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate box scores by ``game_id``, keeping the most complete row."""
    return dedupe_by_key(cleaned(spark, data_dir, "game"), "game_id")


def apply_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy team ids to their successors, returning each game's original and mapped ids."""
    games = _with_raw_columns(curated(spark, data_dir, "game"), *_TEAM_COLUMNS)
    mapping = dimensions.build_team_id_mapping(
        load_auxiliary_table(spark, data_dir, "team_xref")
    )
    return repair.apply_crosswalk(games, _TEAM_COLUMNS, mapping).select(
        "game_id",
        "season_id",
        *[f"raw_{name}" for name in _TEAM_COLUMNS],
        *_TEAM_COLUMNS,
    )


def repair_game_teams(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write games and other stats with non-league team ids mapped to unknown, and report changes."""
    tables = {
        t: drop_empty_rows(read_raw_table(spark, data_dir, t))
        for t in ("game", "other_stats")
    }
    repaired = {table: dimensions.repair_game_teams(df) for table, df in tables.items()}
    write_tables(repaired, out_dir or create_scratch_folder(spark, "repaired"))

    def build_repair_report(df: DataFrame) -> DataFrame:
        home_changed, away_changed = (
            ~col(c).eqNullSafe(col(f"raw_{c}")) for c in _TEAM_COLUMNS
        )
        repair_count = (home_changed.cast("int") + away_changed.cast("int")).alias(
            "repaired_sides"
        )
        comparison = dimensions.repair_game_teams(_with_raw_columns(df, *_TEAM_COLUMNS))
        return comparison.select("game_id", *_TEAM_COLUMNS, repair_count)

    return union_with_source_label(
        {table: build_repair_report(df) for table, df in tables.items()}
    )


def repair_player_teams(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write player details with orphaned team ids mapped to unknown, and report changes."""
    table = "common_player_info"
    details = canonicalize_id_columns(
        drop_empty_rows(read_raw_table(spark, data_dir, table)), table
    )
    repaired = dimensions.repair_player_teams(
        _with_raw_columns(details, "team_id"), cleaned(spark, data_dir, "team")
    )
    write_table(
        repaired.drop("raw_team_id"),
        out_dir or create_scratch_folder(spark, "repaired"),
        table,
    )
    return repaired.select("player_id", "raw_team_id", "team_id")
