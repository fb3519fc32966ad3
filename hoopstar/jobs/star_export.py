"""Reporting export: deduplicate by key, map to current team ids, validate and write CSV."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from hoopstar import league
from hoopstar.jobs.inputs import InputFolder, load_auxiliary_table
from hoopstar.operators import keys
from hoopstar.operators.checks import check_required_columns
from hoopstar.operators.frames import Tables, union_with_source_label
from hoopstar.operators.merge import split_duplicates
from hoopstar.operators.profiling import data_dictionary
from hoopstar.operators.repair import apply_crosswalk
from hoopstar.plans.dimensions import build_team_id_mapping
from hoopstar.plans.facts import fact_team_game
from hoopstar.plans.quality import find_out_of_season_games
from hoopstar.runtime import folders
from hoopstar.runtime.scratch import materialize
from hoopstar.runtime.threads import map_concurrently, run_concurrently
from hoopstar.sources.exports import export_csv, load_export
from hoopstar.sources.files import write_table, write_tables

# Maps each exported table to its source table.
EXPORT_SOURCES = {
    "dim_team": "team",
    "dim_player": "player",
    "fact_game": "game",
    "game_summary": "game_summary",
    "other_stats": "other_stats",
    "fact_team_game": "other_stats",
}
_KEYS = {source: league.PRIMARY_KEYS[source] for source in EXPORT_SOURCES.values()}


class _PreparedTable(NamedTuple):
    rows: DataFrame
    losses: DataFrame


def export_star(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Export six tables from ``input_dir``, and return their dropped and exported row counts.

    Null-key rows and duplicates are quarantined under ``set_aside``. The checks under
    ``validation`` are report-only. ``data_dictionary`` describes the exports as read back.
    """
    inputs = InputFolder(spark, input_dir)
    team_id_mapping = materialize(
        build_team_id_mapping(load_auxiliary_table(spark, input_dir, "team_xref"))
    )

    def prepare_table(table: str) -> _PreparedTable:
        source_df = inputs.cleaned(table)
        deduplicated_df, rejected_df = split_duplicates(source_df, _KEYS[table])
        quarantined_df = write_table(
            rejected_df, folders.join(out_dir, "set_aside"), table
        )
        mapped_df = apply_crosswalk(
            deduplicated_df, league.TEAM_COLUMNS.get(table, ()), team_id_mapping
        )
        return _PreparedTable(mapped_df, _count_dropped_rows(source_df, quarantined_df))

    prepared = map_concurrently(spark, _KEYS, prepare_table)
    model = {table: result.rows for table, result in prepared.items()}
    dictionary, _ = run_concurrently(
        spark,
        lambda: _export_model(spark, model, out_dir),
        lambda: write_tables(
            _build_validation_reports(model), folders.join(out_dir, "validation")
        ),
    )
    dropped_counts = union_with_source_label(
        {name: prepared[t].losses for name, t in EXPORT_SOURCES.items()}
    )
    sizes = dictionary.select("table_name", "row_count", "column_count").distinct()
    return write_table(
        dropped_counts.join(sizes, "table_name"), out_dir, "export_report"
    )


def _export_model(spark: SparkSession, model: Tables, out_dir: str) -> DataFrame:
    exports = {name: model[table] for name, table in EXPORT_SOURCES.items()}
    exports["fact_team_game"] = fact_team_game(model["other_stats"])
    reloaded = map_concurrently(
        spark,
        exports,
        lambda name: load_export(spark, export_csv(exports[name], out_dir, name)),
    )
    return write_table(data_dictionary(reloaded), out_dir, "data_dictionary")


def _build_validation_reports(model: Tables) -> dict[str, DataFrame]:
    foreign_keys = [fk for fk in league.REPORTING_JOINS if fk.child.table in model]
    required = {table: league.REQUIRED_COLUMNS[table] for table in model}
    return {
        "keys": keys.key_audit(model, _KEYS),
        "coverage": keys.fk_coverage(model, foreign_keys, league.MINIMUM_COVERAGE),
        "required_columns": check_required_columns(model, required),
        "dates": find_out_of_season_games(model["game"], model["game_summary"]),
    }


def _count_dropped_rows(source_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    def count_by_reason(reason: str) -> Column:
        return zeroifnull(F.sum(when(col("reason") == reason, col("copies"))))

    return quarantined_df.agg(
        lit(source_df.count()).cast("bigint").alias("source_rows"),
        count_by_reason("no_key").alias("null_key_rows"),
        count_by_reason("repeated_key").alias("duplicates_removed"),
    )
