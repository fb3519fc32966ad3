"""Star schema dimensions, fact tables and the queries built on them."""

from pyspark.sql import DataFrame, SparkSession

from hoopstar.jobs import dimension_loads
from hoopstar.jobs.inputs import load_auxiliary_table
from hoopstar.plans import dashboard, dimensions, facts, quality
from hoopstar.queries.inputs import cleaned, curated, publish_view
from hoopstar.runtime.scratch import create_scratch_folder
from hoopstar.sources.store import TableStore


def _game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.game_dates(cleaned(spark, data_dir, "game_summary"))


def _fact_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        cleaned(spark, data_dir, "game"),
        _game_dates(spark, data_dir),
        dim_team(spark, data_dir),
    )


def _main_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_game_team(*_fact_inputs(spark, data_dir))


def _fact_with_win(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_with_win(*_fact_inputs(spark, data_dir))


def dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from the curated teams, adding the unknown member."""
    return dimensions.dim_team(curated(spark, data_dir, "team"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the date dimension from the recorded game dates."""
    return publish_view(
        dimensions.dim_date(cleaned(spark, data_dir, "game_summary")), "dim_date"
    )


def dim_date_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery's new dates to the date dimension and return the stored table."""
    return dimension_loads.extend_calendar(
        spark, data_dir, create_scratch_folder(spark, "calendar")
    )


def dim_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game dimension with the date and status of each game in the summaries."""
    with TableStore(spark, create_scratch_folder(spark, "games")).transaction() as tx:
        return dimension_loads.store_dim_game(
            tx, cleaned(spark, data_dir, "game_summary")
        )


def dim_game_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the game dimension and return the stored table."""
    return dimension_loads.upsert_games(
        spark, data_dir, create_scratch_folder(spark, "games")
    )


def resolve_team_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map historical team IDs to current franchises and count the affected team-game rows."""
    crosswalk = load_auxiliary_table(spark, data_dir, "team_xref")
    games, teams = (cleaned(spark, data_dir, table) for table in ("game", "team"))
    return dimensions.team_lineage(crosswalk, games, teams)


def fact_game_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the main fact table.

    Each dated game has one row per side (home or away), with its repaired team ID and box score.
    """
    return publish_view(
        facts.sort_for_storage(_main_fact(spark, data_dir)), "fact_game_team"
    )


def fact_other_stats_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a fact table of team turnovers, team rebounds and points off turnovers per side."""
    other_stats = cleaned(spark, data_dir, "other_stats")
    fact_df = facts.fact_other_stats_team(other_stats, _game_dates(spark, data_dir))
    return publish_view(facts.sort_for_storage(fact_df), "fact_other_stats_team")


def fact_with_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the main fact table enriched with opponent points and a win flag."""
    return publish_view(
        facts.sort_for_storage(_fact_with_win(spark, data_dir)), "fact_with_win"
    )


def fact_team_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all ``other_stats`` measures to one row per game and team."""
    return facts.fact_team_game(curated(spark, data_dir, "other_stats"))


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the main fact table in game order, as a spot check."""
    return facts.fact_preview(_main_fact(spark, data_dir))


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that do not have exactly two rows in the main fact table."""
    return quality.find_grain_violations(_main_fact(spark, data_dir))


def invalid_points_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 fact rows with null or negative points, plus the total invalid count."""
    return quality.find_invalid_points(_main_fact(spark, data_dir))


def team_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish the dashboard KPIs per team and year."""
    return publish_view(
        dashboard.team_kpis(_fact_with_win(spark, data_dir)), "team_kpis"
    )
