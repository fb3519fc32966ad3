"""Star schema dimensions and the foreign key repairs that ensure referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from hoopstar import league
from hoopstar.functions.dates import date_key, date_parts
from hoopstar.operators.frames import Tables
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.operators.merge import latest_per_key
from hoopstar.operators.repair import (
    ensure_unknown_member,
    resolve_transitive_mapping,
    remap_out_of_range,
    remap_unknown_fk,
    build_id_mapping,
    key_in_range_or_unknown,
)

GAME_STATUS = ["game_status_id", "game_status_text"]


def dim_team(teams_df: DataFrame) -> DataFrame:
    """Build the team dimension, including the unknown member."""
    typed_df = teams_df.withColumn("team_id", col("team_id").cast("bigint"))
    return ensure_unknown_member(typed_df, "team_id", league.UNKNOWN_TEAM)


def league_team_ids(teams_df: DataFrame) -> DataFrame:
    """Return the ids in ``teams_df`` that a repaired game can reference, flagged as ``listed``.

    Only the league's id range and the unknown team qualify: at most 31 rows, so safe to broadcast.
    """
    team_id = col("team_id")
    repaired_id = key_in_range_or_unknown(
        team_id, *league.TEAM_ID_RANGE, league.UNKNOWN_TEAM_ID
    )
    return (
        teams_df.filter(repaired_id == team_id)
        .select(team_id, lit(True).alias("listed"))
        .distinct()
    )


def dim_date(summaries_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Build the date dimension from observed game dates, with optional daily ``aggregates``."""
    game_date = to_date("game_date_est")
    date_col = col("date")
    # Filter on a count to prevent predicate pushdown, which would parse each date a second time.
    dates_df = (
        summaries_df.groupBy(game_date.alias("date"))
        .agg(
            count(game_date).alias("rows"),
            *[v.alias(name) for name, v in aggregates.items()]
        )
        .filter(col("rows") > 0)
    )
    date_part_cols = [value.alias(name) for name, value in date_parts(date_col).items()]
    return dates_df.select(
        date_key(date_col).alias("date_key"), date_col, *date_part_cols, *aggregates
    )


def stage_game_entries(summaries_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Stage summaries or revisions for the game dimension, before validation and deduplication."""
    return summaries_df.withColumn("game_date", to_date("game_date_est")).select(
        "game_id",
        "game_date",
        date_key(col("game_date")).alias("date_key"),
        *GAME_STATUS,
        *extra_cols
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a :func:`stage_game_entries` row, or null if it is valid."""
    return when(isnull("game_id"), "no_game_id").when(isnull("game_date"), "no_date")


def accepted(entries_df: DataFrame) -> DataFrame:
    """Return the entries with a non-null game id and date."""
    return entries_df.filter(isnotnull("game_id") & isnotnull("game_date"))


def get_rejected_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries missing a game id or date, each with its rejection ``reason``."""
    return entries_df.withColumn("reason", rejection_reason()).filter(
        isnotnull("reason")
    )


def dim_game(summaries_df: DataFrame) -> DataFrame:
    """Build the game dimension: one row per dated game, by latest date and then highest status."""
    # Null dates rank lowest, so they can be dropped after deduplication, parsing each date once.
    return accepted(
        latest_per_key(
            stage_game_entries(summaries_df), "game_id", ["game_date", *GAME_STATUS]
        )
    )


def game_dates(summaries_df: DataFrame) -> DataFrame:
    """Compute only the :func:`dim_game` date columns that fact tables need, with a cheaper plan."""
    dates_df = summaries_df.groupBy("game_id").agg(
        F.max(to_date("game_date_est")).alias("game_date")
    )
    return accepted(dates_df).withColumn("date_key", date_key(col("game_date")))


def repair_game_teams(games_df: DataFrame) -> DataFrame:
    """Remap home and away team ids that are null or outside the league range to the unknown team."""
    columns = league.TEAM_COLUMNS["game"]
    return remap_out_of_range(
        games_df, columns, *league.TEAM_ID_RANGE, league.UNKNOWN_TEAM_ID
    )


def repair_player_teams(players_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Remap player team ids that are not in ``teams_df`` to the unknown team."""
    return remap_unknown_fk(
        players_df, "team_id", teams_df, "team_id", league.UNKNOWN_TEAM_ID
    )


def repair_teams(tables: Tables) -> dict[str, DataFrame]:
    """Return the six tables with the unknown team added and all team ids repaired."""
    return {
        **tables,
        "team": dim_team(tables["team"]),
        "game": repair_game_teams(tables["game"]),
        "other_stats": repair_game_teams(tables["other_stats"]),
        "common_player_info": repair_player_teams(
            tables["common_player_info"], tables["team"]
        ),
    }


def build_team_id_mapping(crosswalk_df: DataFrame) -> DataFrame:
    """Map each former team id to its direct replacement."""
    return build_id_mapping(crosswalk_df, "old_team_id", "new_team_id")


def team_lineage(
    crosswalk_df: DataFrame, games_df: DataFrame, teams_df: DataFrame
) -> DataFrame:
    """Resolve each former team id to its current franchise and count the game sides affected."""
    known_teams_df = teams_df.select(
        col("team_id").alias("new_id"), lit("listed").alias("status")
    )
    side_counts_df = (
        games_df.select(explode(array(*league.TEAM_COLUMNS["game"])).alias("old_id"))
        .groupBy("old_id")
        .agg(count("*").alias("game_sides"))
    )
    unmatched_status = when(isnull("new_id"), "loop").otherwise("unlisted")
    return (
        broadcast_lookup_join(
            resolve_transitive_mapping(build_team_id_mapping(crosswalk_df)),
            known_teams_df,
            "new_id",
        )
        .join(side_counts_df, "old_id", "left")
        .select(
            col("old_id").alias("old_team_id"),
            col("new_id").alias("current_team_id"),
            "hops",
            coalesce("status", unmatched_status).alias("status"),
            zeroifnull("game_sides").alias("game_sides"),
        )
    )
