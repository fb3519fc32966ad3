"""Stream box scores into the curated table, the main fact table and the season aggregates.

All streams accept CSV, JSON and Parquet files, and record unreadable files in ``bad_files``.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from hoopstar.functions.numbers import is_finite
from hoopstar.jobs.inputs import InputFolder
from hoopstar.operators.joins import prefilter_by_batch_keys, filter_by_keys
from hoopstar.plans import facts, seasons
from hoopstar.plans.dimensions import dim_team, game_dates
from hoopstar.plans.teams import team_games
from hoopstar.runtime.scratch import materialize
from hoopstar.runtime.threads import run_concurrently
from hoopstar.sources.store import TableStore, Transaction
from hoopstar.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    TriggerConfig,
    ingest_stream,
)

_SEASON_COLUMNS = (
    "game_id game_date season_id team_id_home team_id_away wl_home wl_away pts_home pts_away"
).split()


def start_game_files(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    dimension_dir: str | None = None,
) -> StreamingQuery:
    """Run this module's three streams as a single query that reads and parses each file once.

    Dimensions are read from ``dimension_dir``, which defaults to ``raw_dir``.
    """
    load_fact = _make_fact_loader(spark, dimension_dir or raw_dir)

    def load_batch(tx: Transaction, games: DataFrame) -> None:
        appended_df = tx.read_part(tx.append("game", games))
        run_concurrently(
            spark,
            lambda: load_fact(tx, appended_df),
            lambda: _update_season_records(tx, appended_df),
        )

    return ingest_stream(TableStore(spark, out_dir), raw_dir, "game", load_batch, pace)


def start_cleaning(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    table: str = "game",
) -> StreamingQuery:
    """Append the curated rows of each incoming raw file, and its ``format``, to a stored table."""
    store = TableStore(spark, out_dir)
    return ingest_stream(
        store, raw_dir, table, lambda tx, df: tx.append(table, df), pace
    )


def start_fact_load(
    spark: SparkSession, raw_dir: str, out_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append incoming games to ``fact_game_team``, along with their source file ``format``.

    Sides that fail a dimension lookup go to ``unmatched_sides`` with the ``reason`` ``no_game`` or
    ``no_team``. Dimensions are read from ``raw_dir`` once, at startup.
    """
    store = TableStore(spark, out_dir)
    load_fact = _make_fact_loader(spark, raw_dir)
    return ingest_stream(store, raw_dir, "game", load_fact, pace, facts.GAME_COLUMNS)


def _make_fact_loader(spark: SparkSession, dimension_dir: str) -> BatchHandler:
    inputs = InputFolder(spark, dimension_dir)
    dates_df, teams_df = run_concurrently(
        spark,
        lambda: materialize(game_dates(inputs.cleaned("game_summary"))),
        lambda: materialize(dim_team(inputs.curated("team"))),
    )
    reason = when(isnull("date_key"), "no_game").when(~col("listed"), "no_team")

    def load_batch(tx: Transaction, games: DataFrame) -> None:
        batch_dates_df = prefilter_by_batch_keys(games, dates_df, "game_id")
        candidates_df = facts.game_sides(
            games, batch_dates_df, teams_df, keep_undated=True, extra=["format"]
        )
        sides_df = candidates_df.select(
            *facts.FACT_COLUMNS,
            "format",
            reason.alias("reason"),
            reason.isNull().cast("int").alias("matched"),
        )
        sorted_df = facts.sort_for_storage(sides_df, "matched")
        parts = tx.write_ahead("fact_game_team", sorted_df, "matched", [0, 1])
        tx.append("fact_game_team", parts[1].without("reason"))
        tx.append("unmatched_sides", parts[0])

    return load_batch


def get_side_load_statuses(store: TableStore) -> DataFrame:
    """Return each side :func:`start_fact_load` processed, with ``loaded`` or a rejection reason."""
    loaded_df = store.read("fact_game_team").withColumn("reason", lit("loaded"))
    return loaded_df.unionByName(store.read("unmatched_sides")).withColumnRenamed(
        "reason", "outcome"
    )


def start_season_figures(
    spark: SparkSession, raw_dir: str, out_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update ``season_records`` as games arrive.

    A redelivered game counts once, however late it arrives, and may correct the earlier result.
    Processed games are therefore stored too, and each batch applies only the delta for its own
    games to the totals. No other games are shuffled.
    """
    store = TableStore(spark, out_dir)
    return ingest_stream(
        store,
        raw_dir,
        "game",
        _update_season_records,
        pace,
        _SEASON_COLUMNS,
        keep_empty_rows=True,
    )


def _update_season_records(tx: Transaction, games: DataFrame) -> None:
    history_df = tx.read("season_games") if "season_games" in tx else None
    batch_df = seasons.season_games(
        team_games(games, measures=())
    ).sortWithinPartitions("season_id")
    appended_df = tx.read_part(tx.append("season_games", batch_df))
    contributions_df = _get_signed_contributions(appended_df, 1)
    if history_df is not None:
        season_history_df = filter_by_keys(
            history_df, appended_df.select("season_id").distinct()
        )
        before_df = seasons.season_games(
            prefilter_by_batch_keys(appended_df, season_history_df, "game_id")
        )
        after_df = seasons.season_games(before_df.unionByName(appended_df))
        prev_totals_df = tx.read("season_totals").select(contributions_df.columns)
        contributions_df = prev_totals_df.union(
            _get_signed_contributions(after_df, 1)
        ).union(_get_signed_contributions(before_df, -1))
    measure_cols = contributions_df.drop(*seasons.SEASON_TEAM_KEY).columns
    totals_df = contributions_df.groupBy(*seasons.SEASON_TEAM_KEY).agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )
    infinity_terms = [
        when(col(name) > 0, value).otherwise(0.0)
        for name, value in (("infinite", math.inf), ("minus_infinite", -math.inf))
    ]
    averages = {
        "winrate": col("wins") / col("games"),
        "ppg": (col("points") + sum(infinity_terms)) / col("games"),
    }
    totals_part = tx.replace("season_totals", totals_df.withColumns(averages))
    tx.replace(
        "season_records", totals_part.without("points", "infinite", "minus_infinite")
    )


def _get_signed_contributions(games: DataFrame, sign: int) -> DataFrame:
    """Return each game's contribution to the season totals, multiplied by ``sign``.

    Infinite points are counted separately because they could never be retracted from a sum.
    """
    pts = col("pts")
    measures = {
        "games": lit(1),
        "wins": col("win").cast("int"),
        "points": when(is_finite(pts), pts).otherwise(0.0),
        "infinite": (pts == math.inf).cast("int"),
        "minus_infinite": (pts == -math.inf).cast("int"),
    }
    return games.select(
        *seasons.SEASON_TEAM_KEY,
        *[(sign * expr).alias(name) for name, expr in measures.items()],
    )
