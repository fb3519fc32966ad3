"""Stream landed summary file versions into the star schema's dimensions and main fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from hoopstar.jobs.dimension_loads import store_dim_date
from hoopstar.jobs.inputs import InputFolder
from hoopstar.operators.cleaning import clean_values
from hoopstar.operators.joins import prefilter_by_batch_keys
from hoopstar.operators.merge import latest_per_key
from hoopstar.plans import dimensions, facts
from hoopstar.plans.curation import declared_types
from hoopstar.runtime.scratch import materialize, staged
from hoopstar.runtime.threads import run_concurrently
from hoopstar.sources import landing
from hoopstar.sources.store import TableStore, Transaction
from hoopstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_file_log_stream,
)

_TABLE = "game_summary"
_SUMMARY_COLUMNS = ["game_id", "game_date_est", *dimensions.GAME_STATUS]


def start_warehouse_feed(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    input_dir: str | None = None,
) -> StreamingQuery:
    """Incrementally update the star schema from summary files in the file log of ``landing_dir``.

    A game takes its date and status from the latest valid file version that contains it, and is
    retained if that file is overwritten or deleted. Only games whose date changes are rewritten in
    ``fact_game_team``, from the box scores and teams in ``input_dir``, by default ``landing_dir``.
    Every version is recorded in ``load_report``, and records without a game ID or a date go to
    ``rejected_summaries``. All tables are committed together atomically.
    """
    inputs = InputFolder(spark, input_dir or landing_dir)
    games_df = inputs.cleaned("game")
    teams_df, hot_keys = run_concurrently(
        spark,
        lambda: materialize(dimensions.dim_team(inputs.curated("team"))),
        lambda: facts.find_hot_game_keys(games_df),
    )

    def refresh_games(tx: Transaction, entries_df: DataFrame) -> None:
        with staged(_upsert_games(tx, entries_df)) as changed_df:
            sides_df = facts.fact_game_team(
                prefilter_by_batch_keys(changed_df, games_df, "game_id"),
                changed_df,
                teams_df,
                hot_keys,
            )
            tx.replace_groups(
                "fact_game_team", facts.sort_for_storage(sides_df), "game_id"
            )

    def load_batch(tx: Transaction, versions_df: DataFrame) -> None:
        decoded_df = landing.load_files(versions_df.filter(col("table_name") == _TABLE))
        with staged(decoded_df) as parts_df, staged(
            _parse_summaries(parts_df)
        ) as summaries_df:
            entries_df = dimensions.stage_game_entries(
                summaries_df, *landing.VERSION_ORDER
            )
            run_concurrently(
                spark,
                lambda: refresh_games(tx, dimensions.accepted(entries_df)),
                lambda: store_dim_date(tx, summaries_df),
                lambda: tx.replace("dim_team", teams_df),
                lambda: tx.append(
                    "rejected_summaries", dimensions.get_rejected_entries(entries_df)
                ),
                lambda: tx.append("load_report", landing.load_report(parts_df)),
            )

    return start_file_log_stream(
        TableStore(spark, warehouse_dir), landing_dir, load_batch, pace
    )


def _parse_summaries(parts_df: DataFrame) -> DataFrame:
    records_df = landing.explode_records(parts_df, "modified_at")
    flat_df = landing.flatten_records(
        records_df, _SUMMARY_COLUMNS, keep=landing.VERSION_ORDER
    )
    return clean_values(flat_df, declared_types(_TABLE))


def _upsert_games(tx: Transaction, entries_df: DataFrame) -> DataFrame:
    """Upsert entries newer than the stored ones, and return games that are new or changed date."""
    order_cols = [*landing.VERSION_ORDER, "game_date", *dimensions.GAME_STATUS]
    latest_df = latest_per_key(entries_df, "game_id", order_cols)
    if "dim_game" not in tx:
        return tx.read_part(tx.merge("dim_game", latest_df, "game_id"))
    existing_df = prefilter_by_batch_keys(entries_df, tx.read("dim_game"), "game_id")
    version = struct(*landing.VERSION_ORDER)
    joined_df = latest_df.join(
        existing_df.select("game_id", version.alias("held")), "game_id", "left"
    )
    upserts_df = joined_df.filter(isnull("held") | (version > col("held"))).drop("held")
    merged_df = tx.read_part(tx.merge("dim_game", upserts_df, "game_id"))
    return merged_df.join(existing_df, ["game_id", "date_key"], "anti")


def summarize_star_games(store: TableStore) -> DataFrame:
    """Return each stored game with its source file, fact row count and maximum points per side."""
    max_points = [
        F.max(when(col("side") == side.upper(), col("pts"))).alias(f"{side}_pts")
        for side in ("home", "away")
    ]
    fact_stats_df = (
        store.read("fact_game_team")
        .groupBy("game_id")
        .agg(count("*").alias("n"), *max_points)
    )
    return (
        store.read("dim_game")
        .join(fact_stats_df, "game_id", "left")
        .select(
            "game_id",
            "file_id",
            "game_date",
            "date_key",
            *dimensions.GAME_STATUS,
            zeroifnull("n").alias("fact_rows"),
            "home_pts",
            "away_pts",
        )
    )
