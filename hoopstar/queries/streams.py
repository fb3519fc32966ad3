"""Queries that run a streaming job over all available input and return its stored output."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopstar.runtime.scratch import create_scratch_folder
from hoopstar.sources.database import URL_SETTING, session_database
from hoopstar.sources.store import TableStore
from hoopstar.streaming import games, revisions, star, watcher

log = logging.getLogger(__name__)


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    **options: object
) -> TableStore:
    out_dir = create_scratch_folder(spark, "stream")
    start(spark, data_dir, out_dir, **options).awaitTermination()
    return TableStore(spark, out_dir)


def watch_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file watcher and return the published version of each folder's tables."""
    with session_database(spark) as database:
        if database is None:
            log.warning("%s is not set; publishing without a database", URL_SETTING)
        store = _run_stream_to_completion(
            watcher.start_watcher, spark, data_dir, database=database
        )
    return store.read("published").select(
        *watcher.TARGET_KEY, "file_id", "row_count", "good_versions"
    )


def watch_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed summary files into the star schema and summarize its games and fact rows."""
    return star.summarize_star_games(
        _run_stream_to_completion(star.start_warehouse_feed, spark, data_dir)
    )


def stream_clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and append the box scores from each incoming file and return the stored table."""
    return (
        _run_stream_to_completion(games.start_cleaning, spark, data_dir)
        .read("game")
        .drop("format")
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream games into the main fact table and return each side's load status or reject reason."""
    statuses = games.get_side_load_statuses(
        _run_stream_to_completion(games.start_fact_load, spark, data_dir)
    )
    return statuses.select("game_id", "side", "team_id", "date_key", "pts", "outcome")


def stream_team_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming games into team season metrics, deduplicating redelivered games."""
    return _run_stream_to_completion(games.start_season_figures, spark, data_dir).read(
        "season_records"
    )


def stream_dim_game_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each game's latest revision into the game dimension, regardless of arrival order."""
    store = _run_stream_to_completion(revisions.start_game_upserts, spark, data_dir)
    return store.read("dim_game").drop("revised_at")


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's size, delta from the previous one, redelivered rows and rejects."""
    return revisions.get_delivery_audit(
        _run_stream_to_completion(revisions.start_delivery_audit, spark, data_dir)
    )
