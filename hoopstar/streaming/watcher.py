"""Streaming file watcher that republishes a table when its raw file is added or overwritten.

Spark's file source ignores files that are overwritten in place, so the watcher streams from a
file log with one row per file version. :func:`record_file_changes` maintains this log for
regular directories.
"""

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from hoopstar.operators.checks import snapshot_delta
from hoopstar.runtime import folders
from hoopstar.runtime.errors import TABLE_FAILURES, describe
from hoopstar.runtime.scratch import staged
from hoopstar.runtime.threads import run_concurrently
from hoopstar.sources import landing
from hoopstar.sources.database import DatabaseConfig
from hoopstar.sources.landing import TARGET_KEY
from hoopstar.sources.store import TableStore, Transaction
from hoopstar.streaming.mirror import STALE, reload_stale_rows
from hoopstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_file_log_stream,
)

log = logging.getLogger(__name__)

_VERSION_COLUMNS = [*landing.VERSION_ORDER, "row_count", "columns"]


def start_watcher(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    database: DatabaseConfig | None = None,
) -> StreamingQuery:
    """Stream the file log in ``landing_dir`` and publish each folder's tables to ``out_dir``.

    The latest successfully loaded version overwrites all ``rows`` for its folder and table and
    is recorded in ``published``. Versions that fail to load appear only in ``load_report``, and
    deletions are ignored. Each publish updates ``row_counts`` and ``row_changes``, then reloads
    the changed folders into ``database``; see :func:`reload_stale_rows`.
    """
    store = TableStore(spark, out_dir)

    def sync_database() -> None:
        if database and STALE in store:
            reload_stale_rows(store, database)

    return start_file_log_stream(
        store, landing_dir, _publish_file_changes, pace, after_commit=sync_database
    )


def _publish_file_changes(tx: Transaction, changes: DataFrame) -> None:
    with staged(landing.load_files(changes)) as parts_df:
        report_part = tx.append(
            "load_report", landing.load_report(parts_df, "modified_at", "columns")
        )
        loaded_df = tx.read_part(report_part).filter(col("status") == landing.LOADED)
        new_versions_df = _update_published_versions(tx, loaded_df)
        records_df = landing.explode_records(
            parts_df.join(new_versions_df, "file_id", "semi")
        )
        run_concurrently(
            tx.spark,
            lambda: tx.replace_groups(
                "rows",
                records_df.sortWithinPartitions("table_name"),
                TARGET_KEY,
                groups=new_versions_df,
            ),
            lambda: tx.merge(STALE, new_versions_df.select(*TARGET_KEY), TARGET_KEY),
            lambda: _update_row_counts(tx),
        )


def _update_published_versions(tx: Transaction, loaded_df: DataFrame) -> DataFrame:
    """Upsert the latest versions into ``published`` and return the newly published ones."""
    incoming_df = loaded_df.select(
        *TARGET_KEY, *_VERSION_COLUMNS, lit(1).alias("good_versions")
    )
    candidates_df = incoming_df
    if "published" in tx:
        affected_keys_df = incoming_df.select(*TARGET_KEY).distinct()
        candidates_df = incoming_df.unionByName(
            tx.read("published").join(affected_keys_df, TARGET_KEY, "semi")
        )
    latest_df = candidates_df.groupBy(*TARGET_KEY).agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("version"),
        F.sum("good_versions").alias("good_versions"),
    )
    merged_part = tx.merge(
        "published",
        latest_df.select(*TARGET_KEY, "version.*", "good_versions"),
        TARGET_KEY,
    )
    return tx.read_part(merged_part).join(incoming_df, "file_id", "semi")


def _update_row_counts(tx: Transaction) -> None:
    totals_df = (
        tx.read("published")
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )
    previous_df = tx.read("row_counts") if "row_counts" in tx else totals_df.limit(0)
    tx.replace("row_counts", totals_df)
    tx.replace("row_changes", snapshot_delta(tx.read("row_counts"), previous_df))


def record_file_changes(spark: SparkSession, raw_dir: str, landing_dir: str) -> bool:
    """Append new and modified files in a directory or glob to the file log; return True if any.

    Only metadata is compared, and files older than the earliest change are not opened.
    """
    log_path = folders.join(landing_dir, landing.FILE_LOG_NAME)
    new_versions_df = landing.raw_versions(landing.scan_folders(spark, raw_dir))
    if folders.exists(spark, log_path):
        new_versions_df = new_versions_df.join(
            landing.read_file_log(spark, log_path), "file_id", "anti"
        )
    (min_modified_at,) = new_versions_df.agg(F.min("modified_at")).first()
    if min_modified_at is None:
        return False
    recent_files_df = landing.scan_folders(spark, raw_dir, since=min_modified_at)
    recent_files_df.join(new_versions_df, "file_id", "semi").drop(
        "size_bytes"
    ).write.parquet(log_path, "append")
    return True


def watch_folder(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    stop: threading.Event,
    database: DatabaseConfig | None = None,
    seconds: float = 2.0,
) -> None:
    """Poll a regular directory or glob at an interval of ``seconds`` until ``stop`` is set."""
    query = start_watcher(
        spark, out_dir, out_dir, TriggerConfig(f"{seconds} seconds"), database
    )
    try:
        while not (stop.is_set() or query.awaitTermination(seconds)):
            try:
                if record_file_changes(spark, raw_dir, out_dir):
                    log.info("found changed files in %s", raw_dir)
            except TABLE_FAILURES as error:
                # A file may be deleted or truncated between listing and reading.
                log.warning(
                    "could not read %s, will try again: %s", raw_dir, describe(error)
                )
    finally:
        query.stop()
