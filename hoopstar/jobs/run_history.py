"""Scheduled loads of the landing folders, each appending its report to the run history.

Each file version is valid for a contiguous range of runs. A backlog can therefore be processed in
a single pass that decodes each version once, no matter how many runs include it.
"""

import time
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    get,
    lead,
    lit,
    next_day,
    sequence,
    size,
    to_date,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hoopstar import league
from hoopstar.jobs.batch_etl import KEY_CHECK_TABLES
from hoopstar.operators.cleaning import convert
from hoopstar.operators.frames import create_literal_df
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.operators.merge import latest_per_key
from hoopstar.runtime.errors import TABLE_FAILURES
from hoopstar.runtime.scratch import materialize, staged
from hoopstar.runtime.threads import run_concurrently
from hoopstar.sources import landing
from hoopstar.sources.landing import FILE_KEY, LOADED, TARGET_KEY
from hoopstar.sources.store import TableStore

REPORT_SCHEMA = (
    "run_date date, file_id bigint, folder string, file_name string, table_name string,"
    " status string, row_count bigint, column_count int, duplicate_rows bigint, row_change bigint,"
    " error string, started_at timestamp, seconds double"
)


def get_weekly_run_dates(spark: SparkSession, landing_dir: str) -> list[date]:
    """Return the Monday after each week in which a file changed."""
    monday = next_day(to_date("modified_at"), "Monday")
    mondays = landing.read_landing(spark, landing_dir).select(monday).distinct()
    return sorted(day for (day,) in mondays.collect())


def run_scheduled(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    run_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Run the load for ``run_dates`` (default: today), and return the full report history.

    Each run reads the versions modified before its date. It appends one row per current file to
    ``run_reports`` with the status, size, duplicate count and row count change since the previous
    run. It then overwrites the cleaned ``rows`` and the row count ``snapshot``; a missing or
    unreadable snapshot is treated as empty. Dates on or before the last run are skipped.
    """
    store = TableStore(spark, out_dir)
    requested_dates = [datetime.now(UTC).date()] if run_dates is None else run_dates
    if pending_dates := sorted(
        {day for day in requested_dates if day.isoformat() > (store.progress or "")}
    ):
        _process_runs(store, landing.read_landing(spark, landing_dir), pending_dates)
    return (
        store.read("run_reports")
        if "run_reports" in store
        else create_literal_df(spark, [], REPORT_SCHEMA)
    )


def _process_runs(
    store: TableStore, versions: DataFrame, run_dates: list[date]
) -> None:
    started_at = datetime.now(UTC)
    timer_start = time.perf_counter()
    with (
        staged(_get_validity_ranges(versions, run_dates)) as validity_ranges,
        staged(
            landing.load_files(landing.filter_versions_by_id(versions, validity_ranges))
        ) as parts,
        staged(_explode_files_by_run(parts, validity_ranges)) as files_by_run,
        store.transaction(run_dates[-1].isoformat()) as tx,
    ):
        files = _nullify_failed_metrics(
            landing.mark_name_clashes(files_by_run, ["run", *TARGET_KEY])
        )
        last_run_files = files.filter(
            (col("run") == len(run_dates) - 1) & (col("status") == LOADED)
        )
        rows = landing.explode_records(
            broadcast_lookup_join(
                parts, last_run_files.select("file_id"), "file_id", "semi"
            )
        )
        snapshot, _, _ = run_concurrently(
            store.spark,
            lambda: _read_snapshot(store),
            lambda: tx.replace(
                "rows", rows.sortWithinPartitions("table_name", "folder")
            ),
            lambda: tx.replace(
                "snapshot", last_run_files.select(*TARGET_KEY, "row_count")
            ),
        )
        audit_columns = {
            "run_date": lit(run_dates)[col("run")],
            "started_at": lit(started_at),
            "seconds": lit((time.perf_counter() - timer_start) / len(run_dates)),
        }
        reports = _with_row_changes(files, snapshot).withColumns(audit_columns)
        tx.append(
            "run_reports", reports.select(*StructType.fromDDL(REPORT_SCHEMA).names)
        )


def _get_validity_ranges(versions: DataFrame, run_dates: list[date]) -> DataFrame:
    """Return the run index range ``[since, until)`` of each version that is current in any run."""
    modified_date = to_date("modified_at")
    since = size(
        F.filter(lit(run_dates), lambda run_date: run_date <= modified_date)
    ).alias("since")
    visible_versions = landing.raw_versions(versions).filter(
        modified_date < lit(run_dates[-1])
    )
    order_cols = landing.VERSION_ORDER
    latest = latest_per_key(
        visible_versions.select(*FILE_KEY, *order_cols, since),
        [*FILE_KEY, "since"],
        order_cols,
    )
    # Each file now has at most one row per run, which bounds the window partition size.
    until = lead("since", default=len(run_dates)).over(
        Window.partitionBy(*FILE_KEY).orderBy("since")
    )
    return latest.select("file_id", "since", until.alias("until"))


def _explode_files_by_run(parts: DataFrame, validity_ranges: DataFrame) -> DataFrame:
    run_index = explode(sequence("since", col("until") - 1))
    files = landing.load_report(parts).join(
        _count_duplicate_keys(parts), "file_id", "left"
    )
    return (
        files.join(validity_ranges, "file_id")
        .withColumn("run", run_index)
        .drop("since", "until")
    )


def _count_duplicate_keys(parts: DataFrame) -> DataFrame:
    """Count rows beyond the first per key in each non-empty checked file with a key column."""
    is_table = col("table_name").eqNullSafe
    key_name = coalesce(
        *[when(is_table(t), league.PRIMARY_KEYS[t]) for t in KEY_CHECK_TABLES]
    )
    key_position = array_position("columns", key_name).cast("int")
    key_values = explode(
        transform("records", lambda record: get(record, col("place") - 1))
    )
    return (
        parts.withColumn("place", key_position)
        .filter((col("status") == LOADED) & (col("place") > 0))
        .select("file_id", key_values.alias("cell"))
        .groupBy("file_id", convert(col("cell"), "string", "bigint"))
        .count()
        .groupBy("file_id")
        .agg(F.sum(col("count") - 1).alias("duplicate_rows"))
    )


def _nullify_failed_metrics(files: DataFrame) -> DataFrame:
    metric_cols = ("row_count", "column_count", "duplicate_rows")
    return files.withColumns(
        {n: when(col("status") == LOADED, col(n)) for n in metric_cols}
    )


def _read_snapshot(store: TableStore) -> DataFrame:
    try:
        return materialize(store.read("snapshot"))
    except (KeyError, *TABLE_FAILURES):
        return create_literal_df(
            store.spark, [], "folder string, table_name string, row_count bigint"
        )


def _with_row_changes(files: DataFrame, snapshot: DataFrame) -> DataFrame:
    loaded = files.filter(col("status") == LOADED)
    lagged_counts = loaded.select(*TARGET_KEY, "row_count", col("run") + 1)
    previous_counts = snapshot.withColumn("run", lit(0)).union(lagged_counts)
    joined = files.join(
        previous_counts.withColumnRenamed("row_count", "before"),
        [*TARGET_KEY, "run"],
        "left",
    )
    return joined.withColumn("row_change", col("row_count") - zeroifnull("before"))
