"""Batch ETL from raw files to curated CSV exports, with primary key checks and row count deltas."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hoopstar import league
from hoopstar.jobs.inputs import curate_file
from hoopstar.operators.checks import row_counts, snapshot_delta
from hoopstar.operators.cleaning import DEFAULT_PARSE_OPTIONS, ParseOptions
from hoopstar.operators.frames import Tables, create_literal_df
from hoopstar.operators.keys import validate_pk
from hoopstar.runtime import folders
from hoopstar.runtime.errors import TABLE_FAILURES, describe
from hoopstar.runtime.threads import map_concurrently, run_concurrently
from hoopstar.sources.exports import export_stored, find_exports, store_curated
from hoopstar.sources.files import find_tables
from hoopstar.sources.snapshots import read_snapshot, save_snapshot, create_snapshot_df

log = logging.getLogger(__name__)

# Tables whose primary key is validated on every run.
KEY_CHECK_TABLES = ("team", "player", "common_player_info", "game")

_STEP_SCHEMA = (
    "stage string, table_name string, row_count bigint, passed boolean, detail string,"
    " seconds double"
)
_SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, column_count int, duplicate_rows bigint,"
    " key_ok boolean, row_change bigint"
)


@dataclass
class _StepResult:
    stage: str
    table_name: str
    row_count: int | None = None
    passed: bool = True
    detail: str | None = None
    seconds: float = 0.0


@dataclass
class _ExportResult:
    row_count: int
    column_count: int
    duplicate_rows: int | None = None
    key_ok: bool | None = None


def run_batch_etl(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    tables: Sequence[str] | None = None,
    snapshot_dir: str | None = None,
    spelling: ParseOptions = DEFAULT_PARSE_OPTIONS,
) -> DataFrame:
    """Curate and export all raw tables in ``raw_dir``, or only ``tables``, concurrently.

    Duplicate keys are reported but do not block the export. Unreadable tables are reported and
    skipped, leaving their previous exports in place. Row counts are compared with the snapshot
    in ``snapshot_dir``, which defaults to the previous run's snapshot in ``out_dir``.

    Writes each table as Parquet and CSV, saves a new snapshot, and returns one summary row per
    exported table. The summary is appended to ``run_summary`` and the step results to
    ``run_report``, both with a ``started_at`` column.
    """
    started_at = lit(datetime.now(UTC)).alias("started_at")
    raw_paths = find_tables(spark, raw_dir)
    steps: list[_StepResult] = []

    def process_table(table: str) -> _ExportResult | None:
        try:
            return _export_table(
                spark, table, raw_paths.get(table, []), spelling, out_dir, steps
            )
        except TABLE_FAILURES as error:
            log.error("skipping %s: %s", table, describe(error))
            return None

    results, previous_counts = run_concurrently(
        spark,
        lambda: map_concurrently(spark, tables or raw_paths, process_table),
        lambda: read_snapshot(spark, snapshot_dir or out_dir),
    )
    exports = {table: export for table, export in results.items() if export}
    report = create_literal_df(spark, map(astuple, steps), _STEP_SCHEMA)
    counts = {
        table: previous_counts[table]
        for table in find_exports(spark, out_dir)
        if table in previous_counts
    }
    counts |= {table: export.row_count for table, export in exports.items()}
    summary_rows = [
        (table, *astuple(export), export.row_count - previous_counts.get(table, 0))
        for table, export in exports.items()
    ]
    summary = create_literal_df(spark, summary_rows, _SUMMARY_SCHEMA)

    def append_run_log(df: DataFrame, name: str) -> None:
        timestamped = df.select(started_at, "*").coalesce(1)
        timestamped.write.parquet(folders.join(out_dir, name), "append")

    run_concurrently(
        spark,
        lambda: save_snapshot(spark, out_dir, counts),
        lambda: append_run_log(report, "run_report"),
        lambda: append_run_log(summary, "run_summary"),
    )
    return summary


def _export_table(
    spark: SparkSession,
    table: str,
    paths: Sequence[str],
    spelling: ParseOptions,
    out_dir: str,
    steps: list[_StepResult],
) -> _ExportResult:
    # The raw table is read only here, so a corrupt file fails before its export is overwritten.
    with _timed_step(steps, "load", table):
        curated = store_curated(
            curate_file(spark, table, paths, spelling), out_dir, table
        )

    def export_csv() -> _StepResult:
        with _timed_step(steps, "export", table) as step:
            step.detail = export_stored(curated, out_dir, table)
        return step

    result, export_step = run_concurrently(
        spark, lambda: _validate_table(curated, table, steps), export_csv
    )
    export_step.row_count = result.row_count
    return result


def _validate_table(
    curated: DataFrame, table: str, steps: list[_StepResult]
) -> _ExportResult:
    with _timed_step(steps, "check", table) as step:
        key = league.PRIMARY_KEYS[table] if table in KEY_CHECK_TABLES else None
        if key in curated.columns:
            pk_stats = validate_pk(curated, key).first()
            duplicates = pk_stats.duplicate_rows
            result = _ExportResult(
                pk_stats.row_count, len(curated.columns), duplicates, duplicates == 0
            )
            step.passed, step.detail = (
                duplicates == 0,
                f"{duplicates} rows repeat {key}",
            )
        else:
            result = _ExportResult(curated.count(), len(curated.columns))
        step.row_count = result.row_count
    return result


@contextmanager
def _timed_step(
    steps: list[_StepResult], stage: str, table: str
) -> Iterator[_StepResult]:
    step = _StepResult(stage, table)
    start_time = time.perf_counter()
    try:
        yield step
    except Exception as error:
        step.passed, step.detail = False, describe(error)
        raise
    finally:
        step.seconds = time.perf_counter() - start_time
        steps.append(step)


def update_snapshot(
    spark: SparkSession, tables: Tables, out_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Save the row counts of ``tables`` in ``out_dir``, and return those that changed."""
    previous = create_snapshot_df(spark, read_snapshot(spark, snapshot_dir or out_dir))
    counts = dict(row_counts(tables).collect())
    return snapshot_delta(save_snapshot(spark, out_dir, counts), previous)
