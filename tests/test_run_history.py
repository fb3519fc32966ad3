"""Compare weekly runs over the landing folders with a pure-Python reference implementation."""

from collections import Counter
from datetime import date, timedelta

import pytest

from hoopstar import league
from hoopstar.jobs.batch_etl import KEY_CHECK_TABLES
from hoopstar.jobs.run_history import run_scheduled, get_weekly_run_dates
from hoopstar.sources.store import TableStore
from tests.support import plain_landing as plain
from tests.support.compare import assert_rows


def count_duplicate_keys(version: plain.FileVersion) -> int | None:
    key = (
        league.PRIMARY_KEYS[version.table]
        if version.table in KEY_CHECK_TABLES
        else None
    )
    if key not in version.columns or not version.filled:
        return None
    distinct_keys = {
        plain.whole(record[version.columns.index(key)]) for record in version.filled
    }
    return len(version.filled) - len(distinct_keys)


def expected_reports(data_dir: str, until: date = date.max) -> list[tuple]:
    versions = plain.read_file_versions(data_dir)
    reports = []
    snapshot = {}
    modified_dates = {
        timestamp.date() for timestamp in plain.get_modification_times(data_dir)
    }
    for run_date in sorted(
        {day + timedelta(7 - day.weekday()) for day in modified_dates}
    ):
        latest = {
            (v.folder, v.file_name): v
            for v in versions
            if v.modified_at.date() < run_date
        }
        files = [v for v in latest.values() if v.content is not None]
        files_per_table = Counter((v.folder, v.table) for v in files)
        prev_snapshot = snapshot
        snapshot = {}
        for v in files:
            status = (
                "name_clash" if files_per_table[v.folder, v.table] > 1 else v.status
            )
            metrics = [None] * 4
            if status == "loaded":
                row_count = snapshot[v.folder, v.table] = len(v.filled)
                row_change = row_count - prev_snapshot.get((v.folder, v.table), 0)
                metrics = [
                    row_count,
                    len(v.header),
                    count_duplicate_keys(v),
                    row_change,
                ]
            reports.append(
                (run_date, v.file_id, v.folder, v.file_name, v.table, status, *metrics)
            )
    return [report for report in reports if report[0] <= until]


def test_runs_append_history_idempotently_and_overwrite_rows(
    spark, medium_dir, tmp_path
):
    run_dates = get_weekly_run_dates(spark, medium_dir)
    for batch_dates in (run_dates[:3], run_dates[3:4], run_dates[3:4]):
        reports = run_scheduled(spark, medium_dir, str(tmp_path), batch_dates)
    expected = expected_reports(medium_dir, until=run_dates[3])
    assert_rows(reports.drop("error", "started_at", "seconds"), expected)
    assert reports.filter("seconds > 0").select("started_at").distinct().count() == 2
    store = TableStore(spark, str(tmp_path))
    last_loads = [
        (row[1], row[6]) for row in expected if row[0] == run_dates[3] and row[6]
    ]
    assert_rows(store.read("rows").groupBy("file_id").count(), last_loads)

    for part_file in (tmp_path / "snapshot").rglob("*.parquet"):
        part_file.write_text("broken on purpose")
    reports = run_scheduled(spark, medium_dir, str(tmp_path), run_dates[4:5])
    loads = reports.filter(f"run_date = '{run_dates[4]}' AND status = 'loaded'")
    assert_rows(loads.select("row_change"), loads.select("row_count"))
