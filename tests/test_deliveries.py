"""Incremental loads must match a full rebuild when deliveries or raw tables change between runs."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hoopstar.jobs import dimension_loads
from hoopstar.sources.store import TableStore
from tests.support.compare import assert_matches_sql
from tests.support.datasets import read_table

DELIVERY_NO_FIELD = pc.field("delivery_no")


@pytest.fixture
def put(small_dir, tmp_path):
    """Seed the input directory with full raw tables and return a writer for filtered tables."""

    def write(name: str, predicate: pc.Expression = pc.scalar(True)) -> str:
        pq.write_table(
            read_table(small_dir, name).filter(predicate), tmp_path / f"{name}.parquet"
        )
        return str(tmp_path)

    for table in ("game_raw", "game_summary_raw", "team_raw"):
        write(table)
    return write


def test_backlog_loads_in_multiple_passes_with_bounded_progress_state(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimension_loads, "DELIVERIES_PER_PASS", 4)
    dim_date = dimension_loads.extend_calendar(spark, small_dir, str(tmp_path))
    assert_matches_sql(dim_date, small_dir, "dim_date_append")
    dimension_loads.extend_calendar(spark, small_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert store.version == len(list(Path(tmp_path, "_manifests").glob("*.json"))) == 13
    assert all(isinstance(value, (int, str)) for value in store.progress.values())
