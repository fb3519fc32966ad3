"""Persist row count snapshots for comparison between consecutive runs."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hoopstar.operators.frames import create_literal_df
from hoopstar.runtime import folders
from hoopstar.runtime.errors import TABLE_FAILURES, describe
from hoopstar.sources.files import read_parquet, write_table

log = logging.getLogger(__name__)

SNAPSHOT_NAME = "data_status.parquet"
SNAPSHOT_SCHEMA = "table_name string, row_count bigint"


def create_snapshot_df(spark: SparkSession, row_counts: Mapping[str, int]) -> DataFrame:
    """Create a DataFrame of row counts per table."""
    return create_literal_df(spark, row_counts.items(), SNAPSHOT_SCHEMA)


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the per-table row counts saved in ``folder``, or ``{}`` if missing or unreadable."""
    path = folders.join(folder, SNAPSHOT_NAME)
    if not folders.exists(spark, path):
        return {}
    try:
        return dict(read_parquet(spark, path, SNAPSHOT_SCHEMA).dropna().collect())
    except TABLE_FAILURES as error:
        log.warning("ignoring the unreadable snapshot %s: %s", path, describe(error))
        return {}


def save_snapshot(
    spark: SparkSession, folder: str, row_counts: Mapping[str, int]
) -> DataFrame:
    """Overwrite the snapshot in ``folder``."""
    return write_table(
        create_snapshot_df(spark, row_counts).coalesce(1), folder, SNAPSHOT_NAME
    )
