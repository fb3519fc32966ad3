"""Sync the rows published by the watcher to a SQL database."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, lit, size, split, xxhash64

from hoopstar.jobs.database_reload import target_table
from hoopstar.operators.frames import create_literal_df, union_all
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.plans.curation import curate, declared_types
from hoopstar.runtime.errors import TABLE_FAILURES, describe
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources import landing
from hoopstar.sources.database import DatabaseConfig, jdbc_replace, jdbc_replace_groups
from hoopstar.sources.store import TableStore

log = logging.getLogger(__name__)

# Tracks the folders and tables whose published rows are not yet synced to the database.
STALE = "stale_rows"
# Maximum number of changed folders to list in one statement. Above this, reload the whole table.
MAX_LISTED_FOLDERS = 1_000

_SOURCE = ["source_folder", "source_key"]
_REPORT = "table_name string, refused_files bigint, error string"


def reload_stale_rows(store: TableStore, database: DatabaseConfig) -> None:
    """Replace the rows of changed folders. All folders of a table share one database table.

    A file is rejected if its columns, added to those of narrower files, exceed the column limit.
    A failed table does not affect the others. Rejections and failures are recorded in
    ``database_report``, and their folders stay in ``stale_rows`` to be retried on the next run.
    """
    stale_df = store.read(STALE)

    def try_reload(table: str) -> tuple[DataFrame, int | None, str | None]:
        pending_df = stale_df.filter(col("table_name") == table)
        try:
            rejected_df = _reload_table(store, table, pending_df, database)
            return rejected_df, rejected_df.count(), None
        except TABLE_FAILURES as error:
            log.error("could not reload %s: %s", table, describe(error))
            return pending_df, None, describe(error)

    tables = [name for (name,) in stale_df.select("table_name").distinct().collect()]
    results = map_concurrently(store.spark, tables, try_reload)
    retry_df = union_all([stale_df.limit(0), *(df for df, _, _ in results.values())])
    report_df = create_literal_df(
        store.spark, [(t, *results[t][1:]) for t in tables], _REPORT
    )
    with store.transaction() as tx:
        tx.replace_all({"database_report": report_df.coalesce(1), STALE: retry_df})


def _reload_table(
    store: TableStore, table: str, pending_df: DataFrame, database: DatabaseConfig
) -> DataFrame:
    """Reload the pending folders, falling back to a full reload, and return rejected folders."""
    table_filter = col("table_name") == table
    files_df = store.read("published").filter(table_filter & (col("row_count") > 0))
    files_df = files_df.withColumn("columns", array_except("columns", lit([""])))
    allowed_cols = _select_column_names(files_df, database.max_columns - len(_SOURCE))
    fits_schema = (
        size(array_except("columns", split(lit(" ".join(allowed_cols)), " "))) == 0
    )
    used_cols = _select_column_names(files_df.filter(fits_schema), len(allowed_cols))
    ordered_cols = [
        *(name for name in declared_types(table) if name in used_cols),
        *sorted(used_cols),
    ]
    rejected_df = files_df.filter(~fits_schema).select(*landing.TARGET_KEY)

    records_df = broadcast_lookup_join(
        store.read("rows").filter(table_filter), rejected_df, landing.TARGET_KEY, "anti"
    )
    source_exprs = dict(zip(_SOURCE, [col("folder"), xxhash64("folder")]))
    flat_df = landing.flatten_records(
        records_df.withColumns(source_exprs), list(dict.fromkeys(ordered_cols)), _SOURCE
    )
    curated_df = curate(
        flat_df.select(*flat_df.drop(*_SOURCE).columns, *_SOURCE),
        table,
        keep_empty_rows=True,
    )

    target = target_table(table)
    changed_keys = [
        key
        for (key,) in pending_df.select(source_exprs["source_key"]).take(
            MAX_LISTED_FOLDERS + 1
        )
    ]
    if len(changed_keys) <= MAX_LISTED_FOLDERS:
        changed_df = curated_df.filter(col("source_key").isin(changed_keys))
        if jdbc_replace_groups(
            changed_df, database, target, "source_key", changed_keys
        ):
            return rejected_df
    jdbc_replace(curated_df, database, target, add_columns=True)
    return rejected_df


def _select_column_names(files_df: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` column names, prioritizing files with the fewest columns."""
    columns_df = files_df.select(
        explode("columns").alias("name"), size("columns").alias("width")
    )
    ranked_df = (
        columns_df.groupBy("name")
        .agg(F.min("width").alias("width"))
        .orderBy("width", "name")
    )
    return [
        row.name for row in ranked_df.filter(~col("name").isin(_SOURCE)).take(limit)
    ]
