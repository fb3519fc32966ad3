"""Incremental sync: run the batch job and database reload for changed raw tables only."""

from pyspark.sql import DataFrame, SparkSession

from hoopstar.jobs.batch_etl import run_batch_etl
from hoopstar.jobs.database_reload import reload_database
from hoopstar.runtime import folders
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources.database import DatabaseConfig
from hoopstar.sources.files import find_tables, fingerprint
from hoopstar.sources.store import TableStore


def sync_changed_tables(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    database: DatabaseConfig | None = None,
) -> DataFrame | None:
    """Re-export tables with new or rewritten files, and reload them into ``database``.

    Returns the batch job's report, or ``None`` if nothing has changed. A table is only marked as
    synced once it has been both exported and loaded, so failed tables are retried on the next run.
    """
    table_paths = find_tables(spark, raw_dir)
    state = TableStore(spark, folders.join(out_dir, "_sync"))
    synced_fingerprints = state.progress or {}
    fingerprints = map_concurrently(
        spark, table_paths, lambda table: fingerprint(spark, table_paths[table])
    )
    changed = [
        table
        for table in table_paths
        if synced_fingerprints.get(table) != fingerprints[table]
    ]
    if not changed:
        return None

    report = run_batch_etl(spark, raw_dir, out_dir, changed)
    succeeded = [row.table_name for row in report.collect()]
    if database and succeeded:
        load_results = reload_database(spark, out_dir, database, succeeded).collect()
        succeeded = [row.table_name for row in load_results if row.error is None]
    with state.transaction(
        synced_fingerprints | {table: fingerprints[table] for table in succeeded}
    ) as tx:
        tx.replace("last_report", report.coalesce(1))
    return report
