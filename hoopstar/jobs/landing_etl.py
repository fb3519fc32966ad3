"""ETL jobs for landing folders. Corrupt files are reported and never block other files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hoopstar import league
from hoopstar.functions.dates import timestamp_ntz_lit
from hoopstar.functions.names import RAW_SUFFIX
from hoopstar.operators.cleaning import clean_values
from hoopstar.plans.curation import declared_types
from hoopstar.plans.landed import detect_file_changes
from hoopstar.runtime.scratch import staged
from hoopstar.runtime.threads import run_concurrently
from hoopstar.sources import landing
from hoopstar.sources.files import write_table, write_tables
from hoopstar.sources.store import TableStore


def run_landing_etl(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Load and clean all current raw files, and return the load report.

    Writes ``load_report`` and ``rows``. The latter is partitioned by table and sorted by folder;
    partitioning by folder would create a small file for every delivery.
    """
    with landing.current_files(landing.read_landing(spark, landing_dir)) as parts:
        rows = landing.explode_records(parts).sortWithinPartitions(
            "table_name", "folder"
        )
        report, _ = run_concurrently(
            spark,
            lambda: write_table(landing.load_report(parts), out_dir, "load_report"),
            lambda: write_table(rows, out_dir, "rows", partition_by=["table_name"]),
        )
    return report


def consolidate_table(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    table: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Combine one table's current files from all folders into a typed table, and return it.

    Columns are matched by standardized name, regardless of file format or headers. ``columns``
    defaults to all columns declared in the model. Also writes ``skipped_files``.
    """
    types = declared_types(table)
    versions = landing.raw_versions(landing.read_landing(spark, landing_dir))
    with landing.current_files(versions.filter(col("table_name") == table)) as parts:
        flattened = landing.flatten_records(
            landing.explode_records(parts), columns or list(types), ["folder"]
        )
        combined = clean_values(flattened, types, skip=["folder"])
        skipped = landing.load_report(parts.filter(col("status") != landing.LOADED))
        return write_tables({table: combined, "skipped_files": skipped}, out_dir)[table]


def read_all_versions(
    spark: SparkSession, landing_dir: str, out_dir: str, table: str, file_format: str
) -> DataFrame:
    """Return the raw rows of every version of ``<table>_raw.<file_format>``, with ``file_id``.

    Applies the table's declared schema without cleaning. Writes the rows to ``<table>_raw``, and
    lists corrupt versions that produced no rows in ``unreadable_files``.
    """
    schema = league.TABLE_SCHEMAS[table]
    name = table + RAW_SUFFIX
    versions = landing.raw_versions(landing.read_landing(spark, landing_dir))
    files = versions.filter(
        (col("file_name") == f"{name}.{file_format}") & isnotnull("content")
    )
    with staged(landing.decode_for_layout(files, schema)) as parts:
        rows = landing.to_typed_rows(
            parts, schema, by_position=file_format in ("csv", "xlsx")
        )
        unreadable = parts.filter(isnotnull("error")).select(
            "file_id", *landing.FILE_KEY, "error"
        )
        return write_tables({name: rows, "unreadable_files": unreadable}, out_dir)[name]


def refresh_changed(
    spark: SparkSession, landing_dir: str, out_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Incrementally load files added or rewritten since the last run, and return all changes.

    A loaded file replaces its previous ``rows``; rows from deleted or corrupt files are retained.
    The ``listing`` used as the next run's baseline is committed in the same transaction. ``as_of``
    excludes later versions, for replaying a file log up to a point in time.
    """
    versions = landing.read_landing(spark, landing_dir)
    if as_of is not None:
        versions = versions.filter(col("modified_at") <= timestamp_ntz_lit(as_of))

    store = TableStore(spark, out_dir)
    with store.transaction() as tx:
        listing = tx.read_part(tx.replace("listing", landing.discover_files(versions)))
        previous_listing = (
            store.read("listing") if "listing" in store else listing.limit(0)
        )
        changes = tx.read_part(
            tx.replace("changes", detect_file_changes(previous_listing, listing))
        )
        changed = changes.filter(col("action").isin("new", "rewritten"))
        pending_files = _read_file_contents(
            listing.join(changed, landing.FILE_KEY, "semi"), landing_dir
        )
        with staged(landing.load_files(pending_files)) as parts:
            rows = landing.explode_records(parts)
            loaded = parts.filter(parts.status == landing.LOADED)
            run_concurrently(
                spark,
                lambda: tx.replace("load_report", landing.load_report(parts)),
                lambda: tx.replace_groups(
                    "rows", rows, landing.FILE_KEY, groups=loaded
                ),
            )
    return changes


def _read_file_contents(pending_files: DataFrame, landing_dir: str) -> DataFrame:
    """Return ``pending_files`` with their content, skipping files older than the oldest of them."""
    (min_modified_at,) = pending_files.agg(F.min("modified_at")).first()
    recent_versions = landing.read_landing(
        pending_files.sparkSession, landing_dir, since=min_modified_at
    )
    return landing.filter_versions_by_id(recent_versions, pending_files)
