"""Shared streaming utilities: file discovery, triggers and exactly-once commits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hoopstar.functions.names import RAW_SUFFIX
from hoopstar.operators.cleaning import standardize_columns
from hoopstar.plans.curation import curate, declared_types, apply_declared_layout
from hoopstar.runtime import folders
from hoopstar.runtime.errors import TABLE_FAILURES, is_bad_input
from hoopstar.runtime.session import cleaning_wide_rows
from hoopstar.sources import landing
from hoopstar.sources.arrivals import ARRIVING_FORMATS, TransformFn, read_arrivals
from hoopstar.sources.files import READABLE_FORMATS
from hoopstar.sources.store import TableStore, Transaction

# Callback that writes a micro-batch to the store within the batch's transaction.
BatchHandler = Callable[[Transaction, DataFrame], object]

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and maximum number of files per micro-batch.

    With an ``interval`` such as ``"10 seconds"`` a job runs until it is stopped. Without one, it
    processes the available files and terminates.
    """

    interval: str | None = None
    max_files: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def start_file_stream(
    store: TableStore,
    pattern: str,
    transform: TransformFn,
    handler: BatchHandler,
    trigger: TriggerConfig = AVAILABLE_NOW,
    after_commit: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Stream the rows of files that match a glob to ``handler``; see :func:`read_arrivals`.

    The stream itself carries only file paths, at most ``trigger.max_files`` per batch, so a corrupt
    file cannot fail the query. Unreadable files are recorded in ``bad_files`` with the reason.
    """

    def load_batch(
        tx: Transaction, files_df: DataFrame, full_validation: bool = False
    ) -> None:
        spark = tx.spark
        paths = [path for (path,) in files_df.collect()]
        with cleaning_wide_rows(spark), read_arrivals(
            spark, paths, transform, full_validation
        ) as arrivals:
            if arrivals.bad_files is not None:
                tx.append("bad_files", arrivals.bad_files.coalesce(1))
            if arrivals.rows is not None:
                handler(tx, arrivals.rows)

    # By default Spark would skip a late file that is a week older than the newest it has seen.
    options = {"maxFilesPerTrigger": trigger.max_files, "maxFileAge": "36500d"}
    files_df = store.spark.readStream.load(
        pattern, "binaryFile", _FILE_SCHEMA, **options
    )
    fallback_handler = partial(load_batch, full_validation=True)
    return publish_stream(
        files_df.select("path"),
        store,
        load_batch,
        trigger,
        after_commit,
        fallback_handler,
    )


def _build_glob_pattern(folder: str, stem: str, suffix: str) -> str:
    """Build a glob for ``<stem><suffix>`` and ``<stem>.*<suffix>`` files or part-file folders."""
    return folders.join(folders.escape_glob(folder), f"{{{stem},{stem}.*}}{suffix}")


def ingest_stream(
    store: TableStore,
    raw_dir: str,
    table: str,
    handler: BatchHandler,
    trigger: TriggerConfig = AVAILABLE_NOW,
    columns: Sequence[str] = (),
    keep_empty_rows: bool = False,
    mark: str = RAW_SUFFIX,
) -> StreamingQuery:
    """Stream the curated rows of a table's files, such as ``game.0412_raw.csv``, to ``handler``.

    Files may be CSV, JSON or Parquet, and their columns are matched by standardized name. Rows
    contain ``columns`` (by default all declared columns) and the file ``format``. A CSV file whose
    header has no declared column is a bad file. Files with non-matching names are ignored.
    """
    column_types = declared_types(table)

    def curate_raw(raw_df: DataFrame, file_format: str) -> DataFrame:
        if (
            file_format == "csv"
            and not column_types.keys() & standardize_columns(raw_df, table).columns
        ):
            raise ValueError(f"the header names no column of {table}")
        curated_df = curate(
            apply_declared_layout(raw_df, table), table, keep_empty_rows
        )
        return curated_df.select(*(columns or column_types))

    pattern = _build_glob_pattern(
        raw_dir, table, f"{mark}.{{{','.join(ARRIVING_FORMATS)}}}"
    )
    return start_file_stream(store, pattern, curate_raw, handler, trigger)


def start_file_log_stream(
    store: TableStore,
    landing_dir: str,
    handler: BatchHandler,
    trigger: TriggerConfig = AVAILABLE_NOW,
    after_commit: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Stream new versions of readable raw files from the landing file log to ``handler``."""

    def process_raw_files(tx: Transaction, versions_df: DataFrame) -> None:
        handler(
            tx,
            landing.raw_versions(versions_df, READABLE_FORMATS).filter(
                isnotnull("content")
            ),
        )

    schema = StructType.fromDDL(landing.FILE_LOG_SCHEMA)
    pattern = _build_glob_pattern(
        landing_dir, landing.FILE_LOG_NAME.removesuffix(".parquet"), ".parquet"
    )
    return start_file_stream(
        store,
        pattern,
        lambda log_df, _: log_df.to(schema),
        process_raw_files,
        trigger,
        after_commit,
    )


def publish_stream(
    stream_df: DataFrame,
    store: TableStore,
    handler: BatchHandler,
    trigger: TriggerConfig = AVAILABLE_NOW,
    after_commit: Callable[[], None] = lambda: None,
    on_bad_input: BatchHandler | None = None,
) -> StreamingQuery:
    """Commit each micro-batch to ``store`` in one transaction, exactly once.

    The stream resumes from a checkpoint under the store's root. Each transaction records its
    batch ID, so a batch that Spark replays after a restart is skipped. ``after_commit`` also runs
    on replays, since the query may have stopped before calling it. If a batch fails on bad input,
    it is retried with ``on_bad_input`` in a new transaction.
    """

    def commit_batch(
        batch_handler: BatchHandler, batch_df: DataFrame, batch_id: int
    ) -> None:
        with store.transaction(batch_id) as tx:
            batch_handler(tx, batch_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.progress is None or batch_id > store.progress:
            try:
                commit_batch(handler, batch_df, batch_id)
            except TABLE_FAILURES as error:
                if not (on_bad_input and is_bad_input(error)):
                    raise
                commit_batch(on_bad_input, batch_df, batch_id)
        elif batch_id < store.progress:
            raise RuntimeError(
                f"{store.root} is ahead of its checkpoint; restore them together"
            )
        after_commit()

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        **trigger_options
    )
    return writer.start(checkpointLocation=folders.join(store.root, "_checkpoint"))
