"""Stream game summary revisions into the game dimension and the delivery audit."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from hoopstar import league
from hoopstar.jobs.dimension_loads import load_summaries, store_dim_game
from hoopstar.operators.joins import prefilter_by_batch_keys, filter_by_keys
from hoopstar.operators.merge import latest_per_key
from hoopstar.plans import dimensions
from hoopstar.runtime.threads import run_concurrently
from hoopstar.sources.store import TableStore, Transaction
from hoopstar.streaming.runner import (
    AVAILABLE_NOW,
    BatchHandler,
    TriggerConfig,
    ingest_stream,
)

# Columns that order a game's revisions from oldest to newest.
REVISION_ORDER = ["revised_at", "update_id"]


def _start_updates_stream(
    store: TableStore, input_dir: str, handler: BatchHandler, pace: TriggerConfig
) -> StreamingQuery:
    def process_updates(tx: Transaction, updates_df: DataFrame) -> None:
        handler(
            tx,
            dimensions.stage_game_entries(updates_df, *REVISION_ORDER, "delivery_no"),
        )

    return ingest_stream(
        store,
        input_dir,
        "summary_updates",
        process_updates,
        pace,
        keep_empty_rows=True,
        mark="",
    )


def start_game_upserts(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert revisions into ``dim_game``, initializing it from the summaries if it is missing.

    Each game stores its current revision, so stale or duplicate revisions are ignored.
    Revisions without a game ID or a date go to ``rejected_updates``.
    """
    store = TableStore(spark, out_dir)
    if "dim_game" not in store:
        summaries_df = load_summaries(spark, input_dir)
        column_types = league.TABLE_SCHEMAS["summary_updates"]
        with store.transaction() as tx:
            store_dim_game(
                tx,
                summaries_df,
                **{c: lit(None).cast(column_types[c]) for c in REVISION_ORDER}
            )

    def upsert(tx: Transaction, entries: DataFrame) -> None:
        latest_df = latest_per_key(
            dimensions.accepted(entries), "game_id", REVISION_ORDER
        )
        revised_df = tx.read("dim_game").filter(isnotnull("update_id"))
        existing_df = prefilter_by_batch_keys(entries, revised_df, "game_id")
        current_revisions_df = existing_df.select(
            "game_id", struct(*REVISION_ORDER).alias("held")
        )
        upserts_df = (
            latest_df.join(current_revisions_df, "game_id", "left")
            .filter(isnull("held") | (struct(*REVISION_ORDER) > col("held")))
            .drop("held", "delivery_no")
        )
        run_concurrently(
            spark,
            lambda: tx.merge("dim_game", upserts_df, "game_id"),
            lambda: tx.append(
                "rejected_updates", dimensions.get_rejected_entries(entries)
            ),
        )

    return _start_updates_stream(store, input_dir, upsert, pace)


def start_delivery_audit(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally update ``delivery_counts`` as revisions arrive.

    A duplicate row may arrive in any later batch, so processed updates are stored too, sorted by
    delivery. Each batch looks up only its own updates there, and adds the new ones to the counts.
    """
    return _start_updates_stream(
        TableStore(spark, out_dir), input_dir, _update_delivery_counts, pace
    )


def _update_delivery_counts(tx: Transaction, entries: DataFrame) -> None:
    update_key = ["delivery_no", "update_id"]
    history_df = tx.read("updates_seen") if "updates_seen" in tx else None
    batch_df = entries.groupBy(*update_key).agg(
        count("*").alias("copies"),
        bool_or(dimensions.rejection_reason().isNotNull()).alias("rejected"),
        F.max("revised_at").alias("revised_at"),
    )
    appended_df = tx.read_part(
        tx.append("updates_seen", batch_df.sortWithinPartitions("delivery_no"))
    )
    is_new = lit(True)
    if history_df is not None:
        delivery_history_df = filter_by_keys(
            history_df, appended_df.select("delivery_no").distinct()
        )
        existing_df = (
            prefilter_by_batch_keys(appended_df, delivery_history_df, "update_id")
            .groupBy(*update_key)
            .count()
        )
        appended_df = appended_df.join(existing_df, update_key, "left")
        is_new = isnull("count")
    contributions_df = appended_df.select(
        "delivery_no",
        col("copies").alias("row_count"),
        is_new.cast("bigint").alias("updates"),
        (is_new & col("rejected")).cast("bigint").alias("rejected_updates"),
        col("revised_at").alias("oldest_revision"),
        col("revised_at").alias("newest_revision"),
    )
    if history_df is not None:
        contributions_df = contributions_df.unionByName(
            tx.read("delivery_counts").drop("resent_rows")
        )
    counts_df = contributions_df.groupBy("delivery_no").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("updates").alias("updates"),
        (F.sum("row_count") - F.sum("updates")).alias("resent_rows"),
        F.sum("rejected_updates").alias("rejected_updates"),
        F.min("oldest_revision").alias("oldest_revision"),
        F.max("newest_revision").alias("newest_revision"),
    )
    tx.replace("delivery_counts", counts_df)


def get_delivery_audit(store: TableStore) -> DataFrame:
    """Return the counts for each delivery, with the ``row_change`` from the previous delivery."""
    prev_row_count = lag("row_count", default=0).over(Window.orderBy("delivery_no"))
    return store.read("delivery_counts").withColumn(
        "row_change", col("row_count") - prev_row_count
    )
