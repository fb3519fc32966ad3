"""Incremental loads for the date and game dimensions.

Revised summaries arrive in numbered deliveries. Each delivery is applied and checkpointed in its
own transaction, so an interrupted job resumes at the first pending delivery. Rows for pending
deliveries are staged in a single pass, so a backlog needs no extra scans.

The store also tracks a fingerprint of all processed input. If it no longer matches, because a
delivery arrived late or in parts or a raw table changed, the job first restates the previously
applied data in one transaction. The result therefore always matches a full rebuild.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when, xxhash64

from hoopstar.jobs.inputs import InputFolder, load_auxiliary_table
from hoopstar.operators.joins import Columns
from hoopstar.operators.keys import require_unique
from hoopstar.operators.merge import (
    insert_missing,
    latest_per_key,
    merge_upsert,
    find_missing_rows,
)
from hoopstar.plans import dimensions
from hoopstar.runtime.threads import map_concurrently, run_concurrently
from hoopstar.sources.store import Part, TableStore, Transaction

REVISION = ["update_id", "revised_at", "game_date_est"]

# Callback that applies one delivery, identified by its number, within a transaction.
Step = Callable[[Transaction, int], object]
# Callback that rebuilds a job's tables, given the applied revisions and whether raw tables changed.
Restate = Callable[[Transaction, DataFrame, bool], object]

# Larger backlogs are processed in multiple passes.
DELIVERIES_PER_PASS = 100


def load_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the cleaned game summaries used for the initial dimension load."""
    return InputFolder(spark, input_dir).cleaned("game_summary")


def store_dim_date(tx: Transaction, summaries: DataFrame) -> None:
    """Append missing dates to the date dimension."""
    dates = dimensions.dim_date(summaries)
    if "dim_date" in tx:
        dates = find_missing_rows(tx.read("dim_date"), dates, "date_key")
    tx.append("dim_date", dates)


def store_dim_game(
    tx: Transaction, summaries: DataFrame, **audit_columns: Column
) -> DataFrame:
    """Upsert a full set of summaries into the game dimension, and return the dimension.

    Summaries missing a game id or date are written to ``rejected_summaries``. Key uniqueness is
    validated before the transaction commits.
    """
    games = dimensions.dim_game(summaries).withColumns(audit_columns)
    if "dim_game" in tx:
        games = merge_upsert(tx.read("dim_game"), games, "game_id")
    rejects = dimensions.get_rejected_entries(dimensions.stage_game_entries(summaries))
    stored = tx.replace_all({"dim_game": games, "rejected_summaries": rejects})[
        "dim_game"
    ]
    require_unique(stored, "game_id")
    return stored


def null_delivery_number() -> Column:
    """Return the null delivery number that marks rows from the initial load."""
    return lit(None).cast("int")


class Progress(NamedTuple):
    """Checkpoint of the raw table fingerprint and the revisions applied through delivery ``last``.

    ``rows`` is the number of applied revisions and ``hashes`` is the sum of their row hashes.
    """

    job: str
    inputs: int | None = None
    last: int = -(2**63)
    rows: int = 0
    hashes: int = 0


def get_latest_revisions(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest accepted revision for each game within each ``group_cols`` group."""
    accepted = dimensions.accepted(entries).drop("revised_at", "game_date_est")
    order_cols = [
        name for name in ("delivery_no", "update_id") if name not in group_cols
    ]
    return latest_per_key(accepted, [*group_cols, "game_id"], order_cols).drop(
        "update_id"
    )


class Deliveries:
    """A batch of pending deliveries, with sorted ``numbers`` and their revisions in ``entries``."""

    def __init__(
        self, store: TableStore, entries: DataFrame, totals: dict[int, tuple[int, int]]
    ):
        self.store = store
        self.numbers = sorted(totals)
        self._totals = totals
        self.entries = entries.filter(
            col("delivery_no").between(min(totals), max(totals))
        )

    def write_ahead(
        self, table: str, rows: DataFrame, key: Columns = ()
    ) -> dict[int, Part]:
        """Stage rows for a table ahead of commit, and return one part per ``delivery_no``."""
        return self.store.write_ahead(table, rows, "delivery_no", self.numbers, key)

    def game_changes(self) -> DataFrame:
        """Return the latest accepted revision for each delivery and game."""
        return get_latest_revisions(self.entries, "delivery_no")

    def prepare(self, *step_factories: Callable[["Deliveries"], Step]) -> list[Step]:
        """Run the step factories concurrently to stage their rows, and return the steps."""
        return list(
            map_concurrently(
                self.store.spark, step_factories, lambda factory: factory(self)
            ).values()
        )

    def apply(self, *steps: Step) -> None:
        """Run the steps for each delivery in ascending order, committing once per delivery."""
        for delivery_no in self.numbers:
            checkpoint, (row_count, hash_sum) = (
                Progress(**self.store.progress),
                self._totals[delivery_no],
            )
            checkpoint = checkpoint._replace(
                last=delivery_no,
                rows=checkpoint.rows + row_count,
                hashes=checkpoint.hashes + hash_sum,
            )
            with self.store.transaction(checkpoint._asdict()) as tx:
                for step in steps:
                    step(tx, delivery_no)


def prepare_new_days(deliveries: Deliveries) -> Step:
    """Return a step that appends the dates first seen in a delivery to the date dimension."""
    first_seen = dimensions.dim_date(deliveries.entries, added_in=F.min("delivery_no"))
    new_dates = find_missing_rows(
        deliveries.store.read("dim_date"), first_seen, "date_key"
    )
    parts = deliveries.write_ahead(
        "dim_date", new_dates.selectExpr("*", "added_in AS delivery_no")
    )
    return lambda tx, delivery_no: tx.append("dim_date", parts[delivery_no])


def prepare_game_merges(deliveries: Deliveries) -> Step:
    """Return a step that upserts a delivery's games into the game dimension."""
    changes = deliveries.game_changes().withColumn("last_delivery", col("delivery_no"))
    parts = deliveries.write_ahead("dim_game", changes, key="game_id")
    return lambda tx, delivery_no: tx.merge("dim_game", parts[delivery_no], "game_id")


def prepare_rejects(deliveries: Deliveries) -> Step:
    """Return a step that appends revisions missing a game id or date to ``rejected_updates``."""
    rejects = dimensions.get_rejected_entries(deliveries.entries).withColumn(
        "sent_in", col("delivery_no")
    )
    parts = deliveries.write_ahead("rejected_updates", rejects)
    return lambda tx, delivery_no: tx.append("rejected_updates", parts[delivery_no])


def restate_calendar(
    tx: Transaction, summaries: DataFrame, applied_revisions: DataFrame
) -> None:
    """Rebuild the date dimension from the summaries and ``applied_revisions``."""
    initial_dates = dimensions.dim_date(summaries).withColumn(
        "added_in", null_delivery_number()
    )
    revision_dates = dimensions.dim_date(
        applied_revisions, added_in=F.min("delivery_no")
    )
    tx.replace("dim_date", insert_missing(initial_dates, revision_dates, "date_key"))


def restate_games(
    tx: Transaction, summaries: DataFrame, applied_revisions: DataFrame
) -> DataFrame:
    """Rebuild and return the game dimension from the summaries and ``applied_revisions``."""
    initial_games = dimensions.dim_game(summaries).withColumn(
        "last_delivery", null_delivery_number()
    )
    revised_games = get_latest_revisions(applied_revisions).withColumnRenamed(
        "delivery_no", "last_delivery"
    )
    rejects = dimensions.get_rejected_entries(applied_revisions).withColumnRenamed(
        "delivery_no", "sent_in"
    )
    tables = {
        "dim_game": merge_upsert(initial_games, revised_games, "game_id"),
        "rejected_summaries": dimensions.get_rejected_entries(
            dimensions.stage_game_entries(summaries)
        ),
        "rejected_updates": rejects,
    }
    stored = tx.replace_all(tables)["dim_game"]
    require_unique(stored, "game_id")
    return stored


def iter_pending_deliveries(
    store: TableStore,
    input_dir: str,
    job: str,
    raw_tables: Sequence[str],
    restate: Restate,
) -> Iterator[Deliveries]:
    """Yield pending deliveries in batches, first restating the store if it is empty or stale."""
    owner_job = store.progress.get("job") if isinstance(store.progress, dict) else None
    if store.version and owner_job != job:
        raise ValueError(
            f"{store.root} is kept by another job; give this one a folder of its own"
        )
    checkpoint = Progress(**store.progress or {"job": job})
    updates = load_auxiliary_table(store.spark, input_dir, "summary_updates")
    updates = updates.filter(isnotnull("delivery_no"))
    entries = dimensions.stage_game_entries(updates, "delivery_no", *REVISION)
    input_fingerprint, totals = run_concurrently(
        store.spark,
        lambda: InputFolder(store.spark, input_dir).fingerprint(raw_tables),
        lambda: _get_delivery_totals(updates, checkpoint.last),
    )
    observed = Progress(
        job, input_fingerprint, checkpoint.last, *totals.pop(None, (0, 0))
    )
    if observed != checkpoint:
        applied_revisions = entries.filter(
            col("delivery_no") <= checkpoint.last if observed.rows else lit(False)
        )
        with store.transaction(observed._asdict()) as tx:
            restate(tx, applied_revisions, observed.inputs != checkpoint.inputs)
    while totals:
        yield Deliveries(store, entries, totals)
        remaining = updates.filter(col("delivery_no") > max(totals))
        totals = (
            _get_delivery_totals(remaining, max(totals))
            if len(totals) >= DELIVERIES_PER_PASS
            else {}
        )


def _get_delivery_totals(
    updates: DataFrame, last: int
) -> dict[int | None, tuple[int, int]]:
    """Map the next deliveries to (row count, hash sum); ``None`` holds totals through ``last``."""
    pending_delivery_no = when(col("delivery_no") > last, col("delivery_no")).alias(
        "number"
    )
    hash_sum = F.sum(xxhash64(*updates.columns).cast("decimal(28)"))
    totals = (
        updates.groupBy(pending_delivery_no).agg(count("*"), hash_sum).orderBy("number")
    )
    return {
        n: (row_count, int(total))
        for n, row_count, total in totals.take(DELIVERIES_PER_PASS + 1)
    }


def extend_calendar(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Append each delivery's new dates to the stored date dimension, and return the dimension.

    ``added_in`` records the delivery that added a date. New deliveries never modify existing rows.
    """

    def restate(
        tx: Transaction, applied_revisions: DataFrame, raw_changed: bool
    ) -> None:
        restate_calendar(tx, load_summaries(spark, input_dir), applied_revisions)

    store = TableStore(spark, warehouse_dir)
    for deliveries in iter_pending_deliveries(
        store, input_dir, "calendar", ["game_summary"], restate
    ):
        deliveries.apply(prepare_new_days(deliveries))
    return store.read("dim_date")


def upsert_games(spark: SparkSession, input_dir: str, warehouse_dir: str) -> DataFrame:
    """Upsert each delivery into the stored game dimension, and return the dimension.

    ``last_delivery`` records the delivery that last updated a game. Each merge writes only that
    delivery's games, regardless of the dimension's size.
    """

    def restate(
        tx: Transaction, applied_revisions: DataFrame, raw_changed: bool
    ) -> None:
        restate_games(tx, load_summaries(spark, input_dir), applied_revisions)

    store = TableStore(spark, warehouse_dir)
    for deliveries in iter_pending_deliveries(
        store, input_dir, "games", ["game_summary"], restate
    ):
        deliveries.apply(*deliveries.prepare(prepare_game_merges, prepare_rejects))
    return store.read("dim_game")
