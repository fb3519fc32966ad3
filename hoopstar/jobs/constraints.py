"""Enforce primary and foreign keys on the six league tables and quarantine invalid rows."""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from hoopstar import league
from hoopstar.jobs.inputs import InputFolder
from hoopstar.operators.frames import union_with_source_label
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.operators.keys import ForeignKey, KeyViolation, check_constraints
from hoopstar.operators.merge import split_duplicates
from hoopstar.plans.dimensions import repair_teams
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources.store import StoreSnapshot, TableStore, Transaction


def enforce_constraints(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Overwrite the store's six tables with the repaired rows that satisfy all key constraints.

    Rejected rows are written in full to ``quarantine_<table>``, with a ``copies`` count and the
    first applicable ``reason``: ``null_key``, ``orphan`` (the parent row was not loaded) or
    ``duplicate`` (a more complete row has the same key). Nothing is committed unless the written
    tables pass all constraint checks. Returns the result of :func:`get_quarantined_keys`.
    """
    tables = repair_teams(InputFolder(spark, input_dir).all_curated(league.TABLES))
    sorter = TopologicalSorter(
        {t: [fk.parent.table for fk in _get_foreign_keys(t)] for t in tables}
    )
    sorter.prepare()
    store = TableStore(spark, warehouse_dir)
    with store.transaction() as tx:
        while ready := sorter.get_ready():
            sorter.done(
                *map_concurrently(
                    spark,
                    ready,
                    lambda table: _load_with_quarantine(tx, table, tables[table]),
                )
            )
        staged_tables = {table: tx.read(table) for table in tables}
        report = check_constraints(
            staged_tables, league.PRIMARY_KEYS, league.FOREIGN_KEYS
        )
        tx.replace("check_constraints", report)
        if violation := tx.read("check_constraints").filter("NOT holds").first():
            raise KeyViolation(
                f"{violation.table_name}.{violation.column_name} does not hold"
            )
    return get_quarantined_keys(store)


def _get_foreign_keys(table: str) -> list[ForeignKey]:
    return [fk for fk in league.FOREIGN_KEYS if fk.child.table == table]


def _load_with_quarantine(tx: Transaction, table: str, df: DataFrame) -> None:
    flagged = df.withColumn("_orphan", lit(False))
    for child, parent in _get_foreign_keys(table):
        parent_keys = tx.read(parent.table).select(
            col(parent.column).alias(child.column), lit(True).alias("_known")
        )
        is_orphan = isnotnull(child.column) & isnull("_known")
        joined = broadcast_lookup_join(flagged, parent_keys, child.column)
        flagged = joined.select(
            *df.columns, (col("_orphan") | is_orphan).alias("_orphan")
        )
    reject_reason = when(col("_orphan"), "orphan").alias("_refusal")
    fk_checked = flagged.select(*df.columns, reject_reason)
    valid, rejected = split_duplicates(
        fk_checked, league.PRIMARY_KEYS[table], refusal="_refusal"
    )
    rejected = rejected.replace(
        ["no_key", "repeated_key"], ["null_key", "duplicate"], "reason"
    )
    tx.replace_all({table: valid, f"quarantine_{table}": rejected})


def get_quarantined_keys(store: StoreSnapshot) -> DataFrame:
    """Count rejected rows by table, key and reason, and flag keys that also have a loaded row."""

    def summarize_rejects(table: str) -> DataFrame:
        key = col(league.PRIMARY_KEYS[table]).alias("key_value")
        loaded_keys = store.read(table).select(key, lit(True).alias("key_loaded"))
        return (
            store.read(f"quarantine_{table}")
            .groupBy(key, "reason")
            .agg(F.sum("copies").alias("rejected_rows"))
            .join(loaded_keys, "key_value", "left")
            .fillna({"key_loaded": False})
        )

    return union_with_source_label(
        {table: summarize_rejects(table) for table in league.TABLES}
    )
