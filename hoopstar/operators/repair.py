"""Foreign key repairs that ensure every row references a member of its dimension."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hoopstar.operators.frames import create_literal_df
from hoopstar.operators.joins import lookup_join, broadcast_lookup_join
from hoopstar.operators.merge import insert_missing
from hoopstar.runtime.scratch import IterationCheckpointer


def key_in_range_or_unknown(
    key: Column, low: int, high: int, unknown_key: int = 0
) -> Column:
    """Return ``key`` if it is within [``low``, ``high``], else ``unknown_key``; never null."""
    return when(key.between(low, high), key).otherwise(unknown_key)


def remap_out_of_range(
    df: DataFrame, columns: Sequence[str], low: int, high: int, unknown_key: int = 0
) -> DataFrame:
    """Remap null or out-of-range keys to the unknown member."""
    return df.withColumns(
        {c: key_in_range_or_unknown(col(c), low, high, unknown_key) for c in columns}
    )


def remap_unknown_fk(
    df: DataFrame,
    fk_col: str,
    parent_df: DataFrame,
    parent_key: str,
    unknown_key: int = 0,
) -> DataFrame:
    """Remap foreign keys that are null or missing from ``parent_df`` to the unknown member.

    Return ``df`` unchanged if it does not contain ``fk_col``.
    """
    if fk_col not in df.columns:
        return df
    parent_keys_df = parent_df.select(
        col(parent_key).alias(fk_col), lit(True).alias("_listed")
    ).distinct()
    repaired_key = when(col("_listed"), col(fk_col)).otherwise(unknown_key)
    return (
        broadcast_lookup_join(df, parent_keys_df, fk_col)
        .withColumn(fk_col, repaired_key)
        .select(*df.columns)
    )


def ensure_unknown_member(
    dim_df: DataFrame, key: str, member: Mapping[str, object]
) -> DataFrame:
    """Insert ``member`` unless its key already exists. Unspecified columns are set to null."""
    row = [member.get(name) for name in dim_df.columns]
    unknown_df = create_literal_df(
        dim_df.sparkSession, [row], dim_df.schema.toNullable()
    )
    return insert_missing(dim_df, unknown_df, key)


def build_id_mapping(crosswalk_df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Reduce a manually maintained crosswalk to one ``new_id`` per ``old_id``.

    Incomplete entries and self-mappings are ignored. If an id has multiple targets, the
    smallest is used.
    """
    return (
        crosswalk_df.filter(col(old_col) != col(new_col))
        .groupBy(col(old_col).alias("old_id"))
        .agg(F.min(new_col).alias("new_id"))
    )


def apply_crosswalk(
    df: DataFrame, columns: Sequence[str], mapping_df: DataFrame
) -> DataFrame:
    """Remap ``columns`` by one hop of :func:`build_id_mapping`. Unmapped ids are unchanged."""
    mapped_df = df
    for column in columns:
        lookup_df = mapping_df.select(
            col("old_id").alias(column), col("new_id").alias("_target")
        )
        mapped_df = (
            broadcast_lookup_join(mapped_df, lookup_df, column)
            .withColumn(column, coalesce("_target", column))
            .drop("_target")
        )
    return mapped_df.select(*df.columns)


def resolve_transitive_mapping(mapping_df: DataFrame) -> DataFrame:
    """Resolve each ``old_id`` from :func:`build_id_mapping` to its final ``new_id`` and ``hops``.

    Both are null for ids that are in or lead into a cycle. Each iteration is a self-join that
    doubles the distance covered (pointer jumping), so a million-hop chain takes twenty. An
    unresolved chain has a node at every distance from its end, so once an iteration resolves no
    new ids, only cycles remain.
    """
    paths_df = mapping_df.withColumns({"hops": lit(1), "ended": lit(False)})
    checkpointer = IterationCheckpointer()
    unresolved_count = None
    while True:
        next_paths_df = paths_df.select(
            col("old_id").alias("new_id"),
            struct("new_id", "hops", "ended").alias("next"),
        )
        paths_df = checkpointer.store(
            lookup_join(paths_df, next_paths_df, "new_id").select(
                "old_id",
                coalesce("next.new_id", "new_id").alias("new_id"),
                (col("hops") + coalesce("next.hops", lit(0))).alias("hops"),
                coalesce("next.ended", lit(True)).alias("ended"),
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths_df.filter(~col("ended")).count()
        if unresolved_count in (0, previous_count):
            resolved_cols = [
                when(col("ended"), col(c)).alias(c) for c in ("new_id", "hops")
            ]
            return paths_df.select("old_id", *resolved_cols)
