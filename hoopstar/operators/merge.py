"""Deduplication and upserts by key.

Deduplication uses aggregates instead of windows, so duplicates of a hot key are reduced map-side
before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from hoopstar.functions.names import quoted
from hoopstar.operators.joins import (
    Columns,
    as_list,
    lookup_join,
    with_group_aggregates,
)
from hoopstar.runtime.scratch import materialize


def latest_per_key(df: DataFrame, key: Columns, order_by: Columns) -> DataFrame:
    """Return each key's latest row by ``order_by``. Nulls sort first; other columns break ties."""
    key, order_by = as_list(key), as_list(order_by)
    value_columns = [name for name in df.columns if name not in key + order_by]
    latest_df = df.groupBy(*key).agg(
        F.max(struct(*order_by, *value_columns)).alias("_row")
    )
    return latest_df.select(*key, "_row.*").select(*df.columns)


def null_count(df: DataFrame) -> Column:
    """Count nulls per row by concatenating markers, since a long sum would nest too deeply."""
    null_markers = ", ".join(
        f"IF({quoted(name)} IS NULL, '-', '')" for name in df.columns
    )
    return expr(f"length(concat({null_markers}))")


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the row with the fewest nulls per non-null key, adding ``copies`` and ``null_count``.

    Ties are broken by column values, so the result does not depend on input order.
    """
    value_columns = [quoted(name) for name in df.columns if name != key]
    return (
        df.filter(isnotnull(key))
        .select(
            key,
            struct(null_count(df).alias("null_count"), *value_columns).alias("_row"),
        )
        .groupBy(key)
        .agg(F.min("_row").alias("_row"), count("*").alias("copies"))
        .select(key, "_row.*", "copies")
        .select(*map(quoted, df.columns), "copies", "null_count")
    )


def split_duplicates(
    df: DataFrame, key: str, refusal: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows :func:`dedupe_by_key` keeps, and the rejects with ``reason`` and ``copies``.

    The reason is ``no_key`` or ``repeated_key``. The table is scanned and shuffled once to classify
    rows by group size; only rows with duplicate keys are then compared in full.

    ``refusal`` optionally names a column of other rejection reasons. Rows with such a reason and a
    non-null key are rejected for that reason and excluded from deduplication.
    """
    columns = [quoted(name) for name in df.columns if name != refusal]
    reject_reason = col(refusal) if refusal else lit(None)
    group_size = col("_size")
    key_status = when(group_size > 1, "repeated_key").otherwise("unique")
    status = coalesce(when(group_size.isNull(), "no_key"), reject_reason, key_status)
    with_counts = with_group_aggregates(
        df, key, {"_size": count_if(reject_reason.isNull())}
    )
    tagged = materialize(
        with_counts.select(*columns, status.alias("_kind")), partition_by=["_kind"]
    )
    valid_statuses = ("unique", "repeated_key")
    unique, duplicates = (
        tagged.filter(col("_kind") == s).select(*columns) for s in valid_statuses
    )
    invalid = tagged.filter(~col("_kind").isin(*valid_statuses))

    deduped = materialize(dedupe_by_key(duplicates, key).select(*columns))
    dropped = (
        duplicates.withColumn("copies", lit(1))
        .unionByName(deduped.withColumn("copies", lit(-1)))
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    rejected = invalid.select(
        col("_kind").alias("reason"), *columns, lit(1).alias("copies")
    )
    return unique.unionByName(deduped), rejected.union(
        dropped.select(lit("repeated_key"), "*")
    )


def find_missing_rows(target: DataFrame, source: DataFrame, key: Columns) -> DataFrame:
    """Return the rows of ``source`` whose key is not in ``target``."""
    key = as_list(key)
    return source.join(target.select(*key), key, "anti").select(*source.columns)


def insert_missing(target: DataFrame, source: DataFrame, key: Columns) -> DataFrame:
    """Append the ``source`` rows with new keys to ``target``, leaving existing rows unchanged."""
    return target.unionByName(find_missing_rows(target, source, key))


def merge_upsert(target: DataFrame, source: DataFrame, key: Columns) -> DataFrame:
    """Upsert ``source`` into ``target``. Matched rows are fully overwritten, even by nulls.

    ``source`` must have one row per key; see :func:`hoopstar.operators.keys.require_unique`.
    """
    return find_missing_rows(source, target, key).unionByName(source)


def merge_groups(
    target: DataFrame, source: DataFrame, key: Columns, version_col: str
) -> DataFrame:
    """Upsert groups of rows, keeping only the latest ``version_col`` for each key in ``source``.

    All versions in ``source`` must be later than those in ``target``.
    """
    latest = source.groupBy(*as_list(key)).agg(F.max(version_col).alias("_newest"))
    is_current = isnull("_newest") | (col(version_col) == col("_newest"))
    return (
        lookup_join(target.unionByName(source), latest, key)
        .filter(is_current)
        .select(target.columns)
    )
