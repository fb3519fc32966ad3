"""Skew-aware joins for data where one key holds a large share of the rows.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
Here one side is usually an aggregate, so hot keys are detected up front and joined separately:
their few matching lookup rows are broadcast, which avoids shuffling the hot rows. Rows with a null
key never match, so they need no separate join and are just salted across tasks.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from hoopstar.functions.names import quoted
from hoopstar.operators.frames import columns_of_type
from hoopstar.runtime.scratch import materialize

MIN_HOT_KEY_ROWS = 1_000
MAX_BROADCAST_ROWS = 100_000

Columns = str | Sequence[str]


def as_list(columns: Columns) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def _is_key_not_null(key: Sequence[str]) -> Column:
    return reduce(operator.and_, map(isnotnull, key))


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, indexed by hash, and whether null keys also reach the skew threshold.

    ``nothing_else`` is true when the table has already been filtered to these keys.
    ``other_rows`` is the number of rows without a hot key.
    """

    types: Mapping[str, str]
    values: Mapping[int, tuple]
    many_nulls: bool
    nothing_else: bool = False
    other_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def _hash(self) -> Column:
        return xxhash64(
            *[col(name).try_cast(dtype) for name, dtype in self.types.items()]
        )

    @property
    def condition(self) -> Column:
        """A predicate matching rows with a hot key, in any table that has the key columns.

        Integer and string keys are compared by value, which enables file skipping in the scan.
        """
        predicates = [
            col(name).isin(*sorted(set(values)))
            for name, values in zip(self.types, zip(*self.values.values()))
            if isinstance(values[0], (int, str))
        ]
        if len(self.types) > 1 or not predicates:
            predicates.append(self._hash.isin(*self.values))
        return reduce(operator.and_, predicates, _is_key_not_null(self.types))

    def salted(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df``, salted if null keys are skewed, and the columns to shuffle it by.

        For null keys, ``_salt`` hashes the input partition ID and at most two other columns, so it
        is stable across task retries and column pruning still applies.
        """
        if not self.many_nulls:
            return df, list(self.types)
        salt_columns = columns_of_type(df.drop(*self.types), AtomicType)[:2]
        null_key_salt = xxhash64(spark_partition_id(), *map(quoted, salt_columns))
        salt = when(_is_key_not_null(self.types), self._hash).otherwise(null_key_salt)
        return df.withColumn("_salt", salt), [*self.types, "_salt"]


def find_hot_keys(
    df: DataFrame, key: Columns, min_rows: int = MIN_HOT_KEY_ROWS
) -> HotKeys:
    """Detect hot keys by counting rows per key, reading only the key columns.

    A hot key has at least ``min_rows`` rows and would fill half a shuffle partition on its own.
    At most ``MAX_BROADCAST_ROWS`` keys are returned. They affect only the join strategy.
    """
    keys = df.select(*as_list(key))
    key_exprs = [
        when(_is_key_not_null(keys.columns), col(c)).alias(c) for c in keys.columns
    ]
    counts = keys.groupBy(*key_exprs).agg(count("*").alias("_rows"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_keys = min(2 * num_partitions, MAX_BROADCAST_ROWS)
    total_expr = counts.agg(zeroifnull(F.sum("_rows"))).scalar()
    hot_counts = counts.filter(
        col("_rows") >= greatest(total_expr / max_keys, lit(min_rows))
    )
    entry = struct("_rows", xxhash64(*keys.columns).alias("_hash"), *keys.columns)
    candidates, total_rows = (
        hot_counts.agg(collect_list(entry)).select("*", total_expr).first()
    )
    hot_entries = [row for row in candidates if None not in row[2:]]
    return HotKeys(
        dict(keys.dtypes),
        {row[1]: row[2:] for row in hot_entries},
        many_nulls=len(hot_entries) < len(candidates),
        other_rows=total_rows - sum(row[0] for row in hot_entries),
    )


def apply_with_skew_split(
    df: DataFrame, hot_keys: HotKeys, func: Callable[[DataFrame, HotKeys], DataFrame]
) -> DataFrame:
    """Apply ``func`` separately to the non-skewed and hot-key rows, and union the results.

    Each call receives the hot keys of its subset. Steps that are passed those keys do not split
    the rows again, so a chain of steps on the same key reads its input at most twice.
    """
    if not hot_keys or hot_keys.nothing_else:
        return func(df, hot_keys)
    non_skewed = func(df.filter(~hot_keys.condition), replace(hot_keys, values={}))
    return non_skewed.unionByName(
        func(df.filter(hot_keys.condition), replace(hot_keys, nothing_else=True))
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: Columns,
    how: str = "left",
    hot_keys: HotKeys | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` of any size that has at most one row per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Pass ``hot_keys`` when they are already
    known or cheaper to compute upstream. At most one row per hot key is broadcast, and without
    hot keys each side is read once.

    Spark sizes join tasks by their compressed input. If later steps in the same task need far
    more memory than that, set ``rows_per_task`` to size them by row count instead.
    """
    key = as_list(key)
    drops_null_keys = how in ("inner", "semi")
    df = df.filter(_is_key_not_null(key)) if drops_null_keys else df
    hot_keys = find_hot_keys(df, key) if hot_keys is None else hot_keys
    hot_keys = replace(hot_keys, many_nulls=False) if drops_null_keys else hot_keys

    def join_subset(subset_df: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        if subset_hot_keys:
            return subset_df.join(
                broadcast(table.filter(subset_hot_keys.condition)), key, how
            )
        left, shuffle_key = subset_hot_keys.salted(subset_df)
        right = subset_hot_keys.salted(table)[0]
        if rows_per_task and subset_hot_keys.other_rows > rows_per_task:
            parallelism = subset_df.sparkSession.sparkContext.defaultParallelism
            num_partitions = max(
                math.ceil(subset_hot_keys.other_rows / rows_per_task), parallelism
            )
            left, right = (
                side.repartition(num_partitions, *shuffle_key) for side in (left, right)
            )
        return left.join(right, shuffle_key, how).drop("_salt")

    return apply_with_skew_split(df, hot_keys, join_subset)


def broadcast_lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: Columns,
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast-join ``table`` if it has at most ``max_rows`` rows, else use :func:`lookup_join`."""
    if table.count() <= max_rows:
        return df.join(broadcast(table), as_list(key), how)
    return lookup_join(df, table, key, how)


def prefilter_by_batch_keys(
    batch: DataFrame, table: DataFrame, key: Columns, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prefilter ``table`` to the join keys in ``batch``, for use in place of the full table.

    If the batch has at most ``max_rows`` distinct keys, a broadcast semi join filters the table,
    so the later join shuffles very little. Otherwise the full table is returned.
    """
    keys = batch.select(*as_list(key)).distinct()
    return (
        table.join(broadcast(keys), key, "semi") if keys.count() <= max_rows else table
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, max_literals: int = 1_000
) -> DataFrame:
    """Return the rows whose key is in ``keys``, a single-column DataFrame of distinct values.

    A small key set becomes an ``IN`` filter, which is pushed down and enables file skipping.
    """
    (key,) = keys.columns
    values = [value for (value,) in keys.take(max_literals + 1)]
    if len(values) <= max_literals:
        return df.filter(col(key).isin(values))
    return lookup_join(df, keys, key, "semi")


def with_group_aggregates(
    df: DataFrame,
    key: Columns,
    aggregates: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row. Rows with a null key get null aggregates.

    Non-skewed groups use a window, which needs no shuffle after a join on the same key. A hot key
    would overload one task, so its rows are materialized once, aggregated in parallel and joined
    back to the result.
    """
    key = as_list(key)

    def add_aggs(subset_df: DataFrame, subset_hot_keys: HotKeys) -> DataFrame:
        if subset_hot_keys:
            hot_df = materialize(subset_df)
            agg_df = hot_df.groupBy(*key).agg(
                *[v.alias(name) for name, v in aggregates.items()]
            )
            return hot_df.join(broadcast(agg_df), key, "left")
        salted_df, shuffle_key = subset_hot_keys.salted(subset_df)
        window = Window.partitionBy(*shuffle_key)
        windowed = {
            name: when(_is_key_not_null(key), v.over(window))
            for name, v in aggregates.items()
        }
        return salted_df.withColumns(windowed).drop("_salt")

    return apply_with_skew_split(
        df, find_hot_keys(df, key) if hot_keys is None else hot_keys, add_aggs
    )
