"""Running totals, rolling means and streaks that scale to groups of any size.

A window partitioned by group processes each group in one task. With only a few dozen groups
(teams or columns), most executors sit idle and the rest run out of memory. These operators first
range-partition rows into evenly sized slices. Windows run within each slice, and a summary of a
few rows per slice carries state across slice boundaries.

``order_by`` must be unique within a group, and ``group_by`` columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from hoopstar.runtime.scratch import materialize

_SLICE_COLUMN = "_slice"


def _with_slice_id(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and add a slice id. Bounds are nondeterministic: materialize before reuse."""
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )


def _within_slice_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*group_by, _SLICE_COLUMN).orderBy(*order_by)


def _across_slices_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(cumulative_window) - col(column)


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight_col: str,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``preceding``, the sum of ``weight_col`` over the group's earlier rows.

    Each ``group_sums`` expression is also summed over the whole group and added at no extra cost.
    """
    group_sums = group_sums or {}
    sliced_df = materialize(_with_slice_id(df, group_by, order_by))
    offsets_df = (
        sliced_df.groupBy(*group_by, _SLICE_COLUMN)
        .agg(
            F.sum(weight_col).alias("_size"),
            *[F.sum(v).alias(n) for n, v in group_sums.items()],
        )
        .select(
            *group_by,
            _SLICE_COLUMN,
            _exclusive_running_sum("_size", _across_slices_window(group_by)).alias(
                "_offset"
            ),
            *[
                F.sum(name).over(Window.partitionBy(*group_by)).alias(name)
                for name in group_sums
            ],
        )
    )
    preceding = col("_offset") + _exclusive_running_sum(
        weight_col, _within_slice_window(group_by, order_by)
    )
    # The window needs this shuffle anyway. Broadcasting ``sliced_df`` would undo the partitioning.
    return sliced_df.join(
        offsets_df.hint("shuffle_hash"), [*group_by, _SLICE_COLUMN]
    ).select(*df.columns, preceding.alias("preceding"), *group_sums)


def rolling_means(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    window_size: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a 1-based ``row_no`` and each measure's trailing ``window_size``-row mean, per group."""
    measures_df = df.withColumns(dict(measures))
    sliced_df = materialize(_with_slice_id(measures_df, group_by, order_by))
    group_window = _across_slices_window(group_by)
    offsets_df = (
        sliced_df.groupBy(*group_by, _SLICE_COLUMN)
        .agg(count("*").alias("_size"))
        .withColumn("_offset", _exclusive_running_sum("_size", group_window))
        .withColumn(
            "_later",
            collect_list(_SLICE_COLUMN).over(group_window.rowsBetween(1, window_size)),
        )
    )

    # Copy each slice's trailing rows into the following slices as overlap. A window may span
    # several slices, because a slice can contain as little as one row of a group.
    reverse_row_number = row_number().over(
        _within_slice_window(group_by, [desc(name) for name in order_by])
    )
    overlap_df = (
        sliced_df.withColumn("_from_end", reverse_row_number)
        .filter(col("_from_end") < window_size)
        .join(offsets_df, [*group_by, _SLICE_COLUMN])
        .select(*measures_df.columns, explode("_later").alias(_SLICE_COLUMN))
    )
    # A seed row sorts first and holds the offset, so numbering continues from the previous slice.
    seed_df = offsets_df.select(*group_by, _SLICE_COLUMN, col("_offset").alias("_step"))
    original_df = sliced_df.withColumns({"_step": lit(1), "_own": lit(True)})

    slice_window = _within_slice_window(group_by, ["_own", *order_by])
    rolling_window = slice_window.rowsBetween(1 - window_size, Window.currentRow)
    return (
        original_df.unionByName(overlap_df, allowMissingColumns=True)
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumn("row_no", _exclusive_running_sum("_step", slice_window) + 1)
        .withColumns({name: avg(name).over(rolling_window) for name in measures})
        .filter("_own")
        .select(*df.columns, "row_no", *measures)
    )


def longest_runs(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], state_col: str
) -> DataFrame:
    """Find the longest run of consecutive rows per group and state (gaps and islands).

    ``state_col`` must be low-cardinality and non-null. Each output row has the state's row count
    (``rows``), the ``length`` of its longest run, and that run's ``start`` as a struct of the
    ``order_by`` columns. Ties are broken by earliest start.
    """
    slice_window = _within_slice_window(group_by, order_by)
    position = col("_position")
    slice_size = col("_size")
    next_start = coalesce(lead(position).over(slice_window), slice_size + 1)
    runs_df = (
        _with_slice_id(df.select(*group_by, *order_by, state_col), group_by, order_by)
        .withColumns(
            {
                "_position": row_number().over(slice_window),
                "_size": count("*").over(Window.partitionBy(*group_by, _SLICE_COLUMN)),
                "_previous": lag(state_col).over(slice_window),
            }
        )
        .filter(~col("_previous").eqNullSafe(col(state_col)))
        .withColumns({"length": next_start - position, "start": struct(*order_by)})
        .withColumn("rows", col("length"))
    )

    # Only a slice's first and last runs can extend into an adjacent slice. For interior runs,
    # only the longest per state is needed.
    first, interior, last = range(3)
    boundary_type = when(position == 1, first).when(
        position + col("length") > slice_size, last
    )
    summary_df = _keep_longest(
        runs_df.withColumn("_place", boundary_type.otherwise(interior)),
        [*group_by, _SLICE_COLUMN, "_place", state_col],
    )

    group_window = Window.partitionBy(*group_by).orderBy(
        _SLICE_COLUMN, "_place", state_col
    )
    is_continuation = (col("_place") == first) & lag(state_col).over(
        group_window
    ).eqNullSafe(col(state_col))
    merged_runs_df = (
        summary_df.withColumn("_opens", (~is_continuation).cast("int"))
        .withColumn("_run", F.sum("_opens").over(group_window))
        .groupBy(*group_by, "_run", state_col)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("length").alias("length"),
            F.min("start").alias("start"),
        )
    )
    return _keep_longest(merged_runs_df, [*group_by, state_col])


def _keep_longest(runs_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    longest_run = F.min(struct(-col("length"), "start"))
    return runs_df.groupBy(*group_by).agg(
        F.sum("rows").alias("rows"),
        F.max("length").alias("length"),
        longest_run["start"].alias("start"),
    )
