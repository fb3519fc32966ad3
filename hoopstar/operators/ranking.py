"""Filtering, scaling and ranking operators for leaderboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    get,
    greatest,
    row_number,
    try_divide,
    when,
)

# Scores are compared at this precision so floating-point summation order cannot affect ranks.
RANK_DECIMALS = 6
# Relative tolerance below which differences are treated as floating-point rounding error.
ROUNDING_ERROR = 1e-9


def filter_min_sample_size(
    df: DataFrame, column: str = "games", threshold: int = 10
) -> DataFrame:
    """Keep rows whose sample size is strictly greater than ``threshold``."""
    return df.filter(col(column) > threshold)


def is_recent(df: DataFrame, column: str = "year", lookback: int = 10) -> Column:
    """Test whether a row is in the latest period of ``df`` or the ``lookback`` prior periods."""
    return col(column) >= df.agg(F.max(column)).scalar() - lookback


def filter_recent_years(
    df: DataFrame, column: str = "year", lookback: int = 10
) -> DataFrame:
    """Keep rows that satisfy :func:`is_recent`: by default, the latest eleven calendar years."""
    return df.filter(is_recent(df, column, lookback))


def min_max_scale(
    df: DataFrame, columns: Sequence[str], over: WindowSpec | None = None
) -> DataFrame:
    """Add ``<column>_scaled``, min-max scaled to [0, 1]. Constant columns scale to null.

    A column whose range is within ``ROUNDING_ERROR`` (e.g. means of a constant) counts as constant.

    Bounds come from a scalar subquery, so ``df`` is scanned twice but never moved to a single
    partition. For small tables or groups, pass a window as ``over`` to avoid the second scan.
    """
    bound_exprs = [agg_func(name) for name in columns for agg_func in (F.min, F.max)]
    if over is None:
        bounds = df.agg(array(*bound_exprs)).scalar()
    else:
        bounds = array(*[expr.over(over) for expr in bound_exprs])

    def scale_column(position: int, name: str) -> Column:
        low = get("_bounds", 2 * position)
        high = get("_bounds", 2 * position + 1)
        tolerance = ROUNDING_ERROR * greatest(F.abs(low), F.abs(high))
        value_range = when(high - low >= tolerance, high - low)
        return try_divide(col(name) - low, value_range).alias(f"{name}_scaled")

    scaled_cols = [
        scale_column(position, name) for position, name in enumerate(columns)
    ]
    return df.withColumn("_bounds", bounds).select(*df.columns, *scaled_cols)


def score_order(
    score_col: str, tiebreaker: str, ascending: bool = False
) -> list[Column]:
    """Return sort keys for a ranking: the rounded score with nulls last, then ``tiebreaker``."""
    score = F.round(score_col, RANK_DECIMALS)
    return [
        score.asc_nulls_last() if ascending else score.desc_nulls_last(),
        asc(tiebreaker),
    ]


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int = 10) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits at most ``k`` rows."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark applies the limit within each task before the shuffle, so no task sees a whole group.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def preview(df: DataFrame, n: int = 3, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` (nulls last), or any ``n`` if it is empty.

    The leading sort key is scanned first, so only files with candidate rows are read in full.
    """
    if not order_by:
        return df.limit(n)
    leading_key = col(order_by[0])
    lowest_keys_df = (
        df.select(leading_key)
        .filter(leading_key.isNotNull())
        .orderBy(leading_key)
        .limit(n)
    )
    lowest_keys = [value for (value,) in lowest_keys_df.collect()]
    has_upper_bound = len(lowest_keys) == n > 0 and isinstance(
        lowest_keys[-1], (int, str)
    )
    candidates_df = df.filter(leading_key <= lowest_keys[-1]) if has_upper_bound else df
    return candidates_df.orderBy(*map(asc_nulls_last, order_by)).limit(n)
