"""Column expressions for game results and ranking statistics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regr_sxx, regr_sxy, regr_syy, sqrt, try_divide, when


def win_flag(flag: Column, value: str = "W") -> Column:
    """Check whether the flag records a win. Never null: a missing flag counts as a loss."""
    return flag.eqNullSafe(value)


def outcome(points: Column, opponent_points: Column) -> Column:
    """Compare scores and return 1 for a win, 0 for a loss, or null for a tie or missing score."""
    return when(points != opponent_points, (points > opponent_points).cast("int"))


def season_year(season_id: Column) -> Column:
    """Extract a season's start year from the last four digits of its id."""
    return F.abs(season_id % 10000).cast("int")


def weighted_score(terms: Iterable[tuple[float, Column]]) -> Column:
    """Return the weighted sum of ``(weight, term)`` pairs, or null if any term is null."""
    return reduce(operator.add, (weight * term for weight, term in terms))


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks for at least two distinct values.

    Variance is unreliable for this: merging partial aggregates can leave it slightly above zero
    for a constant column.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant.

    Spark's ``corr`` aggregate raises on a constant column in ANSI mode.
    """
    is_defined = has_multiple_values(when(y.isNotNull(), x)) & has_multiple_values(
        when(x.isNotNull(), y)
    )
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(is_defined, try_divide(regr_sxy(y, x), denominator))
