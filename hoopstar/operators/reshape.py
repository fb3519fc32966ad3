"""Unpivot game rows with home and away columns into one row per side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, when

from hoopstar.functions.names import quoted
from hoopstar.operators.joins import HotKeys, with_group_aggregates

SUFFIXES = ("_home", "_away")
SIDES = ("HOME", "AWAY")


def unpivot_sides(
    df: DataFrame,
    shared: Sequence[str],
    measures: Sequence[str],
    opposing: Sequence[str] = (),
    tag: str = "side",
    tags: Sequence[str | int] = SIDES,
    suffixes: Sequence[str] = SUFFIXES,
) -> DataFrame:
    """Unpivot each row into two, one per side, in a single scan with no shuffle.

    Each output row has the ``shared`` columns, a side label in ``tag``, that side's ``measures``
    without their suffix, and the opponent's ``opposing`` measures prefixed with ``opp_``.

    Only the tag is exploded; values are selected afterwards. Spark cannot prune the fields
    of an exploded struct, so ``inline`` or ``unpivot`` would read unused measures.
    """

    def build_side_expr(name: str, suffix_order: Sequence[str], alias: str) -> str:
        first, second = (quoted(name + suffix) for suffix in suffix_order)
        return f"IF(_side = 0, {first}, {second}) AS {quoted(alias)}"

    return df.select("*", posexplode(lit(list(tags))).alias("_side", tag)).selectExpr(
        *map(quoted, [*shared, tag]),
        *[build_side_expr(name, suffixes, name) for name in measures],
        *[build_side_expr(name, suffixes[::-1], f"opp_{name}") for name in opposing],
    )


def with_opponent_value(
    sides_df: DataFrame,
    key: str,
    column: str,
    tag: str = "side",
    tags: Sequence[str | int] = SIDES,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``opp_<column>``: the opponent's maximum value for the same key, or null if absent."""
    is_first, is_second = (col(tag) == value for value in tags)
    max_by_side = {
        "_first": F.max(when(is_first, col(column))),
        "_second": F.max(when(is_second, col(column))),
    }
    opponent_value = when(is_first, col("_second")).when(is_second, col("_first"))
    return with_group_aggregates(sides_df, key, max_by_side, hot).select(
        *sides_df.columns, opponent_value.alias(f"opp_{column}")
    )
