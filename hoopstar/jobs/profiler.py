"""Exploratory data profiling for every curated table in a folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hoopstar.jobs.inputs import InputFolder
from hoopstar.operators import profiling
from hoopstar.runtime.threads import map_concurrently
from hoopstar.sources.files import write_table, write_tables

_STATISTICS = [
    profiling.NULL_COUNT,
    profiling.MEAN,
    profiling.MINIMUM,
    profiling.MAXIMUM,
]


def run_profiler(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Profile ``tables`` (default: all in ``input_dir``), and return one summary row per column.

    Writes the profiles ``shapes``, ``previews``, ``null_profile``, ``numeric_summary``,
    ``histograms``, ``top_values``, ``period_counts`` and ``id_duplicates``.
    """
    inputs = InputFolder(spark, input_dir)
    curated = inputs.all_curated(tables)
    # Profiles that ignore nulls can skip the empty-row filter, which allows column pruning.
    cleaned = {name: inputs.cleaned(name) for name in curated}
    profilers = {
        "column_stats": lambda: profiling.column_stats(curated, _STATISTICS),
        "numeric_summary": lambda: profiling.numeric_summary(curated),
        "histograms": lambda: profiling.histogram(cleaned),
        "top_values": lambda: profiling.top_values(cleaned, first=None),
        "period_counts": lambda: profiling.period_counts(cleaned),
        "id_duplicates": lambda: profiling.id_duplicates(curated),
        "previews": lambda: profiling.table_previews(curated),
    }
    profiles = map_concurrently(
        spark, profilers, lambda name: write_table(profilers[name](), out_dir, name)
    )

    stats = profiles["column_stats"]
    most_frequent = profiles["top_values"].filter(col("rank") == 1)
    column_summary = stats.join(most_frequent, profiling.COLUMN, "left").select(
        *profiling.COLUMN,
        "position",
        "kind",
        "row_count",
        *[statistic.name for statistic in _STATISTICS],
        col("value").alias("top_value"),
        col("n").alias("top_count"),
    )
    derived = {
        "shapes": profiling.summarize_table_shapes(stats),
        "null_profile": profiling.null_profile_from_stats(stats),
        "columns": column_summary,
    }
    return write_tables(derived, out_dir)["columns"]
