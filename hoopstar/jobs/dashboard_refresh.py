"""Incrementally refresh monthly dashboard KPIs from raw tables and revision deliveries.

A revision can only change a game's date. The stored fact table is therefore read just twice per
run, however many deliveries are pending: once for the few columns the KPIs need, and once for the
team-game rows of rescheduled games, which are the only rows rewritten. KPIs are always
re-aggregated and never adjusted by subtraction, so they match a full rebuild.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    struct,
    trunc,
)

from hoopstar.jobs import dimension_loads
from hoopstar.jobs.dimension_loads import (
    Deliveries,
    Progress,
    Step,
    null_delivery_number,
)
from hoopstar.jobs.inputs import InputFolder
from hoopstar.operators.frames import create_literal_df
from hoopstar.operators.joins import lookup_join
from hoopstar.plans import facts
from hoopstar.plans.dashboard import (
    roll_up_monthly_totals,
    monthly_kpis,
    monthly_totals,
)
from hoopstar.plans.dimensions import dim_team
from hoopstar.runtime.threads import run_concurrently
from hoopstar.sources.store import StoreSnapshot, TableStore, Transaction

# Team-game fact table with win flags, including rows for games that have no date yet.
SIDES_TABLE = "game_sides"
# Watermark: the last delivery whose dates have been written to the fact table.
WATERMARK_TABLE = "settled_delivery"
METRICS_TABLE = "monthly_figures"

_RAW_TABLES = ("game", "game_summary", "team")


def refresh_dashboard(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Update the star schema from the raw tables and all deliveries, and return the monthly KPIs.

    Each delivery's dimension, fact and KPI updates are committed atomically. The fact table is
    rebuilt only if a raw table has changed. A late delivery rewrites only the games it reschedules.
    """
    store = TableStore(spark, warehouse_dir)
    inputs = InputFolder(spark, input_dir)

    def restate(tx: Transaction, applied: DataFrame, raw_changed: bool) -> None:
        summaries = inputs.cleaned("game_summary")
        run_concurrently(
            spark,
            lambda: dimension_loads.restate_calendar(tx, summaries, applied),
            lambda: dimension_loads.restate_games(tx, summaries, applied),
            lambda: tx.replace("dim_team", dim_team(inputs.curated("team"))),
            lambda: _write_watermark(tx, _get_last_delivery(store)),
        )
        if raw_changed:
            _build_sides(tx, inputs.cleaned("game").filter(isnotnull("game_id")))
        else:
            _rewrite_rescheduled_games(tx, _find_date_mismatches(tx))
        tx.replace(METRICS_TABLE, monthly_kpis(monthly_totals(tx.read(SIDES_TABLE))))

    batches = dimension_loads.iter_pending_deliveries(
        store, input_dir, "dashboard", _RAW_TABLES, restate
    )
    for deliveries in batches:
        steps = deliveries.prepare(
            dimension_loads.prepare_new_days,
            dimension_loads.prepare_game_merges,
            dimension_loads.prepare_rejects,
            _prepare_metrics,
            _prepare_fact,
        )
        deliveries.apply(*steps)
    return store.read(METRICS_TABLE)


def read_current_fact(store: TableStore) -> DataFrame:
    """Return the main fact table with win flags, as of the last applied delivery."""
    return _read_current_sides(store).filter(isnotnull("date_key"))


def _build_sides(tx: Transaction, games: DataFrame) -> None:
    fact = facts.fact_with_win(
        games, tx.read("dim_game"), tx.read("dim_team"), keep_undated=True
    )
    tx.replace(SIDES_TABLE, facts.sort_for_storage(fact))


def _get_last_delivery(store: TableStore) -> int:
    return Progress(**store.progress or {"job": None}).last


def _write_watermark(tx: Transaction, delivery_no: int) -> None:
    tx.replace(
        WATERMARK_TABLE,
        create_literal_df(tx.spark, [(delivery_no,)], "delivery_no bigint"),
    )


def _read_watermark(snapshot: StoreSnapshot) -> int:
    return snapshot.read(WATERMARK_TABLE).first().delivery_no


def _get_games_revised_after(snapshot: StoreSnapshot, delivery_no: int) -> DataFrame:
    return snapshot.read("dim_game").filter(col("last_delivery") > delivery_no)


def _find_date_mismatches(snapshot: StoreSnapshot) -> DataFrame:
    """Return games whose fact and dimension dates differ, with the dimension's dates or nulls."""
    fact_dates = (
        snapshot.read(SIDES_TABLE)
        .groupBy("game_id")
        .agg(F.max("date_key").alias("stored"))
    )
    joined = fact_dates.join(snapshot.read("dim_game"), "game_id", "left")
    return joined.filter(~col("stored").eqNullSafe(col("date_key")))


def _apply_game_dates(fact: DataFrame, games: DataFrame, how: str) -> DataFrame:
    date_cols = ("game_date", "date_key")
    new_dates = games.select("game_id", struct(*date_cols).alias("moved"))
    date = coalesce("moved", struct(*date_cols))
    updated = lookup_join(fact, new_dates, "game_id", how).withColumns(
        {name: date[name] for name in date_cols}
    )
    return updated.drop("moved")


def _rewrite_rescheduled_games(tx: Transaction, games: DataFrame) -> None:
    rescheduled = _apply_game_dates(tx.read(SIDES_TABLE), games, "inner")
    tx.replace_groups(SIDES_TABLE, facts.sort_for_storage(rescheduled), "game_id")


def _read_current_sides(store: TableStore) -> DataFrame:
    fact = store.read(SIDES_TABLE)
    watermark = _read_watermark(store)
    if watermark == _get_last_delivery(store):
        return fact
    return _apply_game_dates(fact, _get_games_revised_after(store, watermark), "left")


def _prepare_fact(deliveries: Deliveries) -> Step:
    """Return a step that rewrites the fact rows of rescheduled games on a run's last delivery.

    Rewriting on every delivery would cause write amplification for repeatedly revised games.
    Until the rewrite, or if the run stops early, readers get the new dates from the dimension.
    """

    def update_fact(tx: Transaction, delivery_no: int) -> None:
        if delivery_no == deliveries.numbers[-1]:
            _rewrite_rescheduled_games(
                tx, _get_games_revised_after(tx, _read_watermark(tx))
            )
            _write_watermark(tx, delivery_no)

    return update_fact


def _prepare_metrics(deliveries: Deliveries) -> Step:
    """Return a step that overwrites the monthly KPIs with their values as of a given delivery."""
    # A game has at most one date change per delivery, which bounds the window and array sizes.
    next_delivery = lead("delivery_no").over(
        Window.partitionBy("game_id").orderBy("delivery_no")
    )
    date_change = struct(
        col("delivery_no").alias("since"),
        next_delivery.alias("until"),
        trunc("game_date", "month").alias("month_start"),
    )
    date_changes = (
        deliveries.game_changes()
        .select("game_id", date_change.alias("move"))
        .groupBy("game_id")
        .agg(collect_list("move").alias("moves"))
    )

    # Attribute each game's totals to one month for each delivery interval [since, until).
    initial_interval = struct(
        null_delivery_number().alias("since"),
        array_min("moves.since").alias("until"),
        "month_start",
    )
    intervals = coalesce(
        array_append("moves", initial_interval), array(initial_interval)
    )
    game_totals = monthly_totals(_read_current_sides(deliveries.store), "game_id")
    interval_totals = game_totals.join(date_changes, "game_id", "left").select(
        *game_totals.drop("month_start").columns, inline(intervals)
    )

    def is_valid_at(delivery_no: Column) -> Column:
        since, until = col("since"), col("until")
        return (since.isNull() | (since <= delivery_no)) & (
            until.isNull() | (delivery_no < until)
        )

    delivery_numbers = explode(F.filter(lit(deliveries.numbers), is_valid_at))
    totals = roll_up_monthly_totals(interval_totals, "since", "until").withColumn(
        "delivery_no", delivery_numbers
    )
    staged_kpis = deliveries.write_ahead(
        METRICS_TABLE, monthly_kpis(totals, "delivery_no")
    )
    return lambda tx, delivery_no: tx.replace(METRICS_TABLE, staged_kpis[delivery_no])
