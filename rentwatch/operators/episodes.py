"""Unit life-cycle analyses: listing episodes, delistings, new listings and rent changes.

A unit is an (apartment, unit) pair and a building's run days are the capture days on which
it has any row. Every analysis first reduces the history to one row per unit and day (a partial
aggregation), then numbers each building's run days. Windows are partitioned by unit or by
building over those reduced rows, so their partitions are bounded by the number of run days,
never by how many rows a large building contributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def run_days(history: DataFrame) -> DataFrame:
    """One row per building run day with ``run_no`` (1, 2, ...), neighbours and the last run number."""
    days = history.select("apartment", "retrieved_date").distinct()
    by_building = Window.partitionBy("apartment").orderBy("retrieved_date")
    return (
        days.withColumn("run_no", F.row_number().over(by_building))
        .withColumn("prev_day", F.lag("retrieved_date").over(by_building))
        .withColumn("next_day", F.lead("retrieved_date").over(by_building))
        .withColumn("last_run_no", F.max("run_no").over(Window.partitionBy("apartment")))
    )


def unit_days(history: DataFrame) -> DataFrame:
    """One row per unit and capture day, with the bed class of the unit's first row that day.

    "First" is the earliest ``retrieved``, then the smallest ``id``.
    """
    return history.groupBy("apartment", "unit", "retrieved_date").agg(
        F.min_by("beds", F.struct("retrieved", "id")).alias("beds")
    )


def numbered_unit_days(history: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Unit days joined to their building's run numbering (``runs`` from :func:`run_days`)."""
    runs = run_days(history) if runs is None else runs
    return unit_days(history).join(runs, ["apartment", "retrieved_date"])


def listing_episodes_with_beds(history: DataFrame) -> DataFrame:
    """Episodes (maximal stretches of consecutive run days with the unit listed), with beds.

    Gaps and islands: within a unit, ``run_no - row_number`` is constant along a stretch of
    consecutive run days and changes after a run day without the unit.
    """
    rows = numbered_unit_days(history)
    by_unit = Window.partitionBy("apartment", "unit").orderBy("run_no")
    islands = rows.withColumn("island", F.col("run_no") - F.row_number().over(by_unit))
    episodes = islands.groupBy("apartment", "unit", "island").agg(
        F.min("retrieved_date").alias("first_day"),
        F.max("retrieved_date").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("beds", "run_no").alias("beds"),
        F.max("run_no").alias("last_run"),
        F.first("last_run_no").alias("building_last_run"),
    )
    numbering = Window.partitionBy("apartment", "unit").orderBy("first_day")
    return episodes.select(
        "apartment",
        "unit",
        F.row_number().over(numbering).cast("int").alias("episode_no"),
        "first_day",
        "last_day",
        "n_days",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("span_days"),
        "beds",
        (F.col("last_run") < F.col("building_last_run")).alias("completed"),
    )


def listing_episodes(history: DataFrame) -> DataFrame:
    """One row per listing episode of each unit."""
    return listing_episodes_with_beds(history).drop("beds", "completed")


def days_on_market_by_building(history: DataFrame) -> DataFrame:
    """Completed episode lengths per building and bed class (beds of the episode's first row)."""
    completed = listing_episodes_with_beds(history).where("completed")
    return completed.groupBy("apartment", "beds").agg(
        F.count(F.lit(1)).alias("n_episodes"),
        F.avg("span_days").alias("avg_span_days"),
        F.max("span_days").cast("int").alias("max_span_days"),
    )


def _with_unit_neighbours(history: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    rows = numbered_unit_days(history, runs)
    by_unit = Window.partitionBy("apartment", "unit").orderBy("run_no")
    return rows.withColumn("unit_next_run", F.lead("run_no").over(by_unit)).withColumn(
        "unit_prev_run", F.lag("run_no").over(by_unit)
    )


def delisted_units(history: DataFrame) -> DataFrame:
    """Units listed on a run day and absent from the building's next run day."""
    rows = _with_unit_neighbours(history)
    gone = F.col("next_day").isNotNull() & (
        F.col("unit_next_run").isNull() | (F.col("unit_next_run") != F.col("run_no") + 1)
    )
    return rows.where(gone).select(
        "apartment", "unit", F.col("retrieved_date").alias("last_seen"), "next_day"
    )


def new_listings_by_day(history: DataFrame) -> DataFrame:
    """Per building run day after its first: units new since the previous run day, and units gone.

    Each unit day contributes in one pass: "new" to its own run day when the unit was absent on
    the previous one, and "gone" to the next run day when the unit is absent from it. One
    aggregation sums both, and a left join onto the run days fills zeros.
    """
    runs = run_days(history)
    rows = _with_unit_neighbours(history, runs)
    is_new = (F.col("run_no") > 1) & (
        F.col("unit_prev_run").isNull() | (F.col("unit_prev_run") != F.col("run_no") - 1)
    )
    is_gone = (F.col("run_no") < F.col("last_run_no")) & (
        F.col("unit_next_run").isNull() | (F.col("unit_next_run") != F.col("run_no") + 1)
    )
    contributions = rows.select(
        "apartment",
        F.explode(
            F.array(
                F.struct(F.col("run_no").alias("run_no"), is_new.cast("long").alias("new"), F.lit(0).cast("long").alias("gone")),
                F.struct((F.col("run_no") + 1).alias("run_no"), F.lit(0).cast("long").alias("new"), is_gone.cast("long").alias("gone")),
            )
        ).alias("c"),
    ).select("apartment", "c.*")
    totals = contributions.groupBy("apartment", "run_no").agg(F.sum("new").alias("n_new"), F.sum("gone").alias("n_gone"))
    return (
        runs.where(F.col("run_no") > 1)
        .join(totals, ["apartment", "run_no"], "left")
        .select(
            "apartment",
            "retrieved_date",
            F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
            F.coalesce("n_gone", F.lit(0)).cast("bigint").alias("n_gone"),
        )
    )


def unit_rent_changes(history: DataFrame) -> DataFrame:
    """Each change of a unit's asking rent between consecutive priced observations.

    Observations with equal ``retrieved`` and equal rent count once (same-run duplicates).
    """
    priced = history.where(F.col("rent").isNotNull()).select("apartment", "unit", "retrieved", "rent").distinct()
    by_unit = Window.partitionBy("apartment", "unit").orderBy("retrieved", "rent")
    with_prev = priced.withColumn("old_rent", F.lag("rent").over(by_unit))
    return with_prev.where(F.col("old_rent").isNotNull() & (F.col("rent") != F.col("old_rent"))).select(
        "apartment",
        "unit",
        "retrieved",
        "old_rent",
        F.col("rent").alias("new_rent"),
        (F.col("rent") - F.col("old_rent")).alias("change"),
    )


def price_cuts_by_building(history: DataFrame) -> DataFrame:
    """Asking-rent cuts and raises per building and week (weeks start on Monday), from rent changes."""
    changes = unit_rent_changes(history).withColumn("week_start", F.trunc(F.to_date("retrieved"), "week"))
    cut = F.col("change") < 0
    return changes.groupBy("apartment", "week_start").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(cut, F.lit(1))).alias("n_cuts"),
        F.count(F.when(F.col("change") > 0, F.lit(1))).alias("n_raises"),
        F.avg(F.when(cut, F.col("change"))).alias("avg_cut"),
        F.avg(F.when(cut & (F.col("old_rent") > 0), F.col("change") / F.col("old_rent"))).alias("avg_cut_share"),
    )
