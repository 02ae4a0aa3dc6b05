"""Availability analyses over the observation history.

Every function takes the history as :func:`rentwatch.sources.tables.read_history` returns it
(NaN rent already null, ``retrieved_date`` present) and returns a DataFrame with the keys as
ordinary columns. Counts are rows, repeats included: a unit seen in two runs of one day counts
twice. Nothing here collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.config import stored
from rentwatch.functions import timestamp_ntz_literal
from rentwatch.operators.ranking import global_row_number

DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_SOON_DAYS = 5
# Bed classes of the building-by-beds cross tabulation, with their column names.
PIVOT_BED_CLASSES = [(0.0, "beds_0"), (1.0, "beds_1"), (1.5, "beds_1_5"), (2.0, "beds_2"), (3.0, "beds_3"), (4.0, "beds_4")]


def snapshot(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows captured on ``as_of``.

    Written as a half-open range on ``retrieved`` so that the Parquet scan receives it as a
    pushed filter (row-group skipping) and a ``retrieved_date`` partition filter when the history
    is partitioned by day.
    """
    start = timestamp_ntz_literal(as_of)
    end = timestamp_ntz_literal(as_of + dt.timedelta(days=1))
    return history.where((F.col("retrieved") >= start) & (F.col("retrieved") < end))


def available_within(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_SOON_DAYS) -> DataFrame:
    """Rows whose move-in date is on or before ``as_of + days`` (inclusive, no lower bound)."""
    return df.where(F.col("available_date") <= F.lit(as_of + dt.timedelta(days=days)))


def units_over_time(history: DataFrame) -> DataFrame:
    """Rows per capture day; days without a run are absent."""
    return history.groupBy("retrieved_date").agg(F.count(F.lit(1)).alias("n_units"))


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per key combination, as ``n_units``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_units"))


def units_by_building(snap: DataFrame) -> DataFrame:
    return count_by(snap, "apartment")


def units_by_building_beds(snap: DataFrame) -> DataFrame:
    return count_by(snap, "apartment", "beds")


def building_beds_pivot(snap: DataFrame) -> DataFrame:
    """Building x bed-class counts, zero-filled, one column per listed class.

    Conditional counts in one aggregation rather than ``pivot``: the classes are fixed, so no
    extra job is needed to discover them, and empty cells are 0 rather than null.
    """
    counts = [
        F.count(F.when(F.col("beds") == F.lit(value), F.lit(1))).alias(name) for value, name in PIVOT_BED_CLASSES
    ]
    return snap.groupBy("apartment").agg(*counts)


def buildings_ranked_by_units(snap: DataFrame) -> DataFrame:
    """Buildings by snapshot row count, largest first, ties by name; ``rank`` is 1, 2, 3, ...

    The ranking reads one row per building (the aggregate), never the history rows, and numbers
    them with a distributed sort rather than a window over one task.
    """
    counts = units_by_building(snap)
    ranked = global_row_number(counts, [F.desc("n_units"), F.asc("apartment")], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "apartment", "n_units").orderBy("rank")


def daily_units_by_building(history: DataFrame) -> DataFrame:
    return count_by(history, "retrieved_date", "apartment")


def daily_units_by_beds(history: DataFrame) -> DataFrame:
    return count_by(history, "retrieved_date", "beds")


def listing_frequency(history: DataFrame) -> DataFrame:
    """Per unit: distinct capture days, first and last capture day, and row count."""
    return history.groupBy("apartment", "unit").agg(
        F.count_distinct("retrieved_date").alias("n_days"),
        F.min("retrieved_date").alias("first_seen"),
        F.max("retrieved_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def current_listings(history: DataFrame) -> DataFrame:
    """Every row of each building's latest run.

    The latest run per building is a partial aggregation (one row per building), joined back with
    a left-semi join. It is stored first, so that the planner knows its size and leaves the
    history unshuffled when it is small. A window over the building would instead pull the largest building into one task.
    """
    latest = history.groupBy("apartment").agg(F.max("retrieved").alias("retrieved"))
    return history.join(stored(latest, "latest_runs"), ["apartment", "retrieved"], "left_semi")


def latest_run_per_day(history: DataFrame) -> DataFrame:
    """Drop same-day reruns: keep each building's last run on each capture day."""
    latest = history.groupBy("apartment", "retrieved_date").agg(F.max("retrieved").alias("retrieved"))
    latest = stored(latest.drop("retrieved_date"), "latest_runs")
    return history.join(latest, ["apartment", "retrieved"], "left_semi")


def period_start(period: str):
    """Column holding the first day of the day, week (Monday) or month of ``retrieved_date``."""
    if period == "day":
        return F.col("retrieved_date")
    if period in ("week", "month"):
        return F.trunc("retrieved_date", period)
    raise ValueError(f"period must be 'day', 'week' or 'month', not {period!r}")


def period_report(history: DataFrame, period: str = "week") -> DataFrame:
    """Availability and rent per building per day, week or month."""
    return (
        history.withColumn("period_start", period_start(period))
        .groupBy("period_start", "apartment")
        .agg(
            F.count(F.lit(1)).alias("n_units"),
            F.count_distinct("unit").alias("n_distinct_units"),
            F.avg("rent").alias("avg_rent"),
            F.median("rent").alias("median_rent"),
        )
    )


def building_daily_summary(history: DataFrame, days: int = DEFAULT_SOON_DAYS) -> DataFrame:
    """Daily supply, near-term availability and rent levels per building."""
    soon = F.col("available_date") <= F.date_add("retrieved_date", days)
    ratio = F.when(F.col("rent").isNotNull() & (F.col("sqft") > 0), F.col("rent") / F.col("sqft"))
    return history.groupBy("retrieved_date", "apartment").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count(F.when(soon, F.lit(1))).alias("n_soon"),
        F.avg("rent").alias("avg_rent"),
        F.median("rent").alias("median_rent"),
        F.avg(ratio).alias("avg_rent_per_sqft"),
    )
