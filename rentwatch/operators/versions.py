"""The history as it was at any time: versions of each unit's listing, and the last known rents.

Both analyses turn observations into intervals that reach to the next one, so that looking up a time
needs no range join. Windows run per unit, or per building over one row per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_VALUES = ["plan", "bedrooms", "beds", "baths", "sqft", "rent", "move_in"]


def listing_versions(history: DataFrame) -> DataFrame:
    """One row per stretch of consecutive runs of a building that list a unit with unchanged values.

    ``valid_from`` is the first of these runs and ``valid_to`` the building's next run after the last
    one (null if there is none yet), so the versions with ``valid_from <= t < valid_to`` are the
    units listed at time ``t``. ``move_in`` is null for units available at once. Where a run has
    several rows of a unit, the one with the largest id counts.
    """
    by_building = Window.partitionBy("apartment").orderBy("retrieved")
    runs = (
        history.select("apartment", "retrieved")
        .distinct()
        .withColumn("run_no", F.row_number().over(by_building))
        .withColumn("next_run", F.lead("retrieved").over(by_building))
    )
    later = F.col("available_date") > F.to_date("retrieved")
    values = history.withColumn("move_in", F.when(later, F.col("available_date")))
    seen = values.groupBy("apartment", "unit", "retrieved").agg(F.max_by(F.struct(*VERSION_VALUES), "id").alias("now"))
    by_unit = Window.partitionBy("apartment", "unit").orderBy("run_no")
    goes_on = (F.lag("run_no").over(by_unit) == F.col("run_no") - 1) & F.lag("now").over(by_unit).eqNullSafe(F.col("now"))
    numbered = (
        seen.join(runs, ["apartment", "retrieved"])
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(by_unit))
    )
    versions = numbered.groupBy("apartment", "unit", "version").agg(
        F.min("retrieved").alias("valid_from"),
        F.max_by("next_run", "run_no").alias("valid_to"),
        F.count(F.lit(1)).alias("n_runs"),
        F.first("now").alias("now"),
    )
    return versions.select("apartment", "unit", "valid_from", "valid_to", "n_runs", "now.*")


def mondays(history: DataFrame) -> list[dt.date]:
    """Every Monday from the first to the last capture day."""
    first, last = history.agg(F.min("retrieved_date"), F.max("retrieved_date")).first()
    if first is None:
        return []
    first += dt.timedelta(days=-first.weekday() % 7)
    return [first + dt.timedelta(weeks=w) for w in range((last - first).days // 7 + 1)]


def _at_dates(rows: DataFrame, owner: list[str], dates: list[dt.date]) -> DataFrame:
    """Rows of ``owner`` (one per capture day) repeated for each date on which they are the latest."""
    following = F.lead("retrieved_date").over(Window.partitionBy(*owner).orderBy("retrieved_date"))
    wanted = F.array(*[F.lit(d) for d in sorted(set(dates))]).cast("array<date>")
    current = F.filter(wanted, lambda d: (d >= F.col("retrieved_date")) & (F.col("following").isNull() | (d < F.col("following"))))
    return rows.withColumn("following", following).withColumn("as_of", F.explode(current)).drop("following", "retrieved_date")


def rents_as_of(history: DataFrame, dates: list[dt.date] | None = None) -> DataFrame:
    """What every unit last asked on or before each of ``dates`` (default: every Monday of the history).

    ``priced_at`` is the run of that rent, however old. ``listed`` tells whether the building's latest
    run up to the end of the date still has the unit. Rows captured after a date never change its result.
    """
    dates = mondays(history) if dates is None else dates
    unit = ["apartment", "unit"]
    latest = F.max(F.struct("retrieved", "id", "rent")).alias("latest")
    priced = history.filter("rent is not null").groupBy(*unit, "retrieved_date").agg(latest)
    priced = priced.select(*unit, "retrieved_date", "latest.rent", F.col("latest.retrieved").alias("priced_at"))
    runs = history.groupBy("apartment", "retrieved_date").agg(F.max("retrieved").alias("retrieved"))
    present = history.select(*unit, "retrieved").distinct()
    listed = _at_dates(runs, ["apartment"], dates).join(present, ["apartment", "retrieved"])
    listed = listed.select("as_of", *unit, F.lit(True).alias("listed"))
    return (
        _at_dates(priced, unit, dates)
        .join(listed, ["as_of", *unit], "left")
        .select("as_of", *unit, "rent", "priced_at", F.coalesce("listed", F.lit(False)).alias("listed"))
    )
