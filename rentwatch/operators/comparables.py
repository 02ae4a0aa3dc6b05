"""Comparable listings: the nearest in floor area among other buildings' listings of the same bed class.

No listing is paired with all others. For a subject of any building, the k nearest listings elsewhere
are among the nearest 2k on each side when no building gives more than k of them. Those lists are the
same for all subjects of one bed class and area, so they are found once per distinct area, in one walk
up and one down the areas of the class. Areas are whole square feet in practice, so a class has a few
thousand at most, however many listings it has.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import stored

COMPARABLE = "comp_id bigint, comp_apartment string, comp_unit string, comp_sqft double, comp_rent double"
COMPARABLE_COLUMNS = [field.split()[0] for field in COMPARABLE.split(", ")]


def _nearest_first(rows: list[tuple], k: int) -> list[tuple]:
    """The first 2k rows, at most k of each building."""
    taken: Counter[str] = Counter()
    kept = []
    for row in rows:
        if taken[row[1]] < k:
            taken[row[1]] += 1
            kept.append(row)
            if len(kept) == 2 * k:
                break
    return kept


def _around_each_area(k: int):
    def search(areas: pd.DataFrame) -> pd.DataFrame:
        here: dict[float, list[tuple]] = {}
        for row in areas.sort_values(["sqft", "comp_id"]).itertuples(index=False):
            found = here.setdefault(row.sqft, [])
            if not pd.isna(row.comp_id):
                found.append((int(row.comp_id), *row[3:]))
        out, below, above = [], [], []
        for sqft, rows in here.items():
            below = _nearest_first(rows + below, k)
            out += [(sqft, *row) for row in below]
        for sqft, rows in reversed(here.items()):
            out += [(sqft, *row) for row in above]
            above = _nearest_first(rows + above, k)
        found = pd.DataFrame(out, columns=["sqft", *COMPARABLE_COLUMNS])
        found.insert(0, "beds", areas["beds"].iloc[0])
        return found

    return search


def comparable_listings(listings: DataFrame, k: int = 5) -> DataFrame:
    """For each of ``listings``, the ``k`` listings of other buildings with the nearest floor area.

    ``listings`` are history rows of one point in time. Rows without a floor area take no part, and rows
    without a rent are only subjects. Comparables have the same bed class; of equally near ones the lower
    ids come first. A subject with fewer than ``k`` gets all of them, one with none no row.
    """
    rows = listings.filter((F.col("sqft") > 0) & ~F.isnan("sqft"))
    rows = stored(rows.select("id", "apartment", "unit", "beds", "sqft", "rent"), "comparable_subjects")
    priced = rows.filter(F.col("rent").isNotNull() & ~F.isnan("rent"))
    offered = priced.select("beds", "sqft", *[F.col(c[5:]).alias(c) for c in COMPARABLE_COLUMNS])
    # Of one area, only the first few ids of each building can be among the nearest of anyone.
    by_building = Window.partitionBy("beds", "sqft", "comp_apartment").orderBy("comp_id")
    by_area = Window.partitionBy("beds", "sqft").orderBy("comp_id")
    offered = offered.withColumn("place", F.row_number().over(by_building)).filter(F.col("place") <= k)
    offered = offered.withColumn("place", F.row_number().over(by_area)).filter(F.col("place") <= 2 * k).drop("place")
    areas = rows.select("beds", "sqft").distinct().join(offered, ["beds", "sqft"], "left")
    near = areas.groupBy("beds").applyInPandas(_around_each_area(k), f"beds double, sqft double, {COMPARABLE}")

    # One row per area, stored: the planner sees that it is short and leaves the listings spread by id.
    near = stored(near.groupBy("beds", "sqft").agg(F.collect_list(F.struct(*COMPARABLE_COLUMNS)).alias("near")), "near_areas")

    elsewhere = F.filter("near", lambda c: c["comp_apartment"] != F.col("apartment"))
    apart = F.transform(elsewhere, lambda c: F.struct(F.abs(F.col("sqft") - c["comp_sqft"]).alias("apart"), *[c[n].alias(n) for n in COMPARABLE_COLUMNS]))
    nearest = Window.partitionBy("id").orderBy("apart", "comp_id")
    # A set number of tasks: few bytes of listings grow into many rows, so small shares must not be merged.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(tasks, "id")
        .join(near, ["beds", "sqft"])
        .select("id", "apartment", "unit", "sqft", "rent", F.inline(F.slice(F.array_sort(apart), 1, k)))
        .withColumn("rank", F.row_number().over(nearest))
        .filter(F.col("rank") <= k)
        .select(
            *["id", "apartment", "unit", "sqft", "rent", "rank"],
            *COMPARABLE_COLUMNS,
            (F.col("comp_rent") / F.col("comp_sqft")).alias("comp_rent_per_sqft"),
        )
    )
