"""The full history analysis as one job: dump, profile, availability, rent levels, rent per area.

Each section is an ordinary analysis from :mod:`rentwatch.operators`; the report writes every
section as its own Parquet table under ``out_dir`` (plus the CSV dump of the whole history) and
returns all of them in one long result: one row per section, key and metric.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import run_dir
from rentwatch.operators import availability as av
from rentwatch.operators import rent as rt
from rentwatch.operators.profile import profile
from rentwatch.sources import history_store as hs
from rentwatch.sources.tables import read_history

REPORT_COLUMNS = ["section", "key_1", "key_2", "metric", "value"]


def long_form(df: DataFrame, section: str, keys: list[str], metrics: list[str]) -> DataFrame:
    """One row per (row of ``df``, metric): keys as text, metric name and its value as double."""
    padded = (keys + [None, None])[:2]
    key_cols = [F.col(k).cast("string") if k else F.lit(None).cast("string") for k in padded]
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    stacked = df.select(
        key_cols[0].alias("key_1"),
        key_cols[1].alias("key_2"),
        *[F.col(m) for m in metrics],
    ).selectExpr("key_1", "key_2", f"stack({len(metrics)}, {pairs}) AS (metric, value)")
    return stacked.select(F.lit(section).alias("section"), *REPORT_COLUMNS[1:])


def analysis_sections(history: DataFrame, as_of: dt.date, days: int) -> list[tuple[str, DataFrame, list[str], list[str]]]:
    """(section name, result, key columns, metric columns) of every analysis in the report."""
    snap = av.snapshot(history, as_of)
    soon = av.available_within(snap, as_of, days)
    pivot_cols = [name for _, name in av.PIVOT_BED_CLASSES]
    return [
        ("units_over_time", av.units_over_time(history), ["retrieved_date"], ["n_units"]),
        ("units_by_building", av.units_by_building(snap), ["apartment"], ["n_units"]),
        ("soon_by_building", av.count_by(soon, "apartment"), ["apartment"], ["n_units"]),
        ("soon_by_beds", av.count_by(soon, "beds"), ["beds"], ["n_units"]),
        ("building_beds_pivot", av.building_beds_pivot(snap), ["apartment"], pivot_cols),
        ("avg_rent_by_building_beds", rt.avg_rent_by_building_beds(snap), ["apartment", "beds"], ["avg_rent"]),
        (
            "avg_rent_small_units",
            rt.avg_rent_small_units(snap),
            ["apartment", "beds"],
            ["n", "avg_rent", "ci_low", "ci_high"],
        ),
        ("rent_overall", rt.rent_overall(history), [], ["avg_rent", "median_rent"]),
        ("rent_by_building", rt.rent_by_building(history), ["apartment"], ["avg_rent", "median_rent"]),
        ("rent_by_beds", rt.rent_by_beds(history), ["beds"], ["avg_rent", "median_rent"]),
        ("rent_per_sqft_by_building", rt.rent_per_sqft_by(history, "apartment"), ["apartment"], ["avg_rent_per_sqft"]),
        ("rent_per_sqft_by_beds", rt.rent_per_sqft_by(history, "beds"), ["beds"], ["avg_rent_per_sqft"]),
    ]


def analysis_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    as_of: dt.date = av.DEFAULT_AS_OF,
    days: int = av.DEFAULT_SOON_DAYS,
) -> DataFrame:
    """Run the whole analysis of the history and return every section in long form."""
    out_dir = out_dir or run_dir(spark, "analysis_report")
    history = read_history(spark, tables_dir)
    hs.export_history_csv(spark, history, f"{out_dir}/history_csv")

    columns = profile(history.drop("retrieved_date"))
    parts = [
        long_form(columns, "profile_history", ["column_name", "dtype"], ["position", "n_non_null", "n_rows"])
    ]
    columns.write.mode("overwrite").parquet(f"{out_dir}/profile_history")
    for name, result, keys, metrics in analysis_sections(history, as_of, days):
        result.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        parts.append(long_form(spark.read.parquet(f"{out_dir}/{name}"), name, keys, metrics))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
