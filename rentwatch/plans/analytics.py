"""History analysis jobs: each reads the observation history from ``tables_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each takes the Spark session and the
folder holding the tables, plus its own parameters; the operators they compose live in
:mod:`rentwatch.operators`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.functions.text import timestamp_ntz_literal
from rentwatch.operators import availability as av
from rentwatch.operators import comparables as cp
from rentwatch.operators import episodes as ep
from rentwatch.operators import letters as lt
from rentwatch.operators import rent as rt
from rentwatch.operators import rent_summaries as rs
from rentwatch.operators import versions as vs
from rentwatch.operators.profile import profile
from rentwatch.sources.tables import read_history, table_path
from rentwatch import schemas
from rentwatch.config import materialize, run_dir
from rentwatch.sources import history_store as hs

AS_OF = av.DEFAULT_AS_OF
DAYS = av.DEFAULT_SOON_DAYS


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history with declared types, NaN rent as null and a ``retrieved_date`` column."""
    return read_history(spark, tables_dir)


def _snap(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return av.snapshot(read_history(spark, tables_dir), as_of)


def units_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return av.units_over_time(read_history(spark, tables_dir))


def units_by_building(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return av.units_by_building(_snap(spark, tables_dir, as_of))


def soon_by_building(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, days: int = DAYS) -> DataFrame:
    return av.count_by(av.available_within(_snap(spark, tables_dir, as_of), as_of, days), "apartment")


def soon_by_beds(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, days: int = DAYS) -> DataFrame:
    return av.count_by(av.available_within(_snap(spark, tables_dir, as_of), as_of, days), "beds")


def units_by_building_beds(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return av.units_by_building_beds(_snap(spark, tables_dir, as_of))


def building_beds_pivot(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return av.building_beds_pivot(_snap(spark, tables_dir, as_of))


def buildings_ranked_by_units(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return av.buildings_ranked_by_units(_snap(spark, tables_dir, as_of))


def daily_units_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    return av.daily_units_by_building(read_history(spark, tables_dir))


def daily_units_by_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return av.daily_units_by_beds(read_history(spark, tables_dir))


def available_soon_listings(
    spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, days: int = DAYS
) -> DataFrame:
    rows = av.available_within(_snap(spark, tables_dir, as_of), as_of, days)
    return rows.select(*schemas.HISTORY_COLUMNS)


def period_report(spark: SparkSession, tables_dir: str, period: str = "week") -> DataFrame:
    return av.period_report(read_history(spark, tables_dir), period)


def listing_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return av.listing_frequency(read_history(spark, tables_dir))


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return av.current_listings(read_history(spark, tables_dir)).select(*schemas.HISTORY_COLUMNS)


def latest_run_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return av.latest_run_per_day(read_history(spark, tables_dir)).select(*schemas.HISTORY_COLUMNS)


def listing_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ep.listing_episodes(read_history(spark, tables_dir))


def delisted_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ep.delisted_units(read_history(spark, tables_dir))


def new_listings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ep.new_listings_by_day(read_history(spark, tables_dir))


def unit_rent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ep.unit_rent_changes(read_history(spark, tables_dir))


def days_on_market_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ep.days_on_market_by_building(read_history(spark, tables_dir))


def building_daily_summary(spark: SparkSession, tables_dir: str, days: int = DAYS) -> DataFrame:
    return av.building_daily_summary(read_history(spark, tables_dir), days)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the stored history table as it is (before NaN rent becomes null)."""
    raw = spark.read.schema(schemas.HISTORY).parquet(table_path(tables_dir, "availabilities"))
    return profile(raw)


def avg_rent_by_building_beds(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Today's average rent per building and bed class."""
    return rt.avg_rent_by_building_beds(_snap(spark, tables_dir, as_of))


def avg_rent_small_units(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rt.avg_rent_small_units(_snap(spark, tables_dir, as_of))


def rent_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_overall(read_history(spark, tables_dir))


def rent_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_by_building(read_history(spark, tables_dir))


def rent_by_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_by_beds(read_history(spark, tables_dir))


def rent_stats_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_stats_grouping_sets(read_history(spark, tables_dir))


def rent_per_sqft_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_per_sqft_rows(read_history(spark, tables_dir))


def rent_per_sqft_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_per_sqft_by(read_history(spark, tables_dir), "apartment")


def rent_per_sqft_by_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_per_sqft_by(read_history(spark, tables_dir), "beds")


def median_rent_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.median_rent_over_time(read_history(spark, tables_dir))


def rent_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_trend(read_history(spark, tables_dir))


def approx_median_rent_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.approx_median_rent_by_building(read_history(spark, tables_dir))


def approx_rent_deciles_by_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.approx_rent_deciles_by_beds(read_history(spark, tables_dir))


def approx_distinct_units_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.approx_distinct_units_by_day(read_history(spark, tables_dir))


def rent_sqft_fit_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.rent_sqft_fit_by_building(read_history(spark, tables_dir))


def rent_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 30) -> DataFrame:
    """Trend forecasts per building and per bed class, in one result."""
    history = read_history(spark, tables_dir)
    return rt.rent_forecast(history, "apartment", horizon_days).unionByName(
        rt.rent_forecast(history, "beds", horizon_days)
    )


def export_history_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dump the whole history, id included, to headed CSV and return the dump read back."""
    out_dir = out_dir or f"{run_dir(spark, 'export_history_csv')}/history_csv"
    return hs.export_history_csv(spark, read_history(spark, tables_dir), out_dir)


def rent_index_by_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-unit rent index per bed class (base 100 on each class's first day)."""
    return rt.rent_index_by_beds(read_history(spark, tables_dir))


def price_cuts_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly asking-rent cuts and raises per building, a demand signal."""
    return ep.price_cuts_by_building(read_history(spark, tables_dir))


def listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's listing as one row per unchanged stretch, from which any past day can be rebuilt."""
    return vs.listing_versions(read_history(spark, tables_dir))


def rents_as_of(spark: SparkSession, tables_dir: str, dates: list[dt.date] | None = None) -> DataFrame:
    """What every unit last asked as of each date, so rents compare between days without a run."""
    return vs.rents_as_of(read_history(spark, tables_dir), dates)


def comparable_listings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most similar listings in other buildings for every current listing, to judge its rent."""
    return cp.comparable_listings(av.current_listings(read_history(spark, tables_dir)), k)


def rolling_median_rent(
    spark: SparkSession, tables_dir: str, days: int = 28, summaries_dir: str | None = None
) -> DataFrame:
    """The median rent of the trailing weeks for every day, answered from stored daily summaries.

    Summaries are kept under ``summaries_dir`` (a new folder by default). If it holds some already, only
    capture days after its last one are summarised.
    """
    path = f"{summaries_dir or run_dir(spark, 'rolling_median_rent')}/rent_summaries"
    history = read_history(spark, tables_dir)
    if hs.history_exists(spark, path):
        last = spark.read.schema(rs.SUMMARY).parquet(path).agg(F.max("retrieved_date")).first()[0]
        if last is not None:
            history = history.where(F.col("retrieved") >= timestamp_ntz_literal(last + dt.timedelta(days=1)))
    rs.summarise_rents(history).write.mode("append").parquet(path)
    return rs.rolling_median_rent(spark.read.schema(rs.SUMMARY).parquet(path), days)


def market_letters(
    spark: SparkSession, tables_dir: str, period: str = "week", out_dir: str | None = None
) -> DataFrame:
    """Write the market letter of every period, one Markdown file each, and return them with their figures.

    Each letter lies in its own folder ``period_start=<date>`` under ``out_dir``.
    """
    letters = materialize(lt.market_letters(read_history(spark, tables_dir), period))
    files = letters.select("period_start", "body").repartition("period_start")
    files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period_start").text(
        out_dir or run_dir(spark, "market_letters")
    )
    return letters
