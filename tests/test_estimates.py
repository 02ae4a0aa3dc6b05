"""Queries without an exact SQL statement: sketches against brute force, fits against numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from rentwatch.operators import rent as rt
from rentwatch.plans import analytics, report
from rentwatch.sources.tables import read_history


def acceptable(values: list[float], q: float, candidate: float) -> bool:
    """A value is acceptable for quantile q if some position it holds is within 1% + 1 of q*n."""
    ordered = sorted(values)
    n = len(ordered)
    return any(v == candidate and abs((i + 1) - q * n) <= 0.01 * n + 1 for i, v in enumerate(ordered))


@pytest.fixture(scope="module")
def history_pd(spark, odd_dir) -> pd.DataFrame:
    return read_history(spark, odd_dir).toPandas()


def test_approx_median_within_rank_error(spark, odd_dir, history_pd):
    got = analytics.approx_median_rent_by_building(spark, odd_dir).collect()
    assert {r.apartment for r in got} == set(history_pd.apartment)
    for r in got:
        rents = history_pd.loc[history_pd.apartment == r.apartment, "rent"].dropna().tolist()
        assert r.n_rents == len(rents)
        if rents:
            assert acceptable(rents, 0.5, r.approx_median_rent)
        else:
            assert r.approx_median_rent is None


def test_approx_deciles_within_rank_error_and_monotone(spark, odd_dir, history_pd):
    got = analytics.approx_rent_deciles_by_beds(spark, odd_dir).toPandas()
    for beds, group in got.groupby("beds"):
        rents = history_pd.loc[history_pd.beds == beds, "rent"].dropna().tolist()
        group = group.sort_values("decile")
        assert group.decile.tolist() == list(range(1, 10))
        assert group.rent_value.is_monotonic_increasing
        for decile, value in zip(group.decile, group.rent_value):
            assert acceptable(rents, decile / 10, value)


def test_approx_distinct_units_within_five_percent(spark, odd_dir, history_pd):
    got = analytics.approx_distinct_units_by_day(spark, odd_dir).collect()
    exact = history_pd.groupby("retrieved_date").apply(lambda g: len(set(zip(g.apartment, g.unit))))
    rows = history_pd.groupby("retrieved_date").size()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.approx_units - exact[r.retrieved_date]) <= 0.05 * exact[r.retrieved_date]
        assert r.n_rows == rows[r.retrieved_date]


def test_sqft_fit_matches_numpy_least_squares(spark, odd_dir, history_pd):
    got = {r.apartment: r for r in analytics.rent_sqft_fit_by_building(spark, odd_dir).collect()}
    usable = history_pd[history_pd.rent.notna() & (history_pd.sqft > 0)]
    for apartment, g in usable.groupby("apartment"):
        r = got[apartment]
        assert r.n == len(g)
        if g.sqft.nunique() < 2:
            assert r.slope is None
            continue
        slope, intercept = np.polyfit(g.sqft, g.rent, 1)
        assert math.isclose(r.slope, slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.intercept, intercept, rel_tol=1e-6, abs_tol=1e-4)
        residual = ((g.rent - intercept - slope * g.sqft) ** 2).sum()
        total = ((g.rent - g.rent.mean()) ** 2).sum()
        assert math.isclose(r.r2, 1 - residual / total, abs_tol=1e-6)


def test_forecast_recovers_a_linear_trend(spark):
    # A made-up history whose daily rent rises by exactly 3 per day.
    start = dt.date(2024, 1, 1)
    data = [
        (i, "Line Tower", "A", "01", "1", 1.0, 1.0, 700.0, 2000.0 + 3 * d, start + dt.timedelta(days=d), dt.datetime(2024, 1, 1 + d, 8), start + dt.timedelta(days=d))
        for i, d in enumerate(range(20))
    ]
    ddl = (
        "id bigint, apartment string, plan string, unit string, bedrooms string, beds double, baths double, sqft double, "
        "rent double, available_date date, retrieved timestamp_ntz, retrieved_date date"
    )
    history = spark.createDataFrame(data, ddl)
    r = rt.rent_forecast(history, "apartment", horizon_days=10).collect()[0]
    assert math.isclose(r.slope_per_day, 3.0, rel_tol=1e-9)
    assert r.forecast_date == dt.date(2024, 1, 30)
    assert math.isclose(r.forecast_rent, 2000.0 + 3 * 29, rel_tol=1e-9)


def test_forecast_holdout_beats_flat_mean(spark, odd_dir):
    # Held-out check on the given history: fit on all but the last 30 days, then compare the
    # forecasts with the mean rent of the held-out days, per bed class and per building. Over
    # both groupings the forecast must beat the flat historical mean of the fitting window.
    history = read_history(spark, odd_dir)
    last = history.agg({"retrieved_date": "max"}).collect()[0][0]
    cutoff = last - dt.timedelta(days=30)
    train = history.where(history.retrieved_date <= cutoff)
    errors_model, errors_flat = [], []
    for key in ("beds", "apartment"):
        fc = {r.group_key: r.forecast_rent for r in rt.rent_forecast(train, key, horizon_days=15).collect()}
        actual = history.where(history.retrieved_date > cutoff).groupBy(key).agg({"rent": "avg"}).toPandas()
        flat = train.groupBy(key).agg({"rent": "avg"}).toPandas()
        flat = dict(zip(flat[key].astype(str), flat["avg(rent)"]))
        for group, value in zip(actual[key].astype(str), actual["avg(rent)"]):
            if group in fc and value == value:
                errors_model.append(abs(fc[group] - value))
                errors_flat.append(abs(flat[group] - value))
    assert errors_model and np.mean(errors_model) < np.mean(errors_flat)


def test_report_sections_equal_individual_jobs(spark, sf001, scratch):
    got = report.analysis_report(spark, sf001, scratch).toPandas()
    overall = analytics.rent_overall(spark, sf001).collect()[0]
    section = got[got.section == "rent_overall"].set_index("metric")["value"]
    assert math.isclose(section["avg_rent"], overall.avg_rent) and math.isclose(section["median_rent"], overall.median_rent)
    by_building = {r.apartment: r.n_units for r in analytics.units_by_building(spark, sf001).collect()}
    rows = got[(got.section == "units_by_building")]
    assert dict(zip(rows.key_1, rows.value.astype(int))) == by_building
    assert set(got.section) >= {"profile_history", "units_over_time", "rent_per_sqft_by_beds", "building_beds_pivot"}
    assert spark.read.options(header=True, multiLine=True).csv(f"{scratch}/history_csv").count() == spark.read.parquet(
        f"{sf001}/availabilities.parquet"
    ).count()
