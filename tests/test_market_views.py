"""Versions, as-of rents and comparables against plain code on small made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rentwatch.operators.comparables import comparable_listings
from rentwatch.operators.versions import listing_versions, rents_as_of
from rentwatch.plans import analytics
from rentwatch.schemas import HISTORY
from rentwatch.sources.tables import clean_history


def invented(spark, rng: random.Random, n: int = 400):
    rows = []
    for number in range(n):
        day = dt.date(2024, 1, rng.randint(1, 20))
        time = dt.datetime.combine(day, dt.time(rng.choice([6, 18])))
        rent = rng.choice([None, float("nan"), 1000.0, 1100.0])
        rows.append((number, rng.choice("AB"), "p", str(rng.randint(1, 6)), "1", 1.0, 1.0, 500.0, rent, day, time))
    return clean_history(spark.createDataFrame(rows, HISTORY)).cache()


def test_versions_rebuild_the_listings_of_any_time(spark):
    history = invented(spark, random.Random(1))
    rows, versions = history.collect(), listing_versions(history).collect()
    assert len({(v.apartment, v.unit, v.valid_from) for v in versions}) == len(versions) > 20
    for time in sorted({r.retrieved for r in rows}) + [dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 9, 12), dt.datetime(2025, 1, 1)]:
        expected = set()
        for building in "AB":
            run = max((r.retrieved for r in rows if r.apartment == building and r.retrieved <= time), default=None)
            latest = {}
            for r in sorted((r for r in rows if r.apartment == building and r.retrieved == run), key=lambda r: r.id):
                latest[r.unit] = r.rent
            expected |= {(building, unit, rent) for unit, rent in latest.items()}
        valid = [v for v in versions if v.valid_from <= time and (v.valid_to is None or v.valid_to > time)]
        assert {(v.apartment, v.unit, v.rent) for v in valid} == expected and len(valid) == len(expected)


def test_rents_as_of_ignore_later_rows(spark):
    history = invented(spark, random.Random(2))
    dates = [dt.date(2023, 12, 31), dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 1, 13), dt.date(2030, 1, 1)]
    found = {(r.as_of, r.apartment, r.unit): (r.rent, r.priced_at, r.listed) for r in rents_as_of(history, dates).collect()}
    expected = {}
    for date in dates:
        known = [r for r in history.collect() if r.retrieved.date() <= date]
        last_run = {a: max((r.retrieved for r in known if r.apartment == a), default=None) for a in "AB"}
        listed = {(r.apartment, r.unit) for r in known if r.retrieved == last_run[r.apartment]}
        for r in sorted((r for r in known if r.rent is not None), key=lambda r: (r.retrieved, r.id)):
            expected[date, r.apartment, r.unit] = r.rent, r.retrieved, (r.apartment, r.unit) in listed
    assert found == expected
    assert rents_as_of(history.limit(0)).count() == 0


@pytest.mark.parametrize("k", [1, 3])
def test_comparables_equal_comparing_all_pairs(spark, k):
    rng = random.Random(k)
    time, rows = dt.datetime(2024, 1, 1), []
    for number in range(300):
        # Most listings belong to one building, and areas tie often.
        building = rng.choice("AAAAAAABCD")
        rent = rng.choice([None, float("nan"), 900.0, 1000.0, 1000.0])
        area = float(rng.choice([0, 400, 401, 500, 500, 650, rng.randint(300, 900)]))
        rows.append((number, building, "p", str(number % 50), "1", float(rng.choice([0, 1, 1, 3 if building == "A" else 1])), 1.0, area, rent, time.date(), time))
    listings = clean_history(spark.createDataFrame(rows, HISTORY)).cache()
    found = {(r.id, r.rank): r.comp_id for r in comparable_listings(listings, k).collect()}
    used = [r for r in listings.collect() if r.sqft > 0]
    expected = {}
    for s in used:
        others = [c for c in used if c.apartment != s.apartment and c.beds == s.beds and c.rent is not None]
        for rank, c in enumerate(sorted(others, key=lambda c: (abs(c.sqft - s.sqft), c.id))[:k], 1):
            expected[s.id, rank] = c.id
    assert found == expected


def test_stored_summaries_are_not_made_again(spark, odd_dir, scratch):
    first = analytics.rolling_median_rent(spark, odd_dir, 28, scratch).count()
    stored = spark.read.parquet(f"{scratch}/rent_summaries").count()
    assert analytics.rolling_median_rent(spark, odd_dir, 28, scratch).count() == first == stored
    assert spark.read.parquet(f"{scratch}/rent_summaries").count() == stored


def test_comparables_are_joined_where_the_listings_lie(spark, odd_dir):
    plan = analytics.comparable_listings(spark, odd_dir)._jdf.queryExecution().toString()
    # Tasks that search a bed class must not also hold all of its listings.
    assert "FlatMapGroupsInPandas" not in plan and "hashpartitioning(id" in plan
