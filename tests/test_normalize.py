"""Per-site normalisation rules and validation on small hand-built raw rows."""

from __future__ import annotations

import datetime as dt

import pytest

from rentwatch.operators import normalize as nz
from rentwatch.operators import validate as va

CAPTURED = dt.datetime(2024, 1, 30, 8, 0, 0)
RAW_DDL = (
    "source string, retrieved timestamp_ntz, page_url string, row_pos int, layout string, apartment string, "
    "unit string, plan string, bedrooms string, baths string, sq_ft string, rent string, availability string, href string"
)


def canonical_df(spark, rows):
    """rows: (layout, unit, plan, bedrooms, baths, sq_ft, rent, availability)."""
    data = [
        ("s", CAPTURED, "https://s.example/", i, layout, "B1", *fields, None) for i, (layout, *fields) in enumerate(rows)
    ]
    return nz.canonical(spark.createDataFrame(data, RAW_DDL))


def canonical(spark, rows):
    return {r.row_pos: r for r in canonical_df(spark, rows).collect()}


def one(spark, layout, unit="0907", plan="P", bedrooms=None, baths=None, sq_ft=None, rent=None, availability=None):
    return canonical(spark, [(layout, unit, plan, bedrooms, baths, sq_ft, rent, availability)])[0]


def test_header_table_full_row(spark):
    r = one(
        spark,
        "header_table",
        unit=" Apt #: 0907\t",
        plan="Floor Plan: A2",
        bedrooms="Beds: 1 Bed",
        baths="Baths: 1 Bath",
        sq_ft="Size: 1,020 sf",
        rent="Price: $2,950",
        availability="Available: Now",
    )
    assert (r.unit, r.plan, r.bedrooms, r.beds, r.baths, r.sqft, r.rent) == ("0907", "A2", "1", 1.0, 1.0, 1020.0, 2950.0)
    assert r.available_date == dt.date(2024, 1, 30) and r.rent_ok


@pytest.mark.parametrize(
    "layout, bedrooms, label, beds",
    [
        ("header_table", "Beds: Convertible", "Convertible", 0.0),
        ("header_table", "Beds: 2 Bed + Den", "2  + Den", 1.5),
        ("header_table", "Beds: 2 Beds", "2 s", None),
        ("header_table_lease", "Beds: 1 Bed + Den", "1  + Den", None),
        ("plan_sections", "Studio Plus", "Studio Plu", 0.0),
        ("plan_cards", "Studio Plus", "Studio Plu", None),
        ("plan_cards", "Studio", "Studio", 0.0),
        ("div_grid", "2 Beds ", "2  ", 2.0),
        ("plan_modals", "Convertible", "Convertible", 0.0),
    ],
)
def test_bedroom_rules(spark, layout, bedrooms, label, beds):
    r = one(spark, layout, bedrooms=bedrooms)
    assert (r.bedrooms, r.beds) == (label, beds)


@pytest.mark.parametrize(
    "plan, label, beds, baths",
    [("Tier 4 (2BR/1.5BA)", "2BR", 2.0, 1.5), ("Tier 1 (Studio)", "Studio", 0.0, 1.0), ("Tier 2 (1BR/1BA)", "1BR", 1.0, 1.0)],
)
def test_unit_list_rooms_from_plan(spark, plan, label, beds, baths):
    r = one(spark, "unit_list", plan=plan, sq_ft="1020", rent="$2,800", availability="2/14/2024")
    assert (r.plan, r.bedrooms, r.beds, r.baths, r.sqft, r.rent) == (plan, label, beds, baths, 1020.0, 2800.0)
    assert r.available_date == dt.date(2024, 2, 14)


def test_unit_list_keeps_comma_area_unreadable(spark):
    assert one(spark, "unit_list", plan="Tier 1 (Studio)", sq_ft="1,020").sqft is None


def test_plan_sections_rooms_area_and_dates(spark):
    r = one(
        spark,
        "plan_sections",
        unit="Apartment: #0715",
        bedrooms="2 Bedrooms",
        baths="2 Bathrooms",
        sq_ft="Sq. Ft.: 1,139",
        rent="$3,010",
        availability="Available: 02/04/2024",
    )
    assert (r.unit, r.bedrooms, r.beds, r.baths, r.sqft, r.rent) == ("0715", "2", 2.0, 2.0, 1139.0, 3010.0)
    assert r.available_date == dt.date(2024, 2, 4)


def test_div_grid(spark):
    r = one(
        spark,
        "div_grid",
        unit="#2104",
        plan="",
        bedrooms="2 Beds",
        baths="2 Baths",
        sq_ft="1,180 SQ.Ft",
        rent="$4,300/mo",
        availability="IMMEDIATE",
    )
    assert (r.unit, r.plan, r.bedrooms, r.beds, r.baths, r.sqft, r.rent) == ("2104", "", "2 ", 2.0, 2.0, 1180.0, 4300.0)
    assert r.available_date == dt.date(2024, 1, 30)


@pytest.mark.parametrize(
    "layout, text, expected",
    [
        ("header_table", "Available: 2/30/2024", None),
        ("header_table", "Available: Aug 5", None),
        ("header_table", "Available: 8/5/24", None),
        ("header_table", "Available: 12/1/2024", dt.date(2024, 12, 1)),
        ("header_table_lease", "Now", None),
        ("plan_modals", "Available 6/23/2024", dt.date(2024, 6, 23)),
        ("plan_modals", "Available: 6/23/2024", dt.date(2024, 6, 23)),
        ("plan_cards_contact", "Available: 6/23/2024", None),
        ("div_grid", "Now", None),
        ("unit_list", "Available Now", dt.date(2024, 1, 30)),
    ],
)
def test_move_in_dates(spark, layout, text, expected):
    assert one(spark, layout, availability=text).available_date == expected


@pytest.mark.parametrize(
    "layout, text, rent, ok",
    [
        ("header_table", "Price: Call", None, False),
        ("header_table", None, None, True),
        ("header_table", "Price: $2,950.50", 2950.5, True),
        ("div_grid", " $4,300/mo\n", 4300.0, True),
        ("plan_modals", "NaN", None, False),
        ("plan_modals", "2f", None, False),
    ],
)
def test_rent_and_flag(spark, layout, text, rent, ok):
    r = one(spark, layout, rent=text)
    assert (r.rent, r.rent_ok) == (rent, ok)


def test_validation_reasons_in_order(spark):
    df = canonical_df(
        spark,
        [
            ("header_table", "Apt #: 1", "Floor Plan: " + "x" * 51, "Beds: 2 Beds", "Baths: 1 Bath", "Size: 9 sf", "Price: Call", "Available: Now"),
            ("header_table", "Apt #: 2", "Floor Plan: A", "Beds: 1 Bed", "Baths: 1 Bath", "Size: 9 sf", None, "Available: Now"),
        ],
    )
    accepted, rejected = va.split_valid(df)
    bad = {r.row_pos: r.reasons for r in rejected.collect()}
    assert bad == {0: ["missing_beds", "bad_rent", "long_plan"]}
    assert [r.row_pos for r in accepted.collect()] == [1]
    assert accepted.count() + rejected.count() == df.count()


def test_strict_mode_fails_on_rejected_rows(spark):
    df = canonical_df(spark, [("header_table", None, "P", "Beds: 1 Bed", "Baths: 1 Bath", "Size: 9 sf", "Price: $1", "Available: Now")])
    accepted, _ = va.split_valid(df, strict=True)
    with pytest.raises(Exception, match="rejected listing row"):
        accepted.collect()
