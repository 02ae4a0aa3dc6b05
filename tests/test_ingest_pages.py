"""Render-and-recover: known unit rows rendered as site pages come back from the ingest jobs.

Every site, building and page here is made up for the test. Odd rows are included on purpose:
re-captured pages, a truncated copy, a page with no html, a lease page that was never captured,
a contact-form card link, a disabled site and pages of an unknown site.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from rentwatch import schemas
from rentwatch.plans import pages

RUN = dt.datetime(2024, 3, 5, 8, 0, 0)
DAY = RUN.date()


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>x</title></head><body><main>{body}</main></body></html>"


def lease_page(date: str, rent: str | None) -> str:
    pricing = "" if rent is None else f"<div>12 Month Lease</div><div>{rent}</div><div>per month</div>"
    return page(
        f'<div id="divTermInfo"><div id="DateDiv"><input value="{date}"></div>'
        f'<div id="divPricingInfo">{pricing}</div></div>'
    )


def header_table(rows, lease: bool) -> str:
    head = "<tr><th>Apt#</th><th>Plan</th><th>Beds</th><th>Baths</th><th>Size</th><th>Starting at</th><th>Available</th><th></th></tr>"
    body = ""
    for unit, plan, beds, baths, size, price, avail, link in rows:
        anchor = f'<a href="/tour">Tour</a><a href="{link}">Lease</a>' if link else ""
        body += (
            f"<tr><td>Apt #: {unit}</td><td>Floor Plan: {plan}</td><td>Beds: {beds}</td><td>Baths: {baths}</td>"
            f"<td>Size: {size} sf</td><td>Price: {price}</td><td>Available: {avail}</td><td>{anchor}</td></tr>"
        )
    return page(f'<table id="availability-table"><thead>{head}</thead><tbody>{body}</tbody></table>')


def build_tables(folder: Path, spark) -> None:
    sources = [
        ("ht", "Tower One", "header_table", "https://ht.example/floor-plans/", True),
        ("htl", "Lease House", "header_table_lease", "https://htl.example/floor-plans/", True),
        ("ul", "List Court", "unit_list", "https://ul.example/available/", True),
        ("ps", "Section Park", "plan_sections", "https://ps.example/availableunits", True),
        ("pc", "Card Row", "plan_cards", "https://www.pc.example/floorplans", True),
        ("pcc", "Contact Row", "plan_cards_contact", "https://pcc.example/floorplans", True),
        ("dg", "Grid Point", "div_grid", "https://dg.example/availability#all", True),
        ("pm", "Modal Yards", "plan_modals", "https://pm.example/floor-plans", True),
        ("off", "Closed Lofts", "header_table", "https://off.example/floor-plans/", False),
    ]
    ht = header_table(
        [
            ("0907", "A2", "1 Bed", "1 Bath", "1,020", "$2,950", "Now", None),
            ("1001", "B1", "2 Bed + Den", "2 Bath", "1,300", "$3,400", "4/1/2024", None),
            ("1002", "B2", "2 Beds", "2 Bath", "1,300", "$3,400", "4/1/2024", None),  # rejected: '2 s'
        ],
        lease=False,
    )
    htl = header_table(
        [
            ("0101", "S1", "Studio", "1 Bath", "500", "$1,500", "3/20/2024", "/lease/0101?term=12"),
            ("0102", "S1", "Studio", "1 Bath", "510", "$1,550", "3/21/2024", "https://htl.example/lease/0102?term=12"),
            ("0103", "S1", "Studio", "1 Bath", "520", "$1,600", "3/22/2024", "/lease/0103?term=12"),  # no lease page
        ],
        lease=True,
    )
    ul = page(
        '<div class="units-list"><h3>Tier 4 (2BR/1.5BA)</h3><div class="table-body">'
        '<div class="unit-item"><div class="col-2"><span>0420</span></div><div class="col-2">1020</div>'
        '<div class="col-2">$2,800 - $3,000</div><div class="col-2">Now</div><a href="#">Save</a>'
        '<a href="/lease/0420">See</a></div></div></div>'
    )
    flip = page(
        '<div id="CSFlipCard"><div><div><div class="front">Lease</div><div><div><div>'
        "<span>$2,875</span><span>12 months</span></div></div></div></div></div></div>"
    )
    ps = page(
        '<div class="floorplan-section"><div class="row"><div class="col-lg-8"><div>C3</div><div>View</div>'
        "<div>2 Bedrooms | 2 Bathrooms</div></div></div><table><thead><tr><th>Apartment</th><th>Sq. Ft.</th>"
        "<th>Rent</th><th>Action</th></tr></thead><tbody><tr><td>Apartment: #0715</td><td>Sq. Ft.: 1,139</td>"
        '<td>$2,625</td><td><a href="/lease/0715?term=12">Select</a></td></tr></tbody></table></div>'
    )

    def cards(links_html: list[str]) -> str:
        return page(
            '<div id="floorplans-container">'
            + "".join(
                f'<div class="fp-container"><div class="card-header"><div>P{i}</div><div>1 Bedroom</div>'
                f'<div>1 Bathroom</div><div>700 Sq. Ft.</div></div><div class="card-body">{links}</div></div>'
                for i, links in enumerate(links_html)
            )
            + "</div>"
        )

    def plan_page(plan: str, unit: str, link: str) -> str:
        return page(
            f'<div class="floorplan-section"><h2>{plan}</h2><span>1 Bedroom</span><span>1 Bathroom</span>'
            '<div class="table-responsive"><table><thead><tr><th>Apartment</th><th>Sq. Ft.</th><th>Rent</th>'
            "<th>Date Available</th><th>Action</th></tr></thead><tbody>"
            f'<tr><td>Apartment: #{unit}</td><td>Sq. Ft.: 1,700</td><td>$2,000</td><td>4/2/2024</td>'
            f'<td><a href="{link}">Select</a></td></tr></tbody></table></div></div>'
        )

    pc_index = cards(
        [
            '<a href="https://www.pc.example/floorplans/b2">Details</a><a href="https://www.pc.example/floorplans/b2">View</a><a href="/apply">Apply</a>',
            '<a href="https://www.pc.example/floorplans/b2">Details</a><a href="https://www.pc.example/floorplans/b2">View</a><a href="/apply">Apply</a>',
            '<a href="https://other.example/floorplans/zz">Details</a><a href="https://other.example/floorplans/zz">View</a><a href="/apply">Apply</a>',
        ]
    )
    pcc_index = cards(
        [
            '<div class="my-2"><a href="https://pcc.example/floorplans/s6">Availability</a></div>',
            '<div class="my-2"><a href="https://pcc.example/ContactModal?plan=x">Contact</a></div>',
        ]
    )
    dg = page(
        '<div class="availabilities-list"><div class="availabilities-list__item"><div class="cell--unit">#2104</div>'
        '<div class="cell--bet">2 Beds/2 Baths</div><div class="cell--size">1,180 SQ.Ft</div>'
        '<div class="cell--minRent">$4,300/mo</div><div class="cell--viewAvailability">IMMEDIATE</div></div>'
        '<div class="availabilities-list__item"><div class="cell--unit">#2105</div><div class="cell--bet">Studio</div>'
        '<div class="cell--size">400 SQ.Ft</div><div class="cell--minRent">$1,300/mo</div>'
        '<div class="cell--viewAvailability">4/4/2024</div></div></div>'
    )
    pm = page(
        '<div class="availability-mdl js-availability-mdl"><div class="availability-mdl__header"><h5>S3</h5>'
        "<p>Convertible</p><p>1 Bath</p><p>426 SF</p></div><div class=\"availability-mdl__table\"><table><thead><tr>"
        "<th>Unit</th><th>Rent</th><th>Available</th><th>View</th></tr></thead><tbody><tr><td>3528</td>"
        '<td>Starting at $1,565</td><td>Available 4/23/2024</td><td><a href="/units/3528?view=lease">View</a></td></tr>'
        "</tbody></table></div></div>"
    )
    t = RUN
    rows = [
        ("ht", t, "index", "https://ht.example/floor-plans/", ht),
        ("ht", t, "index", "https://ht.example/floor-plans/", ht),  # identical re-capture
        ("ht", t, "index", "https://ht.example/floor-plans/", ht[: len(ht) // 2]),  # truncated copy
        ("ht", t, "index", "https://ht.example/floor-plans/", None),  # copy without html
        ("htl", t, "index", "https://htl.example/floor-plans/", htl),
        ("htl", t, "lease", "https://htl.example/lease/0101?term=12", lease_page("3/25/2024", "$1,510")),
        ("htl", t, "lease", "https://htl.example/lease/0102?term=12", lease_page("3/26/2024", None)),
        ("ul", t, "index", "https://ul.example/available/", ul),
        ("ul", t, "lease", "https://ul.example/lease/0420", flip),
        ("ps", t, "index", "https://ps.example/availableunits", ps),
        ("ps", t, "lease", "https://ps.example/lease/0715?term=12", lease_page("3/9/2024", "$2,700")),
        ("pc", t, "index", "https://www.pc.example/floorplans", pc_index),
        ("pc", t, "plan", "https://www.pc.example/floorplans/b2", plan_page("B2", "1816", "/lease/1816?term=12")),
        ("pc", t, "plan", "https://other.example/floorplans/zz", plan_page("ZZ", "9999", "/lease/9999")),
        ("pc", t, "lease", "https://www.pc.example/lease/1816?term=12", lease_page("Available: 4/5/2024", "$2,100")),
        ("pcc", t, "index", "https://pcc.example/floorplans", pcc_index),
        ("pcc", t, "plan", "https://pcc.example/floorplans/s6", plan_page("S6", "4410", "/lease/4410")),
        ("pcc", t, "plan", "https://pcc.example/ContactModal?plan=x", plan_page("CM", "7777", "/lease/7777")),
        ("pcc", t, "lease", "https://pcc.example/lease/4410", lease_page("4/6/2024", "$1,425")),
        ("dg", t, "index", "https://dg.example/availability#all", dg),
        ("pm", t, "index", "https://pm.example/floor-plans", pm),
        ("pm", t, "lease", "https://pm.example/units/3528?view=lease", lease_page("5/1/2024", "$1,600")),
        ("off", t, "index", "https://off.example/floor-plans/", ht),
        ("nobody", t, "index", "https://nobody.example/", ht),
    ]
    spark.createDataFrame(sources, schemas.SOURCES).coalesce(1).write.parquet(str(folder / "sources.parquet"))
    spark.createDataFrame(rows, schemas.PAGES).coalesce(1).write.parquet(str(folder / "page_snapshots.parquet"))


@pytest.fixture(scope="module")
def site_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("sites")
    build_tables(folder, spark)
    return str(folder)


def key(r):
    return (r.source, r.unit)


EXPECTED = {
    ("ht", "0907"): ("Tower One", "A2", "1", 1.0, 1.0, 1020.0, 2950.0, DAY),
    ("ht", "1001"): ("Tower One", "B1", "2  + Den", 1.5, 2.0, 1300.0, 3400.0, dt.date(2024, 4, 1)),
    ("htl", "0101"): ("Lease House", "S1", "Studio", 0.0, 1.0, 500.0, 1510.0, dt.date(2024, 3, 25)),
    ("htl", "0102"): ("Lease House", "S1", "Studio", 0.0, 1.0, 510.0, None, dt.date(2024, 3, 26)),
    ("ul", "0420"): ("List Court", "Tier 4 (2BR/1.5BA)", "2BR", 2.0, 1.5, 1020.0, 2875.0, DAY),
    ("ps", "0715"): ("Section Park", "C3", "2", 2.0, 2.0, 1139.0, 2700.0, dt.date(2024, 3, 9)),
    ("pc", "1816"): ("Card Row", "B2", "1", 1.0, 1.0, 1700.0, 2100.0, dt.date(2024, 4, 5)),
    ("pcc", "4410"): ("Contact Row", "S6", "1", 1.0, 1.0, 1700.0, 1425.0, dt.date(2024, 4, 6)),
    ("dg", "2104"): ("Grid Point", "", "2 ", 2.0, 2.0, 1180.0, 4300.0, DAY),
}


def values(r):
    return (r.apartment, r.plan, r.bedrooms, r.beds, r.baths, r.sqft, r.rent, r.available_date)


def test_daily_run_recovers_rendered_units(spark, site_dir):
    rows = pages.ingest_all_sources(spark, site_dir).collect()
    got = {key(r): values(r) for r in rows}
    assert len(rows) == len(got), "a unit came back twice"
    assert got == EXPECTED
    assert {r.row_pos for r in rows if r.source == "ht"} == {0, 1}


def test_plan_modal_site_takes_only_rent_from_lease_page(spark, site_dir):
    rows = pages.ingest_plan_modals_site(spark, site_dir).collect()
    assert [values(r) for r in rows] == [("Modal Yards", "S3", "Convertible", 0.0, 1.0, 426.0, 1600.0, dt.date(2024, 4, 23))]


def test_lease_enrichment_keeps_every_unit_once(spark, site_dir):
    rows = pages.enrich_lease_terms(spark, site_dir).where("source = 'htl'").collect()
    by_href = {r.href: (r.lease_availability, r.lease_rent) for r in rows}
    assert len(rows) == 3
    assert by_href["https://htl.example/lease/0103?term=12"] == (None, None)
    assert by_href["https://htl.example/lease/0102?term=12"] == ("3/26/2024", None)


def test_card_links_followed(spark, site_dir):
    kept = {(r.source, r.link) for r in pages.filter_plan_links(spark, site_dir).collect()}
    assert kept == {
        ("pc", "https://www.pc.example/floorplans/b2"),
        ("pcc", "https://pcc.example/floorplans/s6"),
    }
    pairs = pages.follow_plan_links(spark, site_dir).collect()
    # Two kept cards of the same site link to one plan page: two pairs, but one history row.
    assert sorted((r.source, r.card_pos, r.apartment) for r in pairs) == [
        ("pc", 0, "Apartment: #1816"),
        ("pc", 1, "Apartment: #1816"),
        ("pcc", 0, "Apartment: #4410"),
    ]


def test_page_errors_and_routing(spark, site_dir):
    errors = {(r.source, r.page_url, r.error) for r in pages.page_extraction_errors(spark, site_dir).collect()}
    assert all(source != "nobody" for source, _, _ in errors)
    routed = pages.route_pages(spark, site_dir).collect()
    assert all(r.source != "nobody" for r in routed)
    assert sum(1 for r in routed if r.source == "ht") == 4  # repeated rows stay repeated


def test_unusable_page_reasons(spark, tmp_path):
    # Made-up pages: one with no html in any copy, one cut off, one without the listing table.
    sources = [("s", "S", "header_table", "https://s.example/", True), ("u", "U", "unit_list", "https://u.example/", True)]
    good = page("<p>nothing here</p>")
    rows = [
        ("s", RUN, "index", "https://s.example/a", None),
        ("s", RUN, "index", "https://s.example/b", "<html><body><table id='availability-table'><tr>"),
        ("s", RUN, "index", "https://s.example/c", good),
        ("u", RUN, "lease", "https://u.example/lease/1", good),
    ]
    spark.createDataFrame(sources, schemas.SOURCES).write.parquet(str(tmp_path / "sources.parquet"))
    spark.createDataFrame(rows, schemas.PAGES).write.parquet(str(tmp_path / "page_snapshots.parquet"))
    got = {(r.page_url, r.error) for r in pages.page_extraction_errors(spark, str(tmp_path)).collect()}
    assert got == {
        ("https://s.example/a", "no_html"),
        ("https://s.example/b", "truncated"),
        ("https://s.example/c", "no_units"),
        ("https://u.example/lease/1", "no_terms"),
    }
    assert pages.ingest_all_sources(spark, str(tmp_path)).count() == 0


def test_aggregator_sweep_writes_one_folder_per_building_with_every_row(spark, sf001, scratch):
    out = f"{scratch}/aggregator_csv"
    units = pages.aggregator_sweep(spark, sf001, out)
    want = {r.source: r["count"] for r in units.groupBy("source").count().collect()}
    back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(out)
    got = {r.source: r["count"] for r in back.groupBy("source").count().collect()}
    assert want and got == want
    assert sorted(p.name for p in Path(out).iterdir() if p.is_dir()) == sorted(f"source={s}" for s in want)
