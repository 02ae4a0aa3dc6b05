"""Page extraction on hand-written pages of every site family, including malformed ones.

All pages below are made up for these tests; hosts end in .example.
"""

from __future__ import annotations

from rentwatch.operators.extract import extract_page
from rentwatch.operators.html import parse

BASE = "https://www.site.example/floor-plans/?tab=1"


def wrap(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>t</title></head><body><main>{body}</main></body></html>"


def records(layout: str, kind: str, body: str, url: str = BASE, raw: bool = False):
    html = body if raw else wrap(body)
    return extract_page(layout, kind, url, html)


def of_type(recs, kind):
    return [fields for record, fields in recs if record == kind]


HEADER_TABLE = """
<table id="availability-table">
  <thead><tr><th>Apt#</th><th>Plan</th><th>Beds</th><th>Baths</th><th>Size</th>
      <th>Starting at</th><th>Available</th><th></th></tr></thead>
  <tbody>
  <tr><td>Apt #: 0907</td><td>Floor Plan: A2</td><td>Beds: 1 Bed</td><td>Baths: 1 Bath</td>
      <td>Size: 1,020 sf</td><td>Price: $2,950</td><td>Available:   Now</td>
      <td><a href="/tour">Tour</a><a href="/lease?u=0907">Lease</a></td></tr>
  <tr><td>Apt #: 1001</td><td>Floor Plan: B1</td><td>Beds: Studio</td></tr>
  </tbody>
</table>
"""


def test_header_table_cells_by_header_and_missing_cells():
    units = of_type(records("header_table", "index", HEADER_TABLE), "unit")
    assert len(units) == 2
    first, second = units
    assert first["unit"] == "Apt #: 0907"
    assert first["sq_ft"] == "Size: 1,020 sf"
    assert first["availability"] == "Available: Now"  # white space collapsed
    assert second["bedrooms"] == "Beds: Studio"
    assert second["baths"] is None and second["rent"] is None  # missing cells are null
    assert first.get("href") is None  # header_table rows carry no lease link


def test_header_table_lease_link_is_last_anchor_of_last_cell_resolved():
    units = of_type(records("header_table_lease", "index", HEADER_TABLE), "unit")
    assert units[0]["href"] == "https://www.site.example/lease?u=0907"
    # The second row's last cell has no anchor.
    assert units[1]["href"] is None


UNIT_LIST = """
<div class="units-list"><h3>Tier 4 (2BR/1.5BA)</h3><div class="table-body">
  <div class="unit-item"><div class="col-2"><span>0907</span></div><div class="col-2">1,020</div>
    <div class="col-2">$2,800 - $3,000</div><div class="col-2">Now</div>
    <a href="#">Save</a><a href="/lease/0907?term=12">See lease</a></div>
  <div class="unit-item"><div class="col-2">no span</div><div class="col-2">1</div><div class="col-2">2</div><div class="col-2">3</div></div>
  <div class="unit-item"><div class="col-2"><span>1</span></div><div class="col-2">only two</div></div>
</div></div>
<div class="units-list"><div class="table-body"><div class="unit-item"><div class="col-2"><span>9</span></div>
  <div class="col-2">1</div><div class="col-2">2</div><div class="col-2">3</div></div></div></div>
"""


def test_unit_list_skips_broken_units_and_sections_without_heading():
    units = of_type(records("unit_list", "index", UNIT_LIST, url="https://www.site.example/available/"), "unit")
    assert units == [
        {
            "plan": "Tier 4 (2BR/1.5BA)",
            "unit": "0907",
            "sq_ft": "1,020",
            "rent": "$2,800 - $3,000",
            "availability": "Now",
            "href": "https://www.site.example/lease/0907?term=12",
        }
    ]


PLAN_SECTIONS = """
<div class="floorplan-section"><div class="row"><div class="col-lg-8">
  <div>Residence C3</div><div>Corner view</div><div>2 Bedrooms | 2 Bathrooms</div></div></div>
  <table><thead><tr><th>Apartment</th><th>Sq. Ft.</th><th>Rent</th><th>Action</th></tr></thead>
  <tbody><tr><td>Apartment: #0715</td><td>Sq. Ft.: 1,139</td><td>$2,625</td>
    <td><a href="https://www.site.example/lease/0715?term=12">Select</a></td></tr>
  <tr><td>Apartment: #0806</td><td>Sq. Ft.: 1,038</td><td>$2,750</td><td></td></tr></tbody></table>
</div>
<div class="floorplan-section"><div class="col-lg-8"><div>B5</div><div>1 Bedroom / 1 Bathroom</div></div>
  <table><tr><th>Apartment</th><th>Sq. Ft.</th><th>Rent</th></tr>
  <tr><td>Apartment: #0837</td><td>Sq. Ft.: 670</td><td>$2,235</td></tr></table>
</div>
"""


def test_plan_sections_lines_split_and_row_positions():
    recs = records("plan_sections", "index", PLAN_SECTIONS)
    units = of_type(recs, "unit")
    assert [u["unit"] for u in units] == ["Apartment: #0715", "Apartment: #0806", "Apartment: #0837"]
    assert units[0]["plan"] == "Residence C3"
    assert (units[0]["bedrooms"], units[0]["baths"]) == ("2 Bedrooms", "2 Bathrooms")
    assert units[1]["href"] is None
    # No '|' in the last line: bedrooms and baths are null.
    assert (units[2]["bedrooms"], units[2]["baths"]) == (None, None)
    # Row positions are assigned in document order across sections by the page pass.
    assert [r for r, _ in recs][-1] == "page"


CARDS = """
<div id="floorplans-container">
 <div class="fp-container"><div class="card-header"><div>B2</div><div>1 Bedroom</div><div>1 Bathroom</div><div>766 Sq. Ft.</div></div>
  <div class="card-body"><div class="my-2"><a href="/floorplans/b2?x=1">Availability</a></div>
   <a href="https://www.site.example/floorplans/b2">Details</a><a href="/apply">Apply</a></div></div>
 <div class="fp-container"><div class="card-header"><div>S1</div><div>Studio</div></div>
  <div class="card-body"><a href="/apply">Apply</a></div></div>
</div>
"""


def test_plan_cards_links_per_layout():
    cards = of_type(records("plan_cards", "index", CARDS, url="https://www.site.example/floorplans"), "card")
    assert cards[0]["link"] == "https://www.site.example/floorplans/b2"  # second-last anchor of the body
    assert cards[1]["link"] is None and cards[1]["baths"] is None and cards[1]["sq_ft"] is None
    contact = of_type(records("plan_cards_contact", "index", CARDS, url="https://www.site.example/floorplans"), "card")
    assert contact[0]["link"] == "https://www.site.example/floorplans/b2?x=1"  # first anchor of .my-2
    assert contact[1]["link"] is None


PLAN_PAGE = """
<div class="floorplan-section"><h2>E8</h2><span>4 Bedrooms</span><span>2.5 Bathrooms</span>
 <div class="table-responsive"><table><thead><tr><th>Apartment</th><th>Sq. Ft.</th><th>Rent</th><th>Date Available</th><th>Action</th></tr></thead>
 <tbody><tr><td>Apartment: #1816</td><td>Sq. Ft.: 1,771</td><td>$3,990</td><td>5/25/2024</td>
  <td><a href="/lease/1816?term=12">Select</a><a href="/other">x</a></td></tr></tbody></table></div></div>
<div class="floorplan-section"><h2>Ignored</h2></div>
"""


def test_plan_page_first_section_only():
    units = of_type(records("plan_cards", "plan", PLAN_PAGE, url="https://www.site.example/floorplans/e8"), "unit")
    assert units == [
        {
            "unit": "Apartment: #1816",
            "sq_ft": "Sq. Ft.: 1,771",
            "rent": "$3,990",
            "availability": "5/25/2024",
            "plan": "E8",
            "bedrooms": "4 Bedrooms",
            "baths": "2.5 Bathrooms",
            "href": "https://www.site.example/lease/1816?term=12",
        }
    ]


DIV_GRID = """
<div class="availabilities-list">
 <div class="availabilities-list__item"><div class="cell--unit">#2104</div><div class="cell--bet"> 2 Beds / <b>2</b> Baths</div>
  <div class="cell--size">1,180 SQ.Ft</div><div class="cell--minRent">$4,300/mo</div><div class="cell--viewAvailability">IMMEDIATE</div></div>
 <div class="availabilities-list__item"><div class="cell--unit">#2105</div></div>
</div>
"""


def test_div_grid_joins_stripped_pieces_and_keeps_rows_with_missing_cells():
    units = of_type(records("div_grid", "index", DIV_GRID), "unit")
    assert units[0] == {
        "unit": "#2104",
        "rooms": "2 Beds /2Baths",
        "sq_ft": "1,180 SQ.Ft",
        "rent": "$4,300/mo",
        "availability": "IMMEDIATE",
    }
    assert units[1]["unit"] == "#2105" and units[1]["rooms"] is None


MODALS = """
<div class="availability-mdl js-availability-mdl"><div class="availability-mdl__header"><h5>S3</h5>
  <p>Convertible</p><p>1 Bath</p><p>426 SF</p></div>
 <div class="availability-mdl__table u-bg-black"><table><thead><tr><th>Unit</th><th>Rent</th><th>Available</th><th>View</th></tr></thead>
  <tbody><tr><td>3528</td><td>Starting at $1,565</td><td>Available Now</td><td><a href="/units/3528?view=lease">View</a></td></tr></tbody></table></div></div>
<div class="availability-mdl"><h5>not a unit modal</h5></div>
"""


def test_plan_modals():
    units = of_type(records("plan_modals", "index", MODALS, url="https://www.site.example/floor-plans"), "unit")
    assert units == [
        {
            "unit": "3528",
            "rent": "Starting at $1,565",
            "availability": "Available Now",
            "plan": "S3",
            "bedrooms": "Convertible",
            "baths": "1 Bath",
            "sq_ft": "426 SF",
            "href": "https://www.site.example/units/3528?view=lease",
        }
    ]


def lease(pricing: str, date: str = '<div id="DateDiv"><input type="text" value=" 2/4/2024 "></div>') -> str:
    return f'<div id="divTermInfo">{date}<div id="divPricingInfo">{pricing}</div></div>'


def test_lease_terms_second_line_and_failure_modes():
    ok = of_type(records("plan_sections", "lease", lease("<div>Rent</div><div> $3,010 </div><div>per month</div>")), "terms")
    assert ok == [{"availability": "2/4/2024", "rent": "$3,010"}]
    empty = of_type(records("plan_sections", "lease", lease("")), "terms")
    assert empty == [{"availability": "2/4/2024", "rent": None}]
    one_line = of_type(records("plan_sections", "lease", lease("<div>Call</div>")), "terms")
    assert one_line == [{"availability": None, "rent": None}]
    call = of_type(records("plan_sections", "lease", lease("<div>12 Month Lease</div><div>Call</div>")), "terms")
    assert call == [{"availability": "2/4/2024", "rent": "Call"}]
    missing = records("plan_sections", "lease", "<div>Sorry</div>")
    assert of_type(missing, "terms") == [{"availability": None, "rent": None}]
    assert of_type(missing, "page") == [{"error": "no_terms"}]


def test_flip_card_path():
    page = (
        '<div id="CSFlipCard"><div><div><div class="front">Lease</div><div><div><div>'
        "<span> $2,275 </span><span>12 months</span></div></div></div></div></div></div>"
    )
    assert of_type(records("unit_list", "lease", page), "flip") == [{"rent": "$2,275"}]
    broken = '<div id="CSFlipCard"><div><div><div class="front">Lease</div></div></div></div>'
    assert of_type(records("unit_list", "lease", broken), "flip") == [{"rent": None}]
    assert of_type(records("unit_list", "lease", "<p>none</p>"), "page") == [{"error": "no_terms"}]


AGGREGATOR = """
<div data-tab-content-id="all"><div class="hasUnitGrid"><ul>
 <li class="unitContainer" data-model="B8" data-unit="3323" data-maxrent="2210" data-beds="1" data-baths="1">
  <div class="sqftColumn"><span class="screenReaderOnly">square feet</span><span>691</span></div>
  <span class="dateAvailable"><span class="screenReaderOnly">availability</span> Jun 15 </span></li>
</ul></div></div>
<div data-tab-content-id="two"><div class="hasUnitGrid"><ul><li class="unitContainer" data-unit="x"></li></ul></div></div>
"""


def test_aggregator_only_all_tab_and_date_without_label():
    units = of_type(records("aggregator_grid", "index", AGGREGATOR), "agg")
    assert units == [
        {
            "plan": "B8",
            "unit": "3323",
            "rent": "2210",
            "bedrooms": "1",
            "baths": "1",
            "sq_ft": "691",
            "availability": "Jun 15",
        }
    ]


def test_pages_without_listing_markup_yield_no_units_and_do_not_fail():
    # Made-up article pages, some malformed, standing in for unrelated web pages.
    pages = [
        "<html><body><article><p>Some text<br><p>more</article></body></html>",
        "<html><body><div class='units-list'><table><tr><td>cut off",
        "<<<>>> not html at all </html>",
        "",
    ]
    for layout in ["header_table", "unit_list", "plan_sections", "plan_cards", "div_grid", "plan_modals", "aggregator_grid"]:
        for html in pages:
            recs = extract_page(layout, "index", BASE, html)
            assert of_type(recs, "unit") == [] and of_type(recs, "card") == [] and of_type(recs, "agg") == []
            assert recs[-1][0] == "page"


def test_tree_tolerates_unclosed_tags_and_entities():
    root = parse("<div id='a'><p>one<br>two &amp; three<p>four</div><span>after</span>")
    div = root.find(lambda e: e.get("id") == "a")
    assert div.lines() == ["one", "two & three", "four"]
    assert root.find(lambda e: e.tag == "span").text() == "after"
