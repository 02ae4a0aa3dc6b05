"""Page jobs: captured HTML to typed records, one ``mapInArrow`` pass per page set.

Each page is parsed once, on an executor, by :func:`extract_page`, which dispatches on the page's
layout and kind and returns records of these types:

``unit``   a unit row of an index or plan page (raw text fields and its detail link)
``card``   a floor-plan card of a plan-card index page (its header lines and plan-page link)
``terms``  the move-in and 12-month rent text of a lease page
``flip``   the rent text of a unit-list detail (flip-card) page
``agg``    a unit of an aggregator listing page
``page``   one per page copy, with the reason it yields nothing (``error``) or null

Pages are only read when usable (html present and complete). Re-captured copies of one page
(same source, run and URL) are resolved on the small extracted records, not on the HTML: the
copy with the longest html wins (ties broken by content hash), so the HTML itself is never
shuffled. A page that fails to parse yields a ``page`` record with an error instead of failing
its task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import ship_code
from rentwatch.operators import html as h
from rentwatch.operators.normalize import (
    AGGREGATOR_GRID,
    DIV_GRID,
    HEADER_TABLE,
    HEADER_TABLE_LEASE,
    PLAN_CARDS,
    PLAN_CARDS_CONTACT,
    PLAN_MODALS,
    PLAN_SECTIONS,
    UNIT_LIST,
)

PAGE_KEY = ["source", "retrieved", "page_url"]
PASS_THROUGH = ["source", "retrieved", "kind", "page_url", "layout", "page_len", "page_hash"]
FIELDS = [
    "unit",
    "plan",
    "bedrooms",
    "baths",
    "sq_ft",
    "rent",
    "availability",
    "href",
    "link",
    "rooms",
    "error",
]
RECORD_DDL = (
    "source string, retrieved timestamp_ntz, kind string, page_url string, layout string, "
    "page_len int, page_hash bigint, record string, row_pos int, "
    + ", ".join(f"{f} string" for f in FIELDS)
)

# A captured page is usable when its html is present and complete.
USABLE_MARK = "</html>"
LEASE_LAYOUTS = (HEADER_TABLE_LEASE, PLAN_SECTIONS, PLAN_CARDS, PLAN_CARDS_CONTACT, PLAN_MODALS)
# Table headers of each page family, as printed on the sites.
HEADER_TABLE_CELLS = {
    "Apt#": "unit",
    "Plan": "plan",
    "Beds": "bedrooms",
    "Baths": "baths",
    "Size": "sq_ft",
    "Starting at": "rent",
    "Available": "availability",
}
PLAN_SECTION_CELLS = {"Apartment": "unit", "Sq. Ft.": "sq_ft", "Rent": "rent"}
PLAN_PAGE_CELLS = {"Apartment": "unit", "Sq. Ft.": "sq_ft", "Rent": "rent", "Date Available": "availability"}
MODAL_CELLS = {"Unit": "unit", "Rent": "rent", "Available": "availability"}
DIV_GRID_CELLS = {
    "cell--unit": "unit",
    "cell--bet": "rooms",
    "cell--size": "sq_ft",
    "cell--minRent": "rent",
    "cell--viewAvailability": "availability",
}
# Child-div path (0-based positions among div children) from #CSFlipCard to the rent's parent.
FLIP_CARD_PATH = (0, 0, 1, 0, 0)


# ---------------------------------------------------------------------------------------------
# Per-page extraction (runs on executors)
# ---------------------------------------------------------------------------------------------


def _text(node: h.Element | None) -> str | None:
    return node.text() if node is not None else None


def _row_fields(headers: list[str], row: h.Element, names: dict[str, str]) -> dict[str, str | None]:
    by_header = h.cells_by_header(headers, row)
    return {field: _text(by_header.get(header)) for header, field in names.items()}


def _header_table(root: h.Element, layout: str, url: str) -> list[dict]:
    table = root.find(lambda e: e.tag == "table" and e.get("id") == "availability-table")
    if table is None:
        return []
    headers, rows = h.table_rows(table)
    out = []
    for row in rows:
        rec = _row_fields(headers, row, HEADER_TABLE_CELLS)
        if layout == HEADER_TABLE_LEASE:
            row_cells = h.cells(row)
            links = h.anchors(row_cells[-1]) if row_cells else []
            rec["href"] = h.link(links[-1], url) if links else None
        out.append(rec)
    return out


def _unit_lists(root: h.Element, url: str) -> list[dict]:
    out = []
    for section in root.find_all(h.by_class("units-list")):
        heading = section.find(h.by_tag("h3"))
        if heading is None:
            continue
        plan = heading.text()
        for body in section.find_all(h.by_class("table-body")):
            for item in body.find_all(h.by_class("unit-item")):
                cols = item.find_all(h.by_class("col-2"))
                if len(cols) < 4:
                    continue
                span = cols[0].find(h.by_tag("span"))
                if span is None:
                    continue
                links = h.anchors(item)
                out.append(
                    {
                        "plan": plan,
                        "unit": span.text(),
                        "sq_ft": cols[1].text(),
                        "rent": cols[2].text(),
                        "availability": cols[3].text(),
                        "href": h.link(links[-1], url) if links else None,
                    }
                )
    return out


def _split_once(text: str | None, sep: str) -> tuple[str | None, str | None]:
    if text is None or text.count(sep) != 1:
        return None, None
    left, right = text.split(sep)
    return " ".join(left.split()), " ".join(right.split())


def _plan_sections(root: h.Element, url: str) -> list[dict]:
    out = []
    for section in root.find_all(h.by_class("floorplan-section")):
        info = section.find(h.by_class("col-lg-8"))
        lines = info.lines() if info is not None else []
        plan = lines[0] if lines else None
        bedrooms, baths = _split_once(lines[-1] if lines else None, "|")
        for table in section.find_all(h.by_tag("table")):
            headers, rows = h.table_rows(table)
            for row in rows:
                rec = _row_fields(headers, row, PLAN_SECTION_CELLS)
                links = h.anchors(row)
                rec.update(plan=plan, bedrooms=bedrooms, baths=baths, href=h.link(links[0], url) if links else None)
                out.append(rec)
    return out


def _plan_cards(root: h.Element, layout: str, url: str) -> list[dict]:
    container = root.find(h.by_id("floorplans-container"))
    if container is None:
        return []
    out = []
    for card in container.find_all(h.by_class("fp-container")):
        header = card.find(h.by_class("card-header"))
        lines = (header.lines() if header is not None else [])[:4]
        lines += [None] * (4 - len(lines))
        body = card.find(h.by_class("card-body"))
        target = None
        if body is not None and layout == PLAN_CARDS:
            links = h.anchors(body)
            target = links[-2] if len(links) >= 2 else None
        elif body is not None:
            box = body.find(h.by_class("my-2"))
            links = h.anchors(box) if box is not None else []
            target = links[0] if links else None
        out.append(
            {"plan": lines[0], "bedrooms": lines[1], "baths": lines[2], "sq_ft": lines[3], "link": h.link(target, url)}
        )
    return out


def _plan_page(root: h.Element, url: str) -> list[dict]:
    section = root.find(h.by_class("floorplan-section"))
    if section is None:
        return []
    plan = _text(section.find(h.by_tag("h2")))
    spans = section.find_all(h.by_tag("span"))
    bedrooms = spans[0].text() if len(spans) > 0 else None
    baths = spans[1].text() if len(spans) > 1 else None
    wrapper = section.find(h.by_class("table-responsive"))
    table = wrapper.find(h.by_tag("table")) if wrapper is not None else None
    if table is None:
        return []
    headers, rows = h.table_rows(table)
    out = []
    for row in rows:
        rec = _row_fields(headers, row, PLAN_PAGE_CELLS)
        row_cells = h.cells(row)
        links = h.anchors(row_cells[-1]) if row_cells else []
        rec.update(plan=plan, bedrooms=bedrooms, baths=baths, href=h.link(links[0], url) if links else None)
        out.append(rec)
    return out


def _div_grid(root: h.Element) -> list[dict]:
    out = []
    for item in root.find_all(lambda e: e.tag == "div" and "availabilities-list__item" in e.classes()):
        rec = {}
        for cls, field in DIV_GRID_CELLS.items():
            cell = item.find(lambda e, c=cls: e.tag == "div" and c in e.classes())
            rec[field] = cell.joined_text() if cell is not None else None
        out.append(rec)
    return out


def _plan_modals(root: h.Element, url: str) -> list[dict]:
    out = []
    for modal in root.find_all(lambda e: e.tag == "div" and {"availability-mdl", "js-availability-mdl"} <= e.classes()):
        header = modal.find(h.by_class("availability-mdl__header"))
        plan = _text(header.find(h.by_tag("h5"))) if header is not None else None
        paras = header.find_all(h.by_tag("p")) if header is not None else []
        texts = [p.text() for p in paras[:3]] + [None] * (3 - min(3, len(paras)))
        wrapper = modal.find(h.by_class("availability-mdl__table"))
        table = wrapper.find(h.by_tag("table")) if wrapper is not None else None
        if table is None:
            continue
        headers, rows = h.table_rows(table)
        for row in rows:
            rec = _row_fields(headers, row, MODAL_CELLS)
            links = h.anchors(row)
            rec.update(
                plan=plan, bedrooms=texts[0], baths=texts[1], sq_ft=texts[2], href=h.link(links[0], url) if links else None
            )
            out.append(rec)
    return out


def _lease_terms(root: h.Element) -> tuple[dict, str | None]:
    info = root.find(h.by_id("divTermInfo"))
    if info is None:
        return {"availability": None, "rent": None}, "no_terms"
    date_box = info.find(h.by_id("DateDiv"))
    field = date_box.find(h.by_tag("input")) if date_box is not None else None
    value = field.get("value") if field is not None else None
    availability = value.strip() if value is not None else None
    pricing = info.find(h.by_id("divPricingInfo"))
    lines = pricing.lines(collapse=False) if pricing is not None else []
    if not lines:
        return {"availability": availability, "rent": None}, None
    if len(lines) == 1:
        return {"availability": None, "rent": None}, None
    return {"availability": availability, "rent": lines[1]}, None


def _flip_card(root: h.Element) -> tuple[dict, str | None]:
    node = root.find(h.by_id("CSFlipCard"))
    if node is None:
        return {"rent": None}, "no_terms"
    for position in FLIP_CARD_PATH:
        divs = [c for c in node.elements() if c.tag == "div"]
        if len(divs) <= position:
            return {"rent": None}, None
        node = divs[position]
    span = next((c for c in node.elements() if c.tag == "span"), None)
    return {"rent": "".join(span.pieces()).strip() if span is not None else None}, None


def _aggregator(root: h.Element) -> list[dict]:
    tab = root.find(lambda e: e.get("data-tab-content-id") == "all")
    if tab is None:
        return []
    out, seen = [], set()
    for grid in tab.find_all(h.by_class("hasUnitGrid")):
        for item in grid.find_all(lambda e: e.tag == "li" and "unitContainer" in e.classes()):
            if id(item) in seen:
                continue
            seen.add(id(item))
            size_box = item.find(lambda e: e.tag == "div" and "sqftColumn" in e.classes())
            size_spans = size_box.find_all(h.by_tag("span")) if size_box is not None else []
            date_box = item.find(lambda e: e.tag == "span" and "dateAvailable" in e.classes())
            date_text = None
            if date_box is not None:
                kept = [c if isinstance(c, str) else "".join(c.pieces()) for c in date_box.children if isinstance(c, str) or c.tag != "span"]
                date_text = "".join(kept).strip()

            def attr(name: str, node=item) -> str | None:
                value = node.get(name)
                return value.strip() if value is not None else None

            out.append(
                {
                    "plan": attr("data-model"),
                    "unit": attr("data-unit"),
                    "rent": attr("data-maxrent"),
                    "bedrooms": attr("data-beds"),
                    "baths": attr("data-baths"),
                    "sq_ft": size_spans[1].text() if len(size_spans) > 1 else None,
                    "availability": date_text,
                }
            )
    return out


def extract_page(layout: str, kind: str, url: str, html: str | None) -> list[tuple[str, dict]]:
    """Records of one page copy: a list of (record type, fields), ending with its ``page`` record.

    A copy without html or without a closing ``</html>`` is not parsed; its ``page`` record
    carries ``no_html`` or ``truncated``.
    """
    if html is None:
        return [("page", {"error": "no_html"})]
    if USABLE_MARK not in html:
        return [("page", {"error": "truncated"})]
    try:
        root = h.parse(html)
        records: list[tuple[str, dict]] = []
        error = None
        if kind == "lease":
            if layout in LEASE_LAYOUTS:
                fields, error = _lease_terms(root)
                records.append(("terms", fields))
            elif layout == UNIT_LIST:
                fields, error = _flip_card(root)
                records.append(("flip", fields))
        elif kind in ("index", "plan"):
            if kind == "index" and layout in (HEADER_TABLE, HEADER_TABLE_LEASE):
                records = [("unit", r) for r in _header_table(root, layout, url)]
            elif kind == "index" and layout == UNIT_LIST:
                records = [("unit", r) for r in _unit_lists(root, url)]
            elif kind == "index" and layout == PLAN_SECTIONS:
                records = [("unit", r) for r in _plan_sections(root, url)]
            elif kind == "index" and layout in (PLAN_CARDS, PLAN_CARDS_CONTACT):
                records = [("card", r) for r in _plan_cards(root, layout, url)]
            elif kind == "plan" and layout in (PLAN_CARDS, PLAN_CARDS_CONTACT):
                records = [("unit", r) for r in _plan_page(root, url)]
            elif kind == "index" and layout == DIV_GRID:
                records = [("unit", r) for r in _div_grid(root)]
            elif kind == "index" and layout == PLAN_MODALS:
                records = [("unit", r) for r in _plan_modals(root, url)]
            elif kind == "index" and layout == AGGREGATOR_GRID:
                records = [("agg", r) for r in _aggregator(root)]
            if not records:
                error = "no_units"
        records.append(("page", {"error": error}))
        return records
    except Exception:  # one malformed page must not fail its task
        return [("page", {"error": "no_terms" if kind == "lease" else "no_units"})]


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        layouts = batch.column("layout").to_pylist()
        kinds = batch.column("kind").to_pylist()
        urls = batch.column("page_url").to_pylist()
        htmls = batch.column("html").to_pylist()
        take: list[int] = []
        types: list[str] = []
        positions: list[int | None] = []
        columns: dict[str, list] = {f: [] for f in FIELDS}
        for i, (layout, kind, url, html) in enumerate(zip(layouts, kinds, urls, htmls)):
            counters: dict[str, int] = {}
            for record, fields in extract_page(layout, kind, url, html):
                take.append(i)
                types.append(record)
                if record == "page":
                    positions.append(None)
                else:
                    positions.append(counters.get(record, 0))
                    counters[record] = counters.get(record, 0) + 1
                for f in FIELDS:
                    columns[f].append(fields.get(f))
        indices = pa.array(take, type=pa.int32())
        arrays = [batch.column(name).take(indices) for name in PASS_THROUGH]
        arrays += [pa.array(types, type=pa.string()), pa.array(positions, type=pa.int32())]
        arrays += [pa.array(columns[f], type=pa.string()) for f in FIELDS]
        names = PASS_THROUGH + ["record", "row_pos"] + FIELDS
        yield pa.RecordBatch.from_arrays(arrays, names=names)


# ---------------------------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------------------------


def route_pages(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Tag each page with its building, layout and enabled flag; pages of unknown sources drop out."""
    return pages.join(registry.select("source", "apartment", "layout", "enabled"), "source")


def usable(routed: DataFrame) -> DataFrame:
    """Usable page copies (html present and complete) with their length and content hash."""
    return with_copy_id(routed.where(F.col("html").isNotNull() & F.col("html").contains(USABLE_MARK)))


def with_copy_id(routed: DataFrame) -> DataFrame:
    """Add ``page_len`` and ``page_hash`` (null for unusable copies), which rank re-captured copies."""
    ok = F.col("html").isNotNull() & F.col("html").contains(USABLE_MARK)
    return routed.withColumn("page_len", F.when(ok, F.length("html"))).withColumn(
        "page_hash", F.when(ok, F.xxhash64("html"))
    )


def extract_records(routed: DataFrame) -> DataFrame:
    """All records of the usable pages, one copy per page.

    The Python pass is narrow (no shuffle); the copy choice is a window over the records of one
    page URL, whose size is bounded by the rows of a single page.
    """
    return choose_copies(page_records(routed))


def page_records(routed: DataFrame, include_unusable: bool = False) -> DataFrame:
    """Records of every page copy (re-captures not yet resolved).

    By default only usable copies are read. With ``include_unusable`` every copy goes through
    the pass, unusable ones as a single unparsed ``page`` record, so page errors can be reported
    from the same single read of the html.
    """
    ship_code()
    pages = usable(routed) if not include_unusable else with_copy_id(routed)
    pages = pages.select(*PASS_THROUGH[:5], "html", "page_len", "page_hash")
    return pages.mapInArrow(_extract_batches, RECORD_DDL)


def page_errors(records: DataFrame) -> DataFrame:
    """One row per page (source, run, URL, kind) that yields no data, with its reason.

    Works on the ``page`` records of :func:`page_records` with ``include_unusable``: a page
    without a usable copy is ``no_html`` when no copy has html, else ``truncated``; a page with
    a usable copy takes the reason of the copy that :func:`choose_copies` would keep.
    """
    pages = records.where(F.col("record") == "page")
    per_page = pages.groupBy("source", "retrieved", "page_url", "kind").agg(
        F.max(F.col("page_len").isNotNull()).alias("has_usable"),
        F.min(F.col("error") == F.lit("no_html")).alias("all_no_html"),
        F.max_by("error", F.struct("page_len", "page_hash")).alias("chosen_error"),
    )
    error = F.when(~F.col("has_usable"), F.when(F.col("all_no_html"), "no_html").otherwise("truncated")).otherwise(
        F.col("chosen_error")
    )
    return per_page.select("source", "retrieved", "page_url", "kind", error.alias("error")).where(
        F.col("error").isNotNull()
    )


def choose_copies(raw: DataFrame) -> DataFrame:
    """Keep the records of one copy per page: the longest html, ties broken by content hash."""
    copy = F.struct("page_len", "page_hash")
    chosen = F.max(F.when(F.col("record") == "page", copy)).over(Window.partitionBy(*PAGE_KEY))
    kept = raw.where(F.col("page_len").isNotNull()).withColumn("_chosen", chosen)
    kept = kept.where(copy == F.col("_chosen")).drop("_chosen")
    # Byte-identical re-captures tie on length and hash and yield identical records; keep one.
    # The window's partitioning by page key already clusters these rows, so this adds no shuffle.
    return kept.dropDuplicates(PAGE_KEY + ["kind", "record", "row_pos"])


def records_of(records: DataFrame, record: str, layouts: tuple[str, ...] | list[str], kinds: tuple[str, ...] = ("index",)) -> DataFrame:
    return records.where(
        (F.col("record") == record) & F.col("layout").isin(list(layouts)) & F.col("kind").isin(list(kinds))
    )


def link_prefix(url: Column) -> Column:
    """Scheme and host of an index URL followed by '/floorplans/'."""
    return F.concat(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1), F.lit("/floorplans/"))


def filter_plan_links(cards: DataFrame, registry: DataFrame) -> DataFrame:
    """Card links a site's ingest follows: own floor-plan pages (plan_cards) and no contact forms."""
    with_url = cards.join(registry.select("source", "url"), "source")
    keep = F.col("link").isNotNull() & (
        ((F.col("layout") == PLAN_CARDS) & F.col("link").contains(link_prefix(F.col("url"))))
        | ((F.col("layout") == PLAN_CARDS_CONTACT) & ~F.col("link").contains("ContactModal"))
    )
    return with_url.where(keep)


def follow_plan_links(kept_cards: DataFrame, plan_units: DataFrame) -> DataFrame:
    """(card, unit) pairs: units of the plan page each kept card links to within its run."""
    cards = kept_cards.select("source", "retrieved", F.col("row_pos").alias("card_pos"), F.col("link").alias("plan_page_url"))
    units = plan_units.withColumnRenamed("page_url", "plan_page_url")
    return cards.join(units, ["source", "retrieved", "plan_page_url"])


def attach_details(units: DataFrame, details: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Left-join each unit to the detail page its ``href`` names within the same run.

    Details are unique per page after copy resolution, so no unit is multiplied; a unit without
    a link or without a captured page keeps null detail fields.
    """
    picked = details.select(
        "source",
        "retrieved",
        F.col("page_url").alias("href"),
        *[F.col(src).alias(dst) for src, dst in fields.items()],
    )
    return units.join(picked, ["source", "retrieved", "href"], "left")
