"""Jobs over captured pages: routing, extraction, link following, enrichment and site ingest.

Every job reads ``page_snapshots`` and the source registry from ``tables_dir``. Pages are
filtered to the layouts and kinds a job needs before the Python page pass, and the HTML column
is dropped right after it, so joins and aggregations only move small extracted records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import materialize, run_dir
from rentwatch.operators import extract as ex
from rentwatch.operators import normalize as nz
from rentwatch.operators import validate as va
from rentwatch.schemas import CANONICAL_COLUMNS
from rentwatch.sources import history_store as hs
from rentwatch.sources.sinks import write_csv
from rentwatch.sources.tables import read_pages, read_sources

KEY = ["source", "retrieved", "page_url", "row_pos"]
TABLE_LAYOUTS = (nz.HEADER_TABLE, nz.HEADER_TABLE_LEASE)
CARD_LAYOUTS = (nz.PLAN_CARDS, nz.PLAN_CARDS_CONTACT)
LINK_LAYOUTS = (nz.HEADER_TABLE_LEASE, nz.PLAN_SECTIONS, nz.PLAN_CARDS, nz.PLAN_CARDS_CONTACT)


def _routed(spark: SparkSession, tables_dir: str, layouts=None, kinds=None, enabled_only: bool = False) -> DataFrame:
    registry = read_sources(spark, tables_dir)
    if layouts is not None:
        registry = registry.where(F.col("layout").isin(list(layouts)))
    if enabled_only:
        registry = registry.where(F.col("enabled"))
    pages = read_pages(spark, tables_dir)
    if kinds is not None:
        pages = pages.where(F.col("kind").isin(list(kinds)))
    return ex.route_pages(pages, registry)


def _records(spark: SparkSession, tables_dir: str, layouts, kinds) -> DataFrame:
    return ex.extract_records(_routed(spark, tables_dir, layouts, kinds))


def route_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured page with its building, layout and enabled flag (html left out)."""
    return _routed(spark, tables_dir).select("source", "retrieved", "kind", "page_url", "apartment", "layout", "enabled")


def page_extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that cannot yield data, one reason each: no_html, truncated, no_units or no_terms.

    Every copy of every page goes through one page pass (unusable copies unparsed), and the
    reasons are aggregated from its small per-copy records, so the html is read once.
    """
    return ex.page_errors(ex.page_records(_routed(spark, tables_dir), include_unusable=True))


def extract_html_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ex.records_of(_records(spark, tables_dir, TABLE_LAYOUTS, ["index"]), "unit", TABLE_LAYOUTS)
    return recs.select(
        *KEY,
        F.col("unit").alias("apt_no"),
        "plan",
        F.col("bedrooms").alias("beds"),
        "baths",
        F.col("sq_ft").alias("size"),
        F.col("rent").alias("starting_at"),
        F.col("availability").alias("available"),
    )


def _row_link_units(records: DataFrame) -> DataFrame:
    units = F.col("record") == "unit"
    where = units & (
        ((F.col("layout") == nz.HEADER_TABLE_LEASE) & (F.col("kind") == "index"))
        | (F.col("layout").isin(list(CARD_LAYOUTS)) & (F.col("kind") == "plan"))
        | (F.col("layout").isin([nz.PLAN_SECTIONS, nz.PLAN_MODALS]) & (F.col("kind") == "index"))
    )
    return records.where(where)


def extract_row_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    layouts = (nz.HEADER_TABLE_LEASE, nz.PLAN_CARDS, nz.PLAN_CARDS_CONTACT, nz.PLAN_SECTIONS, nz.PLAN_MODALS)
    records = _records(spark, tables_dir, layouts, ["index", "plan"])
    return _row_link_units(records).select(*KEY, "href")


def extract_unit_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ex.records_of(_records(spark, tables_dir, [nz.UNIT_LIST], ["index"]), "unit", [nz.UNIT_LIST])
    return recs.select(*KEY, "plan", "unit", "sq_ft", F.col("rent").alias("rent_range"), "availability", "href")


def extract_plan_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ex.records_of(_records(spark, tables_dir, [nz.PLAN_SECTIONS], ["index"]), "unit", [nz.PLAN_SECTIONS])
    return recs.select(*KEY, "plan", "bedrooms", "baths", F.col("unit").alias("apartment"), "sq_ft", "rent", "href")


def _cards(records: DataFrame) -> DataFrame:
    return ex.records_of(records, "card", CARD_LAYOUTS)


def extract_plan_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = _cards(_records(spark, tables_dir, CARD_LAYOUTS, ["index"]))
    return cards.select(*KEY, "plan", "bedrooms", "baths", "sq_ft", "link")


def _plan_units(records: DataFrame) -> DataFrame:
    return ex.records_of(records, "unit", CARD_LAYOUTS, ("plan",)).select(
        *KEY,
        "plan",
        "bedrooms",
        "baths",
        F.col("unit").alias("apartment"),
        "sq_ft",
        "rent",
        F.col("availability").alias("date_available"),
        "href",
    )


def extract_plan_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan_units(_records(spark, tables_dir, CARD_LAYOUTS, ["plan"]))


def extract_div_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ex.records_of(_records(spark, tables_dir, [nz.DIV_GRID], ["index"]), "unit", [nz.DIV_GRID])
    return recs.select(
        *KEY, "unit", "rooms", F.col("sq_ft").alias("size"), F.col("rent").alias("min_rent"), "availability"
    )


def extract_plan_modals(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ex.records_of(_records(spark, tables_dir, [nz.PLAN_MODALS], ["index"]), "unit", [nz.PLAN_MODALS])
    return recs.select(
        *KEY,
        "plan",
        "bedrooms",
        "baths",
        F.col("sq_ft").alias("sqft"),
        "unit",
        "rent",
        F.col("availability").alias("available"),
        "href",
    )


def extract_lease_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ex.records_of(_records(spark, tables_dir, ex.LEASE_LAYOUTS, ["lease"]), "terms", ex.LEASE_LAYOUTS, ("lease",))
    return recs.select("source", "retrieved", "page_url", "availability", "rent")


def extract_flipcard_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = ex.records_of(_records(spark, tables_dir, [nz.UNIT_LIST], ["lease"]), "flip", [nz.UNIT_LIST], ("lease",))
    return recs.select("source", "retrieved", "page_url", "rent")


def _kept_cards(spark: SparkSession, tables_dir: str, records: DataFrame) -> DataFrame:
    return ex.filter_plan_links(_cards(records), read_sources(spark, tables_dir))


def filter_plan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = _kept_cards(spark, tables_dir, _records(spark, tables_dir, CARD_LAYOUTS, ["index"]))
    return kept.select(*KEY, "link")


def follow_plan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = materialize(_records(spark, tables_dir, CARD_LAYOUTS, ["index", "plan"]))
    pairs = ex.follow_plan_links(_kept_cards(spark, tables_dir, records), _plan_units(records))
    return pairs.select(
        "source",
        "retrieved",
        "card_pos",
        "plan_page_url",
        "row_pos",
        "plan",
        "bedrooms",
        "baths",
        "apartment",
        "sq_ft",
        "rent",
        "date_available",
        "href",
    )


def _terms(records: DataFrame) -> DataFrame:
    return ex.records_of(records, "terms", ex.LEASE_LAYOUTS, ("lease",))


def enrich_lease_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = materialize(_records(spark, tables_dir, LINK_LAYOUTS, ["index", "plan", "lease"]))
    units = _row_link_units(records).where(F.col("layout").isin(list(LINK_LAYOUTS))).select(*KEY, "href")
    enriched = ex.attach_details(units, _terms(records), {"availability": "lease_availability", "rent": "lease_rent"})
    return enriched.select(*KEY, "href", "lease_availability", "lease_rent")


def enrich_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    layouts = (nz.UNIT_LIST, nz.PLAN_MODALS)
    records = materialize(_records(spark, tables_dir, layouts, ["index", "lease"]))
    units = ex.records_of(records, "unit", layouts).select(*KEY, "href")
    details = records.where(
        ((F.col("record") == "flip") & (F.col("layout") == nz.UNIT_LIST))
        | ((F.col("record") == "terms") & (F.col("layout") == nz.PLAN_MODALS))
    )
    return ex.attach_details(units, details, {"rent": "detail_rent"}).select(*KEY, "href", "detail_rent")


# ---------------------------------------------------------------------------------------------
# Site ingest
# ---------------------------------------------------------------------------------------------

DETAIL_RENT_LAYOUTS = [nz.HEADER_TABLE_LEASE, nz.UNIT_LIST, nz.PLAN_SECTIONS, nz.PLAN_CARDS, nz.PLAN_CARDS_CONTACT, nz.PLAN_MODALS]
DETAIL_DATE_LAYOUTS = [nz.HEADER_TABLE_LEASE, nz.PLAN_SECTIONS, nz.PLAN_CARDS, nz.PLAN_CARDS_CONTACT]


def raw_units(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Raw listing rows (the shape of ``raw_listings``) from extracted records of any site layout.

    Plan-page units count only when a kept card of the same run links to their page; unit rows
    are joined to their detail page (lease terms or flip card) by link. Rent and move-in text
    come from the detail page on the layouts whose history takes them from there.
    """
    units = records.where(F.col("record") == "unit")
    kept_links = (
        ex.filter_plan_links(_cards(records), registry)
        .select("source", "retrieved", F.col("link").alias("page_url"))
        .distinct()
    )
    plan_units = units.where(F.col("kind") == "plan").join(kept_links, ["source", "retrieved", "page_url"], "left_semi")
    index_units = units.where(F.col("kind") == "index")
    details = records.where(F.col("record").isin("terms", "flip"))
    joined = ex.attach_details(
        index_units.unionByName(plan_units), details, {"rent": "detail_rent", "availability": "detail_availability"}
    )
    layout = F.col("layout")
    bedrooms_div, baths_div = F.split_part(F.col("rooms"), F.lit("/"), F.lit(1)), F.split_part(F.col("rooms"), F.lit("/"), F.lit(2))
    one_slash = F.size(F.split(F.col("rooms"), "/")) == 2
    return joined.select(
        "source",
        "retrieved",
        "page_url",
        "row_pos",
        "layout",
        "unit",
        F.when(layout == nz.DIV_GRID, F.lit("")).otherwise(F.col("plan")).alias("plan"),
        F.when(layout == nz.DIV_GRID, F.when(one_slash, bedrooms_div)).otherwise(F.col("bedrooms")).alias("bedrooms"),
        F.when(layout == nz.DIV_GRID, F.when(one_slash, baths_div)).otherwise(F.col("baths")).alias("baths"),
        "sq_ft",
        F.when(layout.isin(DETAIL_RENT_LAYOUTS), F.col("detail_rent")).otherwise(F.col("rent")).alias("rent"),
        F.when(layout.isin(DETAIL_DATE_LAYOUTS), F.col("detail_availability"))
        .otherwise(F.col("availability"))
        .alias("availability"),
        "href",
    )


def ingest(
    spark: SparkSession,
    routed: DataFrame,
    registry: DataFrame,
    out_dir: str | None = None,
    strict: bool = False,
    name: str = "ingest",
) -> DataFrame:
    """Pages of site sources to validated canonical rows, with every side output written.

    Returns the accepted rows; :func:`ingest_checked` says what is written.
    """
    return ingest_checked(spark, routed, registry, out_dir or run_dir(spark, name), strict)[0]


def checked_rows(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Canonical rows of the chosen page copies' records, each with the reasons to refuse it, computed once."""
    raw = raw_units(records, registry).join(registry.select("source", "apartment"), "source")
    return materialize(va.with_reasons(nz.canonical(raw)))


def ingest_checked(
    spark: SparkSession,
    routed: DataFrame,
    registry: DataFrame,
    out_dir: str,
    strict: bool = False,
    taken: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of the pages, with every side output written.

    Writes under ``out_dir``: ``history`` (accepted rows appended, partitioned by capture day),
    ``quarantine`` (rejected rows with reasons), ``daily_csv`` (one CSV per source and day, a same-day
    rerun replacing it) and ``page_errors`` (pages that yield no data, with a reason). The records of
    the page pass are checkpointed once, so the html is read a single time for all outputs. ``taken``
    lists ids that new history rows must not use.
    """
    all_records = materialize(ex.page_records(routed, include_unusable=True))
    # Validate once; the quarantine, history and CSV writes all read the checkpointed rows.
    checked = checked_rows(ex.choose_copies(all_records), registry)
    accepted, rejected = va.split_valid(checked, strict=strict, checked=checked)
    accepted = accepted.select(*CANONICAL_COLUMNS)

    hs.write_quarantine(rejected.select(*KEY, "reasons"), f"{out_dir}/quarantine")
    hs.append_history(spark, accepted, f"{out_dir}/history", taken)
    hs.export_daily_csv(spark, accepted, f"{out_dir}/daily_csv")
    ex.page_errors(all_records).write.mode("append").parquet(f"{out_dir}/page_errors")
    return accepted, rejected


def _ingest_layouts(
    spark: SparkSession, tables_dir: str, layouts, out_dir: str | None, name: str, enabled_only: bool = False
) -> DataFrame:
    registry = read_sources(spark, tables_dir).where(F.col("layout").isin(list(layouts)))
    if enabled_only:
        registry = registry.where(F.col("enabled"))
    routed = ex.route_pages(read_pages(spark, tables_dir), registry)
    return ingest(spark, routed, registry, out_dir, name=name)


def ingest_header_table_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.HEADER_TABLE], out_dir, name="ingest_header_table_site")


def ingest_header_table_lease_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.HEADER_TABLE_LEASE], out_dir, name="ingest_header_table_lease_site")


def ingest_unit_list_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.UNIT_LIST], out_dir, name="ingest_unit_list_site")


def ingest_plan_sections_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.PLAN_SECTIONS], out_dir, name="ingest_plan_sections_site")


def ingest_plan_cards_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.PLAN_CARDS], out_dir, name="ingest_plan_cards_site")


def ingest_plan_cards_contact_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.PLAN_CARDS_CONTACT], out_dir, name="ingest_plan_cards_contact_site")


def ingest_div_grid_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.DIV_GRID], out_dir, name="ingest_div_grid_site")


def ingest_plan_modals_site(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _ingest_layouts(spark, tables_dir, [nz.PLAN_MODALS], out_dir, name="ingest_plan_modals_site")


def ingest_all_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily run: every enabled site source of the daily layouts, in one page pass.

    All layouts share one scan, one extraction and one set of joins; a source whose pages are
    all unusable simply contributes no rows (its pages appear in ``page_errors``). Calls that name the
    same ``out_dir`` add to one history there; without it each call starts a new one.
    """
    return _ingest_layouts(spark, tables_dir, nz.DAILY_LAYOUTS, out_dir, "ingest_all_sources", enabled_only=True)


def aggregator_units(records: DataFrame) -> DataFrame:
    return records.where(F.col("record") == "agg").select(
        "source",
        "retrieved",
        F.col("apartment").alias("name"),
        "row_pos",
        F.col("plan").alias("model"),
        F.col("unit").alias("unit_number"),
        F.col("rent").alias("price"),
        F.col("bedrooms").alias("beds"),
        "baths",
        "sq_ft",
        "availability",
    )


def aggregator_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aggregator listing pages to unit rows, written as one headed CSV per building.

    The aggregator's rows never enter the history (its price is a maximum rent and its building
    names differ from the sites'). Each building's folder is replaced on every run.
    """
    out_dir = out_dir or f"{run_dir(spark, 'aggregator_sweep')}/aggregator_csv"
    registry = read_sources(spark, tables_dir).where(F.col("layout") == nz.AGGREGATOR_GRID)
    pages = read_pages(spark, tables_dir).where(F.col("kind") == "index")
    records = materialize(ex.extract_records(ex.route_pages(pages, registry)))
    units = aggregator_units(records.join(registry.select("source", "apartment"), "source"))
    write_csv(hs.spread_over_folders(units, ["source"], None, hs.ROWS_PER_CSV_FILE), out_dir, partition_by=["source"])
    return units
