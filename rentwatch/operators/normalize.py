"""Normalisation of raw listing text into the canonical ten-column record.

Each site family (its ``layout``) prints labels into its values differently. The rules below
state, per layout, which label tokens are removed from each field and how words such as
'Studio', 'Den' or 'Now' map to numbers and dates. They are applied as one CASE expression per
field over a DataFrame that carries a ``layout`` column, so a single projection normalises rows
of every site at once, entirely with built-in expressions.

Removals are literal and case-sensitive, applied in the listed order; Unicode white space is
then stripped from both ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.functions import mdy_date, remove_tokens, strip_ws, to_decimal
from rentwatch.functions.text import DECIMAL

HEADER_TABLE = "header_table"
HEADER_TABLE_LEASE = "header_table_lease"
UNIT_LIST = "unit_list"
PLAN_SECTIONS = "plan_sections"
PLAN_CARDS = "plan_cards"
PLAN_CARDS_CONTACT = "plan_cards_contact"
DIV_GRID = "div_grid"
PLAN_MODALS = "plan_modals"
AGGREGATOR_GRID = "aggregator_grid"

SITE_LAYOUTS = [
    HEADER_TABLE,
    HEADER_TABLE_LEASE,
    UNIT_LIST,
    PLAN_SECTIONS,
    PLAN_CARDS,
    PLAN_CARDS_CONTACT,
    DIV_GRID,
    PLAN_MODALS,
]
# Layouts whose rows the daily run appends to the history (plan_modals is left out on purpose:
# its sites are not part of the daily run).
DAILY_LAYOUTS = [HEADER_TABLE, HEADER_TABLE_LEASE, UNIT_LIST, PLAN_SECTIONS, PLAN_CARDS, PLAN_CARDS_CONTACT, DIV_GRID]

_PLAN_FAMILY = (PLAN_SECTIONS, PLAN_CARDS, PLAN_CARDS_CONTACT)
_TABLES = (HEADER_TABLE, HEADER_TABLE_LEASE)


def _per_layout(groups: dict[tuple[str, ...], list[str]]) -> dict[str, list[str]]:
    return {layout: tokens for layouts, tokens in groups.items() for layout in layouts}


# Label tokens removed from each raw field, per layout (layouts not listed remove nothing).
UNIT_TOKENS = _per_layout({_TABLES: ["Apt #:"], _PLAN_FAMILY: ["Apartment: #"], (DIV_GRID,): ["#"]})
PLAN_TOKENS = _per_layout({_TABLES: ["Floor Plan:"]})
BEDROOM_TOKENS = _per_layout(
    {_TABLES: ["Beds:", "Bed"], _PLAN_FAMILY: ["Bedroom", "s"], (DIV_GRID,): ["Bed", "s"], (PLAN_MODALS,): ["Bed"]}
)
BATH_TOKENS = _per_layout(
    {_TABLES: ["Baths:", "Bath"], _PLAN_FAMILY: ["Bathroom", "s"], (DIV_GRID,): ["Bath", "s"], (PLAN_MODALS,): ["Bath"]}
)
SQFT_TOKENS = _per_layout(
    {_TABLES: ["Size:", ",", "sf"], _PLAN_FAMILY: ["Sq. Ft.:", ","], (DIV_GRID,): ["SQ.Ft", ","], (PLAN_MODALS,): ["SF", ","]}
)
RENT_TOKENS = _per_layout(
    {
        _TABLES: ["Price:", "$", ","],
        (DIV_GRID,): ["$", "/mo", ","],
        (UNIT_LIST, PLAN_SECTIONS, PLAN_CARDS, PLAN_CARDS_CONTACT, PLAN_MODALS): ["$", ","],
    }
)
AVAILABILITY_TOKENS = _per_layout(
    {(HEADER_TABLE, HEADER_TABLE_LEASE, PLAN_SECTIONS, PLAN_CARDS): ["Available:"], (PLAN_MODALS,): ["Available ", "Available:"]}
)
# Layouts whose bedroom label keeps its surrounding white space.
UNSTRIPPED_BEDROOMS = {DIV_GRID}
# Words meaning "available now": the move-in date becomes the capture day.
NOW_WORDS = {HEADER_TABLE: "Now", UNIT_LIST: "Now", DIV_GRID: "IMMEDIATE"}
# How each layout recognises a studio (bed class 0), and which layouts map a den to 1.5 beds.
STUDIO_CONTAINS = {
    HEADER_TABLE: ["Studio", "Convertible"],
    HEADER_TABLE_LEASE: ["Studio", "Convertible"],
    PLAN_MODALS: ["Studio", "Convertible"],
    PLAN_SECTIONS: ["Studio"],
    DIV_GRID: ["Studio"],
}
STUDIO_EQUALS = {PLAN_CARDS: "Studio", PLAN_CARDS_CONTACT: "Studio", UNIT_LIST: "Studio"}
DEN_LAYOUTS = {HEADER_TABLE}


def by_layout(layout: Column, build: Callable[[str], Column | None], layouts=SITE_LAYOUTS) -> Column:
    """CASE layout WHEN l1 THEN build(l1) WHEN l2 ... END (null for other layouts)."""
    expr = None
    for name in layouts:
        value = build(name)
        if value is None:
            continue
        expr = F.when(layout == name, value) if expr is None else expr.when(layout == name, value)
    return expr if expr is not None else F.lit(None)


def _cleaned(col: Column, tokens: dict[str, list[str]], layout: str, strip: bool = True) -> Column:
    removed = remove_tokens(col, tokens.get(layout, []))
    return strip_ws(removed) if strip else removed


def room_token(plan: Column) -> Column:
    """Last space-separated token of a unit-list plan, without parentheses: 'Tier 4 (2BR/1.5BA)' -> '2BR/1.5BA'."""
    last = F.element_at(F.split(plan, " "), -1)
    return remove_tokens(last, ["(", ")"])


def split_rooms_columns(plan: Column) -> tuple[Column, Column]:
    """(bedrooms_label, baths_text): the room token before its first '/' and after its last '/'."""
    token = room_token(plan)
    return F.substring_index(token, "/", 1), F.substring_index(token, "/", -1)


def unit_expr(layout: Column) -> Column:
    return by_layout(layout, lambda name: _cleaned(F.col("unit"), UNIT_TOKENS, name))


def plan_expr(layout: Column) -> Column:
    return by_layout(layout, lambda name: _cleaned(F.col("plan"), PLAN_TOKENS, name))


def bedrooms_expr(layout: Column) -> Column:
    def build(name: str) -> Column:
        if name == UNIT_LIST:
            return strip_ws(split_rooms_columns(F.col("plan"))[0])
        return _cleaned(F.col("bedrooms"), BEDROOM_TOKENS, name, strip=name not in UNSTRIPPED_BEDROOMS)

    return by_layout(layout, build)


def beds_expr(layout: Column, bedrooms: Column) -> Column:
    """Numeric bed class from the cleaned bedroom label (last matching rule first)."""

    def build(name: str) -> Column:
        number_text = strip_ws(remove_tokens(bedrooms, ["BR"])) if name == UNIT_LIST else strip_ws(bedrooms)
        expr = None
        if name in DEN_LAYOUTS:
            expr = F.when(bedrooms.contains("Den"), F.lit(1.5))
        studio = None
        for word in STUDIO_CONTAINS.get(name, []):
            hit = bedrooms.contains(word)
            studio = hit if studio is None else studio | hit
        if name in STUDIO_EQUALS:
            studio = bedrooms == F.lit(STUDIO_EQUALS[name])
        if studio is not None:
            expr = F.when(studio, F.lit(0.0)) if expr is None else expr.when(studio, F.lit(0.0))
        number = to_decimal(number_text)
        return number if expr is None else expr.otherwise(number)

    return by_layout(layout, build)


def baths_expr(layout: Column) -> Column:
    def build(name: str) -> Column:
        if name == UNIT_LIST:
            text = strip_ws(remove_tokens(split_rooms_columns(F.col("plan"))[1], ["BA"]))
            return F.when(text == "Studio", F.lit(1.0)).otherwise(to_decimal(text))
        return to_decimal(_cleaned(F.col("baths"), BATH_TOKENS, name))

    return by_layout(layout, build)


def sqft_expr(layout: Column) -> Column:
    return by_layout(layout, lambda name: to_decimal(_cleaned(F.col("sq_ft"), SQFT_TOKENS, name)))


def rent_text_expr(layout: Column) -> Column:
    return by_layout(layout, lambda name: _cleaned(F.col("rent"), RENT_TOKENS, name))


def available_date_expr(layout: Column) -> Column:
    def build(name: str) -> Column:
        text = _cleaned(F.col("availability"), AVAILABILITY_TOKENS, name)
        parsed = mdy_date(text)
        if name in NOW_WORDS:
            return F.when(text.contains(NOW_WORDS[name]), F.to_date("retrieved")).otherwise(parsed)
        return parsed

    return by_layout(layout, build)


def clean_labels(raw: DataFrame) -> DataFrame:
    """Strip label text from unit and plan (input carries ``layout``)."""
    layout = F.col("layout")
    return raw.select("source", "retrieved", "row_pos", unit_expr(layout).alias("unit"), plan_expr(layout).alias("plan"))


def split_rooms(raw: DataFrame) -> DataFrame:
    bedrooms_label, baths_text = split_rooms_columns(F.col("plan"))
    return raw.select("source", "retrieved", "row_pos", "plan", bedrooms_label.alias("bedrooms_label"), baths_text.alias("baths_text"))


def normalize_beds(raw: DataFrame) -> DataFrame:
    layout = F.col("layout")
    return raw.withColumn("bedrooms", bedrooms_expr(layout)).select(
        "source", "retrieved", "row_pos", "bedrooms", beds_expr(layout, F.col("bedrooms")).alias("beds")
    )


def normalize_baths(raw: DataFrame) -> DataFrame:
    return raw.select("source", "retrieved", "row_pos", baths_expr(F.col("layout")).alias("baths"))


def normalize_sqft(raw: DataFrame) -> DataFrame:
    return raw.select("source", "retrieved", "row_pos", sqft_expr(F.col("layout")).alias("sqft"))


def normalize_rent(raw: DataFrame) -> DataFrame:
    text = rent_text_expr(F.col("layout"))
    return raw.withColumn("rent_text", text).select(
        "source",
        "retrieved",
        "row_pos",
        to_decimal(F.col("rent_text")).alias("rent"),
        (F.col("rent_text").isNull() | F.col("rent_text").rlike(DECIMAL)).alias("rent_ok"),
    )


def normalize_availability(raw: DataFrame) -> DataFrame:
    return raw.select("source", "retrieved", "row_pos", available_date_expr(F.col("layout")).alias("available_date"))


# What a canonical row keeps of its raw row when distinct raw rows must stay distinct.
TRACED = ("source", "retrieved", "page_url", "row_pos", "raw_hash")


def with_raw_hash(raw: DataFrame) -> DataFrame:
    """Add ``raw_hash``: SHA-256 over all columns of a raw row, nulls told apart from empty text."""
    return raw.withColumn("raw_hash", F.sha2(F.to_json(F.struct(*[F.col(c) for c in sorted(raw.columns)])), 256))


def canonical(raw: DataFrame, keep: tuple[str, ...] = ("source", "retrieved", "page_url", "row_pos")) -> DataFrame:
    """Every raw row as a canonical record plus ``rent_ok``; failed values are null, nothing dropped.

    ``raw`` carries the raw text columns, ``layout`` and ``apartment`` (from the source registry).
    """
    layout = F.col("layout")
    staged = raw.select(
        *keep,
        "layout",
        "apartment",
        plan_expr(layout).alias("plan_clean"),
        unit_expr(layout).alias("unit_clean"),
        bedrooms_expr(layout).alias("bedrooms_clean"),
        baths_expr(layout).alias("baths_num"),
        sqft_expr(layout).alias("sqft_num"),
        rent_text_expr(layout).alias("rent_text"),
        available_date_expr(layout).alias("available_date"),
    )
    return staged.select(
        *keep,
        "apartment",
        F.col("plan_clean").alias("plan"),
        F.col("unit_clean").alias("unit"),
        F.col("bedrooms_clean").alias("bedrooms"),
        beds_expr(layout, F.col("bedrooms_clean")).alias("beds"),
        F.col("baths_num").alias("baths"),
        F.col("sqft_num").alias("sqft"),
        to_decimal(F.col("rent_text")).alias("rent"),
        "available_date",
        (F.col("rent_text").isNull() | F.col("rent_text").rlike(DECIMAL)).alias("rent_ok"),
    )
