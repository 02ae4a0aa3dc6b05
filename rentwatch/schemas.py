"""Declared schemas of the stored tables and of the canonical listing record."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The observation history: one row per unit per run of its building.
HISTORY = StructType(
    [
        StructField("id", LongType(), False),
        StructField("apartment", StringType(), False),
        StructField("plan", StringType(), True),
        StructField("unit", StringType(), False),
        StructField("bedrooms", StringType(), False),
        StructField("beds", DoubleType(), False),
        StructField("baths", DoubleType(), False),
        StructField("sqft", DoubleType(), False),
        StructField("rent", DoubleType(), True),
        StructField("available_date", DateType(), False),
        StructField("retrieved", TimestampNTZType(), False),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# Column limits the history enforces (characters, counted as code points).
MAX_LENGTHS = {"apartment": 100, "plan": 50, "unit": 50, "bedrooms": 100}

SOURCES = StructType(
    [
        StructField("source", StringType(), False),
        StructField("apartment", StringType(), False),
        StructField("layout", StringType(), False),
        StructField("url", StringType(), False),
        StructField("enabled", BooleanType(), False),
    ]
)

PAGES = StructType(
    [
        StructField("source", StringType(), False),
        StructField("retrieved", TimestampNTZType(), False),
        StructField("kind", StringType(), False),
        StructField("page_url", StringType(), False),
        StructField("html", StringType(), True),
    ]
)

RAW_LISTINGS = StructType(
    [
        StructField("source", StringType(), False),
        StructField("retrieved", TimestampNTZType(), False),
        StructField("page_url", StringType(), False),
        StructField("row_pos", IntegerType(), False),
        StructField("unit", StringType(), True),
        StructField("plan", StringType(), True),
        StructField("bedrooms", StringType(), True),
        StructField("baths", StringType(), True),
        StructField("sq_ft", StringType(), True),
        StructField("rent", StringType(), True),
        StructField("availability", StringType(), True),
        StructField("href", StringType(), True),
    ]
)
RAW_TEXT_COLUMNS = ["unit", "plan", "bedrooms", "baths", "sq_ft", "rent", "availability", "href"]

# The canonical listing record produced by every site pipeline, with its lineage columns.
CANONICAL_COLUMNS = [
    "source",
    "retrieved",
    "page_url",
    "row_pos",
    "apartment",
    "plan",
    "unit",
    "bedrooms",
    "beds",
    "baths",
    "sqft",
    "rent",
    "available_date",
]
