"""Scans of the stored tables, each with its declared schema.

Every reader takes the folder that holds the tables (``<name>.parquet`` beside each other) or a
direct path, so the same jobs run on a laptop copy or on the cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def with_retrieved_date(df: DataFrame) -> DataFrame:
    """Add the capture day: the calendar date of ``retrieved``."""
    return df.withColumn("retrieved_date", F.to_date("retrieved"))


def clean_history(df: DataFrame) -> DataFrame:
    """History as every analysis reads it: NaN rent is null, capture day added."""
    return with_retrieved_date(df.withColumn("rent", F.nanvl("rent", F.lit(None).cast("double"))))


def read_history(spark: SparkSession, tables_dir: str, name: str = "availabilities") -> DataFrame:
    """Scan the observation history with its declared types, NaN rent as null and ``retrieved_date``."""
    return clean_history(_read(spark, tables_dir, name, schemas.HISTORY))


def read_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of captured sites: one row per site key."""
    return _read(spark, tables_dir, "sources", schemas.SOURCES)


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured pages (one row per capture, re-captures included)."""
    return _read(spark, tables_dir, "page_snapshots", schemas.PAGES)


def read_raw_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows as extracted from the pages, before any cleaning."""
    return _read(spark, tables_dir, "raw_listings", schemas.RAW_LISTINGS)
