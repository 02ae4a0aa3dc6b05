"""Jobs over extracted raw listing rows: normalisation, validation, history appends and exports.

Each job reads ``raw_listings`` and the source registry from ``tables_dir``. The registry is a
small table (one row per site); joining it on ``source`` lets the planner broadcast it when its
measured size is under the broadcast threshold and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import materialize, run_dir
from rentwatch.operators import normalize as nz
from rentwatch.operators import validate as va
from rentwatch.sources import history_store as hs
from rentwatch.sources.tables import read_raw_listings, read_sources


def raw_with_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listing rows tagged with their source's layout and building; unknown sources dropped."""
    registry = read_sources(spark, tables_dir).select("source", "layout", "apartment")
    return read_raw_listings(spark, tables_dir).join(registry, "source")


def clean_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.clean_labels(raw_with_layout(spark, tables_dir))


def split_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_with_layout(spark, tables_dir).where(F.col("layout") == nz.UNIT_LIST)
    return nz.split_rooms(raw)


def normalize_beds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.normalize_beds(raw_with_layout(spark, tables_dir))


def normalize_baths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.normalize_baths(raw_with_layout(spark, tables_dir))


def normalize_sqft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.normalize_sqft(raw_with_layout(spark, tables_dir))


def normalize_rent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.normalize_rent(raw_with_layout(spark, tables_dir))


def normalize_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nz.normalize_availability(raw_with_layout(spark, tables_dir))


def _canonical(spark: SparkSession, tables_dir: str, distinct_raw: bool = False) -> DataFrame:
    raw = raw_with_layout(spark, tables_dir)
    if distinct_raw:
        return nz.canonical(nz.with_raw_hash(raw.dropDuplicates()), keep=nz.TRACED)
    return nz.canonical(raw)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row as a canonical record; failed values are null and nothing is dropped."""
    return _canonical(spark, tables_dir).drop("page_url", "rent_ok")


def validate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows with their reasons (accepted rows are the others)."""
    _, rejected = va.split_valid(_canonical(spark, tables_dir))
    return rejected.select("source", "retrieved", "row_pos", "reasons")


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejected = va.split_valid(_canonical(spark, tables_dir))
    raw_counts = read_raw_listings(spark, tables_dir).groupBy("source").agg(F.count(F.lit(1)).alias("n_raw"))
    return va.quarantine_summary(rejected, raw_counts)


def extraction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows per source, run and plan, with run, source and overall subtotals (ROLLUP)."""
    rolled = (
        read_raw_listings(spark, tables_dir)
        .rollup("source", "retrieved", "plan")
        .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_units"))
    )
    return rolled.select("source", "retrieved", "plan", F.bit_count("gid").cast("int").alias("level"), "n_units")


def accepted_and_rejected(spark: SparkSession, tables_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Validated canonical rows from distinct raw rows: (accepted with lineage, rejected with reasons)."""
    return va.split_valid(_canonical(spark, tables_dir, distinct_raw=True), strict=strict)


def checked_once(spark: SparkSession, tables_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) like :func:`accepted_and_rejected`, validated once and checkpointed.

    For jobs that read the validated rows in more than one branch (several writes, or an
    aggregate joined back): each branch reads the checkpoint instead of normalising again.
    """
    checked = materialize(va.with_reasons(_canonical(spark, tables_dir, distinct_raw=True)))
    return va.split_valid(checked, strict=strict, checked=checked)


def append_history(
    spark: SparkSession,
    tables_dir: str,
    history_path: str | None = None,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Append validated raw listing rows to the history; rejected rows go to the quarantine.

    Returns the rows this call added, read back from the history.
    """
    base = None
    if history_path is None or quarantine_path is None:
        base = run_dir(spark, "append_history")
    history_path = history_path or f"{base}/history"
    quarantine_path = quarantine_path or f"{base}/quarantine"
    # Validate once: both the quarantine and the history read the checkpointed rows.
    accepted, rejected = checked_once(spark, tables_dir, strict=strict)
    write_quarantine = rejected.select("source", "retrieved", "page_url", "row_pos", "reasons")
    hs.write_quarantine(write_quarantine, quarantine_path)
    return hs.append_history(spark, accepted, history_path)


def export_daily_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted listings as one headed CSV per source and capture day (last run of the day)."""
    out_dir = out_dir or f"{run_dir(spark, 'export_daily_csv')}/daily"
    # The last-run pick aggregates the rows and joins them back: two reads of the validated rows.
    accepted, _ = checked_once(spark, tables_dir)
    return hs.export_daily_csv(spark, accepted, out_dir)
