"""Validation of canonical listing rows against the history's constraints.

A row the history would refuse is not allowed to lose the whole batch: it is set aside with every
reason that applies, and the other rows go on. ``strict`` mode instead fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.schemas import MAX_LENGTHS

REQUIRED = ["apartment", "unit", "bedrooms", "beds", "baths", "sqft", "available_date"]
LENGTH_CHECKED = ["apartment", "plan", "unit", "bedrooms"]
REASON_ORDER = (
    [f"missing_{c}" for c in REQUIRED] + ["bad_rent"] + [f"long_{c}" for c in LENGTH_CHECKED]
)


def with_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: the array of broken constraints, in a fixed order (empty when valid)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED]
    checks.append(F.when(~F.col("rent_ok"), F.lit("bad_rent")))
    checks += [
        F.when(F.char_length(c) > MAX_LENGTHS[c], F.lit(f"long_{c}")) for c in LENGTH_CHECKED
    ]
    return rows.withColumn("reasons", F.array_compact(F.array(*checks)))


def split_valid(rows: DataFrame, strict: bool = False, checked: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) from rows that carry ``rent_ok``; rejected rows keep ``reasons``.

    With ``strict`` the accepted side raises an error as soon as any rejected row is evaluated,
    so writing it fails the job instead of silently dropping rows. ``checked`` may supply rows
    that already carry ``reasons`` (for example a checkpoint of :func:`with_reasons`).
    """
    checked = with_reasons(rows) if checked is None else checked
    bad = F.size("reasons") > 0
    accepted = checked.where(~bad)
    if strict:
        message = F.concat(F.lit("rejected listing row: "), F.array_join("reasons", ","))
        accepted = checked.where(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return accepted.drop("reasons", "rent_ok"), checked.where(bad)


def quarantine_summary(rejected: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """Rejected rows per source and reason, with their share of the source's raw rows.

    ``raw_counts`` holds one row per source with ``n_raw``; it is an aggregate, so the join that
    attaches it is small.
    """
    per_reason = (
        rejected.select("source", F.explode("reasons").alias("reason"))
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return per_reason.join(raw_counts, "source").select(
        "source", "reason", "n_rows", (F.col("n_rows") / F.col("n_raw")).alias("share")
    )
