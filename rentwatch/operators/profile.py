"""Column profile of a table: type, non-null count and row count per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, Spark type, non-null count, row count.

    One aggregation computes every count in a single scan; the per-column counts are then turned
    into rows with ``stack``. NaN counts as missing for floating-point columns.
    """
    fields = df.schema.fields
    counts = []
    for i, field in enumerate(fields):
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            col = F.when(~F.isnan(col), col)
        counts.append(F.count(col).alias(f"c{i}"))
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    pieces = ", ".join(
        f"{i + 1}, '{field.name}', '{field.dataType.simpleString()}', c{i}" for i, field in enumerate(fields)
    )
    stacked = totals.selectExpr(
        "n_rows", f"stack({len(fields)}, {pieces}) as (position, column_name, dtype, n_non_null)"
    )
    return stacked.select(
        F.col("position").cast("int"), "column_name", "dtype", F.col("n_non_null").cast("bigint"), "n_rows"
    )
