"""Row numbers over a total order of a whole DataFrame, without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.config import materialize


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order``, which should be a total order of the rows.

    A window with no partition key would pull every row into one task. Instead the rows are
    range-partitioned and sorted by ``order`` (a distributed sort), each sorted partition numbers
    its own rows, and a partition's offset is the number of rows in the partitions before it.
    The offsets come from one count per partition, a table bounded by the partition count, so it
    is broadcast. The sorted rows, tagged with their partition, are checkpointed first so the
    numbering and the counts see the same partition assignment even if a stage is recomputed.
    """
    tagged = materialize(df.sort(*order).withColumn("_part", F.spark_partition_id()))
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
