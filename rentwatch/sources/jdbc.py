"""The history in a relational database, read and appended over JDBC.

For sites that keep the history in a database table rather than in
Parquet. Reads are split into parallel range queries on ``id``; the
database returns ``retrieved`` as a zoned timestamp, so it is converted back to the wall-clock
value the history stores. Appends go through Spark's batched JDBC writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch import schemas
from rentwatch.sources.tables import clean_history


def read_history_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "availabilities",
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
    id_bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Scan a history table over JDBC, as :func:`read_history` returns it from Parquet.

    With ``id_bounds`` (lowest and highest id) the scan runs as ``num_partitions`` parallel
    range queries; without it, as one query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if id_bounds is not None:
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", str(id_bounds[0]))
            .option("upperBound", str(id_bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    typed = df.select(
        *[
            F.col(f.name).cast("timestamp_ntz").alias(f.name)
            if f.name == "retrieved"
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schemas.HISTORY.fields
        ]
    )
    return clean_history(typed)


def append_history_jdbc(
    history_rows: DataFrame,
    url: str,
    table: str = "availabilities",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append history rows (the history columns, ``id`` included) to a database table."""
    (
        history_rows.select(*schemas.HISTORY_COLUMNS)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )
