"""Column expressions and table readers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of anything but the six ASCII white-space characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables (one file or a folder of files each)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str | Column) -> Column:
    """A text column as string, null read as the empty text."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_identity(text: Column) -> list[Column]:
    """What identifies a text: SHA-256 digest, byte length and an unrelated 64-bit hash."""
    return [
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("second_hash"),
    ]


IDENTITY = ["digest", "n_bytes", "second_hash"]
