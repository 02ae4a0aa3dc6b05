"""Reproducible shuffle into shards: a Feistel permutation over global row numbers.

Rows get gapless numbers in an order that depends on their content alone, and a keyed permutation
of those numbers shuffles them. Shard and slot then follow from the permuted number by division,
so anyone who knows the row count and the key can compute where a row lies, and the shards' row
counts differ by one at most. Built-in expressions only.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwatch.llm.columns import bind, text_or_empty

ROUNDS = 4
# Rows per numbering bucket; one task sorts a bucket of so many narrow rows.
BUCKET_ROWS = 1 << 20


def _sides(n_rows: int) -> tuple[int, int]:
    """Two factors whose product covers ``n_rows`` with fewer than one factor to spare."""
    left = max(1, math.isqrt(max(n_rows - 1, 0)) + 1)
    return left, max(1, -(-n_rows // left))


def _round(mixed: Callable, key: int, left: int, right: int) -> Callable[[Column], Column]:
    """One round: a half moves by a hash of the other half, the two taking turns."""

    def move(s: Column) -> Column:
        if key % 2:
            return F.struct(s["a"].alias("a"), F.pmod(s["b"] + mixed(s["a"], key, right), F.lit(right)).alias("b"))
        return F.struct(F.pmod(s["a"] + mixed(s["b"], key, left), F.lit(left)).alias("a"), s["b"].alias("b"))

    return move


def _permuted(number: Column, sides: tuple[int, int], seed: int) -> Column:
    """One pass of the network: a permutation of 0 .. left * right - 1."""
    left, right = sides

    def mixed(half: Column, key: int, size: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(key), half), F.lit(size))

    a, b = F.floor(number / F.lit(right)).cast("bigint"), F.pmod(number, F.lit(right)).cast("bigint")
    state = F.struct(a.alias("a"), b.alias("b"))
    for key in range(ROUNDS):
        state = bind(state, _round(mixed, key, left, right))
    return bind(state, lambda s: s["a"] * F.lit(right) + s["b"])


def permute(df: DataFrame, column: str, n_rows: int, seed: int = 0) -> DataFrame:
    """``df`` with the numbers 0 .. ``n_rows`` - 1 in ``column`` permuted.

    The network permutes a range slightly larger than the row count, and a number that lands
    outside is sent through it again until it is inside (cycle walking). How many passes the
    longest such walk takes is found on the numbers outside, which are fewer than the square root
    of the row count.
    """
    sides = _sides(n_rows)
    size = sides[0] * sides[1]
    # Numbers still outside after each pass. Once their count stands still, those left walk in
    # circles that no row enters.
    walking = df.sparkSession.range(n_rows, size)
    passes, left, before = 0, size - n_rows, None
    while left and left != before:
        walking = walking.withColumn("id", _permuted(F.col("id"), sides, seed)).filter(F.col("id") >= n_rows)
        passes, left, before = passes + 1, walking.count(), left
    df = df.withColumn(column, _permuted(F.col(column), sides, seed))
    for _ in range(passes):
        again = F.when(F.col(column) >= n_rows, _permuted(F.col(column), sides, seed))
        df = df.withColumn(column, F.coalesce(again, F.col(column)))
    return df


def number_rows(df: DataFrame, order: list[str], name: str, n_rows: int) -> DataFrame:
    """``df`` with gapless numbers from 0 in ``name``, following a hash of the ``order`` columns.

    Rows fall into buckets by the remainder of the hash. Buckets are counted with map-side sums,
    the counts (one row per bucket, about a millionth of the rows) give each bucket its first
    number, and only rows of one bucket are sorted together.
    """
    buckets = max(1, -(-n_rows // BUCKET_ROWS) * 4)
    placed = df.withColumn("_place", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_place", F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        placed.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy("_bucket").orderBy("_place", *order)
    return (
        placed.withColumn("_at", F.row_number().over(within) - 1)
        .join(first, "_bucket")
        .withColumn(name, F.col("_first") + F.col("_at"))
        .drop("_place", "_bucket", "_first", "_at")
    )


def assign_shards(
    docs: DataFrame, shards: int = 16, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and slot of every row of ``docs``.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (``rows``: shard row counts differ by one at most), ``shard``, ``slot``
    (gapless from 0 within the shard) and ``grown_shard`` (always null under this law). A null text
    counts as empty. Rows that repeat identifier and text are told apart only by their slots. Other
    columns are ignored, and an empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    slim = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).cast("bigint").alias("text_crc32"),
    )
    n_rows = docs.count()
    numbered = number_rows(slim, ["doc_id", "text_crc32", "size"], "number", n_rows)
    shuffled = permute(numbered, "number", n_rows, seed)
    return shuffled.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        F.pmod("number", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("number") / shards).cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
