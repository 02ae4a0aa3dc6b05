"""Exact de-duplication by a tree merge of sorted digest runs, in built-in expressions only.

Every input partition first reduces its own rows to a sorted run: one entry per distinct text,
with the identifier that stays and the number of rows seen. Runs are then merged in binomial rounds,
neighbouring runs into one at each level, until one run is left for every slice of the digest space. Each level keeps one entry per text and run, so a text copied into a third of
all rows costs one entry per run and never gathers in one task. Slices stay spread over the
cluster at every level, the last included.

An entry is verified by three values at once: the SHA-256 digest, the byte length and an unrelated
64-bit hash of the text. Rows merge only where all three agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import IDENTITY, text_identity, text_or_empty


def merge_runs(digests: DataFrame, keep: str = "largest", levels: int = 5, fan_in: int = 2) -> DataFrame:
    """One row per distinct text of ``digests`` (``doc_id`` and the identity columns).

    Returns the identity columns, ``keep_id`` (the largest or smallest non-null ``doc_id``) and
    ``group_size``. Input partitions form ``fan_in ** levels`` runs, merged ``fan_in`` at a time.
    The identifier is compared as a struct, which Spark aggregates by sorting: every run is in
    digest order, and merging reads neighbouring entries.
    """
    best = {"largest": F.max, "smallest": F.min}[keep]
    entry = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id"))
    runs = (
        digests.withColumn("run", F.pmod(F.spark_partition_id(), F.lit(fan_in**levels)))
        .groupBy("run", *IDENTITY)
        .agg(best(entry).alias("entry"), F.count(F.lit(1)).alias("group_size"))
    )
    for _ in range(levels):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *IDENTITY)
            .agg(best("entry").alias("entry"), F.sum("group_size").alias("group_size"))
        )
    return runs.select(*IDENTITY, F.col("entry.doc_id").alias("keep_id"), "group_size")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest"
) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text.

    Texts are equal when identical byte for byte; a null text counts as empty. Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256`` (lower-case hex). Rows without an identifier stay only where no row of their
    text has one. Rows that repeat both identifier and text are the same document and are all
    marked as kept; :func:`drop_exact_duplicates` leaves one of them. Other columns are ignored,
    and an empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    digests = docs.select(F.col(id_col).alias("doc_id"), *text_identity(text))
    return (
        digests.join(merge_runs(digests, keep), IDENTITY)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest"
) -> DataFrame:
    """``docs`` with one row left for each distinct text, all columns unchanged.

    The row that stays is the one :func:`exact_duplicates` names. Where several rows repeat both
    identifier and text, one of them stays. Columns of any name pass through.
    """
    identity = text_identity(text_or_empty(text_col))
    # As a struct, a missing identifier equals another missing one.
    number = F.struct(F.col(id_col).alias("doc_id")).alias("number")
    staying = merge_runs(docs.select(F.col(id_col).alias("doc_id"), *identity), keep)
    staying = staying.select(F.struct(F.col("keep_id").alias("doc_id")).alias("number"), *IDENTITY)
    rows = docs.select(F.struct("*").alias("row"), number, *identity)
    # Texts are dealt out by identifier and text, so copies do not meet, and each text moves once.
    key = ["number", *IDENTITY]
    return rows.join(staying, key).dropDuplicates(key).select("row.*")
