"""From raw documents to tokens: quality, exact and near copies, source weights, BPE.

STAGES lists the steps in order. Each takes the session, the documents that the step before kept
and the folder of tables, and returns a DataFrame; all but the last return the columns of
``documents``. run() applies them, storing every result before the next step reads it, so a lost
executor never costs more than the step it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import run_dir
from rentwatch.llm import bpe
from rentwatch.llm.columns import read_table
from rentwatch.llm.exact_dedup import drop_exact_duplicates
from rentwatch.llm.jobs import RANK_FILE
from rentwatch.llm.mixing import repeat_documents
from rentwatch.llm.near_dedup import drop_near_duplicates
from rentwatch.llm.quality import drop_low_quality, trusted_documents


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the text rules and score like trusted ones."""
    return drop_low_quality(docs, trusted_documents(read_table(spark, tables_dir, "labels")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each class of similar texts."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return repeat_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as packed BPE token ids, with the bytes that these decode to checked by digest."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = docs.select("doc_id", "lang", "source", bpe.encode_and_decode(F.col("text"), ranks).alias("tokens"))
    return tokens.select(
        "doc_id",
        "lang",
        "source",
        F.floor(F.octet_length("tokens.ids") / 4).alias("n_tokens"),
        "tokens.ids",
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("source mixing", mix_by_source),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
