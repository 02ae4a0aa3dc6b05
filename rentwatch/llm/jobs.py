"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.config import run_dir
from rentwatch.llm import bpe
from rentwatch.llm.columns import read_table
from rentwatch.llm.exact_dedup import exact_duplicates
from rentwatch.llm.language import fit, identify_languages, training_texts
from rentwatch.llm.main_text import extract_pages
from rentwatch.llm.mixing import mix_sources
from rentwatch.llm.near_dedup import near_duplicates
from rentwatch.llm.personal_data import PLAIN_KINDS, find_personal_data, spans_text
from rentwatch.llm.quality import judge_quality, trusted_documents
from rentwatch.llm.sharding import assign_shards
from rentwatch.llm.url_rules import host_and_path, judge_urls
from rentwatch.llm.warc import plan_records, read_records, write_archives

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
HOST_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text (the largest identifier)."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text counts, score and verdict, trusted documents from ``labels``."""
    trusted = trusted_documents(read_table(spark, tables_dir, "labels"))
    judged = judge_quality(read_table(spark, tables_dir, "documents"), trusted)
    return judged.drop("n_bytes", "hash_a", "hash_b")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page URL judged by the listed host rules, then by rules mined from labelled pages.

    A page is bad if ``labels`` calls its document low in quality or toxic. The number that ends a
    page's URL path is that of its document.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", bad.alias("bad"))
    pages = read_table(spark, tables_dir, "pages")
    number = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d+)(\.html)?/?$", 1).try_cast("bigint")
    labelled = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "bad")
    return judge_urls(pages, labelled, HOST_RULES)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("source", "draw")


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to BPE token ids and decoded again, as counts and digests.

    The rank file is read from ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = read_table(spark, tables_dir, "documents")
    tokens = docs.select("doc_id", bpe.encode_and_decode(F.col("text"), ranks).alias("tokens"))
    return tokens.select(
        "doc_id",
        F.floor(F.octet_length("tokens.ids") / 4).alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    pages = read_table(spark, tables_dir, "pages")
    folder = run_dir(spark, "page_archives")
    index = write_archives(plan_records(pages), folder)
    kind = pages.schema["page_id"].dataType
    return read_records(index, folder).select(
        F.col("record_key").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "url",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in one of 16 shards by a reproducible shuffle."""
    return assign_shards(read_table(spark, tables_dir, "documents"), shards=16)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of similar texts and the document that stays for the class."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = extract_pages(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that a fifth of the documents never take part in.

    Documents whose CRC-32 of the identifier is divisible by five are held out, so the accuracy on
    them is that on unseen text.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))
    model = fit(training_texts(docs.filter(~held_out & F.col("doc_id").isNotNull())))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number and places of its personal data."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind.name) for kind in PLAIN_KINDS],
        F.sha2(spans_text(F.col("plain")), 256).alias("base_sha256"),
        spans_text(F.concat("plain", "judged")).alias("spans"),
    )
