"""The corpus pipeline on a few made-up documents with copies, nulls and clashing column names."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from rentwatch.llm import quality
from rentwatch.llm.bpe import read_ranks, read_tokens

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, node string, tokens string"


def write_tables(spark, folder: str, rows: list[tuple], labels: list[tuple]) -> str:
    documents = [(i, t, "en", s, len(t or ""), "r", "n", "t") for i, t, s in rows]
    spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(8)
    return [" ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randint(80, 200))) for _ in range(40)]


def test_one_text_of_each_group_is_encoded(spark, scratch, texts):
    rows = [(i, t, ["a", "b", None][i % 3]) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[0], "a") for i in range(30)] + [(100, texts[0], "a")]
    rows += [(200 + i, f"{texts[1]} end{i}", "b") for i in range(30)]
    rows += [(300, None, "a"), (301, "", None), (302, "too short", "b"), (303, "again and again " * 100, "b")]
    labels = [(i, 1, 0) for i in range(0, 40, 2)] + [(303, 0, 0), (None, 1, None)]
    tables = write_tables(spark, scratch, rows, labels)
    found = corpus_pipeline.run(spark, tables).collect()
    token = read_tokens(read_ranks(f"{os.environ['TOKENIZER_DIR']}/{corpus_pipeline.RANK_FILE}"))
    by_id = {i: t for i, t, _ in rows}
    groups = {i: 0 if t == texts[0] else 1 if t and t.startswith(texts[1]) else i for i, t, _ in rows}
    encoded = {r.doc_id: b"".join(token[i] for i in np.frombuffer(r.ids, "<u4").tolist()).decode() for r in found}
    assert all(text == by_id[number] for number, text in encoded.items())
    # Mixing may repeat a document or leave it out, but no two of one group remain.
    assert len({groups[number] for number in encoded}) == len(encoded) > 20
    assert not encoded.keys() & {300, 301, 302, 303}


def test_stages_keep_the_columns_and_every_clean_document(spark, scratch, texts):
    tables = write_tables(spark, scratch, [(i, t, "a") for i, t in enumerate(texts)], [(0, 1, 0)])
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, documents, tables)
        assert left.columns == documents.columns and left.count() == len(texts)
    assert corpus_pipeline.STAGES[3][1](spark, documents, tables).columns == documents.columns


def test_no_documents(spark, scratch):
    assert corpus_pipeline.run(spark, write_tables(spark, scratch, [], [])).collect() == []


def test_trusted_sample_is_bounded_by_words_and_repeatable(spark, texts, monkeypatch):
    monkeypatch.setattr(quality, "TARGET_WORDS", 1000)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    target = documents.select("doc_id")
    weights = [
        sorted(tuple(r) for r in quality.ngram_weights(documents.repartition(n), target.repartition(n))[0].collect()) for n in (2, 7)
    ]
    assert weights[0] == weights[1] and len(weights[0]) > 1000
