"""A standing history: daily updates, restatement, pages in parts and pages with sloppy markup."""

from __future__ import annotations

import csv
import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rentwatch.operators import html as h
from rentwatch.plans import pages
from rentwatch.sources import history_store as hs
from rentwatch.sources import sinks
from rentwatch.sources.sinks import read_csv, write_csv


def differing(a, b) -> int:
    b = b.select(*a.columns)
    return a.exceptAll(b).count() + b.exceptAll(a).count()


@pytest.fixture(scope="module")
def ingested(spark, odd_dir):
    return pages.ingest_all_sources(spark, odd_dir).cache()


def test_open_elements_end_where_the_next_begins():
    page = """<table><thead><tr><th>Unit<th>Rent<tbody><tr><td><p>1<p>2<td>$1<tr><td><ul><li>a<li>b<table><tr><td>x</table></ul><td>$2</table>
    <div><p>text<div>block</div></div>"""
    table = h.parse(page).find(h.by_tag("table"))
    headers, rows = h.table_rows(table)
    assert headers == ["Unit", "Rent"]
    assert [[c.text() for c in h.cells(r)] for r in rows] == [["12", "$1"], ["abx", "$2"]]
    assert [e.text() for e in table.find_all(h.by_tag("li"))] == ["a", "bx"]
    assert [e.text() for e in h.parse(page).find_all(h.by_tag("p"))] == ["1", "2", "text"]
    assert re.sub(r"\s", "", h.parse("<table><tr><th>A</th></tr><tbody><tr><th>B</th></tr></tbody></table>").text()) == "AB"


def test_quarantine_and_ids(spark, scratch):
    time = dt.datetime(2024, 1, 2, 3)
    ddl = "source string, retrieved timestamp_ntz, page_url string, row_pos int, reasons array<string>"
    rejected = spark.createDataFrame([("a", time, "u", 1, ["bad_rent"]), ("a", time, "u", None, ["long_unit"])], ddl)
    for _ in range(2):
        hs.write_quarantine(rejected, f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/q").count() == 2
    rows = spark.createDataFrame([("a", time, "u", 1, x) for x in ("h1", "h2", None)], ddl.replace("reasons array<string>", "raw_hash string"))
    ids = [r[0] for r in rows.select(hs.lineage_id()).collect()]
    assert len(set(ids)) == 3 and ids[2] == rows.drop("raw_hash").select(F.xxhash64(*hs.LINEAGE_KEY)).first()[0]


def test_csv_keeps_text_that_looks_like_a_missing_value(spark, scratch):
    rows = spark.createDataFrame([(t,) for t in (None, "", "\\N", "\\\\N", "\\\\\\N", "N", "\\", "a,\"b\"\n")], "text string")
    write_csv(rows, f"{scratch}/csv")
    assert differing(read_csv(spark, f"{scratch}/csv", rows.schema), rows) == 0


def test_long_csv_exports_are_cut_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 2)
    rows = spark.range(5).selectExpr("id", "concat('a\n', id) as text").coalesce(1)
    write_csv(rows, f"{scratch}/csv")
    assert len(list(Path(scratch, "csv").glob("part-*"))) == 3
    assert differing(read_csv(spark, f"{scratch}/csv", rows.schema), rows) == 0
