"""Distributed row numbers against a brute-force numbering of the collected rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentwatch.operators.ranking import global_row_number


def test_row_numbers_follow_the_order_across_partitions(spark):
    # Many equal counts (ties broken by name), one null name and rows spread over 16 partitions.
    data = [(f"b{i:04d}", i % 7) for i in range(2000)] + [(None, 3)]
    df = spark.createDataFrame(data, "apartment string, n_units long").repartition(16)
    ranked = global_row_number(df, [F.desc("n_units"), F.asc("apartment")], "rank")
    assert ranked.columns == ["apartment", "n_units", "rank"]
    got = sorted((r["rank"], r.apartment, r.n_units) for r in ranked.collect())
    nulls_first = sorted(data, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
    want = [(i + 1, a, n) for i, (a, n) in enumerate(nulls_first)]
    assert got == want


def test_row_numbers_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "apartment string, n_units long")
    assert global_row_number(df, [F.asc("apartment")]).count() == 0
