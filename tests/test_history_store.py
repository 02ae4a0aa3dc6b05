"""Sinks: idempotent history appends, same-day CSV reruns and exact CSV round trips."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from rentwatch import schemas
from rentwatch.plans import analytics, listings
from rentwatch.sources import history_store as hs
from rentwatch.sources import sinks

T1 = dt.datetime(2024, 2, 1, 8, 0, 0)
T2 = dt.datetime(2024, 2, 1, 17, 0, 0)
T3 = dt.datetime(2024, 2, 2, 8, 0, 0)
ACCEPTED_DDL = (
    "source string, retrieved timestamp_ntz, page_url string, row_pos int, apartment string, plan string, unit string, "
    "bedrooms string, beds double, baths double, sqft double, rent double, available_date date"
)


def rows(spark, spec):
    data = [
        (src, t, "https://x.example/", pos, "Tower", "A1", unit, "1", 1.0, 1.0, 700.0, rent, t.date())
        for src, t, pos, unit, rent in spec
    ]
    return spark.createDataFrame(data, ACCEPTED_DDL)


def test_append_is_idempotent_and_ids_follow_lineage(spark, scratch):
    path = f"{scratch}/history"
    first = rows(spark, [("a", T1, 0, "0907", 2000.0), ("a", T1, 1, "0908", None), ("a", T1, 1, "0908", None)])
    added = hs.append_history(spark, first, path).collect()
    assert len(added) == 2 and len({r.id for r in added}) == 2
    assert hs.append_history(spark, first, path).count() == 0  # same input again adds nothing
    later = rows(spark, [("a", T3, 0, "0907", 2050.0), ("a", T1, 0, "0907", 2000.0)])
    again = hs.append_history(spark, later, path).collect()
    assert [(r.unit, r.retrieved) for r in again] == [("0907", T3)]
    stored = hs.read_stored_history(spark, path)
    assert stored.count() == 3
    assert {r.retrieved_date for r in stored.select("retrieved_date").collect()} == {T1.date(), T3.date()}
    # Earlier rows are unchanged and the id of a lineage key is stable.
    assert {r.id for r in added} <= {r.id for r in stored.collect()}


def test_append_job_matches_validated_raw_rows(spark, sf001, scratch):
    added = listings.append_history(spark, sf001, f"{scratch}/h", f"{scratch}/q")
    accepted, rejected = listings.accepted_and_rejected(spark, sf001)
    assert added.count() == accepted.count()
    quarantined = spark.read.parquet(f"{scratch}/q")
    assert quarantined.count() == rejected.count()
    raw_distinct = spark.read.parquet(f"{sf001}/raw_listings.parquet").distinct().count()
    assert added.count() + quarantined.count() <= raw_distinct
    assert listings.append_history(spark, sf001, f"{scratch}/h", f"{scratch}/q2").count() == 0


def test_daily_csv_keeps_last_run_and_rerun_replaces_only_that_day(spark, scratch):
    out = f"{scratch}/daily"
    batch = rows(spark, [("a", T1, 0, "0001", 1.0), ("a", T2, 0, "0002", 2.0), ("a", T3, 0, "0003", 3.0), ("b", T1, 0, "0004", 4.0)])
    back = hs.export_daily_csv(spark, batch, out).collect()
    assert sorted((r.source, r.unit) for r in back) == [("a", "0002"), ("a", "0003"), ("b", "0004")]
    rerun = rows(spark, [("a", dt.datetime(2024, 2, 1, 20, 0), 0, "0005", 5.0)])
    back = hs.export_daily_csv(spark, rerun, out).collect()
    assert sorted((r.source, r.retrieved_date, r.unit) for r in back) == [
        ("a", T1.date(), "0005"),
        ("a", T3.date(), "0003"),
        ("b", T1.date(), "0004"),
    ]
    assert all(isinstance(r.unit, str) and r.unit.startswith("000") for r in back)


def test_csv_folders_are_written_and_read_as_spark_does(spark, scratch, monkeypatch):
    # Made-up values: names with characters that folder names encode, and text that needs quoting.
    names = ["a b+c", "50%/#1", "x=y:[z]^{}'\"*?\\", "é%2F", "\t", "", None]
    texts = ['Tower, "North"\nWing', "", None, "\\N", "\\\\N", " x ", "#1"]
    day = dt.date(2024, 2, 1)
    data = [(i, text, name, day) for i, (text, name) in enumerate(zip(texts, names, strict=True))]
    data += [(9, "many", "é%2F", day), (10, "many", "é%2F", day)]
    rows = spark.createDataFrame(data, "n int, text string, source string, day date").repartition(1)
    by = ["source", "day"]
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 2)
    sinks.write_csv(rows, f"{scratch}/by spark", by)
    # The writer must not hand new folders to Spark's writer, which is slow for many.
    monkeypatch.setattr(sinks, "write_csv", None)
    sinks.write_csv_folders(rows, f"{scratch}/by tasks", by)

    def files(name):
        root = Path(scratch, name)
        found = [f for f in root.rglob("*") if f.is_file() and not f.name.endswith(".crc")]
        return sorted((str(f.parent.relative_to(root)), f.name == "_SUCCESS", f.read_bytes().count(b"\n")) for f in found)

    assert files("by tasks") == files("by spark")
    expected = sorted((n, text, source or None, day) for n, text, source, day in data)
    for name in ("by spark", "by tasks"):
        back = sinks.read_csv_folders(spark, f"{scratch}/{name}", rows.schema, by)
        assert back.schema == rows.schema
        assert sorted(tuple(r) for r in back.collect()) == expected


def test_history_csv_round_trip_with_awkward_text(spark, scratch):
    # Made-up rows whose text needs quoting, plus '' and null plans, NaN rent and leading zeros.
    data = [
        (1, 'Tower, "North"\nWing', "", "0907", "2  + Den", 1.5, 1.0, 700.0, float("nan"), dt.date(2024, 1, 2), T1),
        (2, "Tower", None, "0010", "Studio ", 0.0, 1.0, 0.0, 1500.5, dt.date(2024, 1, 3), T2),
    ]
    history = spark.createDataFrame(data, schemas.HISTORY).withColumn("rent", F.nanvl("rent", F.lit(None).cast("double")))
    back = sorted(hs.export_history_csv(spark, history, f"{scratch}/dump").collect())
    assert back == sorted(history.collect())


def test_export_history_job_equals_scan(spark, odd_dir, scratch):
    dump = analytics.export_history_csv(spark, odd_dir, f"{scratch}/dump")
    scan = analytics.scan_history(spark, odd_dir).drop("retrieved_date")
    assert dump.exceptAll(scan).count() == 0 and scan.exceptAll(dump).count() == 0


def test_create_history_makes_an_empty_typed_table_and_refuses_to_replace(spark, scratch):
    import pytest

    path = f"{scratch}/new_history"
    created = hs.create_history(spark, path)
    assert created.count() == 0
    assert [(f.name, f.dataType) for f in created.schema] == [(f.name, f.dataType) for f in hs.STORED_HISTORY]
    with pytest.raises(FileExistsError):
        hs.create_history(spark, path)
    added = hs.append_history(spark, rows(spark, [("a", T1, 0, "0907", 2000.0)]), path)
    assert added.count() == 1


def test_spread_splits_only_oversized_folders_and_keeps_every_row(spark, scratch):
    # Folder "hot" holds 7 rows and is split into ceil(7 / 2) = 4 parts; "cold" stays one file.
    data = [("hot", i, 7) for i in range(7)] + [("cold", 100, 1)]
    df = spark.createDataFrame(data, "folder string, v int, folder_rows long")
    spread = hs.spread_over_folders(df, ["folder"], "folder_rows", 2)
    assert spread.columns == ["folder", "v"]
    assert sorted(spread.collect()) == sorted(df.drop("folder_rows").collect())
    out = f"{scratch}/spread"
    spread.write.partitionBy("folder").csv(out)
    files = {f: len(list((Path(out) / f"folder={f}").glob("*.csv"))) for f in ("hot", "cold")}
    assert files["cold"] == 1 and 1 < files["hot"] <= 4


def test_last_run_per_source_day_matches_brute_force(spark):
    batch = rows(spark, [("a", T1, 0, "0001", 1.0), ("a", T2, 0, "0002", 2.0), ("a", T2, 1, "0006", 2.0), ("b", T1, 0, "0004", 4.0)])
    got = sorted((r.source, r.unit) for r in hs.last_run_per_source_day(batch).collect())
    data = batch.collect()
    last = {}
    for r in data:
        key = (r.source, r.retrieved.date())
        last[key] = max(last.get(key, r.retrieved), r.retrieved)
    want = sorted((r.source, r.unit) for r in data if r.retrieved == last[(r.source, r.retrieved.date())])
    assert got == want == [("a", "0002"), ("a", "0006"), ("b", "0004")]


def test_day_spread_keeps_rows_without_a_day(spark):
    data = [(dt.date(2024, 2, 1), 1), (dt.date(2024, 2, 1), 2), (None, 3), (None, 3), (dt.date(2024, 2, 2), 4)]
    df = spark.createDataFrame(data, "retrieved_date date, v int")
    spread = hs.balanced_by_day(df)
    assert spread.columns == ["retrieved_date", "v"]
    assert sorted(spread.collect(), key=str) == sorted(df.collect(), key=str)


def test_colliding_ids_of_different_keys_are_not_skipped(spark):
    # Made-up rows given the same id by hand, as a hash collision would; key or content differ.
    data = [
        (7, "a", T1, "https://x.example/", 0, "h1", T1.date()),
        (7, "a", T1, "https://x.example/", 1, "h1", T1.date()),
        (7, "a", T1, "https://x.example/", 0, "h2", T1.date()),
    ]
    ddl = "id long, source string, retrieved timestamp_ntz, page_url string, row_pos int, raw_hash string, retrieved_date date"
    found, stored = spark.createDataFrame(data, ddl), spark.createDataFrame([data[0]], ddl)
    fresh = found.join(stored, hs.same_stored_row(found, stored), "left_anti")
    assert sorted((r.row_pos, r.raw_hash) for r in fresh.collect()) == [(0, "h2"), (1, "h1")]


def test_rows_that_differ_under_one_key_are_all_stored(spark, odd_dir, scratch):
    accepted, _ = listings.accepted_and_rejected(spark, odd_dir)
    keys = accepted.select(*hs.LINEAGE_KEY).distinct().count()
    added = listings.append_history(spark, odd_dir, f"{scratch}/h", f"{scratch}/q").count()
    assert added == accepted.count() > keys
    assert listings.append_history(spark, odd_dir, f"{scratch}/h", f"{scratch}/q2").count() == 0
