"""Cross-checks between jobs that must agree, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentwatch.plans import analytics, listings, pages


def test_pivot_cells_sum_to_building_counts(spark, odd_dir):
    pivot = analytics.building_beds_pivot(spark, odd_dir)
    total = sum(F.col(c) for c in pivot.columns if c.startswith("beds_"))
    counts = analytics.units_by_building(spark, odd_dir)
    joined = pivot.select("apartment", total.alias("total")).join(counts, "apartment", "full")
    assert joined.where(F.col("total") != F.col("n_units")).count() == 0
    assert joined.where(F.col("total").isNull() | F.col("n_units").isNull()).count() == 0


def test_valid_plus_rejected_is_input(spark, odd_dir):
    rejected = listings.validate_listings(spark, odd_dir).count()
    clean = listings.clean_listings(spark, odd_dir).count()
    accepted, _ = listings.accepted_and_rejected(spark, odd_dir)
    raw_known = spark.read.parquet(f"{odd_dir}/raw_listings.parquet").join(
        spark.read.parquet(f"{odd_dir}/sources.parquet").select("source"), "source"
    )
    assert clean == raw_known.count()
    distinct_rejected = listings.accepted_and_rejected(spark, odd_dir)[1].count()
    assert accepted.count() + distinct_rejected == raw_known.distinct().count()
    assert rejected >= distinct_rejected


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = analytics.listing_episodes(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = analytics.listing_episodes(spark, odd_dir).collect()
    assert sorted(a) == sorted(b)


def test_enrichment_keeps_unit_counts(spark, sf001):
    links = pages.extract_row_links(spark, sf001)
    enriched = pages.enrich_lease_terms(spark, sf001)
    lease_layout_units = links.join(
        spark.read.parquet(f"{sf001}/sources.parquet")
        .where(F.col("layout").isin("header_table_lease", "plan_sections", "plan_cards", "plan_cards_contact"))
        .select("source"),
        "source",
    )
    assert enriched.count() == lease_layout_units.count()
    assert enriched.select("source", "retrieved", "page_url", "row_pos").distinct().count() == enriched.count()


def test_snapshot_filter_reaches_the_parquet_scan(spark, sf001):
    plan = analytics.avg_rent_by_building_beds(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(retrieved), GreaterThanOrEqual(retrieved" in plan


def test_latest_runs_leave_the_history_unshuffled(spark, sf001):
    for job in (analytics.current_listings, analytics.latest_run_per_day):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
