"""The history table and its exports: idempotent appends, quarantine and daily CSV files.

The history is Parquet partitioned by ``retrieved_date``. Appends are idempotent: each row's
``id`` is a 64-bit hash of its lineage key (source, retrieved, page_url, row_pos) and, where raw rows
were kept, of its raw content. Rows whose key and content are already stored in the same capture-day
partition are skipped. Only the partitions a batch touches are read for that check (dynamic
partition pruning on ``retrieved_date``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from rentwatch import schemas
from rentwatch.config import materialize, stored as stored_table
from rentwatch.sources.sinks import read_csv, read_csv_folders, write_csv, write_csv_folders

LINEAGE_KEY = ["source", "retrieved", "page_url", "row_pos"]
# A stored row is one raw row: its place, and a hash of its raw content where raw rows were kept.
ROW_IDENTITY = LINEAGE_KEY + ["raw_hash"]
# The stored table keeps each row's lineage (site, page, position) beside the history columns,
# so every observation can be traced to the page it came from.
STORED_HISTORY = StructType(
    schemas.HISTORY.fields
    + [
        StructField("source", StringType(), True),
        StructField("page_url", StringType(), True),
        StructField("row_pos", IntegerType(), True),
        StructField("raw_hash", StringType(), True),
        StructField("retrieved_date", DateType(), False),
    ]
)
STORED_COLUMNS = [f.name for f in STORED_HISTORY.fields]
HISTORY_WITH_DAY = schemas.HISTORY_COLUMNS + ["retrieved_date"]

DAILY_CSV = StructType(
    [
        StructField("row_pos", IntegerType(), True),
        StructField("apartment", StringType(), True),
        StructField("plan", StringType(), True),
        StructField("unit", StringType(), True),
        StructField("bedrooms", StringType(), True),
    ]
    + [f for f in schemas.HISTORY.fields if f.name in ("beds", "baths", "sqft", "rent", "available_date", "retrieved")]
    + [StructField("source", StringType(), True), StructField("retrieved_date", DateType(), True)]
)
DAILY_CSV_COLUMNS = [
    "source",
    "retrieved_date",
    "row_pos",
    "apartment",
    "plan",
    "unit",
    "bedrooms",
    "beds",
    "baths",
    "sqft",
    "rent",
    "available_date",
    "retrieved",
]


# Rows per file of one capture-day folder of the history or the quarantine.
ROWS_PER_DAY_FILE = 2_000_000


def balanced_by_day(rows: DataFrame) -> DataFrame:
    """Spread rows over the write tasks by capture day, so each day gets few, full files.

    Days are shared out over the shuffle partitions; a day of more than ``ROWS_PER_DAY_FILE``
    rows is split over several tasks and files instead of landing on one task.
    """
    return spread_over_folders(rows, ["retrieved_date"], None, ROWS_PER_DAY_FILE)


def lineage_id() -> F.Column:
    """Deterministic 64-bit row id from the lineage key and the raw content, if any."""
    return F.xxhash64(*[F.col(c) for c in ROW_IDENTITY])


def same_stored_row(rows: DataFrame, stored: DataFrame) -> F.Column:
    """Join condition: same capture day, lineage key and raw content (null-safe)."""
    condition = rows["retrieved_date"] == stored["retrieved_date"]
    for k in ROW_IDENTITY:
        condition = condition & rows[k].eqNullSafe(stored[k])
    return condition


def history_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table as stored (with its ``retrieved_date`` partition column)."""
    return spark.read.schema(STORED_HISTORY).parquet(path)


def append_history(spark: SparkSession, accepted: DataFrame, path: str, taken: DataFrame | None = None) -> DataFrame:
    """Append accepted canonical rows (with lineage columns) to the history at ``path``.

    Every distinct raw row is stored under its own id, also where several share a lineage key: a value
    lost in one copy of a row is no reason to drop either. ``raw_hash`` tells such rows apart; rows
    without it are told apart by their lineage key alone. Rows may bring their own ``id``. Appending the same rows again adds nothing.
    ``taken`` (``id``) lists ids in use elsewhere; a new row whose id is among them gets another one.

    Returns the rows this call added, read back from the history (history columns and
    ``retrieved_date``). The new rows are stored under the shared folder before the write, so the
    returned rows are exactly those written, and only their capture days are read.
    """
    if "raw_hash" not in accepted.columns:
        accepted = accepted.withColumn("raw_hash", F.lit(None).cast("string"))
    new_id = F.col("id") if "id" in accepted.columns else lineage_id()
    rows = accepted.withColumn("id", new_id).withColumn("retrieved_date", F.to_date("retrieved"))
    rows = rows.dropDuplicates(ROW_IDENTITY)
    if history_exists(spark, path):
        stored = read_stored_history(spark, path).select("retrieved_date", "id", *ROW_IDENTITY)
        days = accepted.select(F.to_date("retrieved").alias("retrieved_date")).distinct()
        touched = stored.join(days, "retrieved_date", "left_semi")
        rows = rows.join(touched, same_stored_row(rows, touched), "left_anti")
    added = stored_table(rows.select(*STORED_COLUMNS), "new_history_rows")
    if taken is not None:
        clashes = taken.select(F.col("id").alias("taken_id")).join(added.select(F.col("id").alias("taken_id")), "taken_id", "left_semi")
        clashes = stored_table(clashes.distinct(), "taken_ids")
        added = added.join(clashes, F.col("id") == F.col("taken_id"), "left")
        added = added.withColumn("id", F.when(F.col("taken_id").isNotNull(), F.xxhash64("id", F.lit(1))).otherwise(F.col("id")))
        added = added.select(*STORED_COLUMNS)
    balanced_by_day(added).write.mode("append").partitionBy("retrieved_date").parquet(path)
    # One value per calendar day: a short list that prunes the read-back to the days written.
    days = [r[0] for r in added.select("retrieved_date").distinct().collect()]
    stored = read_stored_history(spark, path).where(F.col("retrieved_date").isin(days))
    # Ids are short, so finding the rows by id moves far less than finding them by their full identity.
    return stored.select(*HISTORY_WITH_DAY).join(added.select("retrieved_date", "id"), ["retrieved_date", "id"], "left_semi").select(*HISTORY_WITH_DAY)


def create_history(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty history table at ``path``: typed columns, partitioned by capture day.

    Refuses when something already exists there; replacing a history is left to its owner.
    """
    if history_exists(spark, path):
        raise FileExistsError(f"a history already exists at {path}")
    empty = spark.createDataFrame([], STORED_HISTORY)
    empty.write.mode("errorifexists").partitionBy("retrieved_date").parquet(path)
    return read_stored_history(spark, path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Append rejected rows with their reasons, partitioned by capture day, for later inspection.

    A row already there for the same reasons is not added again.
    """
    spark = rejected.sparkSession
    rows = rejected.withColumn("retrieved_date", F.to_date("retrieved"))
    if history_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        stored = stored.join(rows.select("retrieved_date").distinct(), "retrieved_date", "left_semi")
        same = [rows[c].eqNullSafe(stored[c]) for c in ("retrieved_date", *LINEAGE_KEY, "reasons")]
        rows = materialize(rows.join(stored, same, "left_anti"))
    balanced_by_day(rows).write.mode("append").partitionBy("retrieved_date").parquet(path)


# Rows per file of one CSV export folder; a folder (a source and day, or a building) with more
# rows is split into several files written by several tasks, so no task writes a hot folder alone.
ROWS_PER_CSV_FILE = 1_000_000


def _last_runs(rows: DataFrame) -> DataFrame:
    """Rows of the last run per source and capture day, with that run's row count as ``run_rows``.

    The counts come from a partial (map-side) aggregation on (source, day, run); the per-day pick
    of the last run is a second aggregation over one row per run.
    """
    days = rows.withColumn("retrieved_date", F.to_date("retrieved"))
    runs = days.groupBy("source", "retrieved_date", "retrieved").agg(F.count(F.lit(1)).alias("run_rows"))
    latest = runs.groupBy("source", "retrieved_date").agg(
        F.max("retrieved").alias("retrieved"), F.max_by("run_rows", "retrieved").alias("run_rows")
    )
    return days.join(latest, ["source", "retrieved_date", "retrieved"])


def last_run_per_source_day(rows: DataFrame) -> DataFrame:
    """Keep, per source and capture day, only the rows of the last run (largest ``retrieved``)."""
    return _last_runs(rows).drop("run_rows")


def spread_over_folders(
    rows: DataFrame, folder_keys: list[str], folder_rows: str | None, rows_per_file: int
) -> DataFrame:
    """Hash-partition rows for a partitioned write so the write tasks share the output folders.

    Writing many small folders costs per file, not per byte, so the rows are spread over
    ``spark.sql.shuffle.partitions`` tasks by folder (an explicit count, which adaptive execution
    keeps instead of coalescing a few megabytes into one task). A folder of more than
    ``rows_per_file`` rows is split by a content hash into that many parts, each its own task
    and file, so a hot folder never lands on one task. The folder sizes come from the column
    ``folder_rows`` when the caller has them, else from a partial aggregation per folder (one
    row per folder) joined back null-safely, so rows with a null folder key are kept.
    """
    if folder_rows is None:
        folder_rows = "_folder_rows"
        counts = rows.groupBy(*folder_keys).agg(F.count(F.lit(1)).alias(folder_rows))
        # Stored, so that the planner sees how small the counts are and leaves the rows where they lie.
        counts = stored_table(counts.select(*[F.col(k).alias(f"_key_{k}") for k in folder_keys], folder_rows), "folder_rows")
        on = [rows[k].eqNullSafe(counts[f"_key_{k}"]) for k in folder_keys]
        rows = rows.join(counts, on).drop(*[f"_key_{k}" for k in folder_keys])
    parts = F.greatest(F.lit(1), F.ceil(F.col(folder_rows) / F.lit(rows_per_file)))
    values = [F.col(c) for c in rows.columns if c != folder_rows]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*values), parts))
    return spread.repartition(tasks, *folder_keys, "_part").drop("_part", folder_rows)


def export_daily_csv(spark: SparkSession, accepted: DataFrame, out_dir: str) -> DataFrame:
    """One headed CSV folder per source and capture day; a same-day rerun replaces that day's folder.

    Each folder holds the last run of that source and day, written as one file unless the run
    exceeds ``ROWS_PER_CSV_FILE`` rows; only the folders present in this batch are replaced. Returns the files read back with their declared schema.
    """
    daily = _last_runs(accepted).select(*DAILY_CSV_COLUMNS, "run_rows")
    out = spread_over_folders(daily, ["source", "retrieved_date"], "run_rows", ROWS_PER_CSV_FILE)
    write_csv_folders(out, out_dir, partition_by=["source", "retrieved_date"])
    return read_csv_folders(spark, out_dir, DAILY_CSV, ["source", "retrieved_date"]).select(*DAILY_CSV_COLUMNS)


def export_history_csv(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """Dump the whole history (id included) as headed CSV, replacing any earlier dump.

    A task starts a new file after a set number of rows. Quoted line breaks keep readers from splitting
    a file, so this is what lets many tasks read a long history back.
    """
    write_csv(history.select(*schemas.HISTORY_COLUMNS), out_dir)
    return read_csv(spark, out_dir, schemas.HISTORY)
