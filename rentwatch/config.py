"""Session-level settings shared by the jobs: the shared work folder and session defaults."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage, and a session without it is an error. Only
    a local session gets a fresh local folder, registered as its checkpoint folder.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"Set {CHECKPOINT_KEY} to a folder that the driver and all executors share.")
        value = tempfile.mkdtemp(prefix="rentwatch-")
        # A running session may refuse to change this core setting; the folder is then known
        # through the SparkContext's checkpoint folder, which later calls read back.
        try:
            spark.conf.set(CHECKPOINT_KEY, value)
        except Exception:
            pass
        spark.sparkContext.setCheckpointDir(value)
        value = spark.sparkContext.getCheckpointDir() or value
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/rentwatch/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; returns it."""
    folder = shared_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass
    return folder


def local_session(app: str = "rentwatch", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: AQE on, UI off, UTC session time zone."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def ship_code() -> None:
    """Send this package's code along with the Python functions Spark runs on executors.

    Executors then need no installed copy of the package (the equivalent of ``--py-files``);
    on a cluster where it is installed this only makes task closures slightly larger.
    """
    import sys

    from pyspark import cloudpickle

    package = sys.modules[__package__ or "rentwatch"]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where one expensive result (such as the records of the Python page pass) feeds several
    branches of a plan; each branch then reads the checkpoint instead of recomputing it, and a
    lost executor costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written as a table under the shared folder and read back.

    The planner knows the size of a stored table, so it can broadcast a small one where it would
    shuffle both sides of a join with the same result computed in place.
    """
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Target bytes of one shuffle partition or input split; AQE coalesces below and splits skew above.
PARTITION_BYTES = 256 * 1024 * 1024
# Rows per Arrow batch handed to the Python page pass: pages are large strings, so batches are
# kept small enough that a batch of the largest pages stays well inside executor memory.
PAGE_BATCH_ROWS = 500
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def cluster_settings(total_cores: int, largest_shuffle_bytes: int | None = None) -> dict[str, str]:
    """Spark settings for a cluster run of these jobs.

    ``spark.sql.shuffle.partitions`` starts at three tasks per core, or at one partition per
    ``PARTITION_BYTES`` of the largest expected shuffle when that is larger (a full-history
    backfill); adaptive execution then coalesces small partitions and splits skewed ones. Input
    splits are ``PARTITION_BYTES``. Broadcast joins stay capped by the threshold, so only sides
    whose measured size is small (the site registry, per-building maxima) are broadcast. Streams keep
    their state in RocksDB, outside the heap.
    """
    partitions = total_cores * 3
    if largest_shuffle_bytes:
        partitions = max(partitions, -(-largest_shuffle_bytes // PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(PAGE_BATCH_ROWS),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    }
