"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

from rentwatch.config import PARTITION_BYTES, cluster_settings, run_dir, shared_dir


def test_cluster_settings_scale_with_cores_and_shuffle_size():
    small = cluster_settings(total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = cluster_settings(total_cores=8000, largest_shuffle_bytes=100 * 2**40)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_unset_checkpoint_folder_falls_back_to_a_registered_local_one(tmp_path):
    # A fresh session with no Spark defaults file: spark.checkpoint.dir is unset and a running
    # session refuses to set it, so the folder must be registered with the SparkContext instead.
    script = (
        "import sys\n"
        f"sys.path.insert(0, {str(Path(__file__).resolve().parent.parent)!r})\n"
        "from rentwatch.config import local_session, materialize, shared_dir\n"
        "spark = local_session(cores='2')\n"
        "folder = shared_dir(spark)\n"
        "assert folder and folder == shared_dir(spark), folder\n"
        "assert materialize(spark.range(5)).count() == 5\n"
        "print('ok')\n"
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and done.stdout.strip().endswith("ok"), done.stderr[-2000:]
