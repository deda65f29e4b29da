"""Session setup and the shared work folder.

Every job that writes (snapshots, partitioned tables, stream checkpoints) needs a
folder that all executors can reach. That folder is the cluster's
``spark.checkpoint.dir``; jobs read it from the session and never invent a
machine-local one, except on a ``local[...]`` master where nothing else exists.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "periodmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the loads rely on.

    UTC session zone (labels and timestamps carry no zone), adaptive execution for
    runtime re-planning and skew splitting, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a ``local[...]`` master with no folder configured, a fresh temporary folder
    is registered (the only case where a machine-local folder is shared by all
    tasks). On a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="periodmart-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def run_token() -> str:
    """A sortable, unique token: UTC time to the microsecond plus a random suffix."""
    now = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}{uuid.uuid4().hex[:8]}"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{run_token()}"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
