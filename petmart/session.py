"""Session helpers: a configured SparkSession and the shared work folders.

Jobs that cut lineage or store tables use the shared folder the cluster names
in ``spark.checkpoint.dir``. Only a local session (``local[...]`` master)
without that setting gets a fresh private temporary folder instead; on a
cluster the setting is required, since a machine-local folder would not be
visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_CONF = "petmart.work.dir"


def build_session(master: str = "local[*]", app: str = "petmart",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="petmart-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession) -> str:
    """Root folder for stored tables: ``petmart.work.dir`` or a folder beside the checkpoints.

    Both settings name a lasting folder, so one application finds the tables
    that an earlier one published. (The context's own checkpoint folder is a
    new one in each application.)
    """
    configured = spark.conf.get(WORK_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/petmart-work"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job; nothing else writes there."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
