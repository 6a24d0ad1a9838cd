"""Session helpers: recommended settings and the shared folder jobs write scratch layers to."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins from runtime sizes
# (broadcasting a side only once it is measured to be small), splits skewed join partitions and
# coalesces small shuffle partitions; the session time zone is pinned so that timestamps print
# and parse in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints that no live DataFrame refers to are removed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Shuffle and scan partitions of a few hundred MB: adaptive execution coalesces the many
    # shuffle partitions a large cluster is configured with down to this size, and splits
    # skewed ones (for example a hot key's versions) into pieces of it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


# Batch command-line runs need no web UI or progress bar; ``conf`` can turn them back on.
BATCH_CONF = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}


def build_session(app_name: str = "lakeloom", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` and :data:`BATCH_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **BATCH_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when it is unset,
    as in a local test session, a fresh local folder is created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="run-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/lakeloom/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def job_description(spark: SparkSession, text: str):
    """Label the Spark jobs started inside the block (thread-local, so concurrent table runs
    keep their own labels in event logs)."""
    sc = spark.sparkContext
    previous = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(text)
    try:
        yield
    finally:
        sc.setJobDescription(previous)


@contextmanager
def shuffle_files_freed(spark: SparkSession):
    """Let Spark delete the shuffle files of each query run inside the block as soon as it ends, instead of
    whenever the driver next collects garbage. For queries whose result is written and read back."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous)
