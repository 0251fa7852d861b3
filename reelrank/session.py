"""Session set-up and the shared work folder.

Jobs that write (typed tables, list stores, models, stream checkpoints,
snapshots) put their output under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by every executor, so a
job that loses an executor can recompute or re-read what it wrote.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "reelrank",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces partitions at run time
    and splits skewed join partitions; the session zone is UTC so window
    bounds and parsed instants read the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # checkpoint files go when no frame refers to them any more
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without either gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelrank-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/reelrank/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several jobs (for example the split
    training frame shared by every model), so a lost executor re-reads the
    checkpoint instead of recomputing joins.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
