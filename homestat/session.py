"""Session helpers: a sensible local session and the shared work folder of a session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every homestat job expects: adaptive execution for runtime re-planning and
# skew splitting, UTC for reproducible date arithmetic, ANSI semantics kept on.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Skip capturing a Python call site for every Column built; plans here build many.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "homestat",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass ``master=None`` to keep the master chosen by ``spark-submit`` and
    size ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder this session names for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder set on its
    SparkContext), then falls back to the session's warehouse folder.  Never invents a
    machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared work folder."""
    return f"{shared_work_dir(spark)}/homestat-{job}-{uuid.uuid4().hex[:12]}"
