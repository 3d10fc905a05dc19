"""Session settings the jobs are designed for, and where they keep durable scratch data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. Adaptive execution coalesces the many small shuffle
# partitions of small tenants and splits skewed ones; the session time zone pins
# day boundaries (drift timeline, hourly health windows) to UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "driftwatch", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write versioned tables or streaming progress put them below this folder,
    which on a cluster must be shared storage that survives executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that write versioned outputs or streaming progress"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` below :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def ship_with_tasks(module_name: str) -> None:
    """Serialize functions of ``module_name`` by value when Spark sends them to Python
    workers, so executors need no installed copy of this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def materialize(df):
    """Store ``df`` once for a job that reads it several times.

    With a shared checkpoint folder (``spark.checkpoint.dir``) this is a reliable
    checkpoint, which also cuts the lineage: later stages plan and retry from stored
    data. Without one, the data is persisted (memory, spilling to disk) and recomputed
    from its lineage if an executor is lost.
    """
    from pyspark import StorageLevel

    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    return df.checkpoint(eager=True)
