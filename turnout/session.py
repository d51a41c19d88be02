"""Session settings and the shared work folder.

Jobs write intermediate tables (stream sinks, checkpoints, lineage cuts)
under the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that folder must be shared storage; a machine-local temporary
folder is only used when the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC clocks for all time bucketing, adaptive
# execution (partition coalescing and skew-join splitting), and JSON/variant
# parsing that keeps the last value of a key repeated inside one object.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the jobs depend on to an existing session and
    make sure a checkpoint folder is known (see ``work_root``)."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    work_root(spark)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "turnout", extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the job defaults.

    ``shuffle_partitions`` should be sized so that one shuffle partition
    fits comfortably in executor memory at the target data size; adaptive
    execution coalesces small ones at run time.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**SQL_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session is local, a private temporary folder is
    created and registered as the checkpoint folder; on a cluster an unset
    folder is an error, because executors could not share a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="turnout-"))
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    path = os.path.join(work_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh folder of the work folder and read back.  Loops use this to
    cut the lineage: a checkpoint would also keep the filters' constraints, which pile up
    until planning takes longer than the work."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
