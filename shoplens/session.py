"""Spark session settings and the shared working folder.

Jobs that write intermediate tables or checkpoints use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session (tests,
laptops) may fall back to a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC wall clock, adaptive execution and
#: ANSI arithmetic (overflow raises instead of wrapping).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shoplens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**SESSION_DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder shared by all executors.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a new folder is
    created and registered; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="shoplens-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A folder no earlier run has used, under ``root`` or the shared folder."""
    base = root or os.path.join(shared_dir(spark), "runs")
    return os.path.join(base, job, uuid.uuid4().hex)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder of the shared folder, and read back.

    Cuts the plan, fixes values that depend on how rows were dealt out, and
    survives the loss of executors. The folder stays for the results that read it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
