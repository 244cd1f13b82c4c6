"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "orbitguard") -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    It is ``spark.checkpoint.dir`` when the cluster names one.  Only a local
    session without that setting gets a fresh folder of its own, which is then
    recorded in the session so every job of the run shares it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="orbitguard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new run folder and return the written table.

    A table that several passes read is computed once this way.  Unlike cached
    data, no other run can match it by its plan, so a later run over the same
    landing folder sees what has landed since.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return os.path.join(work_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")
