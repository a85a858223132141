"""Where jobs keep their durable intermediate state.

Jobs that write tables, model files or streaming checkpoints need a folder every executor can read.
That folder is the cluster's ``spark.checkpoint.dir`` (also used by ``DataFrame.checkpoint``).
It is read from the running session; only a local session without one gets a private scratch folder,
which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="velora-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of the job ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/velora/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the cluster's checkpoint folder, and read back.

    A lost executor then costs one read, not the steps before. The folder is left to whoever
    clears the checkpoint folder.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Reliable checkpoint of ``df`` in the checkpoint folder, computed once.

    Cuts the lineage (so later jobs and retries after executor loss read the saved files instead of
    recomputing the plan). The rows are kept in memory only while they are being written, because
    an eager checkpoint otherwise evaluates the plan twice.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def recommended_conf(cores: int) -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution with skew splitting, and shuffle
    partitions sized to the cluster rather than Spark's fixed default."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(8, cores * 2)),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }


def job_session(app_name: str) -> SparkSession:
    """Session used by the command-line entry points; settings already present are kept."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.getOrCreate()
    cores = spark.sparkContext.defaultParallelism
    for key, value in recommended_conf(cores).items():
        if key == "spark.ui.enabled":
            continue
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark
