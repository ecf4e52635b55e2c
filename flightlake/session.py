"""Where a job keeps what it writes: a fresh folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Only a local-mode session without that setting gets a fresh folder of its
    own, which also becomes its checkpoint folder; on a cluster the setting is
    required, since a machine-local folder would not be seen by the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/flightlake/{job}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet into a new folder under the shared root and read it back.

    Cuts the lineage with a columnar table on shared storage, so a result that
    several later steps read is computed once and survives executor loss.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/stage"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
