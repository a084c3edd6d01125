"""Where jobs keep their output: the cluster's shared checkpoint folder.

Jobs that write tables (ingest, compaction, quarantine) put each run in a new
folder under the shared folder named by ``spark.checkpoint.dir``, so the
output survives the loss of any executor and is visible to every node.  The
setting is read from the session; it is never guessed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/keelson/{job}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the shared folder and read it back.

    Its lineage ends there, and Spark knows its size when it plans a join.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Session settings these jobs are planned for on a large cluster: adaptive
# execution sizes shuffle partitions from runtime statistics, splits skewed
# join partitions, and picks broadcast joins only for sides measured small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_recommended_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the recommended runtime settings that the session allows changing."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
