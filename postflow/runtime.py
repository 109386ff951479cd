"""Session-level helpers: where jobs keep their intermediate output.

Jobs that write files (sinks, stream checkpoints, staged tables) put them
under the folder the session names in ``spark.checkpoint.dir``. On a cluster
that folder is shared storage (HDFS, S3, ...), so every executor and a
restarted driver can see it. The library never invents a machine-local
fallback: a session without a checkpoint folder is a configuration error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example hdfs:///checkpoints) before running jobs that write"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root.

    Each run gets its own folder, so reruns never see earlier output and
    nothing has to be cleared before a run.
    """
    return f"{checkpoint_root(spark)}/postflow/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off the JVM heap, spilling to local
    disk, checkpointed to the shared folder) unless the session names another
    provider. Stateful jobs whose state grows with distinct keys call this
    before they start; it applies to new checkpoints only."""
    if spark.conf.get(STATE_STORE_CONF, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
