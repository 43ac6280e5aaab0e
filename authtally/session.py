"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for. AQE re-plans joins and coalesces
#: partitions at run time; skew-join splitting protects the hot tenant.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Pin the session zone to UTC and enable adaptive execution."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state (the de-duplication keys) in RocksDB unless a provider was chosen.

    The default provider holds all state in executor memory; the keys of
    every record seen grow with the input, so they belong on local disk with
    checkpointed snapshots.
    """
    current = spark.conf.get(STATE_STORE_PROVIDER, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Only a local-mode session without one gets a fresh folder of
    its own, since a machine-local folder would break on a cluster.
    """
    found = _configured_checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    made = tempfile.mkdtemp(prefix="authtally-")
    spark.sparkContext.setCheckpointDir(made)
    return made


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    run = run_id or uuid.uuid4().hex
    return os.path.join(shared_dir(spark), "authtally", job, run)
