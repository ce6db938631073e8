"""Session helpers: where jobs keep intermediate tables and checkpoints."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
OUTPUT_KEY = "spark.rentwise.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Where neither is set, a folder in the warehouse is
    used, which all executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), "rentwise", f"{name}-{uuid.uuid4().hex[:12]}")


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps a table that later runs merge into, resume or read.

    The session setting ``spark.rentwise.output.dir`` names the folder; each
    input folder has its own part of it.  Without the setting every run
    starts in a fresh folder.
    """
    root = spark.conf.get(OUTPUT_KEY, None)
    if not root:
        return scratch_path(spark, name)
    source = uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex[:12]
    return os.path.join(root, f"{os.path.basename(data_dir.rstrip('/'))}-{source}", name)


def local_session(app: str = "rentwise", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The data is written to the session's checkpoint folder (shared storage on
    a cluster), so later stages that read it more than once, or re-run after
    an executor is lost, do not recompute the plan that produced it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
