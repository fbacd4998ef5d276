"""Session settings every job relies on, and where jobs keep durable state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the event logic depends on.

    * Event times are UTC; the trailing ``Z`` of archive timestamps is read
      as a literal, so any other session zone would shift instants and dates.
    * JSON objects with a repeated key keep the last value, as strict JSON
      readers do, instead of failing the parse.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    The setting is read from the session.  Only a single-machine session
    (``local`` master) without the setting gets a fresh temporary folder,
    recorded in the session; on a cluster the setting is required, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="activity-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
