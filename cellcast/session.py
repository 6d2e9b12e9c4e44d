"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this package is designed for.  AQE re-plans joins at run time
# (broadcasting a side only once its measured size is under the threshold,
# splitting skewed partitions otherwise) and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime SQL settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage that every executor reaches; a
    path without a scheme lies in the default file system.  Only a
    single-machine session without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="cellcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named path under the checkpoint root for one run; writers create it."""
    return f"{checkpoint_root(spark)}/cellcast/{name}-{uuid.uuid4().hex[:12]}"
