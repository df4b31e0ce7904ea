"""Where jobs keep their intermediate and output folders.

Jobs never pick a machine-local folder on their own: they work below the
shared folder that the session names in ``spark.checkpoint.dir``, which every
executor of a cluster can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, or raise if none is set."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder for job outputs"
        )
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/cohortlens/{name}-{uuid.uuid4().hex[:12]}"
