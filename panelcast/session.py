"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; it must be storage every executor can
reach (HDFS, S3, a shared mount).  Only a local-mode session without that setting
gets a private temporary folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="panelcast-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared work folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of any executor, unlike a cached or
    locally checkpointed frame.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
