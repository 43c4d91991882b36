"""Working storage on the cluster's shared folder.

Jobs write under the folder named by ``spark.checkpoint.dir`` (the shared
folder a cluster gives for checkpoints), in a fresh sub-folder per run, so two
runs never touch each other's files and nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables: ``spark.checkpoint.dir`` (or the
    context's checkpoint folder); without one, a work folder inside the
    session's warehouse directory, which a cluster also keeps on shared
    storage.  No setting is changed.  A cluster whose warehouse lies on the
    machine's own disk is refused: other machines would not see the tables."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cubeflow_work"
        own_disk = root.startswith("file:") or "://" not in root
        if own_disk and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/cubeflow/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
