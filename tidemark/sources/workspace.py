"""Where jobs write their tables: a shared folder every executor and the driver can reach.

The folder is the session setting `tidemark.workspace` when given, else a `tidemark` folder
under the cluster's checkpoint directory (`spark.checkpoint.dir`). On a local master with
neither set, a fresh temporary folder becomes the checkpoint directory; a cluster without
either setting is an error, since a machine-local folder would be invisible to executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "tidemark.workspace"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder checkpoints go to, set to a temporary folder only on a local master.

    The setting comes first: Spark adds a new random folder to it in every application, and an
    application that starts anew has to find the tables and streams of the one before.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    if configured or sc.getCheckpointDir():
        return configured or sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or tidemark.workspace) to a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def workspace(spark: SparkSession) -> str:
    """Root folder of the tables the monitor writes."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/tidemark"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{workspace(spark)}/{name}"


def new_run_id() -> str:
    """A unique id for one run of a job, used to name the partition it writes."""
    return uuid.uuid4().hex
