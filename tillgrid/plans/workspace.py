"""Where jobs put what they write: a shared folder taken from the session.

Durable outputs (landed tables, merged tables, streaming state and sinks) go
under the folder the cluster names in ``spark.checkpoint.dir``, which must be
visible to every executor. Only a local-mode session without that setting gets
a fresh folder of its own, since there the machine's disk is the whole cluster.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for durable outputs: ``spark.checkpoint.dir``, else the
    context's checkpoint folder; a local-mode session without either gets a new one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillgrid-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path that no earlier run used, for one run of ``job``; it is not created here."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/tillgrid/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
