"""Where jobs keep the tables they write: the cluster's shared checkpoint folder.

Jobs that persist tables (the warehouse refresh, landing, stream progress) write
under the folder named by ``spark.checkpoint.dir``, which on a cluster is shared
storage every executor and a restarted driver can read. Each job run takes a
fresh sub-folder, so no run overwrites a table another run is reading.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for written tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without the
    setting gets a new folder on its own machine (which is then the whole
    cluster); any other session without it is an error, since a machine-local
    folder is not visible to other executors.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # The setting cannot change on a running session, so a local session keeps
        # the folder it was given on first use for the rest of its life.
        path = _LOCAL_DIRS.get(id(spark.sparkContext))
        if path is None:
            path = tempfile.mkdtemp(prefix="weekmart-")
            spark.sparkContext.setCheckpointDir(path)
            _LOCAL_DIRS[id(spark.sparkContext)] = path
        return path
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder; jobs write their tables there")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    path = f"{base}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
