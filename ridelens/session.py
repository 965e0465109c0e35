"""Where jobs put intermediate and scratch outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When a local-mode session names none (as in tests), a fresh local folder
    is made and set as its checkpoint folder.  A cluster session must name a
    shared folder: executors could not see a folder local to one machine.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder on a file system shared by all executors")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return _plain_local(root)


def _plain_local(root: str) -> str:
    """A ``file:`` URI as a plain path, so local tools and Spark read the same folder."""
    parsed = urlparse(root)
    return unquote(parsed.path) if parsed.scheme == "file" else root


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work root, for one run of a job."""
    return os.path.join(shared_work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
