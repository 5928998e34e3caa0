"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC session time, adaptive execution with skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def session_settings(conf: dict[str, str] | None = None, metastore: bool = False) -> dict[str, str]:
    """The recommended settings, overridden by ``conf``; with ``metastore`` tables are looked up in the Hive metastore."""
    catalog = {"spark.sql.catalogImplementation": "hive"} if metastore else {}
    return {**RECOMMENDED_CONF, **catalog, **(conf or {})}


def build_session(app_name: str = "vodflow", master: str | None = None,
                  conf: dict[str, str] | None = None, metastore: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in session_settings(conf, metastore).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and a job fails
    when it is missing. Only a local-mode run without it takes a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to storage every executor can reach")
        root = tempfile.mkdtemp(prefix="vodflow-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/vodflow/{name}-{uuid.uuid4().hex[:12]}"
