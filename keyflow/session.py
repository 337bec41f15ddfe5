"""Session settings and shared storage locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings every job relies on: UTC rendering, adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew-join splitting) and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "keyflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render all times in UTC; reports format instants as UTC wall-clock text."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, replay staging and lineage cuts live there so that
    they survive the loss of any executor. The setting is read from the
    session. Where it is unset, a session on one machine gets a new scratch folder;
    on a cluster that is an error, since executors could not share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="keyflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
