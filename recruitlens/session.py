"""Spark session settings shared by the jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime join choice,
# partition coalescing and skew splitting), UTC for timestamps without a zone,
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "recruitlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    ``master`` is only needed outside a cluster launcher (tests, local runs).
    Settings already given by the launcher win over the defaults here.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` from the session. Jobs that keep state or
    reuse an upstream result write below this root, so a lost executor never
    loses what lived on one machine only. Without the setting a session on
    one machine gets a new temporary folder; on a cluster that would be a
    folder the other machines cannot see, so it is an error there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="recruitlens-state-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root[len("file:"):] if root.startswith("file:") else root


def sub_path(root: str, *parts: str) -> str:
    """Join path parts below a root that may be a URI."""
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def materialize(df):
    """Compute a DataFrame once and cut its lineage.

    The rows are written below the checkpoint folder; plans that use the
    result several times read those files instead of recomputing the
    whole upstream job, and a lost executor does not send the work back to
    the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
