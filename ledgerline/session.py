"""Session settings and the shared scratch location used for checkpoints and
intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew handling on. On a cluster,
    leave ``master`` unset and pass ``spark.checkpoint.dir`` pointing at shared
    storage."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROWS_PER_TASK = 1_000_000


def dealt_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """The rows shuffled by ``keys`` into ``spark.sql.shuffle.partitions`` tasks, or into more
    where the ``rows``, if given, would be over a million for each.

    For steps that hold nearly every row in memory. Adaptive execution merges the tasks of
    an ordinary shuffle until each reads 64 MB, which compressed ids exceed many times
    once they are in a hash table; a number that is asked for stays. Grouping by these or more
    columns then needs no other shuffle, and no tables before it. Keys should have few rows each."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, -(-rows // ROWS_PER_TASK)), *keys)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is read from the session. Only when the setting is absent and the
    session runs in local mode (a test) a fresh local folder is made, once for
    each session; on a cluster a missing setting is an error, because executors
    on other machines could not see a local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root and not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="ledgerline-checkpoints-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the scratch root, for one run's outputs."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def join_path(root: str, *parts: str) -> str:
    """Join path parts with '/', for local paths and object-store URIs alike."""
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])
