"""Spark session settings and the shared folder that jobs write to.

Jobs that store tables (rebuilds, refreshes, exports, the run log) write below
the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``, so
that every executor can read what another wrote and lineage can be cut by
reading a written table back. A session may name a different folder with
``wardline.warehouse.dir``.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "wardline.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle output to the advisory size, not to as many tasks as cores.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (the latest answer per encounter and question) lives on
    # local disk in RocksDB, not on the executor heap, and checkpoints as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files (see cut_lineage) once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "wardline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are planned for.

    Adaptive execution stays on: it coalesces small shuffle partitions, turns
    joins into broadcasts only when the measured side is under
    ``spark.sql.autoBroadcastJoinThreshold`` and splits skewed join partitions.
    On a cluster, pass ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``
    of about the largest shuffle's size over 128 MB (some 10,000 for tens of
    terabytes): adaptive execution merges partitions but never splits them
    beyond that number, skewed joins aside.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster session must name one (``spark.checkpoint.dir``); without it
    this raises. A local-mode session without one gets a scratch folder of
    its own, set on the session so that every later job uses the same one.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors; "
            "stored tables and streaming checkpoints are written below it")
    path = tempfile.mkdtemp(prefix="wardline-checkpoints-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a frame reading it.

    For an intermediate that several branches of one plan read, or that holds
    Python work: the branches then read the stored rows instead of each
    recomputing them, and a lost executor is recovered from the stored rows,
    not by rerunning everything before them.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(spark))
    return df.checkpoint(eager=True)


def shuffled_anew(df: DataFrame, *key: str) -> DataFrame:
    """Deal the rows of a per-key aggregate out again, so that a join on the key can split hot keys.

    Adaptive execution splits a skewed partition only if both sides were shuffled
    for the join itself. An aggregate by the join key already lies in place and
    would be joined as it is, hot keys and all. It is the small side, so one more
    shuffle of it costs little.
    """
    return df.repartition(F.hash(*key))


def warehouse_dir(spark: SparkSession, source_root: str | None = None) -> str:
    """Folder for stored tables built from ``source_root``.

    Tables built from different source folders never share a location, so a
    refresh of one data set cannot upsert into the tables of another.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or _join(checkpoint_dir(spark), "warehouse")
    if source_root is None:
        return base
    clean = source_root.rstrip("/")
    tag = os.path.basename(clean) or "root"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return _join(base, f"{tag}-{digest}")


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])
