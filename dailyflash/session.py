"""Session settings the report relies on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for report runs: adaptive execution (coalescing and skew handling at
# runtime), UTC as session zone for readable logs (results never depend on it), and
# joins that use partitions dealt by some of their keys (see share_partitions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "dailyflash", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_partitions(spark: SparkSession) -> None:
    """Let the session's joins use partitions that were dealt by only some of their keys.

    The report joins lines, allocations and bookings by order number and one more key.
    With this setting they are shuffled once, by order number, and not again for each join.
    """
    keep_tasks_small(spark)
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


# Bytes that a task reads, from a shuffle or from files. A task that sorts and adds up such
# rows needs twenty times as much memory, so Spark's own 64 MB and 128 MB may not fit.
TASK_SIZES = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m", "spark.sql.files.maxPartitionBytes": "32m"}
# Shuffles begin with so many times the session's partitions; adaptive execution joins small ones.
MORE_PARTITIONS = 2
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Holds the number that was last set here, to tell it from one that the user set.
OWN_PARTITIONS = "dailyflash.initialPartitionNum"


def keep_tasks_small(spark: SparkSession) -> None:
    """Let the session deal large tables to more tasks, not to larger ones; settings made by the user stay.

    The number of partitions follows ``spark.sql.shuffle.partitions``, also where the user
    raises that for larger tables later in the session.
    """
    for key, value in TASK_SIZES.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(FIRST_PARTITIONS, None) in (None, spark.conf.get(OWN_PARTITIONS, None)):
        partitions = str(MORE_PARTITIONS * int(spark.conf.get("spark.sql.shuffle.partitions")))
        for key in (FIRST_PARTITIONS, OWN_PARTITIONS):
            spark.conf.set(key, partitions)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh folder of its own,
    which is then also set as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="dailyflash-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run wrote itself, on any file system Hadoop can reach.

    Only for folders made by the same run (such as a micro-batch's intermediate
    set); never for a path that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
