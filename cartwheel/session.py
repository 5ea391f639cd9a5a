"""Session set-up and shared storage for jobs that write intermediate data."""

from __future__ import annotations

import hashlib
import math
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock rendering, adaptive execution
# (runtime broadcast conversion, partition coalescing and skew-join splitting),
# removal of checkpoint files once nothing refers to them (a cross-validated
# search checkpoints every fold's scored pairs), Arrow transfer, and streaming state on
# disk instead of in executor memory, since the feed jobs keep every position seen.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Bytes of stored tables for each partition that a shuffle starts from, and of shuffled rows for
# each task, and of table files that one task reads.  Rows take many times as much when a task
# sorts or groups them.
TABLE_BYTES_PER_PARTITION = 4 << 20
SHUFFLE_BYTES_PER_TASK = 8 << 20
FILE_BYTES_PER_TASK = 32 << 20


def build_session(master: str | None = None, app_name: str = "cartwheel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory already set
    on the SparkContext).  Only a local-mode session without either gets a
    private temporary folder, since every task then runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartwheel-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder on shared storage "
        "(HDFS, S3, ...) that every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root."""
    return f"{shared_root(spark)}/cartwheel/{name}-{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, name: str, *identity: object) -> str:
    """A folder named by a job, its inputs and the library version, so a
    restart finds earlier work while a new version, whose stored layout may
    differ, starts afresh."""
    from cartwheel import __version__
    digest = hashlib.sha1("|".join(map(str, (__version__, *identity))).encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/cartwheel/{name}-{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint or a cache.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of finished steps.

    Spark deletes them once the driver's JVM has collected the last reference, which a
    driver with memory to spare puts off; until then they fill the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def spread_shuffles(table: DataFrame) -> DataFrame:
    """Let the session's shuffles start from enough partitions for ``table``, and return it.

    With a fixed number of partitions, what one task sorts or groups grows with the table.
    Adaptive execution merges partitions that turn out small, so a number set for a
    large table does no harm to smaller ones, and it is never lowered.  How much it merges for one
    task is bounded too, whatever the session allows; smaller task sizes are kept.  Sessions that
    don't merge partitions know only one number of them, so that one is raised."""
    conf = table.sparkSession.conf
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    partitions = math.ceil(size / TABLE_BYTES_PER_PARTITION)
    number = "spark.sql.shuffle.partitions"
    held = conf.get(number)
    if all(conf.get(f"spark.sql.adaptive.{switch}").lower() == "true"
           for switch in ("enabled", "coalescePartitions.enabled")):
        number = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
        held = conf.get(number, None) or held
    if partitions > int(held):
        conf.set(number, partitions)
    if partitions > 1:
        to_bytes = table.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        for task_size, most in (("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES_PER_TASK),
                                ("spark.sql.files.maxPartitionBytes", FILE_BYTES_PER_TASK)):
            held = conf.get(task_size, None)
            if held is None or to_bytes(held) > most:
                conf.set(task_size, most)
    return table


@contextmanager
def releasing_shuffles(spark: SparkSession, every_s: float = 2.0) -> Iterator[None]:
    """Let go of finished steps' shuffle files again and again while the block runs.

    It is for a single long call of many steps, such as an iterative fit."""
    over = threading.Event()

    def release() -> None:
        while not over.wait(every_s):
            release_shuffles(spark)

    releaser = threading.Thread(target=release, name="release-shuffles", daemon=True)
    releaser.start()
    try:
        yield
    finally:
        over.set()
        releaser.join()
