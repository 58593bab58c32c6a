"""Session helpers: a tuned SparkSession for jobs and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Work folders chosen for local-mode sessions that have no checkpoint setting.
_LOCAL_WORK_DIRS: dict[str, str] = {}


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "chirpstat", master: str | None = None,
                  shuffle_partitions: int | None = None, rocksdb_state: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; timestamps are shown in UTC so windows read the same everywhere.
    ``rocksdb_state`` keeps streaming state in RocksDB instead of the JVM heap,
    for streams whose keys (hashtags × windows) outgrow executor memory. Set the
    shuffle partitions before a stream's first checkpoint: they are fixed there.

    Size ``shuffle_partitions`` for the largest shuffle, which is resolving
    archive copies (about 50 bytes per document, since only derived values
    travel): one partition per ~128 MB of it. Counting shuffles carry partial
    aggregates only, and adaptive execution coalesces their partitions.
    Checkpoint files of intermediate results are removed once unreferenced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream checkpoints and sink tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting (a laptop or a test) gets a fresh
    temporary folder, which is then recorded in the session.
    """
    app = spark.sparkContext.applicationId
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _LOCAL_WORK_DIRS.get(app)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="chirpstat-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
        _LOCAL_WORK_DIRS[app] = base
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of one job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    For small intermediate results that a plan reads several times (per-window
    counts feeding a grid, for instance): the input is scanned and parsed once,
    and every later reader reads the checkpoint files in the shared folder.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(work_dir(spark), "checkpoints"))
    return df.checkpoint(eager=True)
