"""Session settings and shared scratch locations.

Jobs never invent machine-local folders: anything they must persist between
stages (checkpoints, stream state, staged results) lives under the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Timestamps are instants; all window and day
# arithmetic is done on epoch seconds, so results do not depend on the session
# zone, but UTC keeps printed values readable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window state of streaming jobs stays off the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises when none is configured: on a cluster the folder must be shared
    storage that survives the loss of any executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/trendlens/{purpose}-{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder.

    On a cluster the folder has to be shared storage, so a cluster session
    that names none is an error.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if context.master.startswith("local[") and not spark.conf.get("spark.checkpoint.dir", None):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        else:
            context.setCheckpointDir(checkpoint_root(spark))
    return context.getCheckpointDir().rstrip("/")


def table_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name for one run's result table and its state."""
    return f"{shared_folder(spark)}/trendlens/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` (and parents) on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    return path
