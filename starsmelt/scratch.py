"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """On a cluster, reject relative paths and warn about local paths, which only work as shared mounts."""
    if spark.sparkContext.master.startswith("local"):
        return
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.isAbsolute():
        raise ValueError(
            f"{folder} is relative; on a cluster, name a folder that every executor can reach."
        )
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getScheme() == "file":
        warnings.warn(
            f"{folder} is on the local file system, so every machine must mount it.",
            stacklevel=2,
        )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            require_shared_storage(spark, checkpoint_dir)
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsmelt-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subfolder of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starsmelt-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint. It also enables column pruning on later reads and gives the
    optimizer the actual size when it decides whether to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
