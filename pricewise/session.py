"""Session-level helpers: where jobs write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A broadcast side is only ever a narrow dimension (file manifest, hospital
# list, catalogue); this many rows of it stays well under the broadcast limit.
BROADCAST_MAX_ROWS = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none and runs in local mode (tests, a laptop), a
    fresh local folder is taken and registered; on a cluster a missing setting
    is an error, because a machine-local folder would not survive a lost
    executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that land tables need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="pricewise-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run of ``job``, under the checkpoint root.

    Spark's file system removes it when the application ends, so runs leave no
    intermediate data behind.
    """
    own = f"{checkpoint_root(spark)}/pricewise/{spark.sparkContext.applicationId}"
    path = spark._jvm.org.apache.hadoop.fs.Path(own)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return f"{own}/{job}/{uuid.uuid4().hex}"


def landed(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under :func:`run_folder` and read back, so that several
    reports of it share one pass over their source and a lost executor repeats
    none of it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a bounded count proves it small.

    The count reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged, so the join falls back to a shuffle join that adaptive
    execution can split when one key is hot.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; one answer serves all that is derived from it."""
    return df.limit(max_rows + 1).count() <= max_rows
