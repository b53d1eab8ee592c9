"""Session settings and shared-folder helpers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders that ``materialize`` wrote in the innermost ``scratch_tables`` block, if there is one.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "mise") -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and skew-join splitting handles hot keys such as an ingredient that
    appears in a large share of recipes.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    On a cluster this must be configured (``spark.checkpoint.dir``).  A
    single-machine ``local`` session without one gets a fresh folder of its
    own, since there every task sees the same disk.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="mise-shared-"))
    raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured shared folder, or ``fallback`` where none is configured."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        os.makedirs(fallback, exist_ok=True)
        configured = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    One job computes the plan once; the result has no lineage to recompute
    after an executor loss, and later plans see its real size.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    written = _scratch.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` wrote inside the block when it ends.

    For jobs that store their result themselves: DataFrames made inside the
    block can't be read after it.  Only this block's own tables are deleted.
    """
    written: list[str] = []
    outer = _scratch.set(written)
    try:
        yield
    finally:
        _scratch.reset(outer)
        for path in written:
            fs, hadoop_path = _filesystem(spark, path)
            fs.delete(hadoop_path, True)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    fs, hadoop_path = _filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
