"""Checkpoint and scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path on any Spark-accessible storage."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's checkpoint folder, inside the one named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts until Python exits. A
    cluster must have the setting, because its executors share no local disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or urlparse(configured_dir or "").path not in current_dir:
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="cohortline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for an intermediate result.

    The path is deleted when the enclosing ``scratch_scope`` exits, or on application exit if no
    scope is active.
    """
    scratch_dir = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    if (scratch_dirs := _scope.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scratch_dirs.append(scratch_dir)
    return f"{scratch_dir}/data"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block on exit.

    Write or collect any DataFrame that depends on them before leaving the block.
    """
    scratch_dirs: list[str] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(hadoop_path, True)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet at ``path`` (default: a new scratch path) and read it back.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    path = path or new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
