"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Compressed bytes that a task reads of a shuffle. Sorted laps take some twenty times as much memory.
TASK_BYTES = 8 << 20
#: Parts of a shuffle before small ones are joined: enough for 8 GB of compressed laps in tasks of ``TASK_BYTES``.
SHUFFLE_PARTITIONS = 1000
#: Bytecode of the largest method that the JVM compiles; it interprets longer ones, some ten times slower.
COMPILED_BYTES = 8000
#: Bytes of a table that repeated steps may each collect and send to all executors, for a join.
BROADCAST_BYTES = 1 << 20
# Stage folders made inside the innermost ``temporary_stages`` block of the current thread.
_OPEN_BLOCK: ContextVar[list[str] | None] = ContextVar("open_block", default=None)


def configured_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, or None when unset."""
    root = (
        spark.conf.get(CHECKPOINT_KEY, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return root.rstrip("/") if root else None


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and default outputs below it, so the
    folder must be shared storage visible to every executor.
    """
    root = configured_root(spark)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage for job outputs"
        )
    return root


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and continue from the stored copy.

    Used where one result feeds several later steps: it is computed once (a
    plain write, no second pass as with an RDD checkpoint), later readers get
    column pruning and filter pushdown on it, and a lost executor re-reads
    the stored copy instead of replaying the lineage.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    made = _OPEN_BLOCK.get()
    if made is not None:
        made.append(path)
    with large_writes(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _at_most(spark: SparkSession, key: str, size: int) -> Iterator[None]:
    """Lower a size in bytes among the session's settings; one that is smaller already, or -1 for none, stays."""
    before = spark.conf.get(key)
    if before.startswith("-") or spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(before) <= size:
        yield
        return
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark join shuffled partitions only up to ``TASK_BYTES``, so a task's memory does not grow with the table."""
    return _at_most(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)


@contextmanager
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Shuffle into at least ``SHUFFLE_PARTITIONS`` parts; Spark joins small ones, but does not split large ones for a window."""
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    spark.conf.set(key, max(SHUFFLE_PARTITIONS, int(before or spark.conf.get("spark.sql.shuffle.partitions"))))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def compiled_stages(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark run a stage operator by operator where its generated code is too long for the JVM to compile."""
    return _at_most(spark, "spark.sql.codegen.hugeMethodLimit", COMPILED_BYTES)


@contextmanager
def large_writes(spark: SparkSession) -> Iterator[None]:
    """The settings under which tables of any size are stored."""
    with small_tasks(spark), compiled_stages(spark):
        yield


def small_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffle tables above ``BROADCAST_BYTES`` for joins instead of collecting them on the driver node."""
    return _at_most(spark, "spark.sql.autoBroadcastJoinThreshold", BROADCAST_BYTES)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` below the shared root."""
    return f"{shared_root(spark)}/pitwall/{name}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of job ``name`` for the tables in ``source``: the same one at every run.

    A rerun replaces the earlier output, and a stream finds its saved progress.
    """
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/pitwall/output/{name}/{key}"


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the stages stored inside this block when it ends.

    For jobs that write their result elsewhere: nothing may read the stages
    afterwards. Stages that other threads store meanwhile are not touched.
    """
    made: list[str] = []
    outer = _OPEN_BLOCK.set(made)
    try:
        yield
    finally:
        _OPEN_BLOCK.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored_result(*order: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Let a query of (spark, folder, ...) store its result and then remove the stages it needed.

    The result is sorted by ``order``, if given, when it is read: columns in
    ascending order with NULL last, or in descending order after a ``-``.
    """
    def wrap(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(query)
        def run(spark: SparkSession, folder: str, *args, **keywords) -> DataFrame:
            with temporary_stages(spark):
                return _stored(query(spark, folder, *args, **keywords), query.__name__, order)

        return run

    return wrap


def _stored(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    path = run_folder(df.sparkSession, f"results/{name}")
    with large_writes(df.sparkSession):
        df.write.parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    keys = [F.desc(c[1:]) if c.startswith("-") else F.asc_nulls_last(c) for c in order]
    return result.orderBy(*keys) if keys else result
