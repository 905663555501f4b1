"""Spark runtime utilities: session configuration, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendmart.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
INTERMEDIATES_PROPERTY = "lendmart.intermediates"
MAX_PARALLEL_ACTIONS = 10
ROWS_PER_ITERATION_TASK = 50_000

# The JVM does not JIT-compile methods over 8000 bytes, which Spark generates for a wide feed's casts
# or a model's inputs. With this limit Spark splits them up instead, and they run several times faster.
# Concurrent writers let a task keep one file open per month partition, avoiding a sort and its spill.
SESSION_DEFAULTS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply any `SESSION_DEFAULTS` not already set on the session. They do not affect results."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that are isolated from other jobs."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and (
            spark.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave it unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendmart-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path that is deleted if the block succeeds and retained if it fails."""
    scratch_dir = make_scratch_path(spark, purpose)
    yield scratch_dir
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """Clean up the data that `materialize` writes within the block. Save any results before it exits.

    Applies to the current thread and the actions it runs via `parallel_map`, but not to other threads' jobs.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(INTERMEDIATES_PROPERTY)
    with temporary_folder(spark, "intermediates") as scratch_dir:
        sc.setLocalProperty(INTERMEDIATES_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(INTERMEDIATES_PROPERTY, previous_dir)


def materialize(
    df: DataFrame, purpose: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage and tolerates executor loss. Unlike `checkpoint()`, it produces a
    columnar table of known size, enabling column pruning and size-based join selection downstream.
    For a streaming micro-batch, pass the job's own session as `read_session`, because a stateful
    query's session has adaptive query execution (AQE) disabled.
    """
    spark = read_session or df.sparkSession
    base_dir = spark.sparkContext.getLocalProperty(
        INTERMEDIATES_PROPERTY
    ) or get_shared_dir(spark)
    path = f"{base_dir}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count, collected during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, F.expr("count(*) AS row_count")), purpose
    )
    return materialized_df, observation.get["row_count"]


def coalesce_for_iteration(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce small partitions, since an iterative fit incurs per-task overhead on every iteration."""
    return df.coalesce(row_count // ROWS_PER_ITERATION_TASK + 1)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with known size statistics from Python rows, without triggering a Spark job."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent zero-argument callables concurrently using `parallel_map`."""
    return parallel_map(spark, lambda action: action(), actions)
