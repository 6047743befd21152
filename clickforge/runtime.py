"""Spark session setup, shared scratch storage and concurrent execution of independent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from clickforge.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_ROWS_SETTING = "spark.clickforge.rowsPerShuffleTask"
_ROWS_PER_SHUFFLE_TASK = 300_000

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which stages with about 80 columns generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression dominates planning of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the library's recommended settings, overridden by ``settings``."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("clickforge").config(map=options).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int | None:
    """Return a partition count that bounds rows per task, or None if one per core is enough."""
    rows_per_task = int(
        spark.conf.get(SHUFFLE_ROWS_SETTING, str(_ROWS_PER_SHUFFLE_TASK))
    )
    num_partitions = math.ceil(num_rows / rows_per_task)
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return num_partitions if num_partitions > parallelism else None


def repartition_by_keys(
    rows: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, using the count from :func:`estimate_num_partitions`.

    Spark sizes partitions by compressed bytes, a poor estimate of sort or aggregation memory use.
    """
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="clickforge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet directory that is deleted on application exit, and read it back.

    Prefer this to :func:`checkpoint_dataframe` for large tables that benefit from column pruning.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark)
    rows.write.parquet(scratch_dir)
    files.remove_dir_on_exit(spark, scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def briefly_written(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize_to_parquet`, but cleans up on block exit; write results inside it."""
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark)
    try:
        rows.write.parquet(scratch_dir)
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        files.remove_dir(spark, scratch_dir)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item, using a thread pool to submit Spark jobs concurrently."""
    items = list(items)
    if len(items) <= 1 or max_workers <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
