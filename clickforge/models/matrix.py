"""Feature vector assembly, partitioning and caching for model training."""

import contextlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.functions.sql import quoted
from clickforge.operators.joins import ROW_ID

FEATURES = "features"
PROBABILITY = "probability"
# Number of original rows that a deduplicated row represents.
COPIES = "_copies"

# MLlib's trees reject missing values. This sentinel is below every 64-bit id and every statistic,
# so a split can isolate the missing values.
MISSING_SENTINEL = -1e30

ROWS_PER_TASK_CONF = "spark.clickforge.rowsPerTrainingTask"

# Small datasets train fastest with few tasks: on every pass, each task receives all thresholds and
# sends all statistics. Larger datasets get enough partitions to bound the rows per task.
TRAINING_PARTITIONS = 2
_DEFAULT_ROWS_PER_TASK = 50_000
_TASKS_PER_CORE = 4
# Small enough for a tile of wide rows to stay in the CPU cache while it is transposed.
_ROWS_PER_TILE = 256


def feature_array(columns: Sequence[str], fill_value: float | None = None) -> Column:
    """Return ``columns`` as a double array, filling nulls and NaNs with ``fill_value`` if given."""
    exprs = [f"double({quoted(name)})" for name in columns]
    if fill_value is not None:
        exprs = [
            f"nanvl(coalesce({expr}, {fill_value}D), {fill_value}D)" for expr in exprs
        ]
    return F.expr(f"array({', '.join(exprs)})")


def assemble_features(
    rows: DataFrame, feature_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and assemble ``feature_cols`` into an MLlib vector for tree learners."""
    return rows.select(
        *keep_cols,
        array_to_vector(feature_array(feature_cols, MISSING_SENTINEL)).alias(FEATURES),
    )


def to_feature_major(vectors: pa.Array) -> np.ndarray:
    """Transpose a non-empty batch of feature arrays to shape ``(num_features, num_rows)``."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    columns = np.empty(rows.shape[::-1], rows.dtype)
    for start in range(0, len(rows), _ROWS_PER_TILE):
        columns[:, start : start + _ROWS_PER_TILE] = rows[
            start : start + _ROWS_PER_TILE
        ].T
    return columns


def _get_rows_per_task(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )


def max_concurrent_fits(rows: DataFrame, rows_per_task: int | None = None) -> int:
    """Return how many concurrent fits saturate all cores; more would only cache extra copies."""
    num_tasks = max(
        1, math.ceil(rows.count() / (rows_per_task or _get_rows_per_task(rows)))
    )
    return math.ceil(
        _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism / num_tasks
    )


@contextlib.contextmanager
def cached_for_training(
    rows: DataFrame, partitions: int = TRAINING_PARTITIONS, size: int | None = None
) -> Iterator[DataFrame]:
    """Yield ``rows`` repartitioned and sorted by id, cached until the context exits.

    The partition count is at least ``partitions`` and depends on the row count, not the input
    layout, so seeded sampling is reproducible across file layouts and clusters. Pass the row count
    as ``size``, if known, to avoid an extra scan.
    """
    size = rows.count() if size is None else size
    partitions = max(partitions, math.ceil(size / _get_rows_per_task(rows)))
    cached_df = (
        rows.repartition(partitions, ROW_ID).sortWithinPartitions(ROW_ID).persist()
    )
    try:
        # Materialise the cache now so that concurrent fits do not recompute the same partitions.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
