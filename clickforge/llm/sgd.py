"""Bounded sampling and sharded stochastic gradient descent for training small text classifiers."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickforge.llm.arrays import Ragged, batch_slices
from clickforge.llm.keyed import SideTable
from clickforge.llm.text import BATCH_BYTES

# These are fixed so that a model depends only on its training rows, not the cluster or file layout.
NUM_SHARDS = 8
AVERAGING_ROUNDS = 3
_EPOCHS_PER_ROUND = 2
_MIN_STEPS = 2000
_PARAMETER_PARTS = 32


class Example(NamedTuple):
    """A sparse feature vector and its target."""

    features: np.ndarray
    values: np.ndarray
    target: float


def sample_per_class(df: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows per ``label``, taking the lowest hashes of ``key``.

    Adds a ``place`` column with the 1-based row number within each class.
    """
    labelled = df.filter(F.col(label).isNotNull())
    class_counts = SideTable(labelled.groupBy(label).agg(F.count("*").alias("_total")))
    hash_fraction = F.pmod(F.xxhash64(key), F.lit(1 << 52)) / (1 << 52)
    candidates = (
        class_counts.attach(labelled, label)
        .filter(hash_fraction * F.col("_total") < 2 * size)
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy(label).orderBy(hash_fraction, *df.columns)
    )
    return candidates.withColumn("place", row_number).filter(F.col("place") <= size)


def averaged_sgd(
    sample: DataFrame,
    make_examples: Callable[[pa.Array, np.ndarray], Iterable[Example]],
    step: Callable[[np.ndarray, Example, float], None],
    parameters: np.ndarray,
) -> np.ndarray:
    """Fit ``parameters`` to a materialized, bounded ``sample`` of ``text`` and ``target``.

    Each shard converts its rows with ``make_examples`` and runs
    ``step(parameters, example, learning_rate)`` over them in random order. The learning rate decays
    linearly from 1 to 0 over training, and parameters are averaged across shards after each round.
    """

    def make_trainer(
        initial_params: np.ndarray, round_index: int
    ) -> Callable[[pa.Table], pa.Table]:
        def train_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("text", "ascending"), ("target", "ascending")])
            texts = shard["text"].combine_chunks()
            targets = shard["target"].to_numpy()
            batches = batch_slices(Ragged.of_bytes(texts).sizes, BATCH_BYTES)
            examples = [
                example
                for batch in batches
                for example in make_examples(texts[batch], targets[batch])
            ]
            num_steps = max(_MIN_STEPS, _EPOCHS_PER_ROUND * len(examples))
            local_params = initial_params.copy()
            order = np.random.default_rng(round_index).permutation(num_steps) % len(
                examples
            )
            for step_index, i in enumerate(order):
                step(
                    local_params,
                    examples[i],
                    1 - (round_index + step_index / num_steps) / AVERAGING_ROUNDS,
                )
            parts = [
                part.tobytes()
                for part in np.array_split(local_params, _PARAMETER_PARTS)
            ]
            return pa.table({"part": np.arange(len(parts)), "values": parts})

        return train_shard

    def average_part(replicas: pa.Table) -> pa.Table:
        values = [
            np.frombuffer(data, dtype)
            for data in sorted(replicas["values"].to_pylist())
        ]
        return pa.table(
            {
                "part": replicas["part"][:1],
                "values": [np.mean(values, axis=0).tobytes()],
            }
        )

    dtype = parameters.dtype
    schema = "part long, values binary"
    shards = sample.withColumn(
        "shard", F.pmod(F.hash("text"), F.lit(NUM_SHARDS))
    ).groupBy("shard")
    for round_index in range(AVERAGING_ROUNDS):
        fitted = shards.applyInArrow(make_trainer(parameters, round_index), schema)
        if means := sorted(
            fitted.groupBy("part").applyInArrow(average_part, schema).collect()
        ):
            parameters = np.frombuffer(b"".join(values for _, values in means), dtype)
    return parameters
