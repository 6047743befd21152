"""Pattern-based bootstrapping: expand a seed set of identifiers through shared contexts.

Patterns and instances form a bipartite graph. A pattern is scored from the distinct instances it
occurs with, and an instance by the highest pattern score per context, averaged over its contexts.
Starting from the seeds, the scores are updated alternately until no pattern or instance is added.
Each step is a salted join and a pre-aggregated group-by over the whole graph.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.keyed import SideTable
from clickforge.runtime import materialize_to_parquet

# Decimal sums are exact, so row order cannot affect whether a score meets a threshold.
_SCORE_TYPE = "decimal(10, 9)"


@dataclass(frozen=True)
class BootstrapSettings:
    """Confidence thresholds for patterns and instances, which limit semantic drift.

    ``doubt`` is a pseudo-count of failures that penalizes patterns supported by only a few seeds.
    Discovery runs until nothing is added, unless ``passes`` caps the number of iterations.
    """

    pattern_confidence: float = 0.8
    instance_confidence: float = 0.5
    doubt: float = 1.0
    passes: int | None = None


def discover_instances(
    contexts: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> SideTable:
    """Return the ``value`` and ``confidence`` of every accepted non-seed instance.

    ``contexts`` has one row per occurrence, with columns ``value``, ``is_seed`` and ``patterns``.
    Rows are deduplicated, so duplicate documents do not inflate the scores.
    """
    context_id = F.xxhash64("patterns").alias("context")
    edges = contexts.select(
        "value", "is_seed", context_id, F.explode("patterns").alias("pattern")
    )
    edges = materialize_to_parquet(edges.distinct())
    pairs = edges.select("pattern", "value", "is_seed").distinct()

    scored = pairs.withColumn("confidence", F.lit(0).cast(_SCORE_TYPE))
    prev_sizes = None
    for _ in (
        itertools.count() if settings.passes is None else range(max(settings.passes, 1))
    ):
        support = F.expr("sum(if(is_seed, 1, coalesce(confidence, 0)))")
        patterns = SideTable(
            scored.groupBy("pattern")
            .agg(
                (support / (F.count("*") + settings.doubt))
                .cast(_SCORE_TYPE)
                .alias("trust")
            )
            .filter(F.col("trust") >= settings.pattern_confidence)
        )
        instances = SideTable(
            patterns.attach(edges.filter("NOT is_seed"), "pattern")
            .groupBy("value", "context")
            .agg(F.expr("coalesce(max(trust), 0) AS best"))
            .groupBy("value")
            .agg(F.avg("best").alias("confidence"))
            .filter(F.col("confidence") >= settings.instance_confidence)
        )
        # Scores never decrease, so unchanged table sizes imply unchanged membership.
        if not instances.bytes or prev_sizes == (patterns.bytes, instances.bytes):
            break
        scored = materialize_to_parquet(instances.attach(pairs, "value"))
        prev_sizes = (patterns.bytes, instances.bytes)
    return instances
