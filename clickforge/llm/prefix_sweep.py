"""A sort-merge range join between keys and their prefixes.

In byte order, the keys with a given prefix form one interval, and any two such intervals are nested
or disjoint. A sweep over the sorted endpoints therefore maintains a stack: a start pushes, an end
pops, and a key lies in exactly the intervals on the stack when the sweep reaches it. The sweep is
split into equal-sized partitions with the stack carried forward between them, so neither side is
broadcast and a skewed key is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.operators.ordered import forward_fill, with_exclusive_cumsum
from clickforge.runtime import checkpoint_dataframe, materialize_to_parquet

# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def match_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each probe's ``key`` with ``stack``: the entries of its prefixes, shortest first.

    ``probes`` has a ``key``, an ``id`` that spreads equal keys over partitions, and any other
    columns. ``prefixes`` has a unique ``key`` and an ``entry``. Keys and entries must not be null.
    The stack is empty or null for a probe with no matching prefix.
    """
    probe_events = probes.withColumns(
        {"key": F.col("key").cast("binary"), "is_probe": F.lit(True)}
    )
    stack_events = _build_prefix_stacks(prefixes).withColumn("is_probe", F.lit(False))
    events = materialize_to_parquet(
        probe_events.unionByName(stack_events, allowMissingColumns=True)
    )
    filled = forward_fill(events, [], ["key", "is_probe", "id"], ["stack"])
    return filled.filter("is_probe").drop("key", "is_probe")


def _build_prefix_stacks(prefixes: DataFrame) -> DataFrame:
    """Return the ``key`` of each interval endpoint and the ``stack`` in effect from that key on."""
    start = F.col("key").cast("binary")
    push = F.struct(start.alias("key"), F.lit(1).alias("step"))
    pop = F.struct(
        F.concat(start, F.lit(_UPPER_BOUND_SENTINEL)).alias("key"),
        F.lit(-1).alias("step"),
    )
    endpoints = checkpoint_dataframe(
        prefixes.select("entry", F.inline(F.array(push, pop)))
    )
    prev_depths = with_exclusive_cumsum(endpoints, [], ["key"], F.col("step"), "depth")
    depths = checkpoint_dataframe(
        prev_depths.withColumn("depth", F.expr("int(depth + step)"))
    )

    # Each stack level holds the entry most recently pushed at that depth.
    max_depth = depths.agg(F.max("depth")).first()[0] or 1
    levels = {
        f"level_{depth}": F.expr(f"if(step = 1 AND depth = {depth}, entry, NULL)")
        for depth in range(1, max_depth + 1)
    }
    filled = forward_fill(depths.withColumns(levels), [], ["key"], list(levels))
    return filled.select(
        "key", F.slice(F.array(*levels), 1, F.col("depth")).alias("stack")
    )
