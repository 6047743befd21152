"""Run streaming queries with exactly-once semantics across restarts.

Spark replays the last micro-batch on restart. Sinks tag each write with its batch ID, and stored
tables commit each tag only once, so replays are idempotent.
"""

import contextlib
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickforge.sources import files
from clickforge.sources.stored import OutputFolder, StoredTable

FLOOD_GUARD_SETTING = "spark.clickforge.floodGuard"

# Deduplication has no watermark, so its state is unbounded and must be kept off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STARTING = threading.Lock()

# Receives a micro-batch and its tag.
Sink = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch sink and a callable that reads the result."""

    changes: DataFrame
    sink: Sink
    result: Callable[[], DataFrame]
    folder: OutputFolder

    @classmethod
    def into(
        cls, changes: DataFrame, table: StoredTable, folder: OutputFolder
    ) -> "StreamJob":
        """Create a job that appends ``changes`` to ``table``, or upserts them if it has a key."""
        return cls(changes, table.add, table.read, folder)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
        all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", self._progress)
            .trigger(**trigger)
            .foreachBatch(self._write)
        )
        with _STARTING, _apply_state_defaults(self.folder.spark):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available input and return the result (empty if no input ever arrived)."""
        spark, query = self.folder.spark, self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not files.glob(spark, f"{files.escape_glob(self._progress)}/commits/[0-9]*"):
            self.sink(spark.createDataFrame([], self.changes.schema), "no-input")
        return self.result()

    @property
    def _progress(self) -> str:
        return f"{self.folder.path}/_progress"

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State commits only if the whole batch is computed, even when the sink skips a replay.
            batch_df.count()
            self.sink(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()


def deduplicate_by_id(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Deduplicate on ``id_col`` without a watermark, so late rows are never lost or duplicated.

    Streaming deduplication shuffles all duplicates of an ID to one task with no map-side combine.
    If a producer may resend one row indefinitely, set ``spark.clickforge.floodGuard`` to drop
    duplicates within each Arrow batch before the shuffle, at the cost of a pass through Python.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_col)
            yield batch.take(pc.index_in(ids.unique(), ids))

    if df.sparkSession.conf.get(FLOOD_GUARD_SETTING, "false").lower() == "true":
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([id_col])


@contextlib.contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
