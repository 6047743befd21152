"""Test that streaming matches batch results across micro-batches, late duplicates and restarts."""

from pathlib import Path

import pytest

from clickforge import statements
from clickforge.sources import inputs
from clickforge.streaming import ingest
from clickforge.streaming.runner import FLOOD_GUARD_SETTING
from tests import awkward
from tests.support import (
    column,
    pairwise_auc,
    to_pandas,
)


def test_stream_without_input_returns_empty_result(tmp_path, folder):
    assert ingest.csv_ingest_job(str(tmp_path), folder).drain().collect() == []


def test_running_stream_ingests_new_files_and_drops_duplicate_bursts(
    spark, tmp_path, folder
):
    landing_dir = Path(inputs.get_table_path(tmp_path, inputs.FEED))
    landing_dir.mkdir()
    feed_df = inputs.read_stream(spark, str(tmp_path), inputs.FEED)
    spark.conf.set(FLOOD_GUARD_SETTING, "true")
    job = ingest.clean_impressions_job(feed_df, folder)
    spark.conf.unset(FLOOD_GUARD_SETTING)
    original_conf = spark.conf.getAll
    query = job.start(every="200 milliseconds")
    try:
        for file_number in (1, 2):
            rows = awkward.impressions(range(file_number)) * 2000
            awkward.write_table(tmp_path / "incoming", inputs.FEED, rows)
            (tmp_path / "incoming").rename(landing_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert column(job.result(), "id") == list(range(file_number))
        batches = [
            progress for progress in query.recentProgress if progress.numInputRows
        ]
    finally:
        query.stop()
    state_metrics = batches[-1].stateOperators[0].customMetrics
    assert state_metrics["numDroppedDuplicateRows"] == 1
    assert any(name.startswith("rocksdb") for name in state_metrics)
    assert spark.conf.getAll == original_conf
