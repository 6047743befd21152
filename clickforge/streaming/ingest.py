"""Streaming ingestion of CSV files, the impression feed and label updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.rows import drop_null_rows, union_by_name
from clickforge.plans import ingest, preset
from clickforge.plans.maintenance import REPORT_ORDER
from clickforge.plans.preset import ID, LABEL, PRODUCT, USER
from clickforge.runtime import map_concurrently
from clickforge.sources import delivery, inputs
from clickforge.sources.stored import OutputFolder
from clickforge.streaming.runner import StreamJob, deduplicate_by_id

CLEAN_TIME_COLUMNS = ("day", "hour", "minute", "time_id", "time_bin_7")


def csv_ingest_job(landing_dir: str, folder: OutputFolder) -> StreamJob:
    """Build a job that appends new files to the typed tables, ``quarantine`` and ``ledger``."""
    spark = folder.spark

    def write_batch(validated_df: DataFrame, tag: str) -> None:
        tables = ingest.delivery_tables(validated_df)
        map_concurrently(
            spark, lambda name: folder.table(name).add(tables[name], tag), tables
        )

    def read_ledger() -> DataFrame:
        # Aggregate per file, since a file may span multiple micro-batches.
        ledger_df = folder.table(ingest.LEDGER).read()
        return (
            ledger_df.groupBy(delivery.KIND, delivery.FILE_NAME)
            .sum()
            .toDF(*ledger_df.columns)
        )

    return StreamJob(
        delivery.read_stream(spark, landing_dir), write_batch, read_ledger, folder
    )


def clean_impressions_job(feed_df: DataFrame, folder: OutputFolder) -> StreamJob:
    """Build the ``clean_impressions`` job: deduplicate, recode, add time features and append."""
    columns = list(inputs.COLUMNS[inputs.TRAIN])
    clean_df = preset.timed(
        preset.clean_profile_columns(deduplicate_by_id(feed_df.select(*columns)))
    )
    table = folder.table("clean_impressions")
    return StreamJob.into(clean_df.select(*columns, *CLEAN_TIME_COLUMNS), table, folder)


def label_join_job(
    feed_df: DataFrame, updates_df: DataFrame, folder: OutputFolder
) -> StreamJob:
    """Build a job that upserts impressions with their latest label into ``labelled_impressions``.

    The streams are unioned and aggregated by ID. Unlike a stream-stream outer join, this needs no
    watermark, so the two sides can arrive in either order and arbitrarily late.
    """
    impressions_df = feed_df.select(
        ID, USER, PRODUCT, LABEL, F.lit(True).alias("was_shown")
    )
    reports_df = deduplicate_by_id(
        drop_null_rows(updates_df, LABEL), "update_id"
    ).select(ID, F.struct(*REPORT_ORDER, LABEL).alias("report"))
    labelled_df = (
        union_by_name([impressions_df, reports_df])
        .groupBy(ID)
        .agg(
            *(F.max(name).alias(name) for name in ("was_shown", USER, PRODUCT)),
            F.coalesce(F.max("report")[LABEL], F.max(LABEL)).alias(LABEL),
            F.count("report").alias("reports"),
        )
    )
    table = folder.table("labelled_impressions", key=[ID])
    return StreamJob.into(
        labelled_df.filter("was_shown").drop("was_shown"), table, folder
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each file in the archived delivery exactly once and return the per-file ledger."""
    folder = OutputFolder(spark, output_dir)
    return csv_ingest_job(ingest.unpacked_delivery(data_dir, folder), folder).drain()


def stream_clean_impressions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return ``clean_impressions`` from a feed with duplicate and late-arriving rows."""
    feed_df = inputs.read_stream(spark, data_dir, inputs.FEED)
    return clean_impressions_job(feed_df, OutputFolder(spark, output_dir)).drain()


def stream_label_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the impression stream with label updates to produce data for the next training run."""
    feed_df = inputs.read_stream(spark, data_dir, inputs.FEED)
    updates_df = inputs.read_stream(spark, data_dir, inputs.LABEL_UPDATES)
    return label_join_job(feed_df, updates_df, OutputFolder(spark, output_dir)).drain()
