"""Command line: predict clicks from CSV files, ingest deliveries, or run any job by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from clickforge import catalogue
from clickforge.models.boosting import BoostingSettings
from clickforge.operators.embeddings import SkipGram
from clickforge.plans import ingest, prediction
from clickforge.plans.features import MODEL_FAMILIES, OPTIONAL_FAMILIES, FeatureSettings
from clickforge.runtime import build_session
from clickforge.sources.stored import OutputFolder
from clickforge.streaming.ingest import csv_ingest_job


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    feature_settings = FeatureSettings(
        families=tuple(options.families),
        legacy=options.legacy,
        origin_day=options.origin_day,
        scored_days=tuple(options.scored_days),
        skip_gram=SkipGram(partitions=options.partitions),
    )
    boosting_args = {
        field.name: getattr(options, field.name) for field in fields(BoostingSettings)
    }
    settings = prediction.JobSettings(
        feature_settings, BoostingSettings(**boosting_args)
    )
    prediction.predict_clicks(spark, options.input, options.output, settings)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.every:
        job = csv_ingest_job(options.input, OutputFolder(spark, options.output))
        job.start(options.every).awaitTermination()
    else:
        ingest.ingest_delivery(spark, options.input, options.output)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = catalogue.discover_jobs()[options.job]
    has_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        spark,
        options.input,
        **({"output_dir": options.output} if has_output_dir else {}),
    )
    OutputFolder(spark, options.output).table("result").replace(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickforge", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument("--input", required=True, help="folder to read")
    io_args.add_argument(
        "--output", required=True, help="folder to write to, and to resume from"
    )

    predict_cmd = commands.add_parser(
        "predict", parents=[io_args], help="CSV files to probabilities"
    )
    predict_cmd.set_defaults(action=_predict)
    for field in fields(BoostingSettings):
        flag = "--" + field.name.replace("_", "-")
        predict_cmd.add_argument(
            flag, type=field.type, default=field.default, help="[%(default)s]"
        )
    families = (*MODEL_FAMILIES, *OPTIONAL_FAMILIES)
    defaults = FeatureSettings()
    predict_cmd.add_argument(
        "--families", nargs="+", choices=families, default=defaults.families
    )
    predict_cmd.add_argument("--origin-day", type=int, default=defaults.origin_day)
    predict_cmd.add_argument(
        "--scored-days", type=int, nargs=2, default=defaults.scored_days
    )
    predict_cmd.add_argument(
        "--legacy", action="store_true", help="use the legacy feature layout"
    )

    ingest_cmd = commands.add_parser(
        "ingest", parents=[io_args], help="CSV files to typed tables"
    )
    ingest_cmd.set_defaults(action=_run_ingest)
    ingest_cmd.add_argument(
        "--every", help="keep watching for files at this interval: '5 minutes'"
    )

    run_cmd = commands.add_parser(
        "run", parents=[io_args], help="run a job on the Parquet tables"
    )
    run_cmd.set_defaults(action=_run_job)
    run_cmd.add_argument(
        "job", choices=sorted(catalogue.discover_jobs()), metavar="job"
    )

    commands.add_parser("list", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(catalogue.discover_jobs().items()):
            print(f"{name:28} {catalogue.get_job_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clickforge").setLevel(logging.INFO)
    try:
        options.action(build_session(), options)
    except (prediction.DeliveryError, FileNotFoundError) as error:
        raise SystemExit(f"clickforge: {error}") from error
