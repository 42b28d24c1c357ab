"""Command-line interface with one subcommand per job."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lotledger.catalog import QUERIES
from lotledger.errors import InputError
from lotledger.plans.forecast.models import PriceForest
from lotledger.plans.forecast.outlook import forecast_from_roll
from lotledger.plans.roll.area_summary import AreaSummary
from lotledger.plans.roll.corrections import CorrectedRoll
from lotledger.plans.roll.ingest import (
    Delivery,
    ingest_delivery,
    upsert_year_partitions,
)
from lotledger.plans.roll.publishing import publish_roll
from lotledger.plans.study.folder import StudyFolder
from lotledger.plans.study.inputs import StudyInputs
from lotledger.plans.study.runner import run_study, build_table_inventory
from lotledger.plans.study.stages import STAGES
from lotledger.session import build_session
from lotledger.settings import DEFAULTS, ForestSettings, StudySettings
from lotledger.sources.schemas import TAX_UPDATES
from lotledger.sources.tables import read_input_with_schema, store
from lotledger.sources.text_lines import read_text_lines
from lotledger.streaming.arrivals import read_export_file_stream
from lotledger.streaming.deliveries import LandedDeliveries

_PATH_HELP = {
    "cpi": "monthly consumer price index",
    "roll": "assessment roll",
    "registry": "address registry",
    "gazetteer": "saved answers of a geocoding service (optional)",
    "stations": "positions of the transit stations",
    "updates": "corrections to the roll",
    "delivery": "folder of delivered text files",
    "quarantine": "folder for rejected files and damaged lines",
    "model": "saved forest",
    "output": "folder to write to",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    if options.job is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.job(spark or build_session(), options)
    except (InputError, AnalysisException) as error:
        print(f"lotledger: {error}", file=sys.stderr)
        return 1
    return 0


def _run_study(spark: SparkSession, options: Namespace) -> None:
    """Run the full price study or selected stages."""
    folder = StudyFolder(spark, options.output, options.format)
    settings = _build_settings(options)
    inputs = StudyInputs(**_get_field_overrides(options, StudyInputs))
    run_study(
        inputs, folder, settings, stages=options.stage or STAGES, resume=options.resume
    )
    if not options.stage:
        build_table_inventory(folder, settings).show(truncate=False)
        folder.read("price_analysis").show(truncate=False)
        folder.read("validation_scores").filter("scope = 'all'").show(truncate=False)
        folder.read("model_summary").show(truncate=False, vertical=True)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Validate delivered files and write their rows partitioned by report year."""
    ingest_delivery(read_text_lines(spark, options.delivery), options.output)


def _run_watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest delivered files as a stream, processing each exactly once."""
    deliveries = LandedDeliveries(spark, options.output)
    deliveries.start(
        read_export_file_stream(spark, options.delivery), options.every
    ).awaitTermination()


def _run_load(spark: SparkSession, options: Namespace) -> None:
    """Upsert the delivered report-year partitions into the stored roll."""
    delivery = Delivery(read_text_lines(spark, options.delivery))
    upsert_year_partitions(delivery, options.output, options.quarantine).orderBy(
        "report_year"
    ).show()


def _run_publish(spark: SparkSession, options: Namespace) -> None:
    """Export the roll as delimited text, partitioned by report year."""
    publish_roll(StudyInputs(roll=options.roll).open(spark, "roll"), options.output)


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge corrections into a stored copy of the roll."""
    corrected_roll = CorrectedRoll(spark, options.output)
    corrected_roll.start_from(StudyInputs(roll=options.roll).open(spark, "roll"))
    corrected_roll.merge(read_input_with_schema(spark, options.updates, TAX_UPDATES))


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Apply corrections to the stored summary by year and postal area."""
    summary = AreaSummary(spark, options.output)
    summary.start_from(StudyInputs(roll=options.roll).open(spark, "roll"))
    summary.apply_by_month(read_input_with_schema(spark, options.updates, TAX_UPDATES))


def _run_score(spark: SparkSession, options: Namespace) -> None:
    """Forecast the year after the roll's latest year with a saved random forest model."""
    forest = PriceForest.load(spark, options.model)
    roll = StudyInputs(roll=options.roll).open(spark, "roll")
    store(
        forecast_from_roll(forest, roll, options.newest_year, _build_settings(options)),
        options.output,
    )


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on a directory of Parquet tables."""
    query = QUERIES[options.name]
    parameters = inspect.signature(query).parameters
    kwargs = {}
    if writes_output := "output" in parameters:
        kwargs["output"] = options.output
    if "settings" in parameters:
        kwargs["settings"] = _build_settings(options, parameters["settings"].default)
    result = query(spark, options.data_dir, **kwargs)
    if options.output and not writes_output:
        result = store(result, options.output)
    result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lotledger", description="Property price analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    study = add_command("study", _run_study, "output")
    for stage in STAGES.values():
        for name in stage.inputs + stage.optional_inputs:
            study.add_argument(f"--{name}", help=_PATH_HELP[name])
    study.add_argument(
        "--multiline", action="store_true", help="values may hold line breaks"
    )
    study.add_argument(
        "--stage", action="append", choices=STAGES, help="run only these stages"
    )
    study.add_argument(
        "--resume", action="store_true", help="reuse the stages that are finished"
    )
    study.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    _add_settings_arguments(study)

    add_command("ingest", _ingest, "delivery", "output")
    watch = add_command("watch", _run_watch, "delivery", "output")
    watch.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    add_command("load", _run_load, "delivery", "output", "quarantine")
    add_command("publish", _run_publish, "roll", "output")
    add_command("merge", _run_merge, "roll", "updates", "output")
    add_command("refresh", _run_refresh, "roll", "updates", "output")
    score = add_command("score", _run_score, "model", "roll", "output")
    score.add_argument("--newest-year", type=int, required=True)
    _add_settings_arguments(score)

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="folder with one Parquet table per input")
    query.add_argument("--output", help=_PATH_HELP["output"])
    _add_settings_arguments(query)
    subparsers.add_parser("list", help="List the queries.").set_defaults(job=None)
    return parser


def _add_settings_arguments(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "settings", "Described in lotledger.StudySettings."
    )
    for name in (
        "base-year",
        "anchor-year",
        "sample-size",
        "seed",
        "trees",
        "max-depth",
    ):
        group.add_argument(f"--{name}", type=int)
    for name in ("cpi-series", "city", "country"):
        group.add_argument(f"--{name}")
    group.add_argument("--price-step", type=float)
    group.add_argument("--excluded-zoning", nargs="*")
    group.add_argument("--adjustment", choices=("index", "deflate"))
    group.add_argument("--distance-unit", choices=("degrees", "km"))


def _build_settings(
    options: Namespace, defaults: StudySettings = DEFAULTS
) -> StudySettings:
    forest = replace(defaults.forest, **_get_field_overrides(options, ForestSettings))
    return replace(
        defaults, **_get_field_overrides(options, StudySettings), forest=forest
    )


def _get_field_overrides(options: Namespace, dataclass_type: type) -> dict:
    """Return the supplied options that match the fields of a dataclass."""
    values = {
        field.name: getattr(options, field.name, None)
        for field in fields(dataclass_type)
    }
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
        if value is not None
    }
