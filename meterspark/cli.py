"""Command-line interface to list jobs, run a job, or ingest delivered CSV files."""

import argparse
import inspect
import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace

from meterspark import catalog
from meterspark.plans.features.settings import FeatureSettings
from meterspark.plans.ingest.loading import import_tables
from meterspark.plans.ingest.preparation import prepare_features
from meterspark.session import build_session
from meterspark.sources.storage import Location
from meterspark.sources.versioned import PERIODS
from meterspark.streaming.deliveries import load_new_deliveries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meterspark").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run one job on a data folder")
    run_parser.add_argument(
        "job", choices=catalog.get_jobs(), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder to store in; without it the first rows are shown"
    )
    run_parser.add_argument(
        "--period", choices=PERIODS, help="how a changing table is partitioned"
    )
    run_parser.add_argument(
        "--buckets", type=int, help="hash buckets of a table per meter or site"
    )
    _add_feature_options(run_parser)
    run_parser.set_defaults(command=_run_job)

    for name, command, help_text in (
        ("import", _run_import, "turn delivered CSV files into a data folder"),
        ("prepare", _run_prepare, "turn delivered CSV files into feature tables"),
    ):
        ingest_parser = subparsers.add_parser(name, help=help_text)
        ingest_parser.add_argument(
            "folders", nargs="+", help="delivery folders, or glob patterns of them"
        )
        ingest_parser.add_argument("--output", required=True, help="folder to store in")
        ingest_parser.set_defaults(command=command)
        if command is _run_prepare:
            _add_feature_options(ingest_parser)

    follow_parser = subparsers.add_parser(
        "follow", help="load the delivery folders that are new in an inbox"
    )
    follow_parser.add_argument(
        "inbox", help="folder into which delivery folders are moved"
    )
    follow_parser.add_argument("--output", required=True, help="folder to store in")
    follow_parser.set_defaults(command=_run_incremental_load)
    return parser


def _add_feature_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("features")
    group.add_argument(
        "--lagged", nargs="*", metavar="MEASURE", help="weather measures to lag"
    )
    group.add_argument("--lag-hours", type=int, help="how many hours back the lags go")
    group.add_argument(
        "--skip", nargs="*", metavar="STEP", help="feature steps to leave out"
    )
    group.add_argument(
        "--faulty", nargs="*", type=_parse_meter, metavar="BUILDING:TYPE"
    )
    group.add_argument("--narrow-integers", action="store_true", default=None)


def _parse_meter(text: str) -> tuple[int, str]:
    building_id, meter_type = text.split(":")
    return int(building_id), meter_type


def _get_provided_options(arguments: argparse.Namespace, names: Iterable[str]) -> dict:
    return {
        name: value for name in names if (value := getattr(arguments, name)) is not None
    }


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalog.get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.get_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    options = _get_provided_options(arguments, ["period", "buckets"])
    if overrides := _get_provided_options(
        arguments, FeatureSettings.__dataclass_fields__
    ):
        if "settings" not in parameters:
            raise SystemExit(f"{arguments.job} takes no feature options.")
        options["settings"] = replace(parameters["settings"].default, **overrides)
    if job_writes_output := "output" in parameters:
        options["output"] = arguments.output
    result_df = job(build_session(), arguments.data, **options)
    if arguments.output is None:
        result_df.show(truncate=40)
    elif not job_writes_output:
        (
            Location(result_df.sparkSession, arguments.output) / arguments.job
        ).write_table(result_df)


def _run_import(arguments: argparse.Namespace) -> None:
    import_tables(build_session(), arguments.folders, arguments.output)


def _run_prepare(arguments: argparse.Namespace) -> None:
    settings = FeatureSettings(
        **_get_provided_options(arguments, FeatureSettings.__dataclass_fields__)
    )
    prepare_features(build_session(), arguments.folders, arguments.output, settings)


def _run_incremental_load(arguments: argparse.Namespace) -> None:
    load_new_deliveries(build_session(), arguments.inbox, arguments.output)
