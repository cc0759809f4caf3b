"""Command-line interface to list the text jobs or run one on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from meterspark.llm import queries
from meterspark.session import build_session
from meterspark.sources.storage import Location

# Maps each job to its input tables.
JOBS = {
    queries.url_verdicts: ["pages"],
    queries.page_articles: ["pages"],
    queries.archived_pages: ["pages"],
    queries.quality_verdicts: ["documents"],
    queries.quality_rule_ablations: ["documents"],
    queries.quality_scores: ["documents", "labels"],
    queries.near_duplicate_classes: ["documents"],
    queries.contaminated_documents: ["documents", "benchmark"],
    queries.personal_data: ["documents"],
    queries.language_model_scores: ["documents"],
    queries.packed_pieces: ["documents"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="meterspark.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run one job")
    job_names = [job.__name__ for job in JOBS]
    run_parser.add_argument(
        "job", choices=job_names, metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output", help="folder to store in; without it the first rows are shown"
    )
    run_parser.set_defaults(command=_run)

    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meterspark").setLevel(logging.INFO)
    arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    for job in JOBS:
        print(f"{job.__name__:26}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Show a job's result, or write it unless a previous run on the same input files did so."""
    spark = build_session()
    job = getattr(queries, arguments.job)
    data_dir = arguments.data
    if arguments.output is None:
        job(spark, data_dir).show(truncate=40)
        return
    input_paths = [queries.table_path(data_dir, name) for name in JOBS[job]]
    options = (
        {"output": arguments.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    output_dir = Location.output(spark, arguments.output, input_paths) / arguments.job
    output_dir.stage(lambda: job(spark, data_dir, **options))
