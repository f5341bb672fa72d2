"""Command-line interface for running the study, using its saved outputs, and listing or running named queries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shrinkfit.functions.metrics import shown
from shrinkfit.jobs.explore import PROFILES, compute_profiles
from shrinkfit.jobs.prepare import load_sets
from shrinkfit.jobs.publish import model_path
from shrinkfit.jobs.results import ResultsTable
from shrinkfit.jobs.scoring import score_requests
from shrinkfit.jobs.study import run_study
from shrinkfit.operators.splits import SET_LABELS
from shrinkfit.plans.index import get_named_queries
from shrinkfit.session import build_session
from shrinkfit.sources.saved import save_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shrinkfit", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    study_parser = subparsers.add_parser(
        "study", help="run the whole study on a text archive"
    )
    study_parser.add_argument(
        "--ratings",
        required=True,
        help="file or folder of user_id::item_id::rating::ts lines",
    )
    study_parser.add_argument(
        "--movies", required=True, help="file or folder of item_id::title::genres lines"
    )
    study_parser.add_argument(
        "--output",
        required=True,
        help="folder for the sets, curves, report tables and results",
    )
    study_parser.add_argument(
        "--fresh",
        action="store_true",
        help="read the archive again even if sets are saved",
    )
    study_parser.set_defaults(command=_run_study_command)

    results_parser = subparsers.add_parser(
        "results", help="show the comparison that a study saved"
    )
    results_parser.add_argument(
        "--output", required=True, help="the study's output folder"
    )
    results_parser.add_argument("--first", type=int, help="show only this many steps")
    results_parser.set_defaults(command=_run_results_command)

    profile_parser = subparsers.add_parser(
        "profile", help="profile one of the sets that a study saved"
    )
    profile_parser.add_argument(
        "--output", required=True, help="the study's output folder"
    )
    profile_parser.add_argument("--set", default="dev", choices=SET_LABELS)
    profile_parser.add_argument(
        "--only", nargs="+", default=list(PROFILES), choices=PROFILES, metavar="PROFILE"
    )
    profile_parser.set_defaults(command=_run_profile_command)

    score_parser = subparsers.add_parser(
        "score", help="predict ratings with the tuned model that a study saved"
    )
    score_parser.add_argument(
        "--output", required=True, help="the study's output folder"
    )
    score_parser.add_argument(
        "--requests",
        required=True,
        help="Parquet table of request_id, user_id, item_id",
    )
    score_parser.set_defaults(command=_run_score_command)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_run_list_command
    )

    query_parser = subparsers.add_parser(
        "query", help="run a named query on a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with ratings.parquet, movies.parquet, ..."
    )
    query_parser.add_argument(
        "--output",
        help="folder for the whole result and for any state that the query keeps",
    )
    query_parser.set_defaults(command=_run_query_command)
    return parser


def _run_study_command(options: argparse.Namespace) -> None:
    results = run_study(
        build_session(),
        options.ratings,
        options.movies,
        options.output,
        resume=not options.fresh,
    )
    results.show(truncate=False)


def _run_results_command(options: argparse.Namespace) -> None:
    results = ResultsTable(build_session(), options.output).load(options.first)
    results.withColumn("rmse", shown("rmse")).show(truncate=False)


def _run_profile_command(options: argparse.Namespace) -> None:
    profiles = compute_profiles(
        load_sets(build_session(), options.output)[options.set], options.only
    )
    save_table(profiles, f"{options.output}/profiles/{options.set}").orderBy(
        "profile", "position"
    ).show(truncate=70)


def _run_score_command(options: argparse.Namespace) -> None:
    requests = build_session().read.parquet(options.requests)
    score_requests(
        requests, None, model_path(options.output), f"{options.output}/predictions"
    ).show()


def _run_list_command(_: argparse.Namespace) -> None:
    for name, query in get_named_queries().items():
        print(f"{name:32}{query.summary}")


def _run_query_command(options: argparse.Namespace) -> None:
    query = get_named_queries()[options.name]
    output_kwargs = (
        {"output_dir": f"{options.output}/state"}
        if options.output and query.saves_output
        else {}
    )
    result = query.run(build_session(), options.data, **output_kwargs)
    if options.output:
        result = save_table(result, f"{options.output}/result")
    result.show(truncate=70)
