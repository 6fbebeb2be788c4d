"""Command-line interface. Each job function is a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from moodwire.jobs import dashboard, intake, scoring, streams, training
from moodwire.plans import run_query
from moodwire.session import build_session

JOBS: Sequence[Callable] = (
    intake.flatten_feed,
    intake.emit_wire_lines,
    intake.quarantine_feed,
    intake.load_corpus,
    intake.quarantine_corpus,
    training.train_model,
    training.tune_model,
    training.compare_models,
    training.export_terms,
    training.discover_subjects,
    scoring.evaluate_model,
    scoring.rescore_sessions,
    streams.score_stream,
    streams.run_live_dashboard,
    streams.keep_reports_live,
    streams.publish_closed_minutes,
    streams.deduplicate_feed,
    dashboard.refresh_dashboard,
    dashboard.find_posts,
    run_query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "moodwire", description="Sentiment analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    parser.add_argument(
        "--save", help="a new folder in which to store the result as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        hints = typing.get_type_hints(job)
        _spark, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter, hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job, master, n_rows_to_show, output_path = map(
        options.pop, ["job", "master", "show", "save"]
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result_df = job(spark, **options)
    except KeyboardInterrupt:
        raise SystemExit("Interrupted") from None
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=60)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: type
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if hint is bool:
        parser.add_argument(flag, action="store_true")
        return
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        flag,
        type=(typing.get_args(hint) or [hint])[0],
        nargs="+" if typing.get_origin(hint) is Sequence else None,
        required=is_required,
        default=None if is_required else parameter.default,
        help=(
            None
            if is_required or parameter.default is None
            else f"default: {parameter.default}"
        ),
    )
