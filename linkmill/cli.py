"""Command-line interface: ``python -m linkmill JOB --data DIR --store DIR [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame

from linkmill.plans import (
    audits,
    batches,
    employers,
    entities,
    estimates,
    filings,
    history,
    learning,
    maintenance,
    match_quality,
    matching,
    refresh,
    registry,
    reports,
    trigrams,
)
from linkmill.session import build_session
from linkmill.sources.store import TableStore
from linkmill.streaming import filings as filing_streams
from linkmill.streaming import links as link_streams
from linkmill.streaming import new_companies as company_streams

JOB_MODULES = (
    registry,
    filings,
    employers,
    matching,
    refresh,
    batches,
    history,
    maintenance,
    entities,
    trigrams,
    reports,
    audits,
    match_quality,
    estimates,
    learning,
    filing_streams,
    company_streams,
    link_streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a function whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    value_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[0]
    converter = _parse_decimal if value_type is Decimal else value_type
    nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
    parser.add_argument(
        flag,
        type=converter,
        nargs=nargs,
        default=parameter.default,
        help="default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="linkmill", description="Fuzzy record linkage and enrichment on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--store", required=True, help="folder of the published tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, a few rows are shown",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write or show its result, and print the release notes if it published a new release."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, store_dir, output_dir = (
        options.pop(key) for key in ("job", "data", "store", "output")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("linkmill").setLevel(logging.INFO)
    spark = build_session(f"linkmill {job_name}")
    store_before = TableStore(spark, data_dir, store_dir)
    result_df = get_jobs()[job_name](spark, data_dir, store_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=40)
    store_after = TableStore(spark, data_dir, store_dir)
    if store_after.release_number > store_before.release_number:
        print(json.dumps({"release": store_after.release_number, **store_after.notes}))
