"""Command-line interface for running jobs. Options are generated from each job's signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from aeromargin import plans
from aeromargin.errors import AeromarginError
from aeromargin.policy import AllocationPolicy
from aeromargin.session import build_session
from aeromargin.sources.csv_tables import write_csv
from aeromargin.sources.policies import read_policy_file
from aeromargin.streaming import jobs as streaming_jobs

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

_OPTION_HELP = {
    "aliases": "further column names, each as feed.field=NAME",
    "allowed_drift": "the largest passing gap, as a fraction of the reported cost",
    "as_of": "the last month that the model may see",
    "buckets": "into how many parts a new table divides each month; a merge rewrites whole parts",
    "carrier": "the airline's code",
    "closed_at": "the instant of the close",
    "configuration": "a name in allocation_settings, or a YAML or JSON policy file",
    "cost_unit": "the dollars that a filed cost of 1 stands for",
    "factor": "how many times above or below the median a fare is an outlier",
    "fares": "the CSV file of fare facts",
    "files": "read just these files, absolute or within the data folder",
    "financials": "the CSV file of financial facts",
    "first_load_until": "the instant up to which a new warehouse is loaded in one go",
    "fraction": "the part of the itineraries to draw",
    "from_intake": "the data folder is a warehouse that holds an intake",
    "fuel_pcts": "signed changes in fuel expense, in percent",
    "gate": "fail the run if a check fails",
    "groups": "the number of peer groups",
    "hold_out_before": "markets with an airport that sorts before this are not learned from",
    "iterations": "how often scores are passed along the links",
    "lf_points": "signed changes in load factor, in percentage points",
    "max_passes": "how often, at most, losing markets are dropped",
    "min_months": "the shortest streak to report",
    "min_share": "the smallest part of all tickets to report",
    "min_tickets": "the fewest tickets that give a market a median",
    "month": "the month, as YYYY-MM",
    "multi_line": "cells may hold line breaks, which takes one more pass over the files",
    "passes": "how often months and markets are scaled",
    "pause_at": "the month before which the first run stops",
    "pct": "the signed change in fuel expense, in percent",
    "percentiles": "the percentiles to estimate",
    "places": "the length of each list",
    "points": "signed changes in load factor, in percentage points",
    "policy": "a YAML or JSON file of burn rates and weights",
    "rebuild": "build the facts anew from the raw tables first",
    "refit": "fit the model anew, instead of using the stored one",
    "scenario": "baseline, or shocked for the stored fuel shock",
    "seed": "another seed draws another sample",
    "segments": "the CSV file of segment facts",
    "strict": "stop on an impossible period, or a month without financials",
    "warehouse_dir": "where tables are stored and reused",
    "withdraw": "copies, for rows sent twice, or filings like fuel:WN:2023-07 and costs:WN:2023-Q3",
}


def find_jobs() -> dict[str, Job]:
    """Discover jobs by name: public functions of ``(spark, data_dir)`` that return a DataFrame."""
    plan_modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [*(import_module(module.name) for module in plan_modules), streaming_jobs]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and _is_job(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="aeromargin", description="Airline route economics."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the inputs")
        command.add_argument(
            "--csv-out", help="write the whole result to this new folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv``. Return 1 on invalid input or a failed data quality gate."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aeromargin").setLevel(logging.INFO)
    try:
        options = vars(build_parser().parse_args(argv))
        job = options.pop("job")
        csv_out = options.pop("csv_out")
        result = job(build_session(), **options)
    except AeromarginError as error:
        log.error("%s", error)
        return 1
    if csv_out:
        write_csv(result, csv_out)
    else:
        result.show(truncate=False)
    return 0


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _argument_options(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    default = parameter.default
    option = {"default": default, "help": _OPTION_HELP.get(parameter.name, "")}
    if AllocationPolicy in (annotation, *get_args(annotation)):
        return {**option, "type": read_policy_file}
    if default not in (None, ()):
        option["help"] += " (default: %(default)s)"
    if annotation is bool:
        return {**option, "action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is tuple:
        option["nargs"] = "+"
    # For ``tuple[int, ...]`` and ``str | None``, the first type argument is the value type.
    return {**option, "type": (get_args(annotation) or [annotation])[0]}
