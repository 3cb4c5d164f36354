"""Command-line interface: ``python -m tripmetrics JOB --data-dir FOLDER [options]``.

Options are derived from each job's function signature, which keeps the CLI and the Python API in sync.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmetrics.jobs import JOBS
from tripmetrics.session import create_session
from tripmetrics.sources.tables import save


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


# Maps each job parameter to its argparse type and help text.
OPTIONS = {
    "data_dir": (str, "the folder with the input datasets and logs"),
    "output_dir": (
        str,
        "the folder for tables, logs and saved progress; a stream job resumes from it",
    ),
    "follow": (bool, "keep running instead of stopping at the end of the input"),
    "save_every": (
        str,
        "how often a following job takes in new input and saves its progress",
    ),
    "batch_limit": (
        int,
        "the most stretches per batch of a job that needs time order; else files or Kafka messages",
    ),
    "stretch": (
        minutes,
        "how many minutes of input a job that needs it in time order always takes whole",
    ),
    "max_disorder": (
        minutes,
        "how many minutes windows stay open for input that is added after later input",
    ),
    "input_complete": (
        bool,
        "no more input will come, so publish the windows that are open at its end too",
    ),
    "layer": (str, "raw, enriched or aggregated; by default all three"),
    "chunks_per_batch": (int, "the most five-minute chunks per batch"),
    "brokers": (
        str,
        "Kafka bootstrap servers, if the topics are there instead of in folders",
    ),
    "redis_url": (str, "a Redis server to keep a copy of the cache in"),
    "postgres_url": (
        str,
        "a PostgreSQL database to keep a copy of the lifetime tables in",
    ),
    "window_length": (minutes, "the length of a window in minutes"),
    "model_dir": (str, "the output folder of the job that saved the model"),
    "load_id": (
        str,
        "the name under which a load is applied only once; by default from its files and their rows",
    ),
    "entity": (str, "an entity type; a listing also takes wildcards"),
    "entity_id": (str, "the id to look up"),
    "as_of": (
        datetime.fromisoformat,
        "the moment at which cache entries must be alive, as ISO text",
    ),
    "start": (date.fromisoformat, "the first day to recompute"),
    "end": (date.fromisoformat, "the day after the last one to recompute"),
    "stop_at": (
        datetime.fromisoformat,
        "the arrival time after which the first run stops, as ISO text",
    ),
    "late_after": (
        minutes,
        "how many minutes after its trip's start a message counts as late",
    ),
    "places": (int, "the length of each ranking"),
    "share": (float, "the share of all trips from which an entity is listed"),
    "min_trips": (int, "how many shared trips link a driver and a passenger"),
    "segments": (int, "the number of segments"),
}


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    """Return the default of each job parameter, excluding the Spark session."""
    return {
        name: param.default
        for name, param in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _defaults(job: Callable) -> dict[str, object]:
    """Return a job's CLI options and their defaults, flattening dataclasses into one option per field."""
    defaults = {}
    for name, default in _get_parameter_defaults(job).items():
        defaults |= (
            dataclasses.asdict(default)
            if dataclasses.is_dataclass(default)
            else {name: default}
        )
    # Required for jobs that write tables or checkpoints; optional for reports, which can just be printed.
    defaults["output_dir"] = (
        inspect.Parameter.empty if "output_dir" in defaults else None
    )
    return defaults


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    arg_type, help_text = OPTIONS[name]
    flag = f"--{name.replace('_', '-')}"
    if arg_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True, help=help_text)
    else:
        parser.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=help_text + (" (%(default)s)" if default else ""),
        )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tripmetrics", description="Ride-hailing trip metrics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for option, default in _defaults(job).items():
            _add_option(subparser, option, default)
        subparser.set_defaults(function=job)
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print this many rows of the result",
        )
    return parser


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the selected job. If an output directory is given, save a report as a table named after its job."""
    job, arg_values = arguments.function, vars(arguments)
    options = {}
    for name, default in _get_parameter_defaults(job).items():
        if dataclasses.is_dataclass(default):
            options[name] = type(default)(
                **{field: arg_values[field] for field in dataclasses.asdict(default)}
            )
        else:
            options[name] = arg_values[name]
    result = job(spark, **options)
    if arguments.output_dir and "output_dir" not in options:
        return save(result, arguments.output_dir, arguments.job)
    return result


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job and print the first result rows if ``--show`` is set or no output directory is given."""
    arguments = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmetrics").setLevel(logging.INFO)
    result = run_job(create_session(f"tripmetrics {arguments.job}"), arguments)
    if arguments.show or not arguments.output_dir:
        result.show(arguments.show or 20, truncate=False)
