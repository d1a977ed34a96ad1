"""Command-line interface: ``python -m hearthwatt JOB SOURCE [options]``.

Each job's options are generated from its function signature, and its help text from the docstring. Three
additional commands, ``sql``, ``compact`` and ``unused_folders``, operate on an entire warehouse.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.jobs import Job, get_all_jobs
from hearthwatt.session import build_session
from hearthwatt.sources.warehouse import Warehouse
from hearthwatt.streaming.runner import Pace

_VALUE_PARSERS = {"date": date.fromisoformat, "int": int}
# Reference dates that default to today in batch jobs. All other date parameters are required.
_DEFAULT_TO_TODAY_PARAMS = ("billing_day", "as_of")
_HELP = {
    "source": "a folder of NAME.parquet tables, a warehouse, or kafka://host:port[?group.id=...] for topics",
    "target": "the warehouse folder to write to",
    "warehouse": "a folder that jobs have used as their target",
    "topic": "the one topic to read, without its prefix; all topics if left out",
    "topic_prefix": "what comes before the topic names",
    "line_folder": "a folder in which to write each batch's points as lines for a time-series store",
    "mode": "keep or recreate existing context tables (default: %(default)s)",
}


def sql(spark: SparkSession, warehouse: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement on the tables of a warehouse. SHOW VIEWS lists them."""
    Warehouse(spark, warehouse).snapshot().create_views()
    return spark.sql(statement)


def compact(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compact each table by merging folders that cover the same days, then list the unreferenced folders."""
    with Warehouse(spark, warehouse).transaction() as tx:
        for table in tx.tables():
            tx.compact(table)
    return unused_folders(spark, warehouse)


def unused_folders(spark: SparkSession, warehouse: str) -> DataFrame:
    """List warehouse folders no longer referenced by any table. Delete them only when no job is running."""
    folders = F.lit(Warehouse(spark, warehouse).unused_folders()).cast("array<string>")
    return spark.tvf.explode(folders).toDF("folder")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hearthwatt", description="Household energy jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in (*get_all_jobs().values(), sql, compact, unused_folders):
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                job.__name__, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    is_streaming = any(isinstance(parameter.default, Pace) for parameter in parameters)
    for parameter in parameters:
        name, default = parameter.name, parameter.default
        if default is inspect.Parameter.empty:
            subparser.add_argument(name, help=_HELP.get(name))
        elif isinstance(default, Pace):
            subparser.add_argument(
                "--interval",
                help="keep running, with a batch this often, such as '5 minutes'",
            )
            subparser.add_argument(
                "--bytes-per-batch",
                type=int,
                default=default.bytes_per_batch,
                help="default: %(default)s",
            )
        else:
            is_date = isinstance(default, date)
            required = (
                name == "target"
                or is_date
                and (is_streaming or name not in _DEFAULT_TO_TODAY_PARAMS)
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_VALUE_PARSERS.get(
                    parameter.annotation.removesuffix(" | None"), str
                ),
                default=datetime.now(UTC).date() if is_date else default,
                required=required,
                help=_HELP.get(
                    name, "as YYYY-MM-DD" if required else "default: %(default)s"
                ),
            )
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its first rows are shown",
    )
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. The process exits with an error on any failure."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark_conf = dict(options.pop("conf"))
    if "interval" in options:
        options["pace"] = Pace(options.pop("interval"), options.pop("bytes_per_batch"))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthwatt").setLevel(logging.INFO)
    result_df = job(build_session(f"hearthwatt {job.__name__}", spark_conf), **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)
