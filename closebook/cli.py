"""Run a report, check or job by name.

Exits with status 1 if a check or validation job fails, so a scheduler can act on it.
"""

from __future__ import annotations

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from closebook.catalog import CHECKS, QUERIES, REPORTS, TOOLS
from closebook.functions.calendar import parse_month
from closebook.jobs import refresh, validation
from closebook.jobs.pages import all_pages_refresh
from closebook.operators.security import ROLES, find_user
from closebook.plans.bridges import COMPARISONS
from closebook.session import build_session
from closebook.settings import Settings, Slicers
from closebook.sources.folders import materialize
from closebook.sources.warehouse import FORMAT_OPTIONS, Warehouse
from closebook.streaming.revenue import stream_load_monitor, stream_revenue_totals

MAX_DISPLAY_ROWS = 50
# Commands that run on behalf of a user and return no data without one.
USER_SCOPED_QUERIES = (*REPORTS, all_pages_refresh)

# Each job fails if its flag column is false in any row. The morning import is omitted because it publishes regardless.
PASS_FLAG_COLUMNS = {
    refresh.daily_refresh_run: "validation_pass",
    validation.post_refresh_validation: "passed",
    validation.validation_query_suite: "passed",
    validation.gl_monthly_reconciliation: "passed",
}
# Use few shuffle partitions: these streams have little state but write a file per state partition in every micro-batch.
SPARK_CONF_OVERRIDES = {
    stream: {"spark.sql.shuffle.partitions": "8"}
    for stream in (stream_revenue_totals, stream_load_monitor)
}
# Options added to a command when its function has a parameter of the same name.
QUERY_OPTIONS = {
    "month": {"type": parse_month, "metavar": "YYYY-MM", "help": "the month to report"},
    "by": {"nargs": "*", "metavar": "COLUMN", "help": "the columns to group by"},
    "count": {"type": int, "help": "how many of the leading entries to keep"},
    "comparison": {
        "choices": list(COMPARISONS),
        "help": "the prior period: a month or a year before",
    },
    "complete": {
        "action": "store_true",
        "help": "also convert the base currency and months without a prior rate",
    },
    "days": {"type": int, "help": "how many days to look back"},
    "years": {"type": int, "help": "how many years to add"},
    "fiscal_year_end_month": {
        "type": int,
        "metavar": "1-12",
        "help": "the last month of the fiscal year",
    },
    "interval": {
        "help": "keep running, and look for new files this often, such as '1 minute'"
    },
}
SLICER_OPTIONS = {
    "divisions": {"nargs": "+"},
    "product_lines": {"nargs": "+"},
    "channels": {"nargs": "+"},
    "departments": {"nargs": "+"},
    "expense_categories": {"nargs": "+"},
    "excluded_categories": {"nargs": "*"},
    "fiscal_year": {"type": int},
    "fiscal_quarter": {"type": int, "choices": [1, 2, 3, 4]},
    "first_month": {"type": parse_month, "metavar": "YYYY-MM"},
    "last_month": {"type": parse_month, "metavar": "YYYY-MM"},
}


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        config=SPARK_CONF_OVERRIDES.get(args.query)
    )
    result_df = _run_query(spark, args)
    if "save" in args:
        result_df.write.parquet(args.save)
        result_df = spark.read.schema(result_df.schema).parquet(args.save)
    elif args.query in CHECKS:
        result_df = materialize(result_df)
    result_df.show(MAX_DISPLAY_ROWS, truncate=80)
    return int(_has_failed(args.query, result_df))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="closebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in (*QUERIES, *TOOLS):
        doc = inspect.getdoc(query)
        summary = doc.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=doc, argument_default=SUPPRESS
        )
        subparser.set_defaults(query=query)
        _add_options(subparser, query)
    return parser


def _add_options(parser: ArgumentParser, query: Callable) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="the folder that holds the tables",
    )
    parser.add_argument(
        "--format",
        choices=list(FORMAT_OPTIONS),
        default="parquet",
        help="the tables' file format",
    )
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="a settings file to use in place of the packaged one",
    )
    parser.add_argument(
        "--run-time",
        type=_utc_time,
        help="report as of this UTC time, such as 2026-12-09T06:00",
    )
    parameters = inspect.signature(query).parameters
    if "output_dir" in parameters:
        parser.add_argument(
            "--output",
            dest="output_dir",
            required=True,
            help="the folder for tables and logs",
        )
    else:
        parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
    option_specs = {
        name: spec for name, spec in QUERY_OPTIONS.items() if name in parameters
    }
    if query in USER_SCOPED_QUERIES or "accounts" in parameters:
        help_text = "a Parquet table of username and role"
        parser.add_argument(
            "--accounts",
            required=query not in USER_SCOPED_QUERIES,
            metavar="FOLDER",
            help=help_text,
        )
    if query in USER_SCOPED_QUERIES:
        parser.add_argument(
            "--username", help="who is asking; a division head's is their division"
        )
        parser.add_argument(
            "--role", choices=ROLES, help="their role, if there is no accounts table"
        )
    if query in USER_SCOPED_QUERIES or "slicers" in parameters:
        option_specs |= SLICER_OPTIONS
    for name, spec in option_specs.items():
        parser.add_argument("--" + name.replace("_", "-"), **spec)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the query with the arguments it accepts, applying any user and slicers as warehouse filters."""
    options = vars(args).copy()
    parameters = inspect.signature(args.query).parameters
    warehouse = Warehouse(spark, args.warehouse, _resolve_settings(args), args.format)
    if "accounts" in options:
        options["accounts"] = spark.read.parquet(args.accounts)
    if args.query in USER_SCOPED_QUERIES:
        identity = (
            options
            if options.keys() & {"username", "role"}
            else vars(warehouse.settings)
        )
        warehouse = warehouse.for_user(
            find_user(
                identity.get("username"), identity.get("role"), options.get("accounts")
            )
        )
    if slicer_kwargs := {
        name: options[name] for name in SLICER_OPTIONS if name in options
    }:
        options["slicers"] = Slicers(**slicer_kwargs)
        warehouse = warehouse.sliced(options["slicers"])
    return args.query(
        spark,
        warehouse,
        **{name: options[name] for name in parameters if name in options},
    )


def _resolve_settings(args: Namespace) -> Settings:
    """Load the settings. Run time precedence is `--run-time`, then the settings file, then the current time."""
    settings = Settings.load(vars(args).get("settings"))
    return replace(settings, run_time=args.run_time) if "run_time" in args else settings


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _has_failed(query: Callable, result_df: DataFrame) -> bool:
    if query in PASS_FLAG_COLUMNS:
        return not result_df.filter(f"NOT {PASS_FLAG_COLUMNS[query]}").isEmpty()
    return query in CHECKS and not result_df.isEmpty()
