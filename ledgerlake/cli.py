"""Load a bank's lakehouse layer by layer or all at once, and run reports on it."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import partial
from types import NoneType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from ledgerlake.bank import LakeBank
from ledgerlake.defaults import TOPIC_PREFIX
from ledgerlake.lake import Lake
from ledgerlake.marts import MARTS
from ledgerlake.operators.merge import Bucketing
from ledgerlake.plans.catalog import PLANS, PLANS_BY_TOPIC, Plan, get_doc_summary
from ledgerlake.plans.daily import RETRY_DELAY, run_daily
from ledgerlake.plans.gold import run_gold
from ledgerlake.session import build_session
from ledgerlake.sinks.jdbc import Database
from ledgerlake.sinks.scratch import check_shared, get_shared_folder
from ledgerlake.sources.feeds import Feed, KafkaFeed, ParquetArchiveFeed, TextFileFeed
from ledgerlake.sources.parquet import MAX_BATCH_BYTES
from ledgerlake.steps import StepsFailedError, run_steps
from ledgerlake.streaming.bronze import land
from ledgerlake.streaming.financial import start_financial_refresh
from ledgerlake.streaming.silver import load_silver
from ledgerlake.tables import DIMENSIONS, FACTS, TABLES
from ledgerlake.validation import validate_gold, validate_history, validate_silver
from ledgerlake.views import register_views

logger = logging.getLogger(__name__)

TABLE_GROUPS = {"dimensions": DIMENSIONS, "facts": FACTS}

# JDBC property -> environment variable. This keeps credentials off the command line.
JDBC_VARIABLES = {
    "user": "LEDGERLAKE_JDBC_USER",
    "password": "LEDGERLAKE_JDBC_PASSWORD",
}


class ValidationFailed(RuntimeError):
    """Raised when the lake's tables fail a consistency check."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any of its steps or checks failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    try:
        options.command(options)
    except (StepsFailedError, ValidationFailed) as error:
        logger.error("%s", error)
        return 1
    return 0


def check(options: Namespace) -> None:
    """Check that the cluster can write and read the lake and its scratch space."""
    spark = build_session()
    folders = dict.fromkeys([options.lake, get_shared_folder(spark)])
    run_steps(
        spark, {folder: partial(check_shared, spark, folder) for folder in folders}
    )


def daily(options: Namespace) -> None:
    """Ingest pending messages, update every silver table and rebuild the marts."""
    run_daily(
        _lake(options),
        _build_feed(options),
        options.run_date,
        options.database,
        options.evolve,
        options.retry_delay,
        options.parallel,
    )


def bronze(options: Namespace) -> None:
    """Ingest CDC messages into the bronze tables."""
    land(
        _lake(options),
        _build_feed(options),
        _resolve_tables(options),
        options.evolve,
        **_get_scheduling_kwargs(options),
    )


def silver(options: Namespace) -> None:
    """Clean new bronze rows and merge them into the silver tables."""
    load_silver(
        _lake(options),
        _resolve_tables(options),
        options.run_date,
        **_get_scheduling_kwargs(options),
    )


def gold(options: Namespace) -> None:
    """Rebuild marts from the silver tables, and publish them if a database is given."""
    run_gold(_lake(options), options.run_date, options.database, options.marts)


def restate(options: Namespace) -> None:
    """Update the daily financial mart for just the dates that new transfer changes affect."""
    lake = _lake(options)
    bank = LakeBank(lake, options.run_date)
    changes = lake.log_stream("transfer")
    start_financial_refresh(lake, changes, bank, options.every).awaitTermination()


def validate(options: Namespace) -> None:
    """Check the silver and gold tables against their schemas and against each other."""
    lake = _lake(options)
    reports = [
        (validate_silver(lake), "current_rows > key_count"),
        (
            validate_history(lake),
            "empty_periods + overlapping_periods + wrong_flags > 0",
        ),
        (validate_gold(lake, LakeBank(lake, options.run_date)), "NOT is_balanced"),
    ]
    failed_tables = []
    for report, failure_condition in reports:
        rows = report.selectExpr("*", f"{failure_condition} AS is_faulty").collect()
        for row in rows:
            print(*(f"{name}={value}" for name, value in row.asDict().items()))
        failed_tables += [row[0] for row in rows if row.is_faulty]
    if failed_tables:
        raise ValidationFailed(f"faults in {', '.join(failed_tables)}")


def sql(options: Namespace) -> None:
    """Query the lake's bronze_<table>, silver_<table> and gold_<mart> with Spark SQL."""
    lake = _lake(options)
    register_views(lake, mentioned_in=options.query)
    _write_or_show(lake.spark.sql(options.query), options)


def run(options: Namespace) -> None:
    """Run a job or report by name, and show or save its result."""
    plan_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_plan_parameters(options.plan)
    }
    _write_or_show(options.plan(build_session(), options.data, **plan_kwargs), options)


def describe(options: Namespace) -> None:
    """List the jobs and reports available to `run`."""
    for topic, plans in PLANS_BY_TOPIC.items():
        print(topic)
        for name, plan in plans.items():
            print(f"  {name:32}{get_doc_summary(plan)}")


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def jdbc_url(url: str) -> Database:
    credentials = {
        name: os.environ.get(env_var) for name, env_var in JDBC_VARIABLES.items()
    }
    return Database(url, {name: value for name, value in credentials.items() if value})


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.show, truncate=False)


def _lake(options: Namespace) -> Lake:
    bucketing = Bucketing(options.ids_per_range, hash_buckets=options.hash_buckets)
    lake = Lake(build_session(), options.lake, bucketing, options.batch_bytes)
    return lake.starting_from(options.export) if options.export else lake


def _build_feed(options: Namespace) -> Feed:
    if options.kafka:
        return KafkaFeed(options.kafka, options.topic_prefix, options.batch_messages)
    if options.archive:
        return ParquetArchiveFeed(
            options.archive, options.topic_prefix, options.batch_bytes
        )
    return TextFileFeed(options.files)


def _resolve_tables(options: Namespace) -> list[str]:
    return [
        table for name in options.tables for table in TABLE_GROUPS.get(name, [name])
    ]


def _get_scheduling_kwargs(options: Namespace) -> dict[str, object]:
    return {"every": options.every, "max_parallel": options.parallel}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgerlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=get_doc_summary(command), description=get_doc_summary(command)
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("check", check).add_argument("--lake", required=True, metavar="DIR")
    daily_parser = add_command(
        "daily",
        daily,
        _add_lake_options,
        _add_feed_options,
        _add_database_option,
        _add_parallel_option,
    )
    daily_parser.add_argument(
        "--retry-delay", type=seconds, default=RETRY_DELAY, metavar="SECONDS"
    )
    add_command(
        "bronze", bronze, _add_lake_options, _add_feed_options, _add_table_options
    )
    add_command("silver", silver, _add_lake_options, _add_table_options)
    add_command("gold", gold, _add_lake_options, _add_database_option).add_argument(
        "--marts", nargs="+", choices=MARTS, default=MARTS
    )
    add_command("restate", restate, _add_lake_options, _add_interval_option)
    add_command("validate", validate, _add_lake_options)
    add_command("sql", sql, _add_lake_options, _add_result_options).add_argument(
        "query"
    )
    add_command("list", describe)
    plan_parsers = add_command("run", run).add_subparsers(required=True, metavar="NAME")
    for name, plan in PLANS.items():
        _add_plan_options(
            plan_parsers.add_parser(name, description=inspect.getdoc(plan)), plan
        )
    return parser


def _add_lake_options(parser: ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--lake", required=True, metavar="DIR", help="root folder of the lake"
    )
    parser.add_argument(
        "--export", metavar="DIR", help="earlier logs that a new lake starts from"
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, default=today, help="default: today"
    )
    parser.add_argument(
        "--ids-per-range",
        type=int,
        default=Bucketing.ids_per_range,
        help="ids that share a folder in a new silver table (default: %(default)s)",
    )
    parser.add_argument(
        "--hash-buckets",
        type=int,
        default=Bucketing.hash_buckets,
        help="folders of a new silver table whose key is no number (default: %(default)s)",
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="most bytes of Parquet files in one batch (default: %(default)s)",
    )


def _add_feed_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", metavar="SERVERS", help="read one topic per table")
    source.add_argument(
        "--archive", metavar="PATH", help="read a Parquet archive of all topics"
    )
    source.add_argument(
        "--files", metavar="DIR", help="read JSON lines from a folder per table"
    )
    parser.add_argument(
        "--topic-prefix", default=TOPIC_PREFIX, help="default: %(default)s"
    )
    parser.add_argument(
        "--batch-messages",
        type=int,
        default=KafkaFeed.max_batch_messages,
        help="most messages of a Kafka topic in one batch (default: %(default)s)",
    )
    parser.add_argument(
        "--evolve", action="store_true", help="follow new and retyped fields"
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", nargs="+", choices=[*TABLE_GROUPS, *TABLES], default=TABLES
    )
    # Continuous streams never finish, so a concurrency limit would starve the queued tables.
    scheduling_group = parser.add_mutually_exclusive_group()
    _add_parallel_option(scheduling_group)
    _add_interval_option(scheduling_group)


def _add_parallel_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--parallel", type=int, metavar="N", help="load N tables at a time"
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=seconds,
        metavar="SECONDS",
        help="keep running, at this interval",
    )


def _add_database_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", type=jdbc_url, metavar="JDBC_URL", help="publish marts here"
    )


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--out", metavar="DIR", help="save the result as Parquet in a new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _add_plan_options(parser: ArgumentParser, plan: Plan) -> None:
    """Add an option for each plan parameter, parsed according to its type annotation."""
    parser.set_defaults(plan=plan)
    parser.add_argument(
        "--data", required=True, metavar="DIR", help="an export or a lake"
    )
    _add_result_options(parser)
    converters = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: seconds,
        Database: jdbc_url,
    }
    for param in _get_plan_parameters(plan):
        annotation = param.annotation
        value_type = next(
            (arg for arg in get_args(annotation) if arg is not NoneType), annotation
        )
        parser.add_argument(
            "--" + param.name.replace("_", "-"),
            type=converters.get(value_type, value_type),
            nargs=(
                "+"
                if get_origin(annotation) in (Collection, Iterable, Sequence)
                else None
            ),
            default=param.default,
            help="default: %(default)s",
        )


def _get_plan_parameters(plan: Plan) -> list[inspect.Parameter]:
    """Return the plan's parameters after the Spark session and data directory."""
    return list(inspect.signature(plan).parameters.values())[2:]
