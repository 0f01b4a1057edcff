"""Command-line interface: `promolake JOB --warehouse PATH ...` runs a job; `promolake query NAME ...` runs a query."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from promolake.jobs import JOBS, FailedTestsError
from promolake.queries import all_queries, get_query_parameters
from promolake.run import APPENDED_TABLES, FACT_TABLES, LANDED_TABLES, Run
from promolake.session import ConfigurationError, build_session
from promolake.sources.object_store import BUCKET_SETTING, connect_bucket
from promolake.sources.warehouse import TableNotLoadedError, Warehouse

log = logging.getLogger(__name__)

TESTS_FAILED, BADLY_CONFIGURED = 1, 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(f"promolake {args.command}", dict(args.conf))
    try:
        bucket_path = connect_bucket(spark)
        if args.command == "query":
            _run_query(spark, args)
        else:
            _run_job(spark, args, args.warehouse or bucket_path)
    except FailedTestsError as error:
        log.error("%s", error)
        return TESTS_FAILED
    except (ConfigurationError, TableNotLoadedError) as error:
        log.error("%s", error)
        return BADLY_CONFIGURED
    return 0


def _run_job(
    spark: SparkSession, args: argparse.Namespace, base_path: str | None
) -> None:
    if base_path is None:
        raise ConfigurationError(f"Pass --warehouse or set {BUCKET_SETTING}")
    run = Run(
        Warehouse(spark, base_path, args.database),
        data_dir=args.data,
        deliveries=args.deliveries,
        landed_tables=[table for table in LANDED_TABLES if table.name in args.landed],
        fact_table=next(table for table in FACT_TABLES if table.name == args.facts),
        growing_members=args.growing_members,
        run_id=args.run_id,
        every=args.every,
        single_file=args.single_file,
        appended_tables=[
            table for table in APPENDED_TABLES if table.name in args.tables
        ],
        target_bytes=args.target_bytes,
    )
    JOBS[args.command](run)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    result = query(
        spark,
        args.data,
        **{name: getattr(args, name) for name in get_query_parameters(query)},
    )
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.printSchema()
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    common_options = argparse.ArgumentParser(add_help=False)
    common_options.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )

    job_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    job_options.add_argument(
        "--warehouse",
        help="base path of the warehouse (default: the configured bucket)",
    )
    job_options.add_argument(
        "--database", default="promolake", help="its database in Spark's catalog"
    )
    job_options.add_argument(
        "--data", help="folder of input tables (default: the warehouse's own tables)"
    )
    job_options.add_argument("--deliveries", help="folder of delivered CSV files")
    landed = [table.name for table in LANDED_TABLES]
    facts = [table.name for table in FACT_TABLES]
    job_options.add_argument(
        "--landed",
        nargs="+",
        choices=landed,
        default=landed[:1],
        help="the landed tables to read",
    )
    job_options.add_argument(
        "--facts", choices=facts, default=facts[0], help="the fact table to read"
    )
    job_options.add_argument(
        "--growing-members",
        action="store_true",
        help="use the ids that add-members has given",
    )
    job_options.add_argument("--run-id", help="the batch run to start or resume")
    job_options.add_argument(
        "--every",
        help="keep a streaming job running at this interval, such as '1 minute'",
    )
    job_options.add_argument(
        "--single-file", action="store_true", help="write CSV as one file"
    )
    appended = [table.name for table in APPENDED_TABLES]
    job_options.add_argument(
        "--tables",
        nargs="+",
        choices=appended,
        default=appended,
        help="the tables to keep up",
    )
    job_options.add_argument(
        "--target-bytes",
        type=int,
        default=Run.target_bytes,
        help="the size of a merged file",
    )

    query_options = argparse.ArgumentParser(add_help=False, parents=[common_options])
    query_options.add_argument("--data", required=True, help="folder of input tables")
    query_options.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show some rows)",
    )

    parser = argparse.ArgumentParser(
        prog="promolake", description="Marketing-campaign pipelines on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in JOBS.items():
        commands.add_parser(
            name,
            parents=[job_options],
            help=_get_doc_summary(func),
            description=func.__doc__,
        )
    query_parser = commands.add_parser(
        "query", help="Run one query over a data folder; 'query --help' lists them."
    )
    query_commands = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, func in all_queries().items():
        subparser = query_commands.add_parser(
            name,
            parents=[query_options],
            help=_get_doc_summary(func),
            description=func.__doc__,
        )
        for param, default in get_query_parameters(func).items():
            arg_type = (
                datetime.date.fromisoformat
                if isinstance(default, datetime.date)
                else type(default)
            )
            subparser.add_argument(
                f"--{param.replace('_', '-')}",
                type=arg_type,
                default=default,
                help=f"default: {default}",
            )
    return parser


def _get_doc_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value
