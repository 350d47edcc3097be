"""Command-line interface: ``python -m voltmart``."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from voltmart.plans.demand import queries as demand
from voltmart.plans.entities import queries as entities
from voltmart.plans.fuel import queries as fuel
from voltmart.plans.fuel.keys import extend_key_map
from voltmart.plans.plants import queries as plants
from voltmart.plans.stocks import queries as stocks
from voltmart.plans.warehouse import maintenance, merges
from voltmart.plans.warehouse import queries as warehouse
from voltmart.plans.warehouse.jobs import run_jobs
from voltmart.session import build_session
from voltmart.sinks.catalog import Target
from voltmart.sinks.ledger import Ledger
from voltmart.sinks.tables import COMPRESSION, write_table
from voltmart.sources.extracts import Extracts
from voltmart.sources.parameters import JobRecord, get_job_config
from voltmart.sources.parquet import read_dataset
from voltmart.streaming import jobs as streams
from voltmart.streaming.runs import await_termination

QUERY_MODULES = (warehouse, demand, plants, fuel, stocks, entities)
_MAX_DISPLAY_ROWS = 40


def get_public_functions(modules: Iterable[ModuleType]) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = get_public_functions(QUERY_MODULES)
MERGES = get_public_functions([merges])
STREAMS = get_public_functions([streams])


def _format_summaries(functions: Mapping[str, Callable]) -> str:
    summaries = {
        name: inspect.getdoc(function).splitlines()[0]
        for name, function in functions.items()
    }
    return "\n".join(
        f"{name:32}{summary.replace('``', '')}" for name, summary in summaries.items()
    )


def _show_result(df: DataFrame) -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _load_job_record(arguments: Namespace) -> JobRecord:
    return get_job_config(
        read_dataset(build_session(), arguments.params),
        arguments.config_key,
        arguments.root,
    )


def _run(arguments: Namespace) -> int:
    """Run load jobs and print a JSON line for each. If a job fails, the others still run and the exit code is 1."""
    spark = build_session()
    ledger = Ledger(spark, arguments.ledger) if arguments.ledger else None
    params_df = read_dataset(spark, arguments.params)
    outcomes = run_jobs(
        params_df,
        arguments.config_keys,
        root=arguments.root,
        as_of=arguments.as_of,
        ledger=ledger,
    )
    for outcome in outcomes:
        print(outcome, file=sys.stderr)
        print(json.dumps(outcome.report))
    return int(any(outcome.error is not None for outcome in outcomes))


def _backfill(arguments: Namespace) -> int:
    """Load every forecast vintage into the demand fact table. Rerun with the same ledger to resume if interrupted."""
    spark = build_session()
    return _show_result(
        maintenance.backfill_demand(
            spark, _load_job_record(arguments), Ledger(spark, arguments.ledger)
        )
    )


def _compact(arguments: Namespace) -> int:
    """Compact the small files left by append loads in the demand fact table."""
    return _show_result(
        maintenance.compact_demand(build_session(), _load_job_record(arguments))
    )


def _reconcile(arguments: Namespace) -> int:
    """Compare the staging fuel dimensions with their primary tables and repair those that differ."""
    return _show_result(
        maintenance.reconcile_fuel(build_session(), _load_job_record(arguments))
    )


def _merge(arguments: Namespace) -> int:
    """Merge a delivery of new rows into a stored table. Merges are idempotent and order-independent."""
    return _show_result(
        MERGES[arguments.name](build_session(), arguments.data, arguments.table)
    )


def _keys(arguments: Namespace) -> int:
    """Assign stable surrogate keys to new dimension members in a delivery's fuel registry."""
    spark = build_session()
    target = Target(arguments.output, *arguments.table)
    extend_key_map(
        Extracts(spark, arguments.data)["fuel_registry"], target, arguments.load
    )
    return _show_result(target.read(spark).groupBy("dimension", "first_load").count())


def _fold(arguments: Namespace) -> int:
    """Compact a merged table's layers into one and print the directories it no longer references."""
    for obsolete_dir in maintenance.compact_merged_table(
        build_session(), arguments.name, arguments.table
    ):
        print(obsolete_dir)
    return 0


def _follow(arguments: Namespace) -> int:
    """Process extract files as they arrive, resuming from the checkpoint in the output directory."""
    context = streams.Setup(
        build_session(),
        arguments.data,
        arguments.output,
        arguments.stage,
        arguments.every,
    )
    await_termination(STREAMS[arguments.name](context))
    return 0


def _query(arguments: Namespace) -> int:
    """Run a report, a check or a trial load on a delivery of extracts."""
    if arguments.table and not arguments.output:
        raise SystemExit("--table needs --output, the table's folder")
    result_df = QUERIES[arguments.name](build_session(), arguments.data)
    if arguments.table:
        write_table(result_df, Target(arguments.output, *arguments.table))
    elif arguments.output:
        result_df.write.parquet(arguments.output, compression=COMPRESSION)
    else:
        _show_result(result_df)
    return 0


def _list(_: Namespace) -> int:
    """List the queries."""
    print(_format_summaries(QUERIES))
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="voltmart",
        description="Load, maintain and check the electricity warehouse.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], int], **options
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(handle=handler)
        return subparser

    def add_config_command(
        name: str, handler: Callable[[Namespace], int]
    ) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--params", required=True, help="the Parquet table of parameter records"
        )
        subparser.add_argument(
            "--root", help="the folder that the records' paths are relative to"
        )
        return subparser

    def add_data_command(
        name: str, handler: Callable[[Namespace], int], choices: Mapping[str, Callable]
    ) -> ArgumentParser:
        subparser = add_command(
            name,
            handler,
            epilog=_format_summaries(choices),
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "name", choices=choices, metavar="name", help="one of the names below"
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the extracts"
        )
        return subparser

    run_parser = add_config_command("run", _run)
    run_parser.add_argument(
        "config_keys",
        nargs="+",
        metavar="config_key",
        help="a record's key, such as demanda_prod",
    )
    run_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the load date, yyyy-mm-dd; today by default",
    )
    run_parser.add_argument(
        "--ledger",
        help="a folder for the fuel job's progress; name it again to resume a stopped run",
    )

    backfill_parser = add_config_command("backfill", _backfill)
    backfill_parser.add_argument("config_key", help="the key of a demanda record")
    backfill_parser.add_argument(
        "--ledger", required=True, help="a folder for this backfill's progress"
    )
    add_config_command("compact", _compact).add_argument(
        "config_key", help="the key of a demanda record"
    )
    add_config_command("reconcile", _reconcile).add_argument(
        "config_key", help="the key of a combustible record"
    )

    add_data_command("merge", _merge, MERGES).add_argument(
        "--table", required=True, help="the stored table's folder"
    )
    keys_parser = add_command("keys", _keys)
    keys_parser.add_argument(
        "--data", required=True, help="the folder that holds the extracts"
    )
    keys_parser.add_argument("--output", required=True, help="the key map's folder")
    keys_parser.add_argument(
        "--table",
        required=True,
        nargs=2,
        metavar=("DATABASE", "NAME"),
        help="its name in the catalog",
    )
    keys_parser.add_argument(
        "--load",
        required=True,
        type=int,
        help="this load's number, stored with the keys that it adds",
    )
    fold_parser = add_command("fold", _fold)
    fold_parser.add_argument(
        "name",
        choices=maintenance.MERGED_TABLES,
        help="the merge or streaming job that keeps the table",
    )
    fold_parser.add_argument(
        "--table", required=True, help="the folder that was given to it"
    )
    follow_parser = add_data_command("follow", _follow, STREAMS)
    follow_parser.add_argument(
        "--output",
        required=True,
        help="the folder for this job's tables and checkpoint",
    )
    follow_parser.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; else end when caught up',
    )
    follow_parser.add_argument(
        "--stage",
        default="dev",
        help="whose parameter record to use, for a job that needs one",
    )
    query_parser = add_data_command("query", _query, QUERIES)
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; without one, the first rows are shown",
    )
    query_parser.add_argument(
        "--table",
        nargs=2,
        metavar=("DATABASE", "NAME"),
        help="register the output as this table, replacing its rows",
    )
    add_command("list", _list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    return arguments.handle(arguments)
