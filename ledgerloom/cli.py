"""The command line: list and run jobs, start streams, fetch from the service and look after targets."""

import argparse
import datetime
import inspect
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.entities import (
    CUSTOMERS,
    ENTITIES,
    PRODUCTS,
    UNSEEN_INVOICE_LINES,
)
from ledgerloom.operators.loads import LoadCounts
from ledgerloom.plans import outputs
from ledgerloom.plans.catalog import AREAS, Job, all_jobs, jobs_in
from ledgerloom.plans.streams import Streams
from ledgerloom.session import build_session
from ledgerloom.sources import service
from ledgerloom.sources.database import JDBC_CONFIG_PREFIX, DatabaseTable
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.target import ROWS, Target
from ledgerloom.streaming.runner import Schedule

TOKEN_ENV_VAR = "LEDGERLOOM_TOKEN"
EXPORTS = {
    entity.name: entity for entity in (CUSTOMERS, PRODUCTS, UNSEEN_INVOICE_LINES)
}


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def parse_job_options(job: Job, raw_options: Mapping[str, str]) -> dict[str, Any]:
    """Parse ``raw_options`` into keyword arguments for ``job``, converting each to the type of its default value."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    if unknown := sorted(raw_options.keys() - defaults.keys()):
        raise SystemExit(
            f"{job.__name__} has no option {', '.join(unknown)}; it takes {sorted(defaults) or 'none'}"
        )
    converters = {
        datetime.date: datetime.date.fromisoformat,
        bool: json.loads,
        int: int,
        float: float,
    }
    try:
        return {
            name: converters.get(type(defaults[name]), str)(text)
            for name, text in raw_options.items()
        }
    except ValueError as error:
        raise SystemExit(f"Bad option for {job.__name__}: {error}") from error


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _print_summaries(title: str, functions: Mapping[str, Callable]) -> None:
    print(title)
    for name, function in functions.items():
        print(
            f"  {name:30}{inspect.getdoc(function).splitlines()[0].replace('``', '')}"
        )


def _list(_: argparse.Namespace) -> int:
    for area in AREAS:
        _print_summaries(area, jobs_in(area))
    _print_summaries("streams", Streams.by_name())
    return 0


def _has_matching_rows(df: DataFrame, column: str, condition: str) -> bool:
    return column in df.columns and not df.filter(f"{column} {condition}").isEmpty()


def _run(arguments: argparse.Namespace) -> int:
    job = all_jobs()[arguments.job]
    options = parse_job_options(
        job, dict(arguments.set) | ({"out_dir": arguments.out} if arguments.out else {})
    )
    result_df = job(_create_session(arguments), arguments.data, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(arguments.rows)
    return int(_has_matching_rows(result_df, "outcome", "= 'failed'"))


def _stream(arguments: argparse.Namespace) -> int:
    spark = _create_session(arguments)
    streams = Streams(
        spark,
        arguments.landing,
        arguments.data,
        Schedule(arguments.every),
        arguments.max_files,
    )
    Streams.by_name()[arguments.name](streams).awaitTermination()
    return 0


def _fetch(arguments: argparse.Namespace) -> int:
    if TOKEN_ENV_VAR not in os.environ:
        raise SystemExit(
            f"Put the service's access token in the environment variable {TOKEN_ENV_VAR}."
        )
    spark = _create_session(arguments)
    fetch_log = outputs.fetch_log(spark, arguments.data)
    headers = {
        "Authorization": f"Bearer {os.environ[TOKEN_ENV_VAR]}",
        **dict(arguments.header),
    }
    fetcher = service.Fetcher(
        service.HttpService(arguments.url, headers), arguments.connections
    )
    if arguments.resume:
        extracts = service.resumed_extracts(
            fetch_log.read(service.EXTRACTS, service.EXTRACT_STATE_SCHEMA)
        )
    else:
        extracts = service.new_extracts(
            spark, arguments.run_id, arguments.entities, dict(arguments.query)
        )
    service.fetch_extracts(extracts, fetcher, fetch_log).show()
    return 0


def _export(arguments: argparse.Namespace) -> int:
    spark = _create_session(arguments)
    entity = EXPORTS[arguments.entity]
    if not spark.conf.get(f"{JDBC_CONFIG_PREFIX}url", None):
        raise SystemExit(f"Name the database in the setting {JDBC_CONFIG_PREFIX}url.")
    staged_df = read_table(spark, arguments.data, entity.staging_table).select(
        entity.layout.names
    )
    table = DatabaseTable.from_settings(spark, entity.staging_table, entity.key)
    table.create_if_missing(staged_df.limit(0))
    if arguments.append:
        appended_count = table.append(staged_df)
        print(LoadCounts(appended_count, appended_count))
    else:
        print(table.load_new_rows(staged_df, entity.load_keys))
    return 0


def _show(arguments: argparse.Namespace) -> int:
    snapshot = Target(_create_session(arguments), arguments.target).begin()
    print(json.dumps(snapshot.marks, indent=2))
    snapshot.read(arguments.table).show(arguments.rows)
    return 0


def _compact(arguments: argparse.Namespace) -> int:
    with Target(_create_session(arguments), arguments.target).begin() as transaction:
        transaction.compact(arguments.table)
    print(*transaction.unused_folders(), sep="\n")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--master",
        help="Spark master; by default the one given to spark-submit, else local",
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=handler)
        return subparser

    add_command("list", _list, "list the jobs and streams")

    run_parser = add_command("run", _run, "run a job")
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--out",
        help="folder for the targets of a job that writes; may be the data folder",
    )
    run_parser.add_argument(
        "--set",
        help="an option of the job, such as as_of=2024-01-01",
        **key_value_kwargs,
    )
    run_parser.add_argument(
        "--result",
        help="new folder for the whole result as Parquet, instead of showing its first rows",
    )
    run_parser.add_argument("--rows", type=int, default=20)

    stream_parser = add_command("stream", _stream, "start a stream")
    stream_parser.add_argument("name", choices=Streams.by_name())
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of landing files per table",
    )
    stream_parser.add_argument("--data", required=True, help="folder of the targets")
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, e.g. '1 minute'; by default drain and stop",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="Parquet files per micro-batch"
    )

    fetch_parser = add_command(
        "fetch",
        _fetch,
        f"fetch pages into the fetch log, with the token in {TOKEN_ENV_VAR}",
    )
    fetch_parser.add_argument(
        "--url",
        required=True,
        help="address under which the service offers its entities",
    )
    fetch_parser.add_argument("--data", required=True, help="folder of the fetch log")
    mode_group = fetch_parser.add_mutually_exclusive_group(required=True)
    mode_group.add_argument(
        "--run-id", help="start this run, or carry on with it if it was interrupted"
    )
    mode_group.add_argument(
        "--resume",
        action="store_true",
        help="follow up the extracts that the service cut short",
    )
    fetch_parser.add_argument(
        "--entities", nargs="+", default=[entity.name for entity in ENTITIES]
    )
    fetch_parser.add_argument(
        "--header", help="a further request header", **key_value_kwargs
    )
    fetch_parser.add_argument(
        "--query",
        help="a query parameter for all entities or for one, as in invoices:page_size=100",
        **key_value_kwargs,
    )
    fetch_parser.add_argument("--connections", type=int, default=8)

    export_parser = add_command(
        "export",
        _export,
        "insert the staged rows that the configured database lacks, all or nothing",
    )
    export_parser.add_argument("entity", choices=EXPORTS)
    export_parser.add_argument(
        "--data", required=True, help="folder of the staging tables"
    )
    export_parser.add_argument(
        "--append", action="store_true", help="insert every row, without comparing keys"
    )

    show_parser = add_command(
        "show",
        _show,
        "show a target's last report and the first rows of one of its tables",
    )
    show_parser.add_argument("target")
    show_parser.add_argument("--table", default=ROWS)
    show_parser.add_argument("--rows", type=int, default=20)

    compact_parser = add_command(
        "compact",
        _compact,
        "merge a table's small files, and list the folders no longer in use",
    )
    compact_parser.add_argument("target")
    compact_parser.add_argument("--table", default=ROWS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if a job reports a failed load."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    return arguments.action(arguments)
