"""Command-line interface. Run with ``python -m latewing <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from latewing import catalog
from latewing.plans import refresh
from latewing.schema import (
    CORRECTION_SCHEMA,
    FLIGHT_SCHEMA,
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
)
from latewing.session import build_session
from latewing.sources.replay import read_file_stream
from latewing.sources.warehouse import Warehouse
from latewing.streaming import layers, live_scoring, rates, serving
from latewing.streaming.job import StreamJob
from latewing.training.registry import ModelRegistry

# Input directories for each streaming job, in positional argument order.
STREAM_INPUTS = {
    "landing": ("csv_files",),
    "silver": ("reports",),
    "rates": ("reports",),
    "daily": ("reports",),
    "corrections": ("corrections",),
    "answers": ("requests", "airlines"),
    "live-answers": ("reports", "requests", "airlines"),
    "replies": ("requests", "replies"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("latewing").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="latewing", description="Flight delay analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="root folder of the databases"
    )
    warehouse_parser.add_argument(
        "--prefix", default="latewing", help="prefix of the database names"
    )
    warehouse_parser.add_argument(
        "--database",
        nargs=2,
        action="append",
        default=[],
        metavar=("ROLE", "NAME"),
        help=f"another name for the database of a role: {', '.join(Warehouse.ROLES)}",
    )
    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landing", required=True, help="folder of landed CSV files"
    )
    landing_parser.add_argument(
        "--schema", help="column types as DDL; without it they are inferred"
    )

    command = commands.add_parser(
        "layers", parents=[landing_parser, warehouse_parser], help="refresh the layers"
    )
    command.set_defaults(command=_refresh_layers)

    command = commands.add_parser(
        "refresh",
        parents=[landing_parser, warehouse_parser],
        help="refresh the layers, train, promote and score",
    )
    command.add_argument("--requests", required=True, help="trip requests, in Parquet")
    command.add_argument(
        "--airlines", required=True, help="the form's airline menu, in Parquet"
    )
    command.add_argument(
        "--stage", choices=refresh.ALL_STAGES, help="run only this stage"
    )
    command.set_defaults(command=_refresh_all)

    jobs = commands.add_parser("stream", help="run a streaming job").add_subparsers(
        required=True
    )
    for job, inputs in STREAM_INPUTS.items():
        command = jobs.add_parser(job, parents=[warehouse_parser])
        for name in inputs:
            command.add_argument(name, help=f"folder of {name.replace('_', ' ')}")
        command.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )
        command.set_defaults(command=_stream, job=job)

    command = commands.add_parser(
        "query", help="run a named query over a folder of input tables"
    )
    command.add_argument("name", choices=catalog.get_all_queries(), metavar="name")
    command.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    command.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    command.set_defaults(command=_run_query)

    commands.add_parser("list", help="list the named queries").set_defaults(
        command=_list_queries
    )
    return parser


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _get_session(), options.warehouse, options.prefix, dict(options.database)
    )


def _refresh_layers(options: argparse.Namespace) -> None:
    refresh.refresh_layers(options.landing, _build_warehouse(options), options.schema)


def _refresh_all(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    inputs = (options.landing, options.requests, options.airlines)
    refresh.refresh_all(*inputs, warehouse, options.stage, options.schema)
    if options.stage is None:
        refresh.summarize_outputs(warehouse).show()


def _stream(options: argparse.Namespace) -> None:
    job = _build_stream_job(options, _build_warehouse(options))
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _build_stream_job(options: argparse.Namespace, warehouse: Warehouse) -> StreamJob:
    spark = warehouse.spark
    if options.job == "landing":
        return layers.ingest_landing(options.csv_files, warehouse)
    if options.job == "corrections":
        corrections = read_file_stream(spark, options.corrections, CORRECTION_SCHEMA)
        return layers.track_corrections(corrections, warehouse)
    if options.job == "answers":
        requests = read_file_stream(spark, options.requests, REQUEST_SCHEMA)
        airlines = spark.read.parquet(options.airlines)
        return serving.answer_requests(
            requests, airlines, ModelRegistry(warehouse).load(), warehouse
        )
    if options.job == "live-answers":
        return live_scoring.score_with_live_rates(
            read_file_stream(spark, options.reports, FLIGHT_SCHEMA),
            read_file_stream(spark, options.requests, REQUEST_SCHEMA),
            spark.read.parquet(options.airlines),
            ModelRegistry(warehouse).load(),
            warehouse,
        )
    if options.job == "replies":
        requests = read_file_stream(spark, options.requests, REQUEST_SCHEMA)
        replies = read_file_stream(spark, options.replies, REPLY_SCHEMA)
        return serving.track_replies(requests, replies, warehouse)
    report_jobs = {
        "silver": layers.append_silver,
        "rates": rates.track_rates,
        "daily": rates.track_daily_delays,
    }
    return report_jobs[options.job](
        read_file_stream(spark, options.reports, FLIGHT_SCHEMA), warehouse
    )


def _run_query(options: argparse.Namespace) -> None:
    result = catalog.get_all_queries()[options.name](_get_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:30} {inspect.getdoc(query).splitlines()[0]}")
