"""Command-line interface with one subcommand per schedulable job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanecast import tables
from lanecast.jobs import merges
from lanecast.jobs.application import run_application
from lanecast.jobs.dashboard import refresh_dashboard
from lanecast.jobs.enrichment import make_caching_model_enricher
from lanecast.jobs.history import refresh_history
from lanecast.jobs.monitoring import run_monitoring
from lanecast.jobs.polling import poll_weather, start_polling
from lanecast.jobs.weather import start_landing_streams
from lanecast.models.hosted import HostedModel
from lanecast.models.text import load_classifier_enricher, train_and_save
from lanecast.operators.incidents import Enricher
from lanecast.operators.weather_quality import poll_health
from lanecast.plans.catalog import QUERIES
from lanecast.schemas import CORRIDORS, LABELS
from lanecast.session import create_session
from lanecast.sources.incident_csv import read_incident_exports
from lanecast.sources.landing import stream_landed_readings
from lanecast.sources.warehouse import Warehouse
from lanecast.sources.weather_service import HttpTransport
from lanecast.streaming.control import RunMode, await_streams
from lanecast.streaming.exports import start_export_merges
from lanecast.streaming.ingest import start_deduplication, start_quarantine
from lanecast.streaming.live import start_latest_readings, start_live_risk
from lanecast.streaming.windows import start_hourly_weather, start_storms


def _create_session_from_args(args: argparse.Namespace) -> SparkSession:
    return create_session(dict(pair.split("=", 1) for pair in args.conf))


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(
        _create_session_from_args(args), args.namespace, args.location, args.format
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _select_enricher(args: argparse.Namespace, warehouse: Warehouse) -> Enricher:
    """Use saved classifiers if given, falling back to the session's hosted model, then to rules."""
    if args.classifiers:
        return load_classifier_enricher(args.classifiers)
    return make_caching_model_enricher(
        warehouse, HostedModel.from_session(warehouse.spark)
    )


def _read_corridors(args: argparse.Namespace, spark: SparkSession) -> DataFrame:
    return spark.read.csv(args.corridors, CORRIDORS, header=True, mode="FAILFAST")


def _start_risk_stream(
    readings: DataFrame, warehouse: Warehouse, mode: RunMode
) -> StreamingQuery:
    model = HostedModel.from_session(warehouse.spark)
    return start_live_risk(readings, warehouse, mode, model=model)


_STREAMS = {
    "risk": _start_risk_stream,
    "latest": start_latest_readings,
    "clean": start_deduplication,
    "quarantine": start_quarantine,
    "hourly": start_hourly_weather,
    "storms": start_storms,
}


def list_queries(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def run_query(args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = QUERIES[args.name](_create_session_from_args(args), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=100)


def train(args: argparse.Namespace) -> None:
    """Train and save category, severity and emergency involvement classifiers from labeled data."""
    train_and_save(
        _create_session_from_args(args).read.schema(LABELS).parquet(args.labels),
        args.folder,
    )


def history(args: argparse.Namespace) -> None:
    """Rebuild the raw, typed, enriched and priors tables from CSV exports."""
    warehouse = _open_warehouse(args)
    refresh_history(
        warehouse, args.csv, _select_enricher(args, warehouse), args.fallback
    )


def update(args: argparse.Namespace) -> None:
    """Incrementally update the priors from unprocessed CSV exports."""
    warehouse = _open_warehouse(args)
    merges.ingest_new_exports(warehouse, args.csv, _select_enricher(args, warehouse))


def upsert(args: argparse.Namespace) -> None:
    """Upsert CSV exports into the table with one current row per incident."""
    warehouse = _open_warehouse(args)
    merges.upsert_incidents(warehouse, read_incident_exports(warehouse.spark, args.csv))


def follow(args: argparse.Namespace) -> None:
    """Merge CSV exports into the current incidents and the priors as they arrive."""
    warehouse = _open_warehouse(args)
    mode = RunMode(args.every, args.checkpoint, args.max_files)
    await_streams(
        start_export_merges(
            warehouse, args.csv, mode, _select_enricher(args, warehouse)
        )
    )


def poll(args: argparse.Namespace) -> None:
    """Poll the weather service for each corridor and write readings to the landing directory."""
    warehouse = _open_warehouse(args)
    transport = HttpTransport(args.url)
    corridors_df = _read_corridors(args, warehouse.spark)
    if args.every:
        await_streams(
            start_polling(warehouse, corridors_df, transport, args.landing, args.every)
        )
    else:
        poll_weather(warehouse, corridors_df, transport, args.landing).show(
            truncate=False
        )


def health(args: argparse.Namespace) -> None:
    """Show the corridors with the most consecutive failed requests on record."""
    report_df = poll_health(_open_warehouse(args).table(tables.POLL_REQUESTS))
    report_df.orderBy("longest_failure_run", ascending=False).show(
        args.rows, truncate=False
    )


def monitor(args: argparse.Namespace) -> None:
    """Poll, ingest, score and alert in a loop, recording every poll."""
    warehouse = _open_warehouse(args)
    run_monitoring(
        warehouse,
        lambda poll_id: _read_corridors(args, warehouse.spark),
        HttpTransport(args.url),
        args.landing,
        args.polls,
        args.wait,
        HostedModel.from_session(warehouse.spark),
    )


def dashboard(args: argparse.Namespace) -> None:
    """Rebuild the dashboard datasets from the stored tables and print the KPIs."""
    refresh_dashboard(_open_warehouse(args))["dashboard_kpis"].show()


def unused(args: argparse.Namespace) -> None:
    """List the files of superseded table versions, which can be deleted while no job is running."""
    for path in _open_warehouse(args).unused_paths():
        print(path)


def ingest(args: argparse.Namespace) -> None:
    """Stream the landing directory into the tables of all readings and of the latest readings."""
    mode = RunMode(args.every, args.checkpoint, args.max_files)
    await_streams(*start_landing_streams(_open_warehouse(args), args.landing, mode))


def stream(args: argparse.Namespace) -> None:
    """Run the selected streaming queries to update their tables from the landing directory."""
    warehouse = _open_warehouse(args)
    readings = stream_landed_readings(warehouse.spark, args.landing, args.max_files)
    await_streams(
        *(
            _STREAMS[kind](readings, warehouse, RunMode(args.every))
            for kind in args.kinds
        )
    )


def run(args: argparse.Namespace) -> None:
    """Rebuild the history, ingest the landing directory, publish the risk view and print alerts."""
    warehouse = _open_warehouse(args)
    result = run_application(
        warehouse,
        args.csv,
        args.landing,
        args.checkpoint,
        model=HostedModel.from_session(warehouse.spark),
        enricher=_select_enricher(args, warehouse),
        max_files_per_batch=args.max_files,
    )
    result.alerts.show(truncate=False)


_OPTIONS = {
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of those in 'list'",
    },
    "data_dir": {"help": "folder with the input tables"},
    "labels": {"help": "Parquet table of hand-labelled descriptions"},
    "folder": {"help": "new folder to save the classifiers in"},
    "kinds": {"nargs": "+", "choices": list(_STREAMS)},
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to show"},
    "--namespace": {"default": "lanecast", "help": "catalog namespace of the tables"},
    "--location": {"help": "folder of the namespace, if it has to be created"},
    "--format": {"default": "parquet", "help": "file format of the tables"},
    "--csv": {"required": True, "help": "CSV export, or a folder of them"},
    "--fallback": {
        "action": "store_true",
        "help": "keep all rows, with a keyword category only",
    },
    "--corridors": {
        "required": True,
        "help": "CSV file with the columns corridor, lat and lon",
    },
    "--url": {"required": True, "help": "forecast endpoint of the weather service"},
    "--landing": {"required": True, "help": "landing folder of the weather readings"},
    "--checkpoint": {
        "help": "checkpoint folder; by default inside the namespace's folder"
    },
    "--every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep running at this interval",
    },
    "--classifiers": {
        "metavar": "FOLDER",
        "help": "enrich with the models that 'train' saved",
    },
    "--max-files": {
        "type": int,
        "help": "work off a backlog in batches of so many files",
    },
    "--polls": {
        "type": int,
        "help": "stop once the namespace has recorded so many polls",
    },
    "--wait": {
        "type": _parse_seconds,
        "default": "30",
        "help": "seconds between two polls",
    },
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark setting",
    },
}
_NAMESPACE = ("--namespace", "--location", "--format", "--conf")
_SERVICE = ("--corridors", "--url", "--landing")
_LANDING = ("--landing", "--max-files")
_RUN_MODE = ("--max-files", "--checkpoint", "--every")
_COMMANDS = {
    "list": (list_queries, ()),
    "query": (run_query, ("name", "data_dir", "--output", "--rows", "--conf")),
    "train": (train, ("labels", "folder", "--conf")),
    "history": (history, ("--csv", "--classifiers", "--fallback", *_NAMESPACE)),
    "update": (update, ("--csv", "--classifiers", *_NAMESPACE)),
    "upsert": (upsert, ("--csv", *_NAMESPACE)),
    "follow": (follow, ("--csv", "--classifiers", *_RUN_MODE, *_NAMESPACE)),
    "poll": (poll, (*_SERVICE, "--every", *_NAMESPACE)),
    "health": (health, ("--rows", *_NAMESPACE)),
    "ingest": (ingest, ("--landing", *_RUN_MODE, *_NAMESPACE)),
    "stream": (stream, ("kinds", *_LANDING, "--every", *_NAMESPACE)),
    "run": (run, ("--csv", "--classifiers", *_LANDING, "--checkpoint", *_NAMESPACE)),
    "monitor": (monitor, (*_SERVICE, "--polls", "--wait", *_NAMESPACE)),
    "dashboard": (dashboard, _NAMESPACE),
    "unused": (unused, _NAMESPACE),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        "lanecast", description="Road corridor risk on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lanecast").setLevel(logging.INFO)
    args.handler(args)
