"""The command line: run or resume one export from a properties file."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from rowferry.functions.clock import Layout
from rowferry.jobs.configured import run_export
from rowferry.jobs.ranged import RangeRun, export_by_ranges
from rowferry.jobs.stepwise import DEFAULT_MAX_SCANS, export_in_steps
from rowferry.jobs.unsplit import QUERY_PREFIX, export_result
from rowferry.operators.counters import RECORDS_PROCESSED, RowError
from rowferry.operators.layout import DEFAULT_WRITERS
from rowferry.session import build_session
from rowferry.settings import (
    DEFAULT_SETTINGS_FILE,
    ExportOptions,
    Output,
    SettingError,
    Settings,
)
from rowferry.sinks.export import DEFAULT_COMMIT_INTERVAL, ResumeError
from rowferry.sources.jdbc import read_query
from rowferry.sources.tables import FileTable
from rowferry.streaming.exports import export_stream
from rowferry.streaming.run import StreamRun

ROWS_FAILED, REFUSED = 1, 2

# Settings that apply only to some job types.
_RANGE_SETTINGS = (
    "splits",
    "key_min",
    "key_max",
    "bounds",
    "ranges_at_once",
    "subkey",
    "subsplits",
)
_CLOCK_SETTINGS = ("clock", "layout", "roll_age", "roll_idle")
_STEP_SETTINGS = ("commit_interval", "max_scans")
_STREAM_SETTINGS = ("checkpoint", "bounded")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job, print its counters as one line of JSON, and return the exit code."""
    parser = argparse.ArgumentParser(prog="rowferry", description=__doc__)
    parser.add_argument(
        "settings",
        nargs="?",
        default=DEFAULT_SETTINGS_FILE,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--job",
        choices=_JOBS,
        default="configured",
        help="; ".join(
            f"{name}: {job.__doc__.rstrip('.')}" for name, job in _JOBS.items()
        ),
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowferry").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        counters = _JOBS[args.job](spark, Settings.from_file(spark, args.settings))
    except (SettingError, ResumeError, FileNotFoundError) as error:
        print(f"rowferry: {error}", file=sys.stderr)
        return REFUSED
    except RowError as row_error:
        print(f"rowferry: {row_error}", file=sys.stderr)
        print(json.dumps({"errors": row_error.errors}))
        return ROWS_FAILED
    print(json.dumps(counters))
    return 0


def _run_configured_job(spark: SparkSession, settings: Settings) -> dict:
    """Key ranges dealt to writers that roll their files (the default)."""
    settings.refuse("query", *_STEP_SETTINGS, *_STREAM_SETTINGS)
    table = settings.table(spark)
    output = Output.parse(settings)
    return asdict(run_export(table, output.open(spark), ExportOptions.parse(settings)))


def _run_ranges_job(spark: SparkSession, settings: Settings) -> dict:
    """Key ranges, each written by its reader and published when it ends."""
    settings.refuse(*_STEP_SETTINGS)
    return _run_ranged_export(spark, settings, export_by_ranges)


def _run_steps_job(spark: SparkSession, settings: Settings) -> dict:
    """Key ranges that are published in steps while they are read."""
    interval = settings.duration("commit_interval", DEFAULT_COMMIT_INTERVAL)
    if settings.get("url") is not None:
        settings.refuse("max_scans")
    max_scans = settings.integer("max_scans", DEFAULT_MAX_SCANS, lowest=2)
    job = partial(export_in_steps, commit_interval=interval, max_scans=max_scans)
    return _run_ranged_export(spark, settings, job)


def _run_query_job(spark: SparkSession, settings: Settings) -> dict:
    """The result of one SQL query."""
    settings.refuse(
        "roll_bytes",
        *_STEP_SETTINGS,
        *_RANGE_SETTINGS,
        *_CLOCK_SETTINGS,
        *_STREAM_SETTINGS,
    )
    database = settings.database()
    query = settings.required("query")
    export = Output.parse(settings, QUERY_PREFIX).open(spark)
    schema = settings.schema()
    num_writers = settings.integer("writers", DEFAULT_WRITERS)
    df = read_query(spark, database, query)
    export.pin("source", {"database": database.address, "query": query})
    options = {"schema": schema, "key": settings.get("key"), "writers": num_writers}
    return export_result(df, export, redistribute=num_writers > 1, **options).facts | {
        "errors": 0
    }


def _run_stream_job(spark: SparkSession, settings: Settings) -> dict:
    """A Parquet table that keeps growing, published at every commit."""
    settings.refuse(
        "query", "roll_bytes", "roll_age", "roll_idle", "max_scans", *_RANGE_SETTINGS
    )
    table = FileTable(
        spark, settings.required("table_folder"), settings.required("table")
    )
    export = Output.parse(settings).open(spark)
    run = StreamRun(
        settings.required("checkpoint"),
        settings.duration("commit_interval", DEFAULT_COMMIT_INTERVAL),
        bounded=settings.choice("bounded", "false", "true") == "true",
    )
    options = {
        "time": settings.get("clock"),
        "layout": Layout[settings.choice("layout", "flat", "nested").upper()],
        "schema": settings.schema(),
        "key": settings.get("key"),
        "writers": settings.integer("writers", DEFAULT_WRITERS),
    }
    export_stream(table.stream(), export, run, **options).awaitTermination()
    record_counts = [commit.facts[RECORDS_PROCESSED] for commit in export.commits()]
    return {"commits": len(record_counts), RECORDS_PROCESSED: sum(record_counts)}


def _run_ranged_export(
    spark: SparkSession, settings: Settings, job: Callable[..., RangeRun]
) -> dict:
    settings.refuse("query", "writers", *_CLOCK_SETTINGS, *_STREAM_SETTINGS)
    table = settings.table(spark)
    output = Output.parse(settings)
    options = ExportOptions.parse(settings)
    run = job(
        table,
        output.open(spark),
        options.key,
        splits=options.splits,
        bounds=options.bounds,
        schema=options.schema,
        max_bytes=options.rolling.max_bytes,
        ranges_at_once=options.ranges_at_once,
    )
    return {"run_no": run.run_no, RECORDS_PROCESSED: run.records_processed, "errors": 0}


_JOBS = {
    "configured": _run_configured_job,
    "ranges": _run_ranges_job,
    "steps": _run_steps_job,
    "query": _run_query_job,
    "stream": _run_stream_job,
}
