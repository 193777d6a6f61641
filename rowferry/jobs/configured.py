"""Settings-driven key range export with counters, hourly folders and file rolling."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.columns import CLOCK, HOUR, KEY
from rowferry.functions.clock import (
    epoch_micros,
    epoch_hour,
    utc_timestamp_column,
    timestamp_literal,
)
from rowferry.jobs.ranged import RangePlan, get_or_create_plan
from rowferry.operators.counters import (
    RECORDS_PROCESSED,
    RecordConverter,
    record_counter,
    records_by_writer,
    writer_counters,
)
from rowferry.operators.encoding import LineMapping, encode_csv
from rowferry.operators.policy import roll_in_slots
from rowferry.session import run_concurrently
from rowferry.settings import (
    DEFAULT_SETTINGS_FILE,
    ExportOptions,
    Output,
    SettingError,
    Settings,
)
from rowferry.sinks.export import Commit, Export
from rowferry.sources.tables import KEY_TYPES, TIME_TYPES, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Counters for a completed export, aggregated across all of its runs.

    Rows are never skipped, so `errors` is always 0. If any rows fail, the run raises a `RowError`
    containing the number of failed rows.
    """

    records_processed: int
    errors: int
    n_files: int
    min_key: int | None
    max_key: int | None
    # Includes only writers that received at least one record.
    records_by_writer: dict[int, int]


def run_settings_file(
    spark: SparkSession,
    path: str = DEFAULT_SETTINGS_FILE,
    *,
    bad: Column | None = None,
    mapping: LineMapping = encode_csv,
) -> ExportReport:
    """Run or resume the export defined in a properties file."""
    settings = Settings.from_file(spark, path)
    table = settings.table(spark)
    output = Output.parse(settings)
    options = ExportOptions.parse(settings)
    return run_export(table, output.open(spark), options, bad=bad, mapping=mapping)


def run_export(
    table: Table,
    export: Export,
    options: ExportOptions = ExportOptions(),
    *,
    bad: Column | None = None,
    mapping: LineMapping = encode_csv,
    run_time: datetime | None = None,
) -> ExportReport:
    """Read a table within its key bounds, distribute rows across writers and write rolling files.

    The table's portions (key ranges for a database, file groups for a file-based table) run
    concurrently. Each is committed on completion, and a restart processes only uncommitted ones. A
    row that matches `bad`, violates the schema or fails in `mapping` fails its portion and the run.
    """
    _check_columns(table, options)
    job_config = {
        "commits": "by portion",
        "schema": options.schema and options.schema.toDDL(),
        "folders": [options.clock, options.layout.name],
    }
    range_options = {"splits": options.splits, "bounds": options.bounds}
    plan = get_or_create_plan(
        table, export, options.key, job=job_config, run_time=run_time, **range_options
    )
    portions = table.portions(plan.ranges)
    export.pin("portions", {"table files": portions})
    converter = RecordConverter(
        plan.key, schema=options.schema, bad=bad, mapping=mapping
    )
    key_metrics = {
        "min_key": F.min(KEY).cast("bigint"),
        "max_key": F.max(KEY).cast("bigint"),
    }
    counters = record_counter() | writer_counters(options.writers) | key_metrics

    def export_portion(portion_id: int) -> Commit:
        if existing_commit := export.find(portion_id):
            return existing_commit
        df = _add_routing_columns(
            table.scan_portion(plan.key, plan.ranges, portion_id), table, options, plan
        )
        rolled_df = roll_in_slots(
            converter.apply(df), options.rolling, options.writers, portion_id
        )
        return export.write(
            rolled_df, portion_id, layout=options.layout, metrics=counters
        )

    with converter.counting_errors(partial(table.scan_ranges, plan.key, plan.ranges)):
        portion_ids = range(portions.count)
        report = _build_report(
            run_concurrently(
                table.spark, export_portion, portion_ids, options.ranges_at_once
            )
        )
    log.info("%s: %s", table.identity, report)
    return report


def _check_columns(table: Table, options: ExportOptions) -> None:
    """Validate the settings against the table schema before they are persisted in a plan."""
    if options.schema and len(options.schema) != len(table.schema):
        raise SettingError(
            "schema", f"must declare the table's {len(table.schema)} columns"
        )
    if not table.has_column(options.key, KEY_TYPES):
        raise SettingError("key", "must name an integer or decimal column of the table")
    if options.clock and not table.has_column(options.clock, TIME_TYPES):
        raise SettingError("clock", "must name a date or timestamp column of the table")


def _add_routing_columns(
    df: DataFrame, table: Table, options: ExportOptions, plan: RangePlan
) -> DataFrame:
    """Add the partition hour and rolling timestamp. Without a clock column, use the run's hour."""
    run_time = timestamp_literal(plan.run_time)
    if not options.clock:
        return df.withColumn(HOUR, epoch_hour(run_time))
    event_time = utc_timestamp_column(df, table.field(options.clock).name)
    clock_micros = epoch_micros(F.coalesce(event_time, run_time))
    return df.withColumns({HOUR: epoch_hour(event_time), CLOCK: clock_micros})


def _build_report(commits: list[Commit]) -> ExportReport:
    nonempty_metrics = [
        commit.facts for commit in commits if commit.facts[RECORDS_PROCESSED]
    ]
    return ExportReport(
        records_processed=sum(
            metrics[RECORDS_PROCESSED] for metrics in nonempty_metrics
        ),
        errors=0,
        n_files=sum(len(commit.files) for commit in commits),
        min_key=min((metrics["min_key"] for metrics in nonempty_metrics), default=None),
        max_key=max((metrics["max_key"] for metrics in nonempty_metrics), default=None),
        records_by_writer=records_by_writer(nonempty_metrics),
    )
