"""Exports that publish one result atomically, in a single commit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.columns import FOLDER, HOUR, LINE, check_not_reserved
from rowferry.functions.clock import Layout, run_folder
from rowferry.functions.records import csv_record
from rowferry.functions.text import column
from rowferry.operators.binding import RECORD_SCHEMA, SchemaBinding
from rowferry.operators.counters import (
    RECORDS_PROCESSED,
    RecordConverter,
    record_counter,
    records_by_writer,
    writer_counters,
)
from rowferry.operators.encoding import LineMapping, encode_csv
from rowferry.operators.layout import (
    DEFAULT_WRITERS,
    assign_hour_folders,
    check_writer_count,
    assign_writers_round_robin,
    repartition_for_write,
    send_to_writers,
)
from rowferry.sinks.export import Commit, Export

QUERY_PREFIX = "db-export"
EXPORTED, QUARANTINED = "export", "quarantine"


def export_result(
    rows: DataFrame,
    export: Export,
    *,
    columns: Sequence[str] = (),
    schema: StructType | None = RECORD_SCHEMA,
    key: str | None = None,
    bad: Column | None = None,
    mapping: LineMapping | None = None,
    writers: int = DEFAULT_WRITERS,
    redistribute: bool = False,
    run_time: datetime | None = None,
) -> Commit:
    """Export a query result to the run's hour folder and count the records.

    `columns`, `schema`, `bad` and `mapping` are passed to `RecordConverter`. A row that fails
    validation or conversion fails the export with a `RowError` that identifies it by `key`
    (default: the first column).

    Each read task acts as a writer for its own rows. If the source has fewer read tasks than
    writers, as with a single SQL query, set `redistribute` to repartition across all writers.
    """
    check_not_reserved(rows.columns)
    check_writer_count(writers)
    write = partial(export.write, folder=run_folder(run_time), metrics=record_counter())
    converter = RecordConverter(key or rows.columns[0], columns, schema, bad, mapping)
    with converter.applied_to(rows) as records_df:
        if redistribute:
            return write(send_to_writers(records_df, writers))
        return write(records_df, writers=writers)


def export_by_hour(
    rows: DataFrame,
    export: Export,
    time: str,
    layout: Layout = Layout.FLAT,
    columns: Sequence[str] = (),
    sorted_by_time: bool = False,
) -> Commit:
    """Export `columns` (default: all), partitioned into one folder per hour of the `time` column.

    Set `sorted_by_time` if the source is stored roughly in time order. Each task then sees only a
    few hours, so the shuffle that limits the file count can be skipped. The exported records are
    the same either way.
    """
    routed_df = assign_hour_folders(rows, time).select(
        *map(column, columns or rows.columns), HOUR
    )
    output_df = routed_df if sorted_by_time else repartition_for_write(routed_df)
    return export.write(output_df, layout=layout, metrics=record_counter())


def export_with_writer_counters(
    rows: DataFrame, export: Export, writers: int = DEFAULT_WRITERS
) -> list[int]:
    """Export rows round-robin across the writers and return each writer's record count."""
    assigned_df = assign_writers_round_robin(encode_csv(rows), writers)
    counts = records_by_writer(
        [export.write(assigned_df, metrics=writer_counters(writers)).facts]
    )
    return [counts.get(writer, 0) for writer in range(writers)]


def export_or_quarantine(rows: DataFrame, export: Export, schema: StructType) -> Commit:
    """Export rows that conform to `schema` to `export/`, and the rest to `quarantine/<reason>/`.

    Quarantined rows keep their original values so they can be repaired. Both outputs are written
    in one pass and published in one commit, with `records_processed` and `errors` in its `facts`.
    """
    binding = SchemaBinding(rows.schema.fields, schema)
    raw_record = F.when(binding.misfit.isNotNull(), csv_record(rows.schema.fields))
    bound_df = rows.select(
        *binding.fields, binding.misfit.alias("_reason"), raw_record.alias(LINE)
    )
    is_valid = F.col("_reason").isNull()
    quarantine_folder = F.concat(F.lit(f"{QUARANTINED}/"), "_reason")
    routed_df = bound_df.select(
        F.when(is_valid, EXPORTED).otherwise(quarantine_folder).alias(FOLDER),
        F.when(is_valid, csv_record(schema.fields)).otherwise(F.col(LINE)).alias(LINE),
    )
    is_exported = F.col(FOLDER) == EXPORTED
    counters = {
        RECORDS_PROCESSED: F.count_if(is_exported),
        "errors": F.count_if(~is_exported),
    }
    return export.write(routed_df, metrics=counters)
