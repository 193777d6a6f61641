"""Streaming exports to files: hourly CSV folders, an ingested table or the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowferry.columns import FOLDER, HOUR, check_not_reserved
from rowferry.functions.clock import (
    Layout,
    epoch_micros,
    epoch_hour,
    to_micros,
    run_folder,
    utc_timestamp_column,
)
from rowferry.functions.text import column
from rowferry.jobs.landed import load_files
from rowferry.operators.counters import RecordConverter, record_counter
from rowferry.operators.encoding import LineMapping
from rowferry.operators.layout import (
    DEFAULT_WRITERS,
    assign_writers,
    assign_hour_folders,
    check_writer_count,
    assign_writers_round_robin,
    repartition_for_write,
)
from rowferry.sinks.export import Commit, Export
from rowferry.sinks.latest_table import UpsertTable
from rowferry.streaming.run import StreamRun

DEFAULT_ALLOWED_LATENESS = timedelta(hours=1)

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def export_stream(
    stream: DataFrame,
    export: Export,
    run: StreamRun,
    time: str | None = None,
    columns: Sequence[str] = (),
    layout: Layout = Layout.FLAT,
    *,
    schema: StructType | None = None,
    key: str | None = None,
    bad: Column | None = None,
    mapping: LineMapping | None = None,
    writers: int = DEFAULT_WRITERS,
) -> StreamingQuery:
    """Export a stream using `writers` writers; each commit closes and publishes its files.

    Rows are partitioned into hourly folders by the `time` column, however late they arrive. If
    `time` is not set, each commit is written to the current UTC hour's folder without a shuffle.
    Each commit records its own `records_processed` metric.

    `columns`, `schema`, `bad` and `mapping` are passed to `RecordConverter` and validated against
    the stream before it starts. An invalid row fails the query with a `RowError` that identifies
    the row by `key` (the first column by default), and its micro-batch is not published.
    """
    check_not_reserved(stream.columns)
    check_writer_count(writers)
    converter = RecordConverter(
        key or (columns or stream.columns)[0], columns, schema, bad, mapping
    )
    converter.apply(stream)

    def write_batch(batch_df: DataFrame, batch_id: int) -> Commit:
        with converter.applied_to(
            batch_df if time is None else assign_hour_folders(batch_df, time)
        ) as records_df:
            if time is None:
                output_df, folder = assign_writers_round_robin(
                    records_df, writers
                ), run_folder(layout=layout)
            else:
                output_df, folder = (
                    repartition_for_write(assign_writers(records_df, writers)),
                    "",
                )
            counter = record_counter()
            return export.write(
                output_df, batch_id, folder=folder, layout=layout, metrics=counter
            )

    return run.start(stream, export, write_batch)


def export_deduplicated_stream(
    stream: DataFrame,
    export: Export,
    run: StreamRun,
    message_id: str,
    time: str,
    columns: Sequence[str] = (),
) -> StreamingQuery:
    """Deduplicate an at-least-once stream by message ID and export it to hourly folders.

    Every message must have an ID. Duplicates can arrive arbitrarily late, so no watermark is used
    to expire state. IDs are stored off-heap in RocksDB unless the session configures a state store.
    """
    spark = stream.sparkSession
    output_columns = list(columns or stream.columns)
    projected_df = stream.select(
        *map(column, dict.fromkeys([*output_columns, message_id, time]))
    )
    deduplicated_df = _deduplicate_within_batches(
        projected_df, message_id
    ).dropDuplicates([message_id])

    def write_batch(batch_df: DataFrame, batch_id: int) -> Commit:
        routed_df = assign_hour_folders(batch_df, time).select(
            *map(column, output_columns), HOUR
        )
        return export.write(repartition_for_write(routed_df), batch_id)

    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_STORE_CONF.items()
    }
    return run.start(
        deduplicated_df, export, write_batch, stateful=True, settings=settings
    )


def export_by_lateness(
    stream: DataFrame,
    export: Export,
    run: StreamRun,
    changed_at: str,
    sent_at: str,
    allowed_lateness: timedelta = DEFAULT_ALLOWED_LATENESS,
) -> StreamingQuery:
    """Export rows to `on_time/<change hour>`, `late/<send hour>` or `undated/<send hour>`.

    Lateness is computed from each row's timestamps rather than a watermark, so no rows are
    dropped and routing is deterministic on replay.
    """
    changed_ts = utc_timestamp_column(stream, changed_at)
    sent_ts = utc_timestamp_column(stream, sent_at)
    is_late = epoch_micros(sent_ts) - epoch_micros(changed_ts) > to_micros(
        allowed_lateness
    )
    route = (
        F.when(changed_ts.isNull(), "undated")
        .when(is_late, "late")
        .otherwise("on_time")
    )
    hour = epoch_hour(F.when(route == "on_time", changed_ts).otherwise(sent_ts))
    routed_df = stream.withColumns({FOLDER: route, HOUR: hour})
    return run.start(
        routed_df,
        export,
        lambda batch_df, batch_id: export.write(
            repartition_for_write(batch_df), batch_id
        ),
    )


def upsert_stream(
    stream: DataFrame, table: UpsertTable, run: StreamRun
) -> StreamingQuery:
    """Upsert an out-of-order change stream into `table`, skipping rows with a null key column."""
    changes_df = stream.select(*map(column, table.schema.names))
    for key_column in table.key:
        changes_df = changes_df.filter(column(key_column).isNotNull())
    return run.start(changes_df, table.export, table.upsert)


def ingest_file_stream(
    files_df: DataFrame, table: Export, quarantine: Export, run: StreamRun
) -> StreamingQuery:
    """Ingest each published file in a file stream once, and quarantine its malformed records."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> Commit:
        return load_files(batch_df, table, quarantine, batch_id)

    return run.start(files_df, table, write_batch)


def _deduplicate_within_batches(stream: DataFrame, message_id: str) -> DataFrame:
    """Drop duplicates within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step of its own, so all duplicates of a repeatedly
    resent message would otherwise be shuffled to one task. Only the IDs are sent to Python.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), np.arange(len(ids)))

    return stream.filter(is_first_in_batch.asNondeterministic()(column(message_id)))
