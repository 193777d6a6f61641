"""Metrics for a running export, updated on every commit and readable at any time.

Both monitors are streaming aggregations, so partial aggregation before the shuffle prevents skew
from high-volume senders. No watermark is set, because late rows must be counted. State size grows
with the number of senders and hours, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowferry.functions.clock import (
    Layout,
    epoch_micros,
    hour_folder,
    utc_timestamp_column,
)
from rowferry.functions.records import csv_record, record_bytes
from rowferry.functions.text import column
from rowferry.operators.counters import RECORDS_PROCESSED
from rowferry.operators.rolling import (
    DEFAULT_MAX_IDLE,
    assign_idle_groups,
    summarize_slot_activity,
)
from rowferry.sinks.export import Export
from rowferry.sinks.formats import PARQUET
from rowferry.sinks.latest_table import UpsertTable
from rowferry.streaming.run import StreamRun


class _Monitor:
    """A streaming aggregation whose updated rows are upserted into a table at `path`."""

    def __init__(
        self, metrics_df: DataFrame, path: str, key: Sequence[str], count_column: str
    ):
        self._figures = metrics_df
        # A group's row count increases with every update, so it also serves as the version column.
        export = Export(metrics_df.sparkSession, path, PARQUET)
        self._table = UpsertTable(
            export, metrics_df.schema, key, newest_by=[count_column]
        )

    def start(self, run: StreamRun) -> StreamingQuery:
        return run.start(
            self._figures, self._table.export, self._table.upsert, stateful=True
        )

    def read(self) -> DataFrame:
        """Return the metrics as of the latest commit."""
        return self._table.read()


class BucketCounters(_Monitor):
    """Track record count, null key count, bytes and maximum lag per sender and send hour.

    Bytes are measured as the size of the `record` columns when exported as CSV.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        *,
        sender: str,
        sent_at: str,
        changed_at: str,
        key: str,
        record: Sequence[str],
    ):
        sent_ts = utc_timestamp_column(stream, sent_at)
        changed_ts = utc_timestamp_column(stream, changed_at)
        row_metrics_df = stream.select(
            column(sender),
            hour_folder(sent_ts, Layout.FLAT).alias("bucket"),
            column(key).isNull().alias("keyless"),
            record_bytes(csv_record([stream.schema[name] for name in record])).alias(
                "size"
            ),
            (epoch_micros(sent_ts) - epoch_micros(changed_ts)).alias("lag"),
        )
        metrics_df = row_metrics_df.groupBy(column(sender), "bucket").agg(
            F.count("*").alias(RECORDS_PROCESSED),
            F.count_if("keyless").alias("null_keys"),
            F.sum("size").alias("n_bytes"),
            F.max("lag").alias("max_lag_us"),
        )
        super().__init__(metrics_df, path, [sender, "bucket"], RECORDS_PROCESSED)


class IdleGroups(_Monitor):
    """Track the file groups produced by rolling on an idle timeout, per sender and send hour.

    The stream stores one summary per time slot of length `max_idle`, and slots are merged into
    groups on read. A late row updates one slot, which is enough to extend a group or merge two.
    """

    def __init__(
        self,
        stream: DataFrame,
        path: str,
        *,
        sender: str,
        sent_at: str,
        max_idle: timedelta = DEFAULT_MAX_IDLE,
    ):
        self._lane = [sender, "bucket"]
        self._max_idle = max_idle
        sent_ts = utc_timestamp_column(stream, sent_at)
        bucketed_df = stream.withColumn("bucket", hour_folder(sent_ts, Layout.NESTED))
        slots_df = summarize_slot_activity(bucketed_df, self._lane, sent_ts, max_idle)
        super().__init__(slots_df, path, [*self._lane, "slot"], "n_rows")
        self._table.export.pin("slots", {"idle time": str(max_idle)})

    def read(self) -> DataFrame:
        """Return (sender, bucket, first_at, last_at, idle_at, n_rows), including open groups."""
        return (
            assign_idle_groups(super().read(), self._lane, self._max_idle)
            .groupBy(*self._lane, "group_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                (F.max("last_at") + self._max_idle).alias("idle_at"),
                F.sum("n_rows").alias("n_rows"),
            )
            .drop("group_no")
        )
