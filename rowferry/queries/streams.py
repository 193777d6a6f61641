"""Streaming queries over the entire feed: late-data routing, counters and idle detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.queries import sql
from rowferry.queries.common import bucket, create_export, create_stream_run, row_count
from rowferry.session import new_scratch_path
from rowferry.sources.tables import FileTable
from rowferry.streaming.exports import export_by_lateness
from rowferry.streaming.monitors import BucketCounters, IdleGroups


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed with late and undated rows in separate folders; return per-folder counts."""
    feed = FileTable(spark, data_dir, "record_feed").stream()
    export = create_export(spark, "routes")
    export_by_lateness(
        feed, export, create_stream_run(spark), "changed_at", "sent_at"
    ).awaitTermination()
    route = F.substring_index(bucket(), "/", 1).alias("route")
    hour = F.substring_index(bucket(), "/", -1).alias("bucket")
    folders = export.read(feed.schema).groupBy(route, hour)
    return folders.agg(row_count(), F.count_distinct("message_id").alias("n_messages"))


ROUTED_HOURS_SQL = f"""
SELECT route, {sql.flat_hour("if(route = 'on_time', changed_at, sent_at)")} AS bucket,
    count(*) AS n_rows, count(DISTINCT message_id) AS n_messages
FROM (
    SELECT *, CASE WHEN changed_at IS NULL THEN 'undated'
        WHEN sent_at > changed_at + INTERVAL 1 HOUR THEN 'late' ELSE 'on_time' END AS route
    FROM record_feed)
GROUP BY route, bucket
"""


def stream_bucket_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track record, byte and lag metrics per sender and hour, and return their final state."""
    counters = BucketCounters(
        FileTable(spark, data_dir, "record_feed").stream(),
        new_scratch_path(spark, "counters"),
        sender="origin",
        sent_at="sent_at",
        changed_at="changed_at",
        key="id",
        record=RECORD_SCHEMA.names,
    )
    counters.start(create_stream_run(spark)).awaitTermination()
    return counters.read()


SENDER_HOURS_SQL = f"""
SELECT origin, {sql.flat_hour("sent_at")} AS bucket, count(*) AS records_processed,
    count(*) - count(id) AS null_keys,
    sum({sql.record_bytes(*sql.RECORD_FIELDS)})::BIGINT AS n_bytes,
    max(epoch_us(sent_at) - epoch_us(changed_at)) AS max_lag_us
FROM record_feed GROUP BY origin, bucket
"""


def stream_idle_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's rows by idle time, and return the groups when the stream ends."""
    feed = FileTable(spark, data_dir, "record_feed").stream()
    groups = IdleGroups(
        feed, new_scratch_path(spark, "idle"), sender="origin", sent_at="sent_at"
    )
    groups.start(create_stream_run(spark)).awaitTermination()
    return groups.read()


IDLE_GROUPS_PER_SENDER_SQL = f"""
SELECT origin, bucket, min(sent_at) AS first_at, max(sent_at) AS last_at,
    last_at + INTERVAL 5 MINUTE AS idle_at, count(*) AS n_rows
FROM {sql.with_idle_groups("origin, bucket")} GROUP BY origin, bucket, group_no
"""
