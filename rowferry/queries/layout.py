"""Queries for folder layout, file naming, writers and file rolling, based on the written files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.clock import Layout, slot_start
from rowferry.functions.records import record_bytes
from rowferry.jobs import rolled
from rowferry.jobs.unsplit import (
    export_by_hour,
    export_result,
    export_with_writer_counters,
)
from rowferry.operators.audits import csv_size_bytes
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.operators.layout import DEFAULT_WRITERS
from rowferry.operators.policy import RollingPolicy
from rowferry.operators.rolling import DEFAULT_MAX_AGE, DEFAULT_MAX_BYTES
from rowferry.queries import sql
from rowferry.queries.common import (
    bucket,
    file_bytes,
    file_name,
    leading_id,
    line,
    create_export,
    row_count,
    series,
)
from rowferry.session import create_small_dataframe
from rowferry.sources.tables import FileTable, read_table


def hour_bucket_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger into flat folders by booking hour and return per-folder statistics."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    columns = ["entry_id", "account_id", "memo"]
    export = create_export(spark, "hourly")
    export_by_hour(ledger, export, "booked_at", Layout.FLAT, columns)
    return (
        export.read(ledger.select(*columns).schema)
        .groupBy(bucket(), file_name(), file_bytes())
        .agg(
            row_count(),
            F.min("entry_id").alias("lowest"),
            F.max("entry_id").alias("highest"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("file_bytes").alias("n_bytes"),
            F.min("lowest").alias("min_entry"),
            F.max("highest").alias("max_entry"),
            F.count("*").alias("n_files"),
        )
    )


_MEMO_BYTES = sql.record_bytes(
    sql.plain_field("entry_id"), sql.plain_field("account_id"), sql.text("memo")
)
HOUR_FOLDERS_SQL = f"""
SELECT {sql.flat_hour("booked_at")} AS bucket, count(*) AS n_rows,
    sum({_MEMO_BYTES})::BIGINT AS n_bytes, min(entry_id) AS min_entry, max(entry_id) AS max_entry
FROM ledger_entries GROUP BY bucket
"""


def day_hour_bucket_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed into nested day/hour folders and return per-folder row and byte counts."""
    export = create_export(spark, "daily")
    feed = read_table(spark, data_dir, "record_feed")
    export_by_hour(feed, export, "sent_at", Layout.NESTED, RECORD_SCHEMA.names)
    return (
        export.read(RECORD_SCHEMA)
        .groupBy(bucket(), file_name(), file_bytes())
        .agg(row_count())
        .groupBy("bucket")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("file_bytes").alias("n_bytes"))
    )


NESTED_FOLDERS_SQL = f"""
SELECT {sql.nested_hour("sent_at")} AS bucket, count(*) AS n_rows,
    sum({sql.record_bytes(*sql.RECORD_FIELDS)})::BIGINT AS n_bytes
FROM record_feed GROUP BY bucket
"""


def named_part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export with a custom file prefix and suffix, and count rows by actual prefix and suffix."""
    export = create_export(spark, "named", prefix="master", suffix=".txt")
    export_result(read_table(spark, data_dir, "master_records"), export)
    prefix = F.substring_index(file_name(), "-", 1).alias("prefix")
    suffix = F.regexp_extract(file_name(), r"\.[^.]*$", 0).alias("suffix")
    return export.read(RECORD_SCHEMA).groupBy(prefix, suffix).agg(row_count())


RECORDS_BY_FILE_NAME_SQL = """
SELECT 'master' AS prefix, '.txt' AS suffix, count(*) AS n_rows FROM master_records
HAVING count(*) > 0
"""


def rebalance_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance a skewed range scan across four writers and report counters vs. rows written."""
    ledger = FileTable(spark, data_dir, "ledger_entries")
    ledger_df = ledger.scan_ranges("account_id", ledger.measure_ranges("account_id"))
    export = create_export(spark, "writers")
    counters = export_with_writer_counters(ledger_df, export, DEFAULT_WRITERS)
    written_counts_df = (
        export.read(ledger_df.schema).groupBy(series("writer_id")).agg(row_count())
    )
    return (
        create_small_dataframe(
            spark, enumerate(counters), "writer_id int, records_processed bigint"
        )
        .join(written_counts_df, "writer_id", "left")
        .select(
            "writer_id",
            "records_processed",
            F.coalesce("n_rows", F.lit(0)).alias("records_in_files"),
            F.lit(sum(counters)).cast("bigint").alias("total_records"),
        )
    )


def roll_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unevenly sized attachments, rolling files at 1/50 of the total size (max 512 MiB)."""
    attachments = read_table(spark, data_dir, "attachments").select(
        "attachment_id", "title", "body"
    )
    total_bytes = csv_size_bytes(attachments)
    max_bytes = min(DEFAULT_MAX_BYTES, max(1, -(-total_bytes // 50)))
    export = create_export(spark, "sized")
    rolled.export_by_size(attachments, export, max_bytes, expected_bytes=total_bytes)
    return export.read_records(len(attachments.columns)).select(
        leading_id("attachment_id"),
        record_bytes(line()).alias("record_bytes"),
        F.lit(max_bytes).cast("bigint").alias("limit_bytes"),
        file_name(),
        file_bytes(),
    )


_BODY_BYTES = sql.record_bytes(
    sql.plain_field("attachment_id"), sql.text("title"), sql.text("body")
)
RECORD_SIZES_SQL = f"""
SELECT *, least(512 * 1024 * 1024, (sum(record_bytes) OVER () + 49) // 50)::BIGINT AS limit_bytes
FROM (SELECT attachment_id, {_BODY_BYTES} AS record_bytes FROM attachments)
"""


def roll_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed, rolling files at 15-minute intervals, and return per-interval statistics."""
    feed = read_table(spark, data_dir, "record_feed")
    export = create_export(spark, "quarters")
    rolled.export_by_interval(feed, export, "sent_at")
    opened_at = slot_start(F.col("slot"), DEFAULT_MAX_AGE).alias("opened_at")
    return (
        export.read(feed.schema)
        .groupBy(series("slot", "bigint"), bucket())
        .agg(*_sent_at_aggregates())
        .select(opened_at, "bucket", "first_at", "last_at", "n_rows")
    )


QUARTER_HOURS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) AS opened_at,
    {sql.nested_hour("sent_at")} AS bucket,
    min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_rows
FROM record_feed GROUP BY opened_at, bucket
"""


def roll_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed, rolling files after gaps over five minutes, and summarize each group."""
    feed = read_table(spark, data_dir, "record_feed")
    export = create_export(spark, "bursts")
    rolled.export_by_inactivity(feed, export, "sent_at")
    return (
        export.read(feed.schema)
        .groupBy(bucket(), series("group_no"))
        .agg(*_sent_at_aggregates())
    )


IDLE_GROUPS_PER_HOUR_SQL = f"""
SELECT bucket, group_no, min(sent_at) AS first_at, max(sent_at) AS last_at, count(*) AS n_rows
FROM {sql.with_idle_groups("bucket")} GROUP BY bucket, group_no
"""


def roll_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export by sender and hour, rolling on size, age or idle time, and return one row per file.

    The size limit is 1/500 of the export size, clamped between 1 KiB and 512 MiB.
    """
    feed = read_table(spark, data_dir, "record_feed")
    columns = ["message_id", "name", "value"]
    target_bytes = csv_size_bytes(feed.select(*columns)) // 500
    policy = RollingPolicy(max_bytes=min(DEFAULT_MAX_BYTES, max(1024, target_bytes)))
    export = create_export(spark, "rolled")
    file_stats_df = rolled.export_by_policy(
        feed,
        export,
        policy,
        sender="origin",
        time="sent_at",
        then_by=["message_id"],
        columns=columns,
    )
    return file_stats_df.select(
        "origin", "bucket", "file_no", "first_at", "last_at", "n_rows", "n_bytes"
    )


def _sent_at_aggregates() -> list[Column]:
    return [
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
        row_count(),
    ]
