"""Exports that roll files by size, by a time column or by both."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.columns import CLOCK, FILE, HOUR, LINE, ORDER, SERIES
from rowferry.functions.clock import (
    Layout,
    epoch_micros,
    from_epoch_micros,
    hour_folder,
    utc_timestamp_column,
)
from rowferry.functions.text import column
from rowferry.operators.audits import csv_size_bytes
from rowferry.operators.counters import RecordConverter
from rowferry.operators.encoding import encode_csv
from rowferry.operators.layout import (
    assign_hour_folders,
    repartition_for_write,
    repartition_by_file,
)
from rowferry.operators.policy import RollingPolicy, roll_across_tasks
from rowferry.operators.rolling import (
    DEFAULT_MAX_AGE,
    DEFAULT_MAX_BYTES,
    DEFAULT_MAX_IDLE,
    roll_by_inactivity,
    roll_by_interval,
    roll_by_size,
)
from rowferry.session import workspace
from rowferry.sinks.export import Commit, Export
from rowferry.sinks.formats import PARQUET


def export_by_size(
    df: DataFrame,
    export: Export,
    max_bytes: int = DEFAULT_MAX_BYTES,
    expected_bytes: int | None = None,
) -> Commit:
    """Export rows as CSV, rolling over to a new file once the current one reaches `max_bytes`.

    Work is partitioned based on total export size. Pass an approximate `expected_bytes` to avoid
    computing that size first.
    """
    total_bytes = csv_size_bytes(df) if expected_bytes is None else expected_bytes
    return export.write(roll_by_size(encode_csv(df), total_bytes, max_bytes))


def export_by_interval(
    df: DataFrame, export: Export, time: str, interval: timedelta = DEFAULT_MAX_AGE
) -> Commit:
    """Export into day and hour folders, rolling files at each clock-aligned `interval`."""
    rolled_df = roll_by_interval(assign_hour_folders(df, time), time, interval)
    return export.write(repartition_for_write(rolled_df), layout=Layout.NESTED)


def export_by_inactivity(
    df: DataFrame, export: Export, time: str, max_idle: timedelta = DEFAULT_MAX_IDLE
) -> Commit:
    """Export into day and hour folders, rolling a folder's file after any gap over `max_idle`."""
    with workspace(df.sparkSession) as work:
        rolled_df = roll_by_inactivity(
            assign_hour_folders(df, time), time, work, max_idle
        )
        return export.write(repartition_for_write(rolled_df), layout=Layout.NESTED)


def export_by_policy(
    df: DataFrame,
    export: Export,
    policy: RollingPolicy = RollingPolicy(),
    *,
    sender: str,
    time: str,
    then_by: Sequence[str] = (),
    columns: Sequence[str] = (),
) -> DataFrame:
    """Export files as if each sender had one rolling writer, ordering rows by `time` and `then_by`.

    The exported records may omit the sender and time columns, so a file index is stored in
    `_index/`. It is returned with each file's actual name and size: (sender, bucket, file_no,
    first_at, last_at, n_rows, file_name, n_bytes). A null timestamp fails the export.
    """
    spark = df.sparkSession
    event_time = utc_timestamp_column(df, time)
    index = Export(spark, export.root.path("_index"), PARQUET)
    if not index.find(0):
        time_validator = RecordConverter(sender, bad=event_time.isNull())
        with workspace(spark) as work, time_validator.applied_to(df) as validated_df:
            routed_df = assign_hour_folders(validated_df, time).withColumns(
                {
                    SERIES: _safe_filename_part(column(sender)),
                    CLOCK: epoch_micros(event_time),
                }
            )
            records_df = encode_csv(routed_df, columns, keep=[sender, *then_by])
            rolled_df = roll_across_tasks(records_df, policy, work, then_by)
            output_df = repartition_by_file(rolled_df.select(HOUR, SERIES, ORDER, LINE))
            export.write(output_df, layout=Layout.NESTED)
            index.write(_describe_files(rolled_df, sender))
    file = F.col(FILE)
    published_df = export.read_bytes().select(
        file["folder"].alias("bucket"),
        file["series"].alias("series"),
        file["name"].alias("file_name"),
        F.col("length").alias("n_bytes"),
    )
    output_cols = [
        "bucket",
        "file_no",
        "first_at",
        "last_at",
        "n_rows",
        "file_name",
        "n_bytes",
    ]
    return (
        index.read()
        .join(published_df, ["bucket", "series"])
        .select(column(sender), *output_cols)
    )


def _safe_filename_part(value: Column) -> Column:
    """Return the value if filename-safe, else its MD5 hash, which is longer than any safe value."""
    text = value.cast("string")
    safe_text = F.when(text.rlike(r"\A[a-z0-9_]{1,31}\z"), text).otherwise(F.md5(text))
    return F.coalesce(safe_text, F.lit("no.sender"))


def _describe_files(rolled_df: DataFrame, sender: str) -> DataFrame:
    file_no = F.col("file_no").cast("int").alias("file_no")
    stats_df = rolled_df.groupBy(
        column(sender), HOUR, F.col(SERIES).alias("series"), file_no
    ).agg(
        from_epoch_micros(F.min(CLOCK)).alias("first_at"),
        from_epoch_micros(F.max(CLOCK)).alias("last_at"),
        F.count("*").alias("n_rows"),
    )
    return stats_df.withColumn(
        "bucket", hour_folder(F.col("first_at"), Layout.NESTED)
    ).drop(HOUR)
