"""Roll files on a single rule: size, time interval or inactivity.

Each rolling function labels rows with the `_series` of their file. `rowferry.operators.policy`
combines the three rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.columns import FOLDER, HOUR, LINE, ORDER, SERIES, existing_columns
from rowferry.functions.clock import (
    epoch_micros,
    to_micros,
    utc_timestamp_column,
    time_slot,
)
from rowferry.functions.numbers import truncating_divide
from rowferry.functions.records import record_bytes
from rowferry.session import Workspace

# Default thresholds for rolling to a new file.
DEFAULT_MAX_BYTES = 512 * 1024 * 1024
DEFAULT_MAX_AGE = timedelta(minutes=15)
DEFAULT_MAX_IDLE = timedelta(minutes=5)

# Just under two, so that a slightly oversized shard does not produce a tiny third file.
_FILES_PER_SHARD = 1.9


def roll_by_size(
    records: DataFrame, folder_bytes: Column | int, max_bytes: int = DEFAULT_MAX_BYTES
) -> DataFrame:
    """Split each folder's records into files, rolling at `max_bytes`.

    `folder_bytes` is the estimated total size of the record's folder. Records are hashed into
    shards of about two files each, and a running sum per shard sets the file boundaries. This
    takes one shuffle and limits each sort to a shard, regardless of folder size.
    """
    if max_bytes < 1:
        raise ValueError(f"the size limit must be positive, not {max_bytes}")
    n_shards = F.greatest(
        F.ceil(F.lit(folder_bytes) / (_FILES_PER_SHARD * max_bytes)), F.lit(1)
    )
    # Salt the hash with the partition ID so that identical records do not skew one shard.
    sharded_df = records.withColumn(
        "_shard", F.pmod(F.xxhash64(LINE, F.spark_partition_id()), n_shards)
    )
    running_window = (
        Window.partitionBy("_shard", *existing_columns(records, FOLDER, HOUR))
        .orderBy(LINE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sharded_df.withColumn(
            ORDER, F.sum(record_bytes(LINE)).over(running_window) - record_bytes(LINE)
        )
        .withColumn(
            SERIES,
            F.concat_ws("-", "_shard", truncating_divide(F.col(ORDER), max_bytes)),
        )
        .drop("_shard")
    )


def roll_by_interval(
    df: DataFrame, time_col: str, interval: timedelta = DEFAULT_MAX_AGE
) -> DataFrame:
    """Roll files at clock-aligned intervals, using the time slot as the series."""
    return df.withColumn(
        SERIES, time_slot(utc_timestamp_column(df, time_col), interval)
    )


def roll_by_inactivity(
    df: DataFrame,
    time_col: str,
    workspace: Workspace,
    max_idle: timedelta = DEFAULT_MAX_IDLE,
) -> DataFrame:
    """Roll a folder's files after each gap longer than `max_idle`.

    The series is the zero-based session index within the folder. Gaps are detected on a summary
    with one row per slot of `max_idle`, so the input rows are never sorted by time.
    """
    timestamp = utc_timestamp_column(df, time_col)
    folder_cols = existing_columns(df, FOLDER, HOUR)
    slots_df = summarize_slot_activity(df, folder_cols, timestamp, max_idle)
    sessions_df = assign_idle_groups(slots_df, folder_cols, max_idle).select(
        *folder_cols, F.col("slot").alias("_slot"), F.col("group_no").alias(SERIES)
    )
    slotted_df = df.withColumn("_slot", time_slot(timestamp, max_idle))
    return slotted_df.join(
        workspace.keep(sessions_df), [*folder_cols, "_slot"], "left"
    ).drop("_slot")


def summarize_slot_activity(
    df: DataFrame, group_cols: Sequence[str], timestamp: Column, max_idle: timedelta
) -> DataFrame:
    """Compute (first_at, last_at, n_rows) per group and slot of `max_idle`. Supports streaming.

    A gap longer than `max_idle` cannot occur within a slot, so this is enough to sessionize.
    """
    return df.groupBy(*group_cols, time_slot(timestamp, max_idle).alias("slot")).agg(
        F.min(timestamp).alias("first_at"),
        F.max(timestamp).alias("last_at"),
        F.count("*").alias("n_rows"),
    )


def assign_idle_groups(
    slots_df: DataFrame, group_cols: Sequence[str], max_idle: timedelta
) -> DataFrame:
    """Sessionize `summarize_slot_activity` output: each gap over `max_idle` increments `group_no`."""
    window = Window.partitionBy(*group_cols).orderBy("slot")
    gap_micros = epoch_micros(F.col("first_at")) - epoch_micros(
        F.lag("last_at").over(window)
    )
    return (
        slots_df.withColumn("after_pause", gap_micros > to_micros(max_idle))
        .withColumn("group_no", F.count_if("after_pause").over(window).cast("int"))
        .drop("after_pause")
    )
