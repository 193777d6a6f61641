"""Assign rows to output folders and writers, and repartition them for writing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from rowferry.columns import (
    HOUR,
    LABEL_COLUMNS,
    SERIES,
    check_not_reserved,
    existing_columns,
)
from rowferry.functions.clock import epoch_hour, utc_timestamp_column
from rowferry.functions.numbers import truncating_divide
from rowferry.functions.text import LOSSLESS_JSON_OPTIONS, column
from rowferry.session import get_task_count

DEFAULT_WRITERS = 4

_SALT_BUCKETS = 4
_ROWS_PER_PIECE = 10_000_000
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def assign_hour_folders(rows: DataFrame, time_col: str) -> DataFrame:
    """Assign each row to its hourly folder, or to 'unknown' if its timestamp is null."""
    check_not_reserved(rows.columns)
    return rows.withColumn(HOUR, epoch_hour(utc_timestamp_column(rows, time_col)))


def repartition_for_write(rows: DataFrame, piece: Column | int = 0) -> DataFrame:
    """Rebalance in one shuffle so that each folder and series gets a few well-sized files.

    Without this, every read task opens a file in every folder. A small salt pre-splits each
    folder. Adaptive query execution (AQE) then coalesces small shuffle partitions and splits
    skewed ones by size. AQE cannot split the output of a single map task; use `piece` to
    subdivide it.
    """
    salted_df = rows.withColumn(
        "_salt", F.spark_partition_id() % _SALT_BUCKETS + piece * _SALT_BUCKETS
    )
    return salted_df.hint(
        "rebalance", *existing_columns(rows, *LABEL_COLUMNS), "_salt"
    ).drop("_salt")


def repartition_by_file(rows: DataFrame) -> DataFrame:
    """Repartition to write exactly one file per folder and series. Callers must bound its size.

    The partition count is explicit because AQE coalesces by bytes alone and would assign
    thousands of small files to a single task.
    """
    return rows.repartition(
        get_task_count(rows.sparkSession), *existing_columns(rows, *LABEL_COLUMNS)
    )


def assign_writers_round_robin(
    rows: DataFrame, writers: int = DEFAULT_WRITERS
) -> DataFrame:
    """Assign each partition's rows to writers round-robin, ignoring keys and without a shuffle.

    A writer is a numbered series of files in each folder, not one task, so a large table still
    uses the whole cluster. Row counts per writer differ by at most one per input partition.
    The assignment depends on read order, so write the result without shuffling it.
    """
    check_writer_count(writers)
    return rows.withColumn(
        SERIES,
        ((_row_index_in_partition() + F.spark_partition_id()) % writers).cast("int"),
    )


def send_to_writers(rows: DataFrame, writers: int = DEFAULT_WRITERS) -> DataFrame:
    """Assign rows round-robin and repartition by writer, for inputs with too few partitions."""
    # A database may return rows in a different order when a task is retried. Sorting within
    # partitions makes the assignment deterministic, so no rows are lost or duplicated.
    sort_keys = [_to_sort_key(field) for field in rows.schema]
    hashed_df = rows.withColumn("_hash", F.xxhash64(*sort_keys))
    assigned_df = assign_writers_round_robin(
        hashed_df.sortWithinPartitions("_hash", *sort_keys), writers
    )
    return repartition_for_write(
        assigned_df.drop("_hash"),
        piece=truncating_divide(_row_index_in_partition(), _ROWS_PER_PIECE),
    )


def assign_writers(
    rows: DataFrame, writers: int, routing_key: Column | None = None
) -> DataFrame:
    """Assign writers independently of read order, so the result is safe to shuffle.

    Rows in a partition with the same `routing_key` (default: a row hash) share a writer.
    """
    check_writer_count(writers)
    if routing_key is None:
        routing_key = (
            F.hash(*map(_to_sort_key, rows.schema)).cast("long")
            if writers > 1
            else F.lit(0)
        )
    writer_id = F.pmod(routing_key + F.spark_partition_id(), F.lit(writers))
    return rows.withColumn(SERIES, writer_id.cast("int"))


def check_writer_count(writers: int) -> None:
    if writers < 1:
        raise ValueError(f"the writer count must be positive, not {writers}")


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def _to_sort_key(field: StructField) -> Column:
    value = column(field.name)
    return (
        value
        if isinstance(field.dataType, AtomicType)
        else F.to_json(value, LOSSLESS_JSON_OPTIONS)
    )
