"""Incremental exports that stay up to date without rewriting the whole table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from rowferry.columns import FILE, FOLDER, HOUR
from rowferry.functions.clock import (
    ONE_HOUR,
    Layout,
    from_epoch_micros,
    hour_folder_name,
    to_micros,
    run_folder,
)
from rowferry.functions.numbers import floor_divide
from rowferry.functions.text import column
from rowferry.operators.counters import record_counter
from rowferry.operators.latest import latest_per_key
from rowferry.operators.layout import assign_hour_folders, repartition_for_write
from rowferry.session import workspace
from rowferry.sinks.export import Commit, Export

DEFAULT_MERGE_BLOCK_SIZE = 250_000

_BLOCK_FILTER_BUCKETS = 65_521


def export_increment(
    df: DataFrame, export: Export, watermark_col: str, run_time: datetime | None = None
) -> Commit:
    """Append the rows of an append-only table whose `watermark_col` exceeds the saved watermark.

    `watermark_col` is a commit time or sequence number. It must be non-null, and greater in new
    rows than in any row seen by an earlier run. The high watermark (the maximum value exported so
    far) is committed atomically with the files, so a failure cannot leave them out of sync.
    Commits are numbered by run, starting at 1.
    """
    export.pin(
        "increments",
        {"mark column": watermark_col, "columns": df.schema.simpleString()},
    )
    last_commit = export.latest()
    watermark = last_commit.facts["mark"] if last_commit else None
    value = column(watermark_col)
    data_type = df.schema[watermark_col].dataType
    # Store TimestampType as epoch microseconds: its string form depends on the session time zone.
    is_tz_aware = isinstance(data_type, TimestampType)
    if watermark is not None:
        lower_bound = (
            F.timestamp_micros(F.lit(watermark))
            if is_tz_aware
            else F.lit(watermark).cast(data_type)
        )
        df = df.filter(value > lower_bound)
    max_value = (
        F.unix_micros(F.max(value)) if is_tz_aware else F.max(value).cast("string")
    )
    metrics = record_counter() | {"mark": F.coalesce(max_value, F.lit(watermark))}
    commit_no = last_commit.number + 1 if last_commit else 1
    return export.write(df, commit_no, folder=run_folder(run_time), metrics=metrics)


def refresh_hours(
    df: DataFrame, target: Export, time: str, layout: Layout = Layout.NESTED
) -> list[str]:
    """Refresh an hourly export of an append-only table and return the folders written.

    A single column-pruned scan counts the rows per hour. Only hours whose count has grown since
    the last export are rewritten from the table, however late the new rows arrived, and their old
    files are replaced. The first call is a full export; a rerun with no new rows writes nothing.
    """
    identity = {
        "time column": time,
        "layout": layout.name,
        "columns": df.schema.simpleString(),
    }
    target.pin("hours", identity)
    last_commit = target.latest()
    exported_counts = last_commit.facts["rows"] if last_commit else {}
    hourly_df = assign_hour_folders(df, time)
    changed_hours = {
        hour: n_rows
        for hour, n_rows in hourly_df.groupBy(HOUR).count().collect()
        if n_rows > exported_counts.get(hour_folder_name(hour, layout), 0)
    }
    if not changed_hours:
        return []
    updated_counts = {
        hour_folder_name(hour, layout): n_rows for hour, n_rows in changed_hours.items()
    }
    changed_df = _filter_by_hours(hourly_df, time, changed_hours)
    target.replace(
        repartition_for_write(changed_df),
        layout,
        {"rows": exported_counts | updated_counts},
    )
    return sorted(updated_counts)


def _filter_by_hours(
    df: DataFrame, time: str, hours: Collection[int | None]
) -> DataFrame:
    """Return the rows in `hours`. A lower bound on `time` lets the scan skip older files."""
    non_null_hours = [hour for hour in hours if hour is not None]
    start_micros = F.lit(min(non_null_hours, default=0) * to_micros(ONE_HOUR))
    data_type = df.schema[time].dataType
    is_tz_aware = isinstance(data_type, TimestampType)
    lower_bound = (
        F.timestamp_micros(start_micros)
        if is_tz_aware
        else from_epoch_micros(start_micros).cast(data_type)
    )
    recent_df = df.filter(column(time).isNull() | (column(time) >= lower_bound))
    return recent_df.filter(
        F.when(F.isnull(HOUR), None in hours).otherwise(
            F.col(HOUR).isin(non_null_hours)
        )
    )


class KeyedExport:
    """An export that supports upserts by primary key, partitioned into one folder per key block."""

    def __init__(
        self,
        export: Export,
        schema: StructType,
        key: str,
        block_size: int = DEFAULT_MERGE_BLOCK_SIZE,
    ):
        identity = {
            "key": key,
            "block size": block_size,
            "columns": schema.simpleString(),
        }
        export.pin("blocks", identity)
        self._export = export
        self._schema = schema
        self._key = key
        self._block = floor_divide(column(key), block_size).cast("string")

    def create(self, df: DataFrame) -> Commit:
        """Write the initial load, unless it has already been committed."""
        return self._export.find(1) or self._replace(df, batch_no=None)

    def merge(
        self,
        changes_df: DataFrame,
        order_by: Sequence[str],
        batch_no: int,
        keyless: Export,
    ) -> Commit:
        """Upsert a batch of changes, rewriting only the affected blocks.

        Changes are deduplicated by key, keeping the row with the greatest `order_by` values. Rows
        with a null key are written to `keyless`. Batch numbers must increase: batches that were
        already merged are skipped, so a replay cannot overwrite a later batch.
        """
        last_commit = self._export.latest()
        last_batch_no = last_commit.facts["batch_no"] if last_commit else None
        if last_batch_no is not None and batch_no <= last_batch_no:
            return last_commit
        key = column(self._key)
        keyless.write(changes_df.filter(key.isNull()), batch_no)
        with workspace(changes_df.sparkSession) as work:
            latest_df = latest_per_key(
                changes_df.filter(key.isNotNull()), [self._key], order_by
            )
            upserts_df = work.keep(latest_df.select(*map(column, self._schema.names)))
            affected_blocks_df = work.keep(
                upserts_df.select(self._block.alias(FOLDER)).distinct()
            )
            existing_df = self._read_blocks(affected_blocks_df)
            unchanged_df = existing_df.join(
                upserts_df.select(key), self._key, "left_anti"
            )
            return self._replace(upserts_df.unionByName(unchanged_df), batch_no)

    def read(self) -> DataFrame:
        """Return the current rows. `_file.folder` holds each row's block number."""
        return self._export.read(self._schema)

    def _read_blocks(self, blocks_df: DataFrame) -> DataFrame:
        """Read the rows of the blocks listed in `blocks_df`, using a semi-join.

        The join cannot prune files, but a predicate on the folder can. The blocks are therefore
        also hashed into a fixed number of buckets, giving a pre-filter with few false positives.
        """
        buckets = blocks_df.agg(
            F.expr(f"collect_set({_block_bucket_sql(FOLDER)})")
        ).first()[0]
        bucket_filter = F.expr(
            f"{_block_bucket_sql(f'{FILE}.folder')} IN ({', '.join(map(str, [-1, *buckets]))})"
        )
        join_condition = F.col(FILE)["folder"] == F.col(FOLDER)
        return (
            self.read()
            .filter(bucket_filter)
            .join(blocks_df, join_condition, "left_semi")
            .drop(FILE)
        )

    def _replace(self, df: DataFrame, batch_no: int | None) -> Commit:
        routed_df = df.select(
            *map(column, self._schema.names), self._block.alias(FOLDER)
        )
        return self._export.replace(
            repartition_for_write(routed_df), facts={"batch_no": batch_no}
        )


def _block_bucket_sql(block_col: str) -> str:
    return f"pmod(try_cast({block_col} AS BIGINT), {_BLOCK_FILTER_BUCKETS})"
