"""Change data capture (CDC) export: an initial snapshot followed by hourly net changes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.columns import HOUR, LINE
from rowferry.functions.clock import EPOCH, ONE_HOUR, Layout, to_naive_utc
from rowferry.functions.records import csv_field, csv_record
from rowferry.functions.text import column
from rowferry.operators.counters import record_counter
from rowferry.operators.layout import assign_hour_folders, repartition_for_write
from rowferry.session import workspace
from rowferry.sinks.export import Commit, Export

SNAPSHOT_FOLDER = "snapshot"


class ChangeExport:
    """Export a table's changelog as CSV records of (key, change_type, remaining columns).

    Each row of `changelog_df` is an upsert for its key, or a delete if `deleted` is true. A key's
    state at a given time is the change with the highest `change_no` committed before that time.
    The state at `start` is written to `snapshot/` as inserts. Each subsequent hourly folder holds
    the diff between the states at the start and end of that hour, so changes that cancel out
    produce no output. Rows are compared in serialized form, where null equals the empty string.
    """

    def __init__(
        self,
        changelog_df: DataFrame,
        export: Export,
        start: datetime,
        *,
        key: str = "id",
        change_no: str = "change_no",
        committed_at: str = "committed_at",
        deleted: str = "is_delete",
    ):
        value_schema = changelog_df.drop(key, change_no, committed_at, deleted).schema
        change_type = F.lit("").alias("change_type")
        self.export = export
        self.schema = changelog_df.select(
            column(key), change_type, *map(column, value_schema.names)
        ).schema
        self._key = key
        self._start = _require_whole_hour(start)
        state = F.when(
            ~column(deleted).eqNullSafe(True), csv_record(value_schema.fields)
        )
        change = F.struct(column(change_no), state.alias("state")).alias("_change")
        self._changes = assign_hour_folders(changelog_df, committed_at).select(
            column(key), HOUR, change
        )
        export.pin(
            "changes", {"start": self._start, "columns": self.schema.simpleString()}
        )

    def advance(self, until: datetime | None) -> Commit:
        """Write the snapshot if missing, then export the hours from the saved position to `until`.

        `until` is a watermark on an hour boundary: no more changes will be committed before it. Pass
        None to export the rest of a finished changelog. The position is committed with the files.
        """
        latest_commit = self.export.latest() or self._write_snapshot()
        next_hour = latest_commit.facts["next_hour"]
        if until is None:
            max_hour = self._changes.agg(F.max(HOUR)).first()[0]
            end_hour = next_hour if max_hour is None else max_hour + 1
        else:
            end_hour = _require_whole_hour(until)
        if end_hour <= next_hour:
            return latest_commit
        changes_df = self._changes.filter(F.col(HOUR) < end_hour)
        with workspace(changes_df.sparkSession) as work:
            changed_keys_df = (
                changes_df.filter(F.col(HOUR) >= next_hour)
                .select(column(self._key))
                .distinct()
            )
            net_changes_df = self._net(
                changes_df.join(work.keep(changed_keys_df), self._key, "left_semi"),
                next_hour,
            )
            output_df = repartition_for_write(
                net_changes_df.filter(F.col(HOUR) >= next_hour)
            )
            return self._write(
                output_df, latest_commit.number + 1, end_hour, layout=Layout.NESTED
            )

    def _write_snapshot(self) -> Commit:
        snapshot_df = self._net(
            self._changes.filter(F.col(HOUR) < self._start), self._start
        ).drop(HOUR)
        return self._write(snapshot_df, 0, self._start, folder=SNAPSHOT_FOLDER)

    def _write(
        self, df: DataFrame, commit_number: int, next_hour: int, **write_options
    ) -> Commit:
        metadata = {"next_hour": next_hour}
        return self.export.write(
            df, commit_number, metrics=record_counter(), facts=metadata, **write_options
        )

    def _net(self, changes_df: DataFrame, first_hour: int) -> DataFrame:
        """Compute hourly net changes, collapsing everything before `first_hour` into one hour.

        To limit skew from hot keys, changes are aggregated to one per key and hour before sorting.
        """
        key = column(self._key)
        hour = F.greatest(F.col(HOUR), F.lit(first_hour - 1)).alias(HOUR)
        key_window = Window.partitionBy(key).orderBy(HOUR)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        hourly_df = changes_df.groupBy(key, hour).agg(F.max("_change").alias("_change"))
        states_df = hourly_df.withColumn(
            "_before", F.max("_change").over(preceding_window)
        )
        old_state = F.col("_before")["state"]
        new_state = F.greatest("_before", "_change")["state"]
        change_type = (
            F.when(old_state.isNull(), "insert")
            .when(new_state.isNull(), "delete")
            .otherwise("update")
        )
        empty_fields = F.lit("," * (len(self.schema) - 3))
        line = F.concat_ws(
            ",",
            csv_field(self.schema[self._key]),
            change_type,
            F.coalesce(new_state, empty_fields),
        )
        return states_df.filter(~old_state.eqNullSafe(new_state)).select(
            HOUR, line.alias(LINE)
        )


def _require_whole_hour(dt: datetime) -> int:
    hour, remainder = divmod(to_naive_utc(dt) - EPOCH, ONE_HOUR)
    if remainder:
        raise ValueError(f"{dt} is not a full hour")
    return hour
