"""Point-in-time snapshots of tables that change while they are being read.

Parallel range reads use separate connections and a restart may happen hours later, so a single
transaction cannot keep them consistent. Instead, every read uses the same saved snapshot version.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from rowferry.functions.numbers import LONG_MIN
from rowferry.functions.text import column
from rowferry.operators.latest import latest_per_key
from rowferry.plans.ranges import KeyRanges
from rowferry.sources.jdbc import DatabaseTable, execute, read_query
from rowferry.sources.tables import Table


class LiveTable(Protocol):
    identity: str

    def now(self) -> int:
        """Return a snapshot version that identifies the table's current state."""

    def as_of(self, moment: int) -> Table:
        """Return the table's snapshot at version `moment`."""


class TimeTravelTable:
    """A table in a database with native time travel support.

    `now_query` returns the current change number. `as_of_clause` is the dialect-specific SQL that
    follows the table name, with a `{moment}` placeholder, e.g. 'FOR VERSION AS OF {moment}'.
    """

    def __init__(self, table: DatabaseTable, now_query: str, as_of_clause: str):
        if "{moment}" not in as_of_clause:
            raise ValueError("the as-of clause must mention {moment}")
        self.identity = table.identity
        self._table = table
        self._now_query = now_query
        self._as_of_clause = as_of_clause

    def now(self) -> int:
        return int(
            read_query(
                self._table.spark, self._table.database, self._now_query
            ).first()[0]
        )

    def as_of(self, moment: int) -> Table:
        return _TimeTravelSnapshot(
            self._table, self._as_of_clause.format(moment=moment)
        )


class SnapshotCopyTable:
    """A table that is updated in place, in a database without time travel.

    The table is copied to `<name>_<moment>` in one transaction, where `moment` is the epoch time
    in milliseconds, and the export reads the copy. `statements` is the dialect-specific SQL that
    creates it and should also index the key. The caller is responsible for dropping the copy.
    """

    def __init__(
        self,
        table: DatabaseTable,
        statements: Sequence[str] = ("CREATE TABLE {copy} AS SELECT * FROM {table}",),
    ):
        self.identity = table.identity
        self._table = table
        self._statements = statements

    def now(self) -> int:
        moment = time.time_ns() // 1_000_000
        table = self._table
        names = {"table": table.name, "copy": self.as_of(moment).name}
        execute(
            table.spark,
            table.database,
            [sql.format(**names) for sql in self._statements],
        )
        return moment

    def as_of(self, moment: int) -> DatabaseTable:
        table = self._table
        copy_name = f"{self._table.name}_{moment}"
        return DatabaseTable(
            table.spark, table.database, copy_name, table.subkey, table.subsplits
        )


class HistoryTable:
    """An append-only table where each change adds a row version with a higher change number.

    Changes must become visible in change number order. Rows with a null change number predate
    the history. A version where `deleted_col` is true is a tombstone that deletes the row.
    """

    def __init__(
        self,
        versions: Table,
        key: str,
        change_no_col: str,
        deleted_col: str | None = None,
    ):
        self.identity = versions.identity
        self.versions = versions
        self.key = versions.key_name(key)
        self.change_no = versions.key_name(change_no_col)
        self.deleted = versions.field(deleted_col).name if deleted_col else None

    def now(self) -> int:
        max_change_no = self.versions.extremes(self.change_no)[1]
        return LONG_MIN if max_change_no is None else int(max_change_no)

    def as_of(self, moment: int) -> Table:
        return _HistorySnapshot(self, moment)


class _TimeTravelSnapshot(DatabaseTable):
    def __init__(self, table: DatabaseTable, clause: str):
        super().__init__(
            table.spark, table.database, table.name, table.subkey, table.subsplits
        )
        self._clause = clause

    @property
    def relation(self) -> str:
        return f"(SELECT * FROM {self.name} {self._clause}) past"


class _HistorySnapshot(Table):
    def __init__(self, history: HistoryTable, moment: int):
        self.spark = history.versions.spark
        self.identity = history.identity
        self.seeks_ranges = history.versions.seeks_ranges
        self._history = history
        self._moment = moment

    def scan(self) -> DataFrame:
        return self._state(self._history.versions.scan())

    def scan_ranges(
        self, key: str, ranges: KeyRanges, splits: range | None = None
    ) -> DataFrame:
        if key != self._history.key:
            raise ValueError(
                f"only {self._history.key} keeps a row's versions in one range"
            )
        return self._state(self._history.versions.scan_ranges(key, ranges, splits))

    def first_rows(self, count: int) -> DataFrame:
        return self._state(self._history.versions.first_rows(count))

    def extremes(self, name: str) -> tuple:
        """Return the min and max over all versions, which bound any snapshot and cost far less."""
        return self._history.versions.extremes(name)

    def _state(self, versions_df: DataFrame) -> DataFrame:
        history = self._history
        change_no = column(history.change_no)
        visible_df = versions_df.filter(
            change_no.isNull() | (change_no <= self._moment)
        )
        latest_df = latest_per_key(visible_df, [history.key], [history.change_no]).drop(
            history.change_no
        )
        if history.deleted is None:
            return latest_df
        return latest_df.filter(~column(history.deleted).eqNullSafe(True)).drop(
            history.deleted
        )
