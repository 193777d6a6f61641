"""Export metrics and error reporting: counts of processed records and invalid rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.columns import (
    KEY,
    LINE,
    ROUTING_COLUMNS,
    SERIES,
    payload_fields,
    existing_columns,
)
from rowferry.functions.text import column
from rowferry.operators.binding import SchemaBinding
from rowferry.operators.encoding import LineMapping

RECORDS_PROCESSED = "records_processed"

_WRITER_COUNTS_METRIC = "records_by_writer"
_ROW_ERROR_PREFIX = "a row cannot be exported: "


class RowError(RuntimeError):
    """Raised when rows cannot be exported. Reports only a key, since row data may be sensitive."""

    def __init__(self, errors: int, key: str, first_bad: Any):
        super().__init__(
            f"{errors} rows cannot be exported; the first has {key} = {first_bad}"
        )
        self.errors = errors
        self.first_bad = first_bad


def record_counter() -> dict[str, Column]:
    """Return an observed metric that counts records during a write."""
    return {RECORDS_PROCESSED: F.count(F.lit(1))}


def writer_counters(writers: int) -> dict[str, Column]:
    """Return an observed metric that counts records per writer, read by `records_by_writer`.

    Observed metrics cannot be grouped, but a histogram with one bin per value gives exact counts.
    """
    return {
        _WRITER_COUNTS_METRIC: F.histogram_numeric(
            F.col(SERIES).cast("double"), F.lit(max(writers, 2))
        )
    }


def records_by_writer(commit_metrics: Iterable[Mapping[str, Any]]) -> dict[int, int]:
    """Sum the record counts per writer across commits, omitting writers with no records."""
    totals = Counter()
    for metrics in commit_metrics:
        for writer, count in metrics[_WRITER_COUNTS_METRIC] or ():
            totals[round(writer)] += round(count)
    return dict(sorted(totals.items()))


@dataclass(frozen=True, eq=False)
class RecordConverter:
    """Validate source rows and convert them to output records. A row can fail at any step.

    `bad` is a predicate matching source rows that must not be exported. `columns` (default: all)
    are bound to `schema` by position, which fails if a value does not fit. `mapping` then encodes
    the line, returning null on failure. Failed rows are identified by the source column `key`.
    """

    key: str
    columns: Sequence[str] = ()
    schema: StructType | None = None
    bad: Column | None = None
    mapping: LineMapping | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the converted records. Evaluating them aborts the job on the first invalid row."""
        if self.schema is not None or self.bad is not None:
            abort = self._abort(column(self.key))
            df = df.filter(F.when(self._fails(df), abort).otherwise(True))
        records = self._convert(df)
        if not _has_nullable_line_column(records):
            return records
        return records.withColumn(LINE, F.coalesce(LINE, self._abort(F.col(KEY))))

    @contextmanager
    def counting_errors(self, read_source: Callable[[], DataFrame]) -> Iterator[None]:
        """Re-raise a row failure as a `RowError` that counts all invalid rows in `read_source()`.

        An aborted job reports no metrics, so counting takes a second scan, run only on failure.
        """
        try:
            yield
        except (PySparkException, Py4JJavaError) as exc:
            if _ROW_ERROR_PREFIX not in str(exc):
                raise
            error_count, first_bad_key = (
                self._failing_keys(read_source()).agg(F.count("*"), F.min(KEY)).first()
            )
            if not error_count:
                raise
            raise RowError(error_count, self.key, first_bad_key) from None

    @contextmanager
    def applied_to(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the converted records, raising `RowError` if the block hits an invalid row."""
        with self.counting_errors(lambda: df):
            yield self.apply(df)

    def _failing_keys(self, df: DataFrame) -> DataFrame:
        invalid_keys = df.filter(self._fails(df)).select(column(self.key).alias(KEY))
        records = self._convert(df.filter(~self._fails(df)))
        if _has_nullable_line_column(records):
            return invalid_keys.union(records.filter(F.isnull(LINE)).select(KEY))
        return invalid_keys

    def _fails(self, df: DataFrame) -> Column:
        is_invalid = F.lit(False) if self.bad is None else self.bad.eqNullSafe(True)
        return (
            is_invalid
            if self.schema is None
            else is_invalid | self._binding(df).misfit.isNotNull()
        )

    def _convert(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            fields = [column(field.name) for field in self._sources(df)]
        else:
            fields = self._binding(df).fields
        if self.mapping is None:
            return df.select(*fields, *existing_columns(df, *ROUTING_COLUMNS))
        keyed_df = df.withColumn(KEY, column(self.key))
        return self.mapping(
            keyed_df.select(*fields, *existing_columns(keyed_df, *ROUTING_COLUMNS))
        )

    def _sources(self, df: DataFrame) -> list:
        return [df.schema[name] for name in self.columns] or payload_fields(df)

    def _binding(self, df: DataFrame) -> SchemaBinding:
        return SchemaBinding(self._sources(df), self.schema)

    def _abort(self, key: Column) -> Column:
        message = F.lit(f"{_ROW_ERROR_PREFIX}{self.key} = ")
        return F.raise_error(F.concat_ws("", message, key.cast("string")))


def _has_nullable_line_column(records: DataFrame) -> bool:
    return LINE in records.columns and records.schema[LINE].nullable
