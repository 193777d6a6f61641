"""The base class for tables that support key range scans, and its Parquet implementation."""

from __future__ import annotations

import hashlib
import math
import operator
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.types import StructField, StructType

from rowferry.columns import check_not_reserved
from rowferry.functions.text import column
from rowferry.plans.ranges import DEFAULT_SPLITS, KeyRanges, in_key_range
from rowferry.storage import UNLIMITED_FILE_AGE_OPTIONS, escape_glob

DEFAULT_CHUNK_BYTES = 256 * 1024**3
KEY_TYPES = (IntegralType, DecimalType)
TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


class ChunkPlan(NamedTuple):
    """A table's chunk count and input fingerprint. If `basis` changes, the chunks change too."""

    count: int
    basis: str


class Table(ABC):
    """Base class for export sources. Key column names must match `schema`."""

    spark: SparkSession
    # Identifies the table when an export resumes. Never contains credentials.
    identity: str
    # Whether a key range can be read without a full scan. If not, ranges are best read together.
    seeks_ranges = False

    @abstractmethod
    def scan(self) -> DataFrame:
        """Read all rows."""

    def scan_ranges(
        self, key: str, ranges: KeyRanges, splits: range | None = None
    ) -> DataFrame:
        """Read the given consecutive splits in parallel, defaulting to all splits."""
        return self.scan().filter(ranges.covers(column(key), splits))

    def scan_spans(self, key: str, spans: Sequence[tuple[int, int]]) -> DataFrame:
        """Read the rows whose key falls in any of the disjoint half-open intervals in `spans`."""
        predicates = (in_key_range(column(key), start, end) for start, end in spans)
        return self.scan().filter(reduce(operator.or_, predicates, F.lit(False)))

    def portions(self, ranges: KeyRanges) -> ChunkPlan:
        """Plan chunks of the table that can be read independently at no extra cost."""
        return ChunkPlan(
            ranges.count if self.seeks_ranges and ranges.width else 1, "ranges"
        )

    def scan_portion(self, key: str, ranges: KeyRanges, chunk_id: int) -> DataFrame:
        """Read one chunk planned by `portions`, limited to the bounds of `ranges`."""
        splits = (
            range(chunk_id, chunk_id + 1) if self.portions(ranges).count > 1 else None
        )
        return self.scan_ranges(key, ranges, splits)

    def scan_keyed(self, key: str, num_readers: int) -> DataFrame:
        """Read rows with a non-null key for planning. Range-based sources use `num_readers`."""
        return self.scan().filter(column(key).isNotNull())

    def scan_divided(self, key: str, boundaries: Sequence[int]) -> DataFrame:
        """Read all rows, including null keys. Range-based sources start a range at each boundary."""
        return self.scan()

    def first_rows(self, count: int) -> DataFrame:
        """Return up to `count` rows that are cheap to read."""
        return self.scan().limit(count)

    def extremes_by_range(
        self, key: str, ranges: KeyRanges
    ) -> dict[int, tuple[int, int]]:
        """Return the min and max key, rounded down, for each non-empty split."""
        key_col = column(key)
        grouped = self.scan_ranges(key, ranges).groupBy(
            ranges.split_id(key_col).alias("split")
        )
        return {
            split: (math.floor(min_key), math.floor(max_key))
            for split, min_key, max_key in grouped.agg(
                F.min(key_col), F.max(key_col)
            ).collect()
        }

    def extremes(self, name: str) -> tuple:
        """Return a column's min and max, or (None, None) if it has no non-null values."""
        return tuple(self.scan().agg(F.min(column(name)), F.max(column(name))).first())

    @cached_property
    def schema(self) -> StructType:
        schema = self.scan().schema
        check_not_reserved(schema.names)
        return schema

    def field(self, name: str) -> StructField:
        """Look up a field by exact name, falling back to an ASCII case-insensitive match."""
        if matches := self._matches(name):
            return matches[0]
        raise ValueError(f"{self.identity} has no column {name!r}")

    def has_column(self, name: str, data_types: tuple[type, ...]) -> bool:
        return bool(self._matches(name)) and isinstance(
            self.field(name).dataType, data_types
        )

    def key_name(self, name: str) -> str:
        """Validate that a column can be used as a range key and return its exact name."""
        field = self.field(name)
        if not isinstance(field.dataType, KEY_TYPES):
            raise ValueError(
                f"{field.name} is {field.dataType.simpleString()}, not a range key"
            )
        return field.name

    def measure_ranges(self, key: str, num_splits: int = DEFAULT_SPLITS) -> KeyRanges:
        """Build ranges from the key's min and max, using 0 as an arbitrary bound if it has none."""
        min_key, max_key = self.extremes(key)
        return KeyRanges(
            math.floor(min_key or 0),
            math.floor(max_key or 0),
            num_splits,
            measured=True,
        )

    def _matches(self, name: str) -> list[StructField]:
        matches = [
            f for f in self.schema if f.name.encode().lower() == name.encode().lower()
        ]
        return sorted(matches, key=lambda field: field.name != name)


class FileTable(Table):
    """A table stored at `<folder>/<name>.parquet`, as a single file or a directory of files.

    Spark assigns files to tasks by size, so a skewed key range is still read in parallel.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._file = f"{name}.parquet"
        self.identity = f"{self._folder}/{self._file}"

    def scan(self) -> DataFrame:
        return self._rows

    def portions(self, ranges: KeyRanges) -> ChunkPlan:
        """Plan chunks as groups of files, capped at the number of ranges."""
        num_chunks = min(ranges.count, self._files.count)
        return (
            self._files._replace(count=num_chunks)
            if num_chunks > 1
            else super().portions(ranges)
        )

    def scan_portion(self, key: str, ranges: KeyRanges, chunk_id: int) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64("_metadata.file_path"), F.lit(self.portions(ranges).count)
        )
        return self.scan_ranges(key, ranges).filter(bucket == chunk_id)

    def stream(self, portion_bytes: int = DEFAULT_CHUNK_BYTES) -> DataFrame:
        """Read the table as a stream that also picks up newly added files.

        A backlog is split into micro-batches of about `portion_bytes` so it commits incrementally.
        """
        # The file stream source rejects a single file's path but accepts a glob that matches it.
        pattern = f"{escape_glob(self._folder)}/{{{escape_glob(self._file)}}}"
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=portion_bytes, **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.schema(self.schema).parquet(pattern)

    @cached_property
    def _rows(self) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.identity))

    @cached_property
    def _files(self) -> ChunkPlan:
        paths = sorted(self._rows.inputFiles())
        return ChunkPlan(
            len(paths), hashlib.sha256("/".join(paths).encode()).hexdigest()
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return FileTable(spark, folder, name).scan()
