"""Reserved columns that operators use to tell the sink where and how to write a row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

# The serialized record, without its trailing LF.
LINE = "_line"
# The row's output folder, relative to the export root; may be nested.
FOLDER = "_folder"
# The row's hourly partition, in hours since the Unix epoch; null means 'unknown'. An integer is
# much cheaper to compute, shuffle and sort per row than the folder name.
HOUR = "_hour"
# A label included in the file name. Each file contains a single series.
SERIES = "_series"
# A label used only to separate files within a series. File numbers are assigned at commit time.
PART = "_part"
# The sort key for records within a file, when order matters.
ORDER = "_order"
# The timestamp used for file rolling, in microseconds since the Unix epoch.
CLOCK = "_clock"
# The row's key, retained when counters or error reporting need it after encoding.
KEY = "_key"
# Source file metadata added on read: folder, name, size, commit and series.
FILE = "_file"

# Rows that differ in any of these columns are written to separate files.
LABEL_COLUMNS = (FOLDER, HOUR, SERIES, PART)
ROUTING_COLUMNS = (*LABEL_COLUMNS, ORDER, CLOCK, KEY)


def check_not_reserved(names: Iterable[str]) -> None:
    """Reject source columns that the sink would treat as control columns instead of data."""
    if conflicts := [
        name for name in names if name.lower() in (*ROUTING_COLUMNS, LINE, FILE)
    ]:
        raise ValueError(
            f"rename these columns, whose names are reserved: {', '.join(conflicts)}"
        )


def payload_fields(df: DataFrame) -> list[StructField]:
    """Return the fields that make up the output record, in schema order."""
    return [field for field in df.schema if field.name not in ROUTING_COLUMNS]


def existing_columns(df: DataFrame, *names: str) -> list[str]:
    """Return the `names` that exist as columns in `df`."""
    return [name for name in names if name in df.columns]
