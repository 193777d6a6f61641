"""Strict parsing of (id, name, value) CSV files that may be damaged.

A general CSV reader guesses its way past stray quotes and cut-off ends. These expressions tell
exactly which records are whole. All quantifiers are possessive, so matching takes linear time
and constant stack however long a field is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY_RECORD = r'(?:[^"\n]++|"[^"]*+"?+)++\n?+'
_TERMINATED_RECORD = r'\A(?:[^"\n]++|"[^"]*+")++\n\z'
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\n]*+)'
_VALID_RECORD = rf"\A-?[0-9]{{1,18}},({_FIELD}),({_FIELD})\n\z"


def split_records(text: Column) -> Column:
    """Split file contents into non-empty records, keeping each trailing LF if present.

    A record ends at each LF preceded by an even number of double quotes.
    """
    return F.regexp_extract_all(text, F.lit(_ANY_RECORD), 0)


def split_records_and_blank_lines(text: Column) -> Column:
    """Split file contents into records and blank lines that concatenate to the original text."""
    return F.regexp_extract_all(text, F.lit(rf"{_ANY_RECORD}|\n"), 0)


def is_good(record: Column) -> Column:
    """Check whether a record consists of an integer of up to 18 digits and two well-formed fields."""
    return record.rlike(_VALID_RECORD)


def is_truncated(record: Column) -> Column:
    """Check whether the file ended before the record was terminated."""
    return ~record.rlike(_TERMINATED_RECORD)


def strip_line_terminator(record: Column) -> Column:
    """Remove the trailing LF from a terminated record."""
    return F.left(record, F.length(record) - 1)


def record_id(record: Column) -> Column:
    """Extract the id from a valid record."""
    return F.substring_index(record, ",", 1).try_cast("bigint")


def parse_record_fields(record: Column) -> dict[str, Column]:
    """Parse a valid record into id, name and value. Empty fields become null."""
    return {
        "id": record_id(record),
        "name": _unquote(F.regexp_extract(record, _VALID_RECORD, 1)),
        "value": _unquote(F.regexp_extract(record, _VALID_RECORD, 2)),
    }


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
