"""Serialize rows as text records in the export's CSV format or a lossless TSV format.

Spark's CSV writer trims values, escapes with backslashes and quotes a lone CR, so it cannot produce
this format. Records are built with column expressions and written as plain text instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from rowferry.functions.text import as_text, quote_identifier, require_scalars, text_sql

# TSV null marker, and escape sequences for characters that would corrupt a record.
TSV_NULL = "\\N"
TSV_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def needs_quotes(name: str) -> Column:
    """Check whether a string column's value contains a comma, a double quote or an LF."""
    return F.expr(_needs_quotes_sql(quote_identifier(name)))


def csv_field(field: StructField) -> Column:
    """Format a value as a CSV field, quoting only when required. Null becomes an empty field."""
    require_scalars([field])
    return F.expr(_field_sql(field))


def csv_record(fields: Sequence[StructField]) -> Column:
    """Serialize the given columns, in order, as a CSV record without a trailing LF."""
    require_scalars(fields)
    return F.expr(f"concat_ws(',', {', '.join(map(_field_sql, fields))})")


def tsv_record(fields: Sequence[StructField]) -> Column:
    """Serialize the given columns as a single TSV line, keeping null and empty strings distinct."""
    require_scalars(fields)
    return F.concat_ws("\t", *map(_tsv_field, fields))


def record_bytes(line: Column | str) -> Column:
    """Return a record's size in UTF-8 bytes, including its trailing LF."""
    return F.octet_length(line).cast("bigint") + 1


def _needs_quotes_sql(value_sql: str) -> str:
    return f"""(contains({value_sql}, ',') OR contains({value_sql}, '"') OR contains({value_sql}, char(10)))"""


def _field_sql(field: StructField) -> str:
    value_sql = text_sql(field)
    if isinstance(field.dataType, StringType):
        quoted_sql = f"""concat('"', replace({value_sql}, '"', '""'), '"')"""
        value_sql = f"if({_needs_quotes_sql(value_sql)}, {quoted_sql}, {value_sql})"
    return f"coalesce({value_sql}, '')"


def _tsv_field(field: StructField) -> Column:
    text = as_text(field)
    if isinstance(field.dataType, StringType):
        for character, escape in TSV_ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    return F.coalesce(text, F.lit(TSV_NULL))
