"""String formatting for all scalar types.

The output is independent of the session time zone, locale and ANSI mode. Expressions are built as
SQL strings, so a table with hundreds of columns needs one JVM call instead of thousands.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

_SCALAR_TYPES = (
    StringType,
    NumericType,
    BooleanType,
    DateType,
    TimestampNTZType,
    TimestampType,
    NullType,
)

# Before Java 19, casting to string adds unnecessary digits to some floating-point values: 2.0E23
# becomes 1.9999999999999998E23. This class ships with Spark, always produces the shortest
# representation and is faster than the cast.
_FLOAT_FORMATTER_CLASS = "com.fasterxml.jackson.core.io.NumberOutput"

# By default, Spark's JSON output omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class UnsupportedColumnsError(TypeError):
    """Raised when columns have no text representation and must be converted first."""

    def __init__(self, fields: list[StructField]):
        self.columns = [field.name for field in fields]
        details = ", ".join(
            f"{field.name} ({field.dataType.simpleString()})" for field in fields
        )
        super().__init__(
            f"convert these columns to scalars before a text export: {details}"
        )


def quote_identifier(name: str) -> str:
    """Quote an arbitrary column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return F.col(quote_identifier(name))


def require_scalars(fields: Iterable[StructField]) -> None:
    """Reject binary, nested and interval columns, listing all of them in the error."""
    unsupported_fields = [
        field for field in fields if not isinstance(field.dataType, _SCALAR_TYPES)
    ]
    if unsupported_fields:
        raise UnsupportedColumnsError(unsupported_fields)


def text_sql(field: StructField) -> str:
    """Build the SQL expression that formats a column as a string, preserving nulls."""
    column_sql = quote_identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return column_sql
    if isinstance(data_type, (FloatType, DoubleType)):
        formatted_sql = (
            f"reflect('{_FLOAT_FORMATTER_CLASS}', 'toString', {column_sql}, true)"
        )
        return f"if({column_sql} IS NULL, NULL, {formatted_sql})"
    if isinstance(data_type, DecimalType):
        # Unlike cast, try_cast avoids scientific notation even with ANSI mode off.
        return f"try_cast({column_sql} AS STRING)"
    if isinstance(data_type, TimestampType):
        utc_sql = f"timestampadd(MICROSECOND, unix_micros({column_sql}), TIMESTAMP_NTZ '1970-01-01')"
        return _timestamp_sql(utc_sql)
    if isinstance(data_type, TimestampNTZType):
        return _timestamp_sql(column_sql)
    return f"cast({column_sql} AS STRING)"


def as_text(field: StructField) -> Column:
    """Format a column as a string, preserving nulls.

    Decimals use plain notation at full scale, floating-point numbers use the shortest
    representation that round-trips, and timestamps keep at least one fractional digit.
    """
    require_scalars([field])
    return F.expr(text_sql(field))


def _timestamp_sql(value_sql: str) -> str:
    cast_sql = f"cast({value_sql} AS STRING)"
    return f"concat({cast_sql}, if(contains({cast_sql}, '.'), '', '.0'))"
