"""Cast a loosely typed result to a declared schema, matching columns by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from rowferry.functions.text import as_text, column

# Default schema for exports that do not declare their own.
RECORD_SCHEMA = (
    StructType().add("id", "long").add("name", "string").add("value", "string")
)


class SchemaBinding:
    """Expressions that cast source columns to the fields of `schema` by position, ignoring names.

    Values are never rounded or wrapped on overflow: the field becomes null and `misfit` gives the
    reason.
    """

    def __init__(self, source_fields: Sequence[StructField], schema: StructType):
        if len(source_fields) != len(schema):
            raise ValueError(
                f"{len(schema)} columns are declared, but the input has {len(source_fields)}"
            )
        converted = [
            _convert(source, target.dataType)
            for source, target in zip(source_fields, schema)
        ]
        self.fields = [
            value.alias(name) for (value, _), name in zip(converted, schema.names)
        ]
        # The row's first cast error: 'fraction', 'overflow' or 'unreadable'; null if there is none.
        self.misfit = F.coalesce(*(reason for _, reason in converted))


def bind_to_schema(
    df: DataFrame, schema: StructType = RECORD_SCHEMA, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the columns not in `keep` to `schema` and add `fits`, false if any cast failed."""
    binding = SchemaBinding(
        [field for field in df.schema if field.name not in keep], schema
    )
    return df.select(
        *map(column, keep), *binding.fields, binding.misfit.isNull().alias("fits")
    )


def _convert(source: StructField, target_type: DataType) -> tuple[Column, Column]:
    """Return the column cast to `target_type` and the cast error reason, null on success."""
    value = column(source.name)
    no_error = F.lit(None).cast("string")
    if source.dataType == target_type:
        return value, no_error
    if isinstance(target_type, StringType):
        return as_text(source), no_error
    if isinstance(source.dataType, StringType):
        reason = _text_cast_error(value, target_type)
    else:
        reason = _value_cast_error(value, source.dataType, target_type)
    return F.when(reason.isNull(), value.try_cast(target_type)), reason


def _text_cast_error(text: Column, target_type: DataType) -> Column:
    reason = F.when(
        text.isNotNull() & text.try_cast(target_type).isNull(), "unreadable"
    )
    if not isinstance(target_type, DecimalType):
        return reason
    # A cast would round off digits beyond the scale, and scientific notation would hide them.
    exceeds_scale = text.rlike(rf"\.[0-9]{{{target_type.scale},}}[1-9]")
    return reason.when(text.rlike("[eE]"), "unreadable").when(exceeds_scale, "fraction")


def _value_cast_error(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Return the cast error reason, or null if the value round-trips through `target_type`."""
    converted = value.try_cast(target_type)
    is_lossy = ~converted.try_cast(source_type).eqNullSafe(value)
    has_fraction = converted.isNotNull()
    if isinstance(source_type, NumericType) and isinstance(target_type, IntegralType):
        has_fraction = value % 1 != 0
    if isinstance(source_type, (FloatType, DoubleType)) and isinstance(
        target_type, LongType
    ):
        # The round trip misses this overflow: 2^63 casts to the max long, which casts back to 2^63.
        is_lossy |= value >= float(2**63)
    return F.when(is_lossy, F.when(has_fraction, "fraction").otherwise("overflow"))
