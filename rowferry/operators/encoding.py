"""Encode DataFrames as text: string values, escaped fields, records and custom line formats."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowferry.columns import LINE, ROUTING_COLUMNS, payload_fields, existing_columns
from rowferry.functions.records import csv_field, csv_record, tsv_record
from rowferry.functions.text import LOSSLESS_JSON_OPTIONS, as_text, column

# Pluggable transform between source and sink. It encodes each row as one `_line` and preserves
# the reserved routing columns. A null line marks a row that cannot be mapped and fails the run.
LineMapping = Callable[[DataFrame], DataFrame]
BatchEncoder = Callable[[pa.RecordBatch], pa.Array]

log = logging.getLogger(__name__)


def stringify(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert columns not in `keep` to strings, preserving names. Nulls become empty strings."""
    return _map_columns(rows, keep, lambda field: F.coalesce(as_text(field), F.lit("")))


def escape_fields(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert columns not in `keep` to escaped CSV fields."""
    return _map_columns(rows, keep, csv_field)


def encode_csv(
    rows: DataFrame, columns: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Encode `columns` (default: all) as a CSV `_line`, passing through the columns in `keep`."""
    fields = [rows.schema[name] for name in columns] or payload_fields(rows)
    return rows.select(
        *map(column, keep),
        *existing_columns(rows, *ROUTING_COLUMNS),
        csv_record(fields).alias(LINE),
    )


def encode_tsv(rows: DataFrame) -> DataFrame:
    """Encode each row losslessly as a tab-separated `_line`."""
    return rows.select(
        *existing_columns(rows, *ROUTING_COLUMNS),
        tsv_record(payload_fields(rows)).alias(LINE),
    )


def encode_json(rows: DataFrame) -> DataFrame:
    """Encode each row as a JSON object in `_line`, including null fields."""
    payload = F.struct(*(column(field.name) for field in payload_fields(rows)))
    return rows.select(
        *existing_columns(rows, *ROUTING_COLUMNS),
        F.to_json(payload, LOSSLESS_JSON_OPTIONS).alias(LINE),
    )


def make_worker_mapping(
    open_encoder: Callable[[], AbstractContextManager[BatchEncoder]],
) -> LineMapping:
    """Build a line mapping from a Python encoder that needs a per-worker client, key or model.

    Each task enters `open_encoder()` once, passes its rows to the encoder in Arrow batches and
    exits the context on completion or failure. The encoder must return one line per row. If it
    raises, the batch is bisected and retried until the failing rows are isolated; those rows
    get a null line. Prefer native column expressions where possible.
    """

    def encode_with_bisection(
        encode: BatchEncoder, batch: pa.RecordBatch, error_types: set
    ) -> Iterator[pa.Array]:
        try:
            lines = encode(batch)
        except Exception as exc:
            error_types.add(type(exc).__name__)
        else:
            if len(lines) != len(batch):
                raise ValueError(
                    "the encoder must return exactly one line for each row"
                )
            yield lines.cast(pa.string())
            return
        if len(batch) <= 1:
            yield pa.nulls(len(batch), pa.string())
        else:
            yield from encode_with_bisection(
                encode, batch[: len(batch) // 2], error_types
            )
            yield from encode_with_bisection(
                encode, batch[len(batch) // 2 :], error_types
            )

    def encode_rows(rows: DataFrame) -> DataFrame:
        routing_cols = existing_columns(rows, *ROUTING_COLUMNS)
        schema = StructType([rows.schema[name] for name in routing_cols]).add(
            LINE, StringType()
        )
        output_cols = schema.names

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with open_encoder() as encode:
                for batch in batches:
                    error_types = set()
                    chunks = encode_with_bisection(
                        encode, batch.drop_columns(routing_cols), error_types
                    )
                    lines = pa.concat_arrays(list(chunks))
                    if error_types:
                        # Log only the exception types, since messages may contain row data.
                        log.error(
                            "the encoder raised %s", ", ".join(sorted(error_types))
                        )
                    yield pa.record_batch(
                        [*batch.select(routing_cols).columns, lines], names=output_cols
                    )

        return rows.mapInArrow(encode_partition, schema)

    return encode_rows


def flatten_columns(rows: DataFrame) -> DataFrame:
    """Flatten or serialize columns with no text representation so they can be exported as CSV.

    Binary becomes upper-case hexadecimal in `<name>_hex`, arrays and maps become JSON in
    `<name>_json`, and a struct becomes one `<name>_<field>` column per field.
    """
    return rows.select(
        *(
            flat_col
            for field in rows.schema
            for flat_col in _flatten_column(
                column(field.name), field.name, field.dataType
            )
        )
    )


def _flatten_column(value: Column, name: str, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_column(
                value[field.name], f"{name}_{field.name}", field.dataType
            )
    elif isinstance(data_type, (ArrayType, MapType, VariantType)):
        yield F.to_json(value, LOSSLESS_JSON_OPTIONS).alias(f"{name}_json")
    elif isinstance(data_type, BinaryType):
        yield F.hex(value).alias(f"{name}_hex")
    elif isinstance(data_type, AnsiIntervalType):
        yield value.cast("string").alias(name)
    else:
        yield value.alias(name)


def _map_columns(
    rows: DataFrame, keep: Sequence[str], convert: Callable[[StructField], Column]
) -> DataFrame:
    return rows.select(
        *(
            (
                column(field.name)
                if field.name in keep
                else convert(field).alias(field.name)
            )
            for field in rows.schema
        )
    )
