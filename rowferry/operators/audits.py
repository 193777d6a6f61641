"""Audit a CSV export for information loss and output size before writing it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.numbers import truncating_divide
from rowferry.functions.records import csv_field, csv_record, needs_quotes, record_bytes
from rowferry.functions.text import column
from rowferry.operators.rolling import DEFAULT_MAX_BYTES


def csv_losses(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values that CSV readers may misread, in a single scan, with one row per text column.

    Nulls and empty strings are written identically, quoted values break splitting on commas, an LF
    breaks line-based reading, and a bare CR is written unquoted although many readers treat it as
    a line terminator.
    """
    reports = []
    for name in columns:
        text, is_quoted = column(name), needs_quotes(name)
        max_field_bytes = F.max(F.octet_length(csv_field(rows.schema[name])))
        reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(text.isNull()).alias("n_null"),
                F.count_if(text == "").alias("n_empty"),
                F.count_if(is_quoted).alias("n_quoted"),
                F.count_if(text.contains("\n")).alias("n_multiline"),
                F.count_if(text.contains("\r") & ~is_quoted).alias("n_bare_cr"),
                F.coalesce(max_field_bytes, F.lit(0))
                .cast("bigint")
                .alias("max_field_bytes"),
            )
        )
    return rows.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def csv_size_bytes(rows: DataFrame) -> int:
    """Return the exact size in bytes of a CSV export of `rows`."""
    sizes_df = rows.select(record_bytes(csv_record(rows.schema.fields)).alias("size"))
    return sizes_df.agg(F.sum("size")).first()[0] or 0


def estimate_export_sizes(
    rows: DataFrame,
    columns: Sequence[str],
    by: Column,
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """Return (by, n_rows, est_bytes, est_files) per group for a CSV export of `columns`.

    Every record is measured. Counting the rows needs a scan anyway, and a sample would miss the
    few very long texts that can make up most of a day's bytes.
    """
    record_size = record_bytes(csv_record([rows.schema[name] for name in columns]))
    sizes_df = rows.select(by, record_size.alias("_size"))
    return (
        sizes_df.groupBy(column(sizes_df.columns[0]))
        .agg(F.count("*").alias("n_rows"), F.sum("_size").alias("est_bytes"))
        .withColumn(
            "est_files",
            truncating_divide(F.col("est_bytes") + (max_bytes - 1), max_bytes),
        )
    )
