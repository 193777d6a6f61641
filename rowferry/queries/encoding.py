"""Queries that serialize typed values to text and report lossy conversions and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.columns import FILE
from rowferry.jobs.unsplit import export_or_quarantine, export_result
from rowferry.operators.audits import csv_losses, estimate_export_sizes
from rowferry.operators.binding import RECORD_SCHEMA, bind_to_schema
from rowferry.operators.encoding import (
    encode_csv,
    encode_tsv,
    escape_fields,
    flatten_columns,
    stringify,
)
from rowferry.queries import sql
from rowferry.queries.common import union_table_reports, leading_id, line, create_export
from rowferry.sinks.formats import LINES
from rowferry.sources.tables import read_table

_STAGED_COLUMNS = ("row_no", "ref_no", "caption", "quantity")
_MISFIT = """CASE
    WHEN ref_no <> trunc(ref_no) THEN 'fraction'
    WHEN ref_no NOT BETWEEN -9223372036854775808 AND 9223372036854775807 THEN 'overflow' END"""


def typed_row_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind the staging table to (id, name, value), flagging ids that are no 64-bit integers."""
    staged_df = read_table(spark, data_dir, "staged_rows").select(*_STAGED_COLUMNS)
    return bind_to_schema(staged_df, RECORD_SCHEMA, keep=["row_no"])


STAGED_ROWS_BINDING_SQL = f"""
SELECT row_no, if(fits, ref_no, NULL)::BIGINT AS id, caption AS name,
    quantity::VARCHAR AS value, fits
FROM (SELECT *, ({_MISFIT}) IS NULL AS fits FROM staged_rows)
"""


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert columns of every scalar type to their exported string representation."""
    return stringify(read_table(spark, data_dir, "meter_readings"), keep=["reading_id"])


READINGS_AS_TEXT_SQL = f"""
SELECT reading_id, {sql.plain_field("sample_count")} AS sample_count, {sql.plain_field("channel")} AS channel,
    {sql.plain_field("pulse_count")} AS pulse_count, {sql.float_field("measured", "DOUBLE")} AS measured,
    {sql.float_field("gain", "FLOAT")} AS gain, {sql.plain_field("factor")} AS factor,
    {sql.plain_field("is_valid")} AS is_valid, {sql.plain_field("calibrated_on")} AS calibrated_on,
    {sql.timestamp_field("taken_at")} AS taken_at, coalesce(remark, '') AS remark
FROM meter_readings
"""


def csv_escape_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape strings containing special characters as CSV fields."""
    return escape_fields(read_table(spark, data_dir, "source_records"), keep=["id"])


ESCAPED_TEXTS_SQL = f"""
SELECT id, {sql.text("name")} AS name, {sql.text("value")} AS value FROM source_records
"""


def csv_encode_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick (id, name, value) out of the feed by name, as one CSV record per message."""
    feed_df = read_table(spark, data_dir, "record_feed")
    return encode_csv(feed_df, RECORD_SCHEMA.names, keep=["message_id"]).select(
        "message_id", line()
    )


FEED_RECORDS_SQL = (
    f"SELECT message_id, {sql.record(*sql.RECORD_FIELDS)} AS line FROM record_feed"
)


def csv_encode_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all columns of a very wide, sparse table by position."""
    df = read_table(spark, data_dir, "flex_rows")
    return encode_csv(df, keep=["row_id"]).select("row_id", line())


_WIDE_RECORD = sql.record(
    sql.plain_field("row_id"),
    *(sql.text(f"text_{n:02d}") for n in range(1, 81)),
    *(sql.plain_field(f"number_{n:02d}") for n in range(1, 31)),
    *(sql.plain_field(f"date_{n:02d}") for n in range(1, 10)),
)
WIDE_RECORDS_SQL = f"SELECT row_id, {_WIDE_RECORD} AS line FROM flex_rows"


def custom_row_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export with a custom row mapping (lossless TSV encoding) and read the output back."""
    export = create_export(spark, "tab-separated", LINES, suffix=".tsv")
    records_df = read_table(spark, data_dir, "source_records")
    export_result(records_df, export, mapping=encode_tsv)
    return export.read().select(F.col("value").alias("line"))


TAB_SEPARATED_LINES_SQL = r"""
SELECT array_to_string(list_transform([id::VARCHAR, name, value], lambda text: coalesce(
    replace(replace(replace(replace(text, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
    '\N')), chr(9)) AS line
FROM source_records
"""


def export_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export binary, array and struct columns as flat CSV fields and read them back."""
    flattened_df = flatten_columns(read_table(spark, data_dir, "attachments"))
    export = create_export(spark, "attachments")
    export.write(flattened_df)
    return export.read(flattened_df.schema).select(
        "attachment_id",
        "thumbnail_hex",
        "keywords_json",
        F.json_array_length("keywords_json").alias("n_keywords"),
        F.col("scan_info_page_count").alias("page_count"),
        F.col("scan_info_device").alias("device"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )


FLAT_ATTACHMENTS_SQL = """
SELECT attachment_id, nullif(hex(thumbnail), '') AS thumbnail_hex,
    len(keywords)::INTEGER AS n_keywords, scan_info.page_count AS page_count,
    nullif(scan_info.device, '') AS device, nullif(strlen(body), 0) AS body_bytes
FROM attachments
"""


def export_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging table, quarantine rows with invalid IDs and read both outputs back."""
    staged_df = read_table(spark, data_dir, "staged_rows").select(*_STAGED_COLUMNS)
    export = create_export(spark, "staged")
    export_or_quarantine(
        staged_df, export, StructType([staged_df.schema["row_no"], *RECORD_SCHEMA])
    )
    folder = F.col(FILE)["folder"]
    separator = F.lit("/")
    return export.read_records(len(_STAGED_COLUMNS)).select(
        leading_id("row_no"),
        F.split_part(folder, separator, F.lit(1)).alias("destination"),
        F.nullif(F.split_part(folder, separator, F.lit(2)), F.lit("")).alias("reason"),
        line(),
    )


_STAGED_RECORD = sql.record(
    sql.plain_field("row_no"),
    f"if(reason IS NULL, {sql.plain_field('ref_no::HUGEINT')}, {sql.plain_field('ref_no')})",
    sql.text("caption"),
    sql.plain_field("quantity"),
)
ROUTED_STAGED_ROWS_SQL = f"""
SELECT row_no, if(reason IS NULL, 'export', 'quarantine') AS destination, reason,
    {_STAGED_RECORD} AS line
FROM (SELECT *, {_MISFIT} AS reason FROM staged_rows)
"""


def csv_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that are ambiguous (null vs. empty), quoted or multiline in CSV."""
    string_columns = {
        "source_records": ["name", "value"],
        "ledger_entries": ["currency", "memo"],
    }
    return union_table_reports(spark, data_dir, csv_losses, string_columns)


CSV_LOSSES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
        count(*) FILTER (text IS NULL) AS n_null, count(*) FILTER (text = '') AS n_empty,
        count(*) FILTER (field <> text) AS n_quoted,
        count(*) FILTER (contains(text, chr(10))) AS n_multiline,
        count(*) FILTER (contains(text, chr(13)) AND field = text) AS n_bare_cr,
        coalesce(max(strlen(field)), 0) AS max_field_bytes
    FROM (SELECT {name} AS text, {sql.text(name)} AS field FROM {table})
    """
    for table, name in [
        ("source_records", "name"),
        ("source_records", "value"),
        ("ledger_entries", "currency"),
        ("ledger_entries", "memo"),
    ]
)


def export_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily byte size and file count of a ledger export without writing it."""
    ledger_df = read_table(spark, data_dir, "ledger_entries")
    day = F.col("stored_at").cast("date").alias("stored_day")
    return estimate_export_sizes(
        ledger_df, ["entry_id", "account_id", "currency", "memo"], by=day
    )


_ENTRY_BYTES = sql.record_bytes(
    sql.plain_field("entry_id"),
    sql.plain_field("account_id"),
    sql.text("currency"),
    sql.text("memo"),
)
DAILY_SIZES_SQL = f"""
SELECT stored_at::DATE AS stored_day, count(*) AS n_rows, sum({_ENTRY_BYTES})::BIGINT AS est_bytes,
    ceil(est_bytes / (512 * 1024 * 1024))::BIGINT AS est_files
FROM ledger_entries GROUP BY stored_day
"""
