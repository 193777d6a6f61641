"""Round-trip queries for each file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowferry.columns import FILE
from rowferry.functions.clock import Layout
from rowferry.jobs.unsplit import export_by_hour, export_result
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.queries import sql
from rowferry.queries.common import bucket, file_name, create_export
from rowferry.sinks.formats import AVRO, CSV, JSON, PARQUET, FileFormat
from rowferry.sources.tables import read_table


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write long, multiline documents as headerless UTF-8 records and read them back."""
    return _round_trip(spark, data_dir, "documents", CSV)


DOCUMENTS_ROUND_TRIP_SQL = """
SELECT doc_id, nullif(text, '') AS text, nullif(lang, '') AS lang, nullif(source, '') AS source,
    n_chars
FROM documents
"""


def csv_typed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every scalar type through CSV with a schema. Only empty strings change (to null)."""
    return _round_trip(spark, data_dir, "meter_readings", CSV)


READINGS_ROUND_TRIP_SQL = (
    "SELECT * REPLACE (nullif(remark, '') AS remark) FROM meter_readings"
)


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write JSON Lines with explicit nulls and full precision, and read them back unchanged."""
    return _round_trip(spark, data_dir, "meter_readings", JSON)


ALL_READINGS_SQL = "SELECT * FROM meter_readings"


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as Parquet partitioned by day and hour, and read it back unchanged."""
    ledger_df = read_table(spark, data_dir, "ledger_entries")
    export = create_export(spark, "ledger", PARQUET)
    export_by_hour(ledger_df, export, "stored_at", Layout.NESTED)
    return export.read(ledger_df.schema).select(bucket(), *ledger_df.columns)


LEDGER_BY_HOUR_SQL = (
    f"SELECT {sql.nested_hour('stored_at')} AS bucket, * FROM ledger_entries"
)


def avro_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as Avro and read it back using only the embedded schema."""
    export = create_export(spark, "ledger", AVRO)
    export.write(read_table(spark, data_dir, "ledger_entries"))
    return export.read().drop(FILE)


ALL_ENTRIES_SQL = "SELECT * FROM ledger_entries"


def compressed_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write individually gzipped CSV files and read their records back."""
    export = create_export(spark, "compressed", CSV.compressed("gzip"))
    export_result(read_table(spark, data_dir, "source_records"), export)
    return export.read(RECORD_SCHEMA).select(*RECORD_SCHEMA.names, file_name())


RECORDS_ROUND_TRIP_SQL = f"SELECT id, {sql.ROUND_TRIP_TEXT_COLUMNS} FROM source_records"


def _round_trip(
    spark: SparkSession, data_dir: str, table: str, file_format: FileFormat
) -> DataFrame:
    df = read_table(spark, data_dir, table)
    export = create_export(spark, table, file_format)
    export.write(df)
    return export.read(df.schema).drop(FILE)
