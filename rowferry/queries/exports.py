"""End-to-end export jobs, ranging from a single query to all tables in a schema."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.batch import export_tables, run_batch
from rowferry.jobs.configured import run_settings_file
from rowferry.jobs.delivery import (
    check_against_manifest,
    export_in_formats,
    export_with_manifest,
)
from rowferry.jobs.ranged import export_by_ranges
from rowferry.jobs.stepwise import export_in_steps
from rowferry.jobs.unsplit import QUERY_PREFIX, export_result
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.operators.counters import RECORDS_PROCESSED, RowError
from rowferry.plans.ranges import DEFAULT_SPLITS
from rowferry.queries import sql
from rowferry.queries.common import (
    bucket,
    commit_no,
    file_name,
    leading_id,
    line,
    create_export,
    row_count,
    series,
    union_all,
)
from rowferry.session import new_scratch_path, create_small_dataframe
from rowferry.settings import DEFAULT_SETTINGS_FILE
from rowferry.sinks.drills import PlannedStop, fail_before_commit
from rowferry.sinks.export import Export
from rowferry.sources.tables import FileTable, read_table
from rowferry.storage import Folder

_BATCH_TABLES = ("source_records", "master_records", "ledger_entries")
_SALES_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
)


def export_query(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 4, 1, 23, 59, 59),
) -> DataFrame:
    """Export a three-column query result using four writers and return the written records."""
    export = create_export(spark, "query", prefix=QUERY_PREFIX)
    export_result(
        read_table(spark, data_dir, "source_records"), export, run_time=run_time
    )
    return export.read_records(len(RECORD_SCHEMA)).select(bucket(), file_name(), line())


QUERY_RECORDS_SQL = f"""
SELECT '2024-04-01--23' AS bucket, {sql.record(*sql.RECORD_FIELDS)} AS line FROM source_records
"""


def export_ranges(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 4, 2)
) -> DataFrame:
    """Export a table in eight range splits between its min and max id, then read it back."""
    export = create_export(spark, "ranges")
    table = FileTable(spark, data_dir, "source_records")
    export_by_ranges(table, export, "id", schema=RECORD_SCHEMA, run_time=run_time)
    return export.read(RECORD_SCHEMA).select(
        series("split_id"), bucket(), file_name(), *RECORD_SCHEMA.names
    )


RECORDS_BY_RANGE_SQL = f"""
SELECT split_id, '2024-04-02--00' AS bucket, id, {sql.ROUND_TRIP_TEXT_COLUMNS}
FROM {sql.with_split_id("source_records", "id")}
"""


def create_ledger_job(
    spark: SparkSession, data_dir: str, **overrides: str
) -> tuple[str, Export]:
    """Write a settings file for a new full ledger export and return its path and the export."""
    job_dir = Folder(spark, new_scratch_path(spark, "configured"))
    settings = {
        "table_folder": str(data_dir),
        "table": "ledger_entries",
        "key": "entry_id",
        "bounds": "measured",
        "path": job_dir.path("ledger"),
        **overrides,
    }
    text = "".join(f"{name}={value}\n" for name, value in settings.items())
    job_dir.create_text(DEFAULT_SETTINGS_FILE, text.replace("\\", "\\\\"))
    return job_dir.path(DEFAULT_SETTINGS_FILE), Export(spark, settings["path"])


def export_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger using a settings file, bucketed by ``stored_at``, then read it back."""
    settings_file, export = create_ledger_job(spark, data_dir, clock="stored_at")
    run_settings_file(spark, settings_file)
    num_columns = len(read_table(spark, data_dir, "ledger_entries").columns)
    records_df = export.read_records(num_columns)
    return records_df.select(leading_id("entry_id"), bucket(), file_name(), line())


_LEDGER_RECORD = sql.record(
    sql.plain_field("entry_id"),
    sql.plain_field("account_id"),
    sql.timestamp_field("booked_at"),
    sql.timestamp_field("stored_at"),
    sql.plain_field("value_date"),
    sql.plain_field("amount"),
    sql.text("currency"),
    sql.plain_field("is_reversal"),
    sql.text("memo"),
)
LEDGER_RECORDS_SQL = f"""
SELECT entry_id, {sql.nested_hour("stored_at")} AS bucket, {_LEDGER_RECORD} AS line
FROM ledger_entries
"""


def export_settings_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job in the settings table, run the valid ones and report all outcomes."""
    tables = {name: FileTable(spark, data_dir, name) for name in _BATCH_TABLES}
    settings_df = read_table(spark, data_dir, "export_settings")
    return run_batch(settings_df, tables, new_scratch_path(spark, "batch"))


def _setting_sql(name: str, default: object) -> str:
    return f"coalesce(arg_max(setting_value, line_no) FILTER (setting = '{name}'), '{default}')"


def _integer_setting_sql(name: str, default: int) -> str:
    digits = f"regexp_extract({_setting_sql(name, default)}, '^[+-]?[0-9]+$')"
    return f"try_cast({digits} AS BIGINT) AS {name}"


JOB_OUTCOMES_SQL = f"""
WITH keys AS (
    SELECT 'source_records.id' AS source, id AS key FROM source_records
    UNION ALL SELECT 'master_records.id', id FROM master_records
    UNION ALL SELECT 'ledger_entries.entry_id', entry_id FROM ledger_entries
    UNION ALL SELECT 'ledger_entries.account_id', account_id FROM ledger_entries
), jobs AS (
    SELECT job_name, lower({_setting_sql("table", "")}) AS table_name,
        table_name || '.' || lower({_setting_sql("key", "id")}) AS source,
        {_setting_sql("path", "")} AS path,
        {_integer_setting_sql("splits", 8)}, {_integer_setting_sql("writers", 4)},
        {_integer_setting_sql("key_min", 1)}, {_integer_setting_sql("key_max", 10_000_000)}
    FROM export_settings GROUP BY job_name
), checked AS (
    SELECT *, CASE
        WHEN table_name NOT IN {_BATCH_TABLES} THEN 'table'
        WHEN source NOT IN ('source_records.id', 'master_records.id', 'ledger_entries.entry_id',
            'ledger_entries.account_id') THEN 'key'
        WHEN path = '' THEN 'path'
        WHEN coalesce(splits, 0) NOT BETWEEN 1 AND 2147483647 THEN 'splits'
        WHEN coalesce(writers, 0) NOT BETWEEN 1 AND 2147483647 THEN 'writers'
        WHEN key_min IS NULL THEN 'key_min'
        WHEN key_max IS NULL OR key_max NOT BETWEEN key_min AND 9223372036854775806 THEN 'key_max'
    END AS bad_setting FROM jobs
)
SELECT job_name, bad_setting, if(bad_setting IS NULL, count(key), NULL) AS records_processed,
    min(key) AS min_key, max(key) AS max_key
FROM checked LEFT JOIN keys
    ON bad_setting IS NULL AND checked.source = keys.source AND key BETWEEN key_min AND key_max
GROUP BY job_name, bad_setting
"""


def resumable_range_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery and return each published entry with the run that committed it.

    The first run fails after writing split 3 but before committing it. The second resumes an
    hour later, and the third is a no-op.
    """
    ledger = FileTable(spark, data_dir, "ledger_entries")
    columns = ["entry_id", "account_id", "amount", "memo"]
    path = new_scratch_path(spark, "resumed")

    def run(export: Export, hours_later: int) -> None:
        run_time = datetime(2024, 4, 1, 23, 30) + timedelta(hours=hours_later)
        export_by_ranges(
            ledger, export, "account_id", columns=columns, run_time=run_time
        )

    with suppress(PlannedStop):
        run(
            Export(spark, path, before_commit=fail_before_commit(3, of=DEFAULT_SPLITS)),
            hours_later=0,
        )
    export = Export(spark, path)
    run(export, hours_later=1)
    run(export, hours_later=2)
    run_no_by_commit = F.lit([commit.facts["run_no"] for commit in export.commits()])
    run_no = F.get(run_no_by_commit, commit_no().cast("int")).alias("run_no")
    entries_df = export.read(ledger.scan().select(*columns).schema)
    return entries_df.select(*columns, series("split_id"), bucket(), run_no)


ENTRIES_BY_RUN_SQL = f"""
SELECT entry_id, account_id, amount, nullif(memo, '') AS memo, split_id,
    '2024-04-01--23' AS bucket, if(split_id < 3, 1, 2) AS run_no
FROM {sql.with_split_id("ledger_entries", "account_id")}
"""


def export_while_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-split failure and return each published record with its commit and run.

    The first run fails when it reads the maximum id, and the second exports the remaining rows.
    """
    table = FileTable(spark, data_dir, "source_records")
    export = create_export(spark, "steps")
    max_id = F.lit(table.extremes("id")[1])
    with suppress(RowError):
        export_in_steps(
            table, export, "id", schema=RECORD_SCHEMA, bad=F.col("id") == max_id
        )
    export_in_steps(table, export, "id", schema=RECORD_SCHEMA)
    commit_runs = [
        (commit.number, commit.facts["run_no"]) for commit in export.commits()
    ]
    records_df = export.read(RECORD_SCHEMA)
    records_df = records_df.select(
        series("split_id"), *RECORD_SCHEMA.names, file_name(), commit_no()
    )
    joined_df = records_df.join(
        create_small_dataframe(spark, commit_runs, "commit_no bigint, run_no int"),
        "commit_no",
    )
    return joined_df.select(*records_df.columns, "run_no")


RECORDS_BY_SPLIT_SQL = f"""
SELECT split_id, id, {sql.ROUND_TRIP_TEXT_COLUMNS} FROM {sql.with_split_id("source_records", "id")}
"""


def records_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the order line items and return the record count reported by the write tasks."""
    lineitem_df = read_table(spark, data_dir, "lineitem")
    commit = export_result(lineitem_df, create_export(spark, "counted"), schema=None)
    return create_small_dataframe(
        spark, [(commit.facts[RECORDS_PROCESSED],)], "records_processed bigint"
    )


ORDER_LINE_COUNT_SQL = "SELECT count(*) AS records_processed FROM lineitem"


def export_whole_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven sales tables in one run and summarize each from its output files."""
    tables = {name: FileTable(spark, data_dir, name) for name in _SALES_TABLES}
    exports = export_tables(spark, tables, new_scratch_path(spark, "schema"))

    def summarize_table(name: str) -> DataFrame:
        schema = tables[name].schema
        key = F.col(schema.names[0]).cast("bigint")
        return (
            exports[name]
            .read(schema)
            .agg(
                F.lit(name).alias("table_name"),
                F.lit(len(schema)).alias("n_columns"),
                row_count(),
                F.count_distinct(key).alias("n_keys"),
                F.min(key).alias("min_key"),
                F.max(key).alias("max_key"),
            )
        )

    return union_all(map(summarize_table, tables))


TABLE_SUMMARIES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM (DESCRIBE {table}))::INTEGER AS n_columns,
        count(*) AS n_rows, count(DISTINCT key) AS n_keys, min(key) AS min_key, max(key) AS max_key
    FROM (SELECT #1::BIGINT AS key FROM {table})
    """ for table in _SALES_TABLES)


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a byte-for-byte reproducible export, one file per million ids; return its manifest."""
    master_df = read_table(spark, data_dir, "master_records")
    return export_with_manifest(master_df, create_export(spark, "manifest"), "id")


MANIFEST_SQL = f"""
SELECT {sql.block_number("id", 1_000_000)} AS block_no, count(*) AS n_rows, min(id) AS min_id,
    max(id) AS max_id, sum(strlen(line))::BIGINT AS n_bytes,
    sha256(string_agg(line, '' ORDER BY id)) AS sha256
FROM (SELECT id, {sql.record(*sql.RECORD_FIELDS)} || chr(10) AS line FROM master_records)
GROUP BY block_no
"""


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger with a manifest and verify each file as a downstream consumer would."""
    ledger_df = read_table(spark, data_dir, "ledger_entries")
    export = create_export(spark, "delivered")
    export_with_manifest(ledger_df, export, "entry_id")
    return check_against_manifest(export).drop("file_name")


INTACT_BLOCKS_SQL = f"""
SELECT {sql.block_number("entry_id", 1_000_000)} AS block_no,
    sum(strlen({_LEDGER_RECORD}) + 1)::BIGINT AS n_bytes, 'ok' AS status
FROM ledger_entries GROUP BY block_no
"""


def export_multi_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one table snapshot as CSV, JSON Lines and Parquet, and summarize each output."""
    records_df = read_table(spark, data_dir, "source_records")
    exports = export_in_formats(records_df, new_scratch_path(spark, "formats"))
    text_bytes = F.sum(F.octet_length(F.concat_ws("", "name", "value")))
    return union_all(
        export.read(records_df.schema).agg(
            F.lit(file_format).alias("file_format"),
            row_count(),
            F.count_distinct("id").alias("n_ids"),
            F.count_if(F.isnull("name")).alias("n_null_names"),
            F.count_if(F.isnull("value")).alias("n_null_values"),
            F.coalesce(text_bytes, F.lit(0)).alias("text_bytes"),
        )
        for file_format, export in exports.items()
    )


FORMAT_SUMMARIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{file_format}' AS file_format, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
        count(*) - count(name) AS n_null_names, count(*) - count(value) AS n_null_values,
        coalesce(sum(strlen(concat(name, value))), 0)::BIGINT AS text_bytes
    FROM (SELECT id, {text_columns} FROM source_records)
    """
    for file_format, text_columns in [
        ("csv", sql.ROUND_TRIP_TEXT_COLUMNS),
        ("json", "name, value"),
        ("parquet", "name, value"),
    ]
)
