"""Queries that load, audit, clean and reconcile landed files from previous exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.columns import FILE
from rowferry.jobs import landed as jobs
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.operators.latest import latest_per_key
from rowferry.operators.reconcile import audit_files, block_checksums, reconcile
from rowferry.queries import sql
from rowferry.queries.common import (
    bucket,
    file_bytes,
    file_name,
    create_export,
    row_count,
)
from rowferry.sinks.formats import PARQUET
from rowferry.sources.landed import (
    parse_valid_records,
    is_published,
    nested_hour,
    record_counts,
)
from rowferry.sources.tables import read_table

# Parse the published files, using quote parity across physical lines to find record boundaries.
LANDED_RECORDS_CTE = """
WITH files AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
        ends_with(file_name, '.csv') AND NOT starts_with(file_name, '.') AS published
    FROM landed_files
), lines AS (
    SELECT file_path, modified_at, unnest(parts) AS part, generate_subscripts(parts, 1) AS line_no,
        len(parts) AS n_lines
    FROM (SELECT *, string_split(file_text, chr(10)) AS parts FROM files WHERE published)
), ends AS (
    SELECT *, line_no < n_lines AND sum(strlen(part) - strlen(replace(part, '"', '')))
        OVER (PARTITION BY file_path ORDER BY line_no) % 2 = 0 AS ends_record
    FROM lines
), pieces AS (
    SELECT file_path, modified_at, piece, string_agg(part, chr(10) ORDER BY line_no) AS raw_text,
        bool_or(ends_record) AS closed
    FROM (
        SELECT *, sum(ends_record::INTEGER) OVER (PARTITION BY file_path ORDER BY line_no)
            - ends_record::INTEGER AS piece
        FROM ends)
    GROUP BY ALL
), matched AS (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY piece)::INTEGER AS record_no,
        regexp_extract(if(closed, raw_text, ''),
            '^(-?[0-9]{1,18}),(?:([^,"\\n]*)|"((?:[^"]|"")*)"),(?:([^,"\\n]*)|"((?:[^"]|"")*)")$',
            ['id', 'name', 'quoted_name', 'value', 'quoted_value']) AS field
    FROM pieces WHERE raw_text <> ''
), records AS (
    SELECT file_path, modified_at, record_no, raw_text,
        CASE WHEN NOT closed THEN 'cut' WHEN field.id <> '' THEN 'good'
            ELSE 'malformed' END AS status,
        try_cast(field.id AS BIGINT) AS id,
        nullif(concat(field.name, replace(field.quoted_name, '""', '"')), '') AS name,
        nullif(concat(field.value, replace(field.quoted_value, '""', '"')), '') AS value
    FROM matched
), good AS (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY modified_at DESC, file_path DESC, record_no DESC) = 1 AS is_last
    FROM records WHERE status = 'good'
)"""

_MASTER_SUBQUERY = (
    f"(SELECT id, {sql.ROUND_TRIP_TEXT_COLUMNS} FROM master_records) AS master"
)
_SAME_CONTENT = "good.name IS NOT DISTINCT FROM master.name AND good.value IS NOT DISTINCT FROM master.value"


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files into a typed table, quarantine invalid records and return both sets."""
    table = create_export(spark, "loaded", PARQUET)
    quarantine = create_export(spark, "damaged", PARQUET)
    jobs.load_files(read_table(spark, data_dir, "landed_files"), table, quarantine)
    return (
        table.read(jobs.LOADED_SCHEMA)
        .withColumn("status", F.lit("good"))
        .unionByName(quarantine.read(jobs.QUARANTINE_SCHEMA), allowMissingColumns=True)
        .select("file_path", "record_no", "status", *RECORD_SCHEMA.names)
    )


PARSED_RECORDS_SQL = f"""{LANDED_RECORDS_CTE}
SELECT file_path, record_no, status, id, name, value FROM records
"""


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify in-progress, unexpected, empty and corrupt landed files."""
    return audit_files(read_table(spark, data_dir, "landed_files"))


FILE_STATES_SQL = f"""{LANDED_RECORDS_CTE}
SELECT file_path,
    CASE WHEN published THEN 'published' WHEN contains(file_name, '.inprogress.') THEN 'unfinished'
        ELSE 'stray' END AS state,
    strlen(file_text) AS n_bytes, if(published, coalesce(n_good, 0), NULL) AS n_good,
    if(published, coalesce(n_bad, 0), NULL) AS n_bad,
    if(published, coalesce(is_cut, false), NULL) AS is_cut, min_id, max_id
FROM files LEFT JOIN (
    SELECT file_path, count(id) AS n_good, count(*) - count(id) AS n_bad,
        bool_or(status = 'cut') AS is_cut, min(id) AS min_id, max(id) AS max_id
    FROM records GROUP BY file_path) USING (file_path)
"""


def landed_replay_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export the latest record for each ID and report its copy and version counts."""
    deduplicated = create_export(spark, "cleaned")
    report = create_export(spark, "replays", PARQUET)
    jobs.deduplicate_replays(
        read_table(spark, data_dir, "landed_files"), deduplicated, report
    )
    return report.read().drop(FILE)


LATEST_RECORDS_SQL = f"""{LANDED_RECORDS_CTE}
SELECT id, name, value, file_path, n_copies, n_versions
FROM good JOIN (
    SELECT id, count(*) AS n_copies, count(DISTINCT [name, value]) AS n_versions
    FROM good GROUP BY id) USING (id)
WHERE is_last
"""


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small landed files by hourly partition and compare file counts before and after."""
    files_df = read_table(spark, data_dir, "landed_files")
    compacted = create_export(spark, "compacted")
    jobs.compact_files(files_df, compacted, create_export(spark, "damaged", PARQUET))
    before_df = (
        files_df.filter(is_published())
        .groupBy(nested_hour().alias("bucket"))
        .agg(F.count("*").alias("files_before"))
    )
    after_df = (
        compacted.read(RECORD_SCHEMA)
        .groupBy(bucket(), file_name(), file_bytes())
        .agg(row_count())
        .groupBy("bucket")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("file_bytes").alias("n_bytes"),
            F.count("*").alias("files_after"),
        )
    )
    return before_df.join(after_df, "bucket")


COMPACTED_HOURS_SQL = f"""{LANDED_RECORDS_CTE}
SELECT if(regexp_matches(file_path, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(--|/)[0-9]{{2}}/'),
        left(replace(file_path, '--', '/'), 13), 'unknown') AS bucket,
    count(DISTINCT file_path) AS files_before, count(id) AS n_rows,
    sum(strlen(raw_text) + 1)::BIGINT AS n_bytes
FROM files LEFT JOIN good USING (file_path) WHERE published GROUP BY bucket HAVING n_rows > 0
"""


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile an export with its source, flagging missing, duplicate, mismatched or extra IDs."""
    exported_df = parse_valid_records(read_table(spark, data_dir, "landed_files"))
    return reconcile(exported_df, read_table(spark, data_dir, "master_records"))


ID_STATUSES_SQL = f"""{LANDED_RECORDS_CTE}
SELECT coalesce(good.id, master.id) AS id, count(good.id) AS n_copies,
    count(*) FILTER (good.id = master.id AND {_SAME_CONTENT}) AS n_matching,
    CASE WHEN n_copies = 0 THEN 'missing' WHEN count(master.id) = 0 THEN 'extra'
        WHEN n_matching < n_copies THEN 'different' WHEN n_copies > 1 THEN 'duplicated'
        ELSE 'ok' END AS status
FROM good FULL JOIN {_MASTER_SUBQUERY} ON good.id = master.id GROUP BY 1
"""


def verify_block_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare checksums of the previous export and its source table per block of 10,000 IDs."""
    exported_df = parse_valid_records(read_table(spark, data_dir, "landed_files"))
    return block_checksums(exported_df, read_table(spark, data_dir, "master_records"))


BLOCK_CHECKSUMS_SQL = f"""{LANDED_RECORDS_CTE}
SELECT {sql.block_number("id", 10_000)} AS block_no, count(*) FILTER (in_table) AS source_rows,
    count(*) FILTER (NOT in_table) AS landed_rows, sum(if(in_table, hash, 0))::BIGINT AS source_sum,
    sum(if(in_table, 0, hash))::BIGINT AS landed_sum,
    source_rows = landed_rows AND source_sum = landed_sum AS agrees
FROM (
    SELECT *, ('0x' || left(md5(
        concat(id, '|', coalesce(strlen(name), 0), '|', name, '|', value)), 8))::BIGINT AS hash
    FROM (SELECT *, true AS in_table FROM master_records
        UNION ALL SELECT id, name, value, false FROM good))
GROUP BY block_no
"""


def repair_export_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export blocks with mismatched checksums and read the patch back."""
    files_df = read_table(spark, data_dir, "landed_files")
    patch = create_export(spark, "patch")
    block_report = create_export(spark, "faulty-blocks", PARQUET)
    jobs.repair_blocks(
        files_df, read_table(spark, data_dir, "master_records"), patch, block_report
    )
    return patch.read(RECORD_SCHEMA).drop(FILE)


REPAIRED_BLOCKS_SQL = f"""
SELECT * FROM {_MASTER_SUBQUERY}
WHERE {sql.block_number("id", 10_000)} IN (SELECT block_no FROM ({BLOCK_CHECKSUMS_SQL}) WHERE NOT agrees)
"""


def export_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export inserts, updates and deletes since the previous export and read them back."""
    files_df = read_table(spark, data_dir, "landed_files")
    delta = create_export(spark, "delta")
    jobs.export_changes(files_df, read_table(spark, data_dir, "master_records"), delta)
    return delta.read(jobs.DELTA_SCHEMA).drop(FILE)


CHANGES_SQL = f"""{LANDED_RECORDS_CTE}
SELECT coalesce(good.id, master.id) AS id,
    CASE WHEN good.id IS NULL THEN 'insert' WHEN master.id IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    master.name, master.value
FROM (SELECT * FROM good WHERE is_last) AS good FULL JOIN {_MASTER_SUBQUERY} ON good.id = master.id
WHERE good.id IS NULL OR master.id IS NULL OR NOT ({_SAME_CONTENT})
"""


def purge_deleted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge IDs whose latest change is a delete from landed files and summarize every file."""
    files_df = read_table(spark, data_dir, "landed_files")
    history_df = read_table(spark, data_dir, "master_history").select(
        "id", "change_no", "is_delete"
    )
    deleted_df = latest_per_key(history_df, ["id"], ["change_no"]).filter("is_delete")
    rewritten = create_export(spark, "purged", PARQUET)
    jobs.purge_records(
        files_df, deleted_df, rewritten, review=create_export(spark, "review", PARQUET)
    )

    def summarize_files(df: DataFrame) -> DataFrame:
        n_bytes = F.octet_length("file_text").cast("bigint").alias("n_bytes")
        checksum = F.sha2("file_text", 256).alias("sha256")
        return df.select("file_path", "n_removed", *record_counts(), n_bytes, checksum)

    rewritten_df = rewritten.read(jobs.REWRITTEN_SCHEMA)
    original_stats_df = summarize_files(files_df.withColumn("n_removed", F.lit(0)))
    unchanged_stats_df = original_stats_df.join(rewritten_df, "file_path", "left_anti")
    return (
        summarize_files(rewritten_df)
        .union(unchanged_stats_df)
        .withColumnRenamed("n_good", "n_kept")
    )


PURGED_FILES_SQL = """
WITH lines AS (
    SELECT file_path, unnest(parts) AS part, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_extract_all(file_text, '[^\\n]*\\n|[^\\n]+') AS parts FROM landed_files)
), ends AS (
    SELECT *, 1 - sum(strlen(part) - strlen(replace(part, '"', '')))
        OVER (PARTITION BY file_path ORDER BY line_no) % 2 AS ends_record
    FROM lines
), pieces AS (
    SELECT file_path, piece, string_agg(part, '' ORDER BY line_no) AS text
    FROM (
        SELECT *, sum(ends_record) OVER (PARTITION BY file_path ORDER BY line_no) - ends_record
            AS piece
        FROM ends)
    GROUP BY ALL
), deleted AS (SELECT id FROM master_history GROUP BY id HAVING arg_max(is_delete, change_no)),
judged AS (
    SELECT *, good AND try_cast(split_part(text, ',', 1) AS BIGINT) IN (FROM deleted) AS gone
    FROM (
        SELECT *, regexp_full_match(text, '-?[0-9]{1,18}(,([^,"\\n]*|"([^"]|"")*")){2}\\n') AS good
        FROM pieces)
), purged AS (
    SELECT file_path, count(*) FILTER (gone) AS n_removed,
        count(*) FILTER (good AND NOT gone) AS n_kept,
        count(*) FILTER (NOT good AND text <> chr(10)) AS n_unreadable,
        coalesce(string_agg(text, '' ORDER BY piece) FILTER (NOT gone), '') AS content
    FROM landed_files LEFT JOIN judged USING (file_path) GROUP BY file_path)
SELECT * EXCLUDE content, strlen(content) AS n_bytes, sha256(content) AS sha256 FROM purged
"""
