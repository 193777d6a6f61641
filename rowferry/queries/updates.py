"""Queries that update exports incrementally: by high-water mark, by hour or by key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions.clock import timestamp_literal
from rowferry.jobs.changes import ChangeExport
from rowferry.jobs.incremental import KeyedExport, export_increment, refresh_hours
from rowferry.queries import sql
from rowferry.queries.common import (
    bucket,
    commit_no,
    create_export,
    row_count,
    total_amount,
)
from rowferry.session import Workspace, new_scratch_path, create_small_dataframe
from rowferry.sources.tables import read_table

_FIRST_NIGHT = datetime(2024, 3, 31)
_SECOND_NIGHT = datetime(2024, 4, 1)


def incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental exports of the ledger and summarize the rows each run added.

    The first two runs read midnight snapshots, and the last two read the full ledger.
    """
    ledger = read_table(spark, data_dir, "ledger_entries")
    export = create_export(spark, "increments")
    snapshots = [
        _ledger_as_of(ledger, _FIRST_NIGHT),
        _ledger_as_of(ledger, _SECOND_NIGHT),
    ]
    commits = [
        export_increment(df, export, "stored_at") for df in (*snapshots, ledger, ledger)
    ]
    high_water_marks = [(commit.number, commit.facts["mark"]) for commit in commits]
    run_stats_df = (
        export.read(ledger.schema)
        .groupBy(commit_no().cast("int").alias("run_no"))
        .agg(
            row_count(),
            F.min("entry_id").alias("min_entry"),
            F.max("entry_id").alias("max_entry"),
            total_amount(),
        )
    )
    return (
        create_small_dataframe(spark, high_water_marks, "run_no int, mark string")
        .join(run_stats_df, "run_no", "left")
        .select(*run_stats_df.columns, F.col("mark").cast("timestamp_ntz"))
        .fillna(0, "n_rows")
    )


INCREMENTS_SQL = """
WITH added AS (
    SELECT CASE WHEN stored_at < '2024-03-31' THEN 1 WHEN stored_at < '2024-04-01' THEN 2
        ELSE 3 END AS run_no, * FROM ledger_entries
)
SELECT run_no, count(entry_id) AS n_rows, min(entry_id) AS min_entry, max(entry_id) AS max_entry,
    sum(amount) AS total_amount, max(max(stored_at)) OVER (ORDER BY run_no) AS mark
FROM (VALUES (1), (2), (3), (4)) AS runs (run_no) LEFT JOIN added USING (run_no) GROUP BY run_no
"""


def backfill_late_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a midnight ledger snapshot by booking hour, backfill the rest and report by folder."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    export = create_export(spark, "backfilled")
    refresh_hours(_ledger_as_of(ledger, _SECOND_NIGHT), export, "booked_at")
    before_df = Workspace(new_scratch_path(spark, "measured")).keep(
        export.read(ledger.schema)
        .groupBy(bucket())
        .agg(
            F.count("*").alias("rows_before"), F.max(commit_no()).alias("first_version")
        )
    )
    refresh_hours(ledger, export, "booked_at")
    after_df = (
        export.read(ledger.schema)
        .groupBy(bucket())
        .agg(
            F.count("*").alias("rows_after"),
            total_amount(),
            F.max(commit_no()).alias("version"),
        )
    )
    outcome = (
        F.when(F.isnull("first_version"), "created")
        .when(F.col("version") == F.col("first_version"), "kept")
        .otherwise("rewritten")
    )
    return (
        after_df.join(before_df, "bucket", "left")
        .select(
            "bucket",
            "rows_before",
            "rows_after",
            "total_amount",
            outcome.alias("outcome"),
        )
        .fillna(0, "rows_before")
    )


BACKFILLED_HOURS_SQL = f"""
SELECT {sql.nested_hour("booked_at")} AS bucket,
    count(*) FILTER (stored_at < '2024-04-01') AS rows_before, count(*) AS rows_after,
    sum(amount) AS total_amount,
    CASE rows_before WHEN rows_after THEN 'kept' WHEN 0 THEN 'created'
        ELSE 'rewritten' END AS outcome
FROM ledger_entries GROUP BY bucket
"""


def merge_feed_into_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a keyed export of the master table, and return the final records."""
    master = read_table(spark, data_dir, "master_records")
    feed = read_table(spark, data_dir, "record_feed")
    keyed_export = KeyedExport(create_export(spark, "blocks"), master.schema, "id")
    keyed_export.create(master)
    keyed_export.merge(
        feed, ["changed_at", "message_id"], 1, keyless=create_export(spark, "keyless")
    )
    existing_df = master.select("id", F.lit("updated").alias("outcome"))
    upserted_df = (
        feed.select("id")
        .dropna()
        .distinct()
        .join(existing_df, "id", "left")
        .fillna("inserted")
    )
    return (
        keyed_export.read()
        .select("id", bucket().cast("bigint").alias("block_no"), "name", "value")
        .join(upserted_df, "id", "left")
        .fillna("kept", "outcome")
    )


MERGED_RECORDS_SQL = f"""
SELECT id, {sql.block_number("id", 250_000)} AS block_no, {sql.ROUND_TRIP_TEXT_COLUMNS}, outcome
FROM (
    SELECT id, name, value,
        if(id IN (SELECT id FROM master_records), 'updated', 'inserted') AS outcome
    FROM {sql.LATEST_MESSAGES_SUBQUERY}
    UNION ALL SELECT *, 'kept' FROM master_records ANTI JOIN record_feed USING (id))
"""


def snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a midnight snapshot of the master table and its hourly net changes; read them back.

    The first run ends a day after the snapshot, the second exports the remaining changes and
    the third is a no-op.
    """
    history = read_table(spark, data_dir, "master_history")
    change_export = ChangeExport(history, create_export(spark, "changes"), _FIRST_NIGHT)
    for cutoff in (_SECOND_NIGHT, None, None):
        change_export.advance(cutoff)
    return change_export.export.read(change_export.schema).select(
        bucket(), *change_export.schema.names
    )


NET_CHANGES_SQL = f"""
WITH ends AS (
    SELECT DISTINCT id, greatest(date_trunc('hour', committed_at), '2024-03-30 23:00') AS hour
    FROM master_history
), states AS (
    SELECT id, hour, arg_max_null(
        if(is_delete, NULL, [coalesce(name, ''), coalesce(value, '')]), change_no) AS new
    FROM ends JOIN master_history USING (id) WHERE date_trunc('hour', committed_at) <= hour
    GROUP BY ALL
), compared AS (SELECT *, lag(new) OVER (PARTITION BY id ORDER BY hour) AS old FROM states)
SELECT if(hour < '2024-03-31', 'snapshot', {sql.nested_hour("hour")}) AS bucket, id,
    CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    nullif(new[1], '') AS name, nullif(new[2], '') AS value
FROM compared WHERE old IS DISTINCT FROM new
"""


def _ledger_as_of(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a snapshot of the append-only ledger with the rows stored before `cutoff`."""
    return ledger.filter(F.col("stored_at") < timestamp_literal(cutoff))
