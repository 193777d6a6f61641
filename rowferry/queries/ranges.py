"""Queries for choosing a partition key, planning its ranges and exporting without losing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.jobs.ranged import (
    export_by_split_points,
    export_by_row_count,
    export_with_remainders,
)
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.plans.halving import bisect_ranges
from rowferry.plans.load import range_coverage, compute_range_loads
from rowferry.plans.ranges import KeyRanges
from rowferry.plans.sketches import estimate_boundaries, estimate_hot_keys, profile_keys
from rowferry.queries import sql
from rowferry.queries.common import (
    bucket,
    union_table_reports,
    create_export,
    row_count,
    series,
    total_amount,
)
from rowferry.session import create_small_dataframe
from rowferry.sinks.export import Export
from rowferry.sources.tables import FileTable, read_table


def key_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows within the default key bounds. The filter is pushed down to the scan."""
    return FileTable(spark, data_dir, "source_records").scan_ranges("id", KeyRanges())


RECORDS_WITHIN_BOUNDS_SQL = (
    "SELECT * FROM source_records WHERE id >= 1 AND id < 10000001"
)


def range_split_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load and most frequent key for each of eight equal-width account ID ranges."""
    return compute_range_loads(
        read_table(spark, data_dir, "ledger_entries"), "account_id"
    )


RANGE_LOADS_SQL = """
WITH keys AS (
    SELECT account_id AS key, count(*) AS n FROM ledger_entries WHERE key IS NOT NULL GROUP BY key
), ranges AS (
    SELECT unnest(range(8))::INTEGER AS split_id, min(key::HUGEINT) AS first, max(key) AS last,
        (last - first) // 8 AS width
    FROM keys HAVING count(*) > 0
), edges AS (
    SELECT split_id, (first + split_id * width)::BIGINT AS lo,
        if(split_id = 7, last + 1, lo + width)::BIGINT AS hi
    FROM ranges
)
SELECT split_id, lo, hi, coalesce(sum(n), 0)::BIGINT AS n_rows, count(key) AS n_keys,
    first(key ORDER BY n DESC, key) AS top_key, coalesce(max(n), 0) AS top_key_rows,
    coalesce(sum(n), 0) / ((SELECT sum(n) FROM keys) / 8) AS load_ratio
FROM edges LEFT JOIN keys ON key >= lo AND key < hi GROUP BY split_id, lo, hi
"""


def range_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an export with the default bounds would silently drop."""
    return union_table_reports(spark, data_dir, range_coverage, _RANGE_KEYS)


_RANGE_KEYS = {
    "source_records": ["id"],
    "master_records": ["id"],
    "ledger_entries": ["entry_id", "account_id"],
}
RANGE_COVERAGE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, count(*) - count({key}) AS n_null,
        count(*) FILTER ({key} < 1) AS n_below,
        count(*) FILTER ({key} BETWEEN 1 AND 10000000) AS n_inside,
        count(*) FILTER ({key} > 10000000) AS n_above, min({key}) AS min_key, max({key}) AS max_key,
        (count(*) - n_inside) / nullif(count(*), 0) AS lost_share
    FROM {table}
    """ for table, keys in _RANGE_KEYS.items() for key in keys)


def export_with_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export by the default ranges plus three remainder splits, and read every folder back."""
    export = create_export(spark, "remainders")
    export_with_remainders(FileTable(spark, data_dir, "source_records"), export, "id")
    return export.read(RECORD_SCHEMA).select(
        bucket().alias("split_name"), *RECORD_SCHEMA.names
    )


RECORDS_BY_SPLIT_NAME_SQL = f"""
SELECT CASE WHEN id IS NULL THEN 'no_key' WHEN id < 1 THEN 'below' WHEN id > 10000000 THEN 'above'
    ELSE 'r' || least((id - 1) // 1249999, 7) END AS split_name, id, {sql.ROUND_TRIP_TEXT_COLUMNS}
FROM source_records
"""


def export_balanced_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger in up to 32 account ranges of similar row count, and summarize each."""
    ledger = FileTable(spark, data_dir, "ledger_entries")
    export = create_export(spark, "balanced")
    export_by_row_count(ledger, export, "account_id", splits=32)
    return _summarize_splits(export, ledger)


BALANCED_SPLITS_SQL = """
WITH ordered AS (
    SELECT list(account_id ORDER BY account_id) AS keys FROM ledger_entries
    WHERE account_id IS NOT NULL
), entries AS (
    SELECT *, (SELECT [keys[(i * len(keys) + 31) // 32] FOR i IN range(1, 32)] FROM ordered) AS cuts
    FROM ledger_entries
)
SELECT
    if(account_id IS NULL, -1, len([cut FOR cut IN cuts IF cut < account_id]))::INTEGER AS split_id,
    min(account_id) AS min_key, max(account_id) AS max_key, count(*) AS n_rows,
    sum(amount) AS total_amount
FROM entries GROUP BY split_id
"""


def balanced_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, in one pass, the ID boundaries that give 64 readers similar row counts."""
    return estimate_boundaries(read_table(spark, data_dir, "source_records"), "id", 64)


def bisect_heavy_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect the ledger's account ranges until each fits one of 64 readers or is a single key."""
    ledger = read_table(spark, data_dir, "ledger_entries")
    ranges, capacity = bisect_ranges(ledger, "account_id", readers=64)
    return create_small_dataframe(
        spark,
        [(r.lo, r.hi, r.depth, r.n_rows, r.n_rows > capacity) for r in ranges],
        "lo bigint, hi bigint, depth int, n_rows bigint, oversized boolean",
    )


def export_bisected_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger by bisected ranges, isolating each hot account in its own split."""
    ledger = FileTable(spark, data_dir, "ledger_entries")
    ranges, _ = bisect_ranges(ledger.scan(), "account_id", readers=16)
    export = create_export(spark, "bisected")
    export_by_split_points(
        ledger, export, "account_id", [r.hi for r in ranges if r.n_rows]
    )
    return _summarize_splits(export, ledger)


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with about 1% or more of the ledger's rows, which would skew a range read."""
    return estimate_hot_keys(
        read_table(spark, data_dir, "ledger_entries"), "account_id", share=0.01
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the candidate range keys of three tables to help choose a partition column."""
    candidate_keys = {
        "source_records": ["id"],
        "ledger_entries": ["entry_id", "account_id"],
        "record_feed": ["message_id", "id"],
    }
    return union_table_reports(spark, data_dir, profile_keys, candidate_keys)


def _summarize_splits(export: Export, ledger: FileTable) -> DataFrame:
    key_bounds = F.min("account_id").alias("min_key"), F.max("account_id").alias(
        "max_key"
    )
    splits = export.read(ledger.schema).groupBy(series("split_id"))
    return splits.agg(*key_bounds, row_count(), total_amount())
