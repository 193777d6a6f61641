"""Tests comparing built-in queries with their SQL equivalents on sample, edge-case and empty tables."""

import pytest

from rowferry.queries import (
    encoding,
    exports,
    formats,
    landed,
    layout,
    ranges,
    streams,
    updates,
)
from tests.support import assert_matches_sql

RUN_AND_FILE_COLUMNS = ("file_name", "commit_no", "run_no")

# Each case lists a query, its reference SQL, and any nondeterministic columns.
CASES = [
    (exports.export_query, exports.QUERY_RECORDS_SQL, "file_name"),
    (exports.export_ranges, exports.RECORDS_BY_RANGE_SQL, "file_name"),
    (exports.export_configured, exports.LEDGER_RECORDS_SQL, "file_name"),
    (exports.export_settings_batch, exports.JOB_OUTCOMES_SQL),
    (exports.resumable_range_export, exports.ENTRIES_BY_RUN_SQL),
    (exports.export_while_reading, exports.RECORDS_BY_SPLIT_SQL, *RUN_AND_FILE_COLUMNS),
    (exports.records_processed, exports.ORDER_LINE_COUNT_SQL),
    (exports.export_whole_schema, exports.TABLE_SUMMARIES_SQL),
    (exports.export_manifest, exports.MANIFEST_SQL, "file_name"),
    (exports.verify_manifest, exports.INTACT_BLOCKS_SQL),
    (exports.export_multi_format, exports.FORMAT_SUMMARIES_SQL),
    (encoding.typed_row_schema, encoding.STAGED_ROWS_BINDING_SQL),
    (encoding.stringify_columns, encoding.READINGS_AS_TEXT_SQL),
    (encoding.csv_escape_columns, encoding.ESCAPED_TEXTS_SQL),
    (encoding.csv_encode_columns, encoding.FEED_RECORDS_SQL),
    (encoding.csv_encode_row, encoding.WIDE_RECORDS_SQL),
    (encoding.custom_row_transform, encoding.TAB_SEPARATED_LINES_SQL),
    (encoding.export_nested_columns, encoding.FLAT_ATTACHMENTS_SQL, "keywords_json"),
    (encoding.export_with_quarantine, encoding.ROUTED_STAGED_ROWS_SQL),
    (encoding.csv_loss_audit, encoding.CSV_LOSSES_SQL),
    (encoding.export_size_estimate, encoding.DAILY_SIZES_SQL),
    (formats.text_sink, formats.DOCUMENTS_ROUND_TRIP_SQL),
    (formats.csv_typed_round_trip, formats.READINGS_ROUND_TRIP_SQL),
    (formats.json_sink, formats.ALL_READINGS_SQL),
    (formats.parquet_sink, formats.LEDGER_BY_HOUR_SQL),
    (formats.avro_sink, formats.ALL_ENTRIES_SQL),
    (formats.compressed_sink, formats.RECORDS_ROUND_TRIP_SQL, "file_name"),
    (layout.hour_bucket_sink, layout.HOUR_FOLDERS_SQL, "n_files"),
    (layout.day_hour_bucket_sink, layout.NESTED_FOLDERS_SQL),
    (layout.named_part_files, layout.RECORDS_BY_FILE_NAME_SQL),
    (layout.roll_by_size, layout.RECORD_SIZES_SQL, "file_name", "file_bytes"),
    (layout.roll_by_interval, layout.QUARTER_HOURS_SQL),
    (layout.roll_by_inactivity, layout.IDLE_GROUPS_PER_HOUR_SQL),
    (ranges.key_range_filter, ranges.RECORDS_WITHIN_BOUNDS_SQL),
    (ranges.range_split_assign, ranges.RANGE_LOADS_SQL),
    (ranges.range_coverage_audit, ranges.RANGE_COVERAGE_SQL),
    (ranges.export_with_remainder, ranges.RECORDS_BY_SPLIT_NAME_SQL),
    (ranges.export_balanced_ranges, ranges.BALANCED_SPLITS_SQL),
    (landed.read_landed_files, landed.PARSED_RECORDS_SQL),
    (landed.landed_file_audit, landed.FILE_STATES_SQL),
    (landed.landed_replay_dedup, landed.LATEST_RECORDS_SQL),
    (landed.compact_landed_files, landed.COMPACTED_HOURS_SQL, "files_after"),
    (landed.reconcile_export, landed.ID_STATUSES_SQL),
    (landed.verify_block_checksums, landed.BLOCK_CHECKSUMS_SQL),
    (landed.repair_export_blocks, landed.REPAIRED_BLOCKS_SQL),
    (landed.export_delta, landed.CHANGES_SQL),
    (landed.purge_deleted_records, landed.PURGED_FILES_SQL),
    (updates.snapshot_then_changes, updates.NET_CHANGES_SQL),
    (updates.incremental_export, updates.INCREMENTS_SQL),
    (updates.backfill_late_buckets, updates.BACKFILLED_HOURS_SQL),
    (updates.merge_feed_into_export, updates.MERGED_RECORDS_SQL),
    (streams.stream_late_rows, streams.ROUTED_HOURS_SQL),
    (streams.stream_bucket_counters, streams.SENDER_HOURS_SQL),
    (streams.stream_idle_rolling, streams.IDLE_GROUPS_PER_SENDER_SQL),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_query_matches_reference_sql(spark, data_dir, case):
    query, reference_sql, *nondeterministic_columns = case
    assert_matches_sql(
        query(spark, data_dir), reference_sql, data_dir, nondeterministic_columns
    )
