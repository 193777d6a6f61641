"""Jobs that process previously exported files. They write new outputs and never modify inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.columns import FOLDER, LINE
from rowferry.functions import parsing
from rowferry.functions.numbers import floor_divide
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.operators.counters import record_counter
from rowferry.operators.reconcile import (
    DEFAULT_CHECKSUM_BLOCK,
    block_checksums,
    diff_against_export,
    get_latest_records,
)
from rowferry.operators.rolling import DEFAULT_MAX_BYTES, roll_by_size
from rowferry.session import workspace
from rowferry.sinks.export import Commit, Export
from rowferry.sources.landed import (
    parse_invalid_records,
    parse_valid_records,
    is_published,
    nested_hour,
    record_counts,
)

LOADED_SCHEMA = (
    "id bigint, name string, value string, file_path string, record_no int, good_no int"
)
QUARANTINE_SCHEMA = "file_path string, record_no int, status string, raw_text string"
DELTA_SCHEMA = "id bigint, change_type string, name string, value string"
REWRITTEN_SCHEMA = "file_path string, file_text string, n_removed bigint"


def load_files(
    files_df: DataFrame, target: Export, quarantine: Export, commit_no: int = 0
) -> Commit:
    """Append the valid records of published files to a typed table, with lineage columns.

    Invalid records are written to `quarantine` first, so the commit to `target` implies that both
    writes are complete.
    """
    quarantine.write(parse_invalid_records(files_df), commit_no)
    valid_df = parse_valid_records(files_df).select(
        *RECORD_SCHEMA.names, "file_path", "record_no", "good_no"
    )
    return target.write(valid_df, commit_no)


def deduplicate_replays(files_df: DataFrame, target: Export, report: Export) -> Commit:
    """Export the most recently written record for each id.

    `report` receives the same records along with their source file, copies and versions.
    """
    latest_df = get_latest_records(parse_valid_records(files_df))
    report.write(latest_df)
    return target.write(
        report.read(latest_df.schema).select(*RECORD_SCHEMA.names),
        metrics=record_counter(),
    )


def compact_files(
    files_df: DataFrame,
    target: Export,
    quarantine: Export,
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> Commit:
    """Compact valid records, byte for byte, into a few large files partitioned by day and hour."""
    quarantine.write(parse_invalid_records(files_df))
    routed_df = files_df.filter(is_published()).withColumn(FOLDER, nested_hour())
    records_df = parse_valid_records(routed_df).select(
        FOLDER, F.col("raw_text").alias(LINE)
    )
    n_bytes = F.sum(F.octet_length("file_text")).alias("n_bytes")
    with workspace(files_df.sparkSession) as work:
        sizes_df = work.keep(routed_df.groupBy(FOLDER).agg(n_bytes))
        rolled_df = roll_by_size(
            records_df.join(sizes_df, FOLDER), F.col("n_bytes"), max_bytes
        )
        return target.write(rolled_df, metrics=record_counter())


def repair_blocks(
    files_df: DataFrame,
    source_df: DataFrame,
    patch: Export,
    block_report: Export,
    block_size: int = DEFAULT_CHECKSUM_BLOCK,
) -> Commit:
    """Re-export only the id blocks whose checksums differ between the files and the source table.

    The mismatched checksums are written to `block_report`. A consumer deletes its rows in those
    blocks and loads the patch, which has no rows for blocks that no longer exist in the source.
    """
    mismatched_df = block_checksums(
        parse_valid_records(files_df), source_df, block_size
    ).filter(~F.col("agrees"))
    block_report.write(mismatched_df)
    in_block = floor_divide(F.col("id"), block_size) == F.col("block_no")
    patch_df = source_df.join(
        block_report.read(mismatched_df.schema).select("block_no"),
        in_block,
        "left_semi",
    )
    return patch.write(patch_df, metrics=record_counter())


def export_changes(files_df: DataFrame, source_df: DataFrame, target: Export) -> Commit:
    """Export the source table's inserts, updates and deletes since the files were written."""
    return target.write(
        diff_against_export(parse_valid_records(files_df), source_df),
        metrics=record_counter(),
    )


def purge_records(
    files_df: DataFrame, ids_df: DataFrame, target: Export, review: Export
) -> Commit:
    """Write purged contents for each file, published or not, with a valid record matching `ids_df`.

    Matching records are removed along with their trailing LF; all other bytes are preserved.
    Unparseable records may also contain a matching id, so files that have any are listed in
    `review`. Only ids and positions are joined with `ids_df`, and a file's text is reprocessed
    only if it has records to remove.
    """
    counts_df = files_df.select("file_path", *record_counts())
    review.write(
        counts_df.filter(F.col("n_unreadable") > 0).select("file_path", "n_unreadable")
    )
    if existing_commit := target.find(0):
        return existing_commit
    segments = parsing.split_records_and_blank_lines(F.col("file_text"))
    record_ids = F.transform(
        segments, lambda text: F.when(parsing.is_good(text), parsing.record_id(text))
    )
    positions_df = files_df.select(
        "file_path", F.posexplode(record_ids).alias("place", "id")
    )
    with workspace(files_df.sparkSession) as work:
        matched_df = positions_df.join(
            work.keep(ids_df.select("id")), "id", "left_semi"
        )
        deletions_df = work.keep(
            matched_df.groupBy("file_path").agg(F.collect_list("place").alias("lost"))
        )
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size("pieces") - 1), "lost"
        )
        purged_text = F.array_join(
            F.transform(retained_positions, lambda pos: F.col("pieces")[pos]), ""
        )
        n_removed = F.size("lost").cast("bigint").alias("n_removed")
        affected_df = files_df.join(deletions_df, "file_path").withColumn(
            "pieces", segments
        )
        return target.write(
            affected_df.select("file_path", purged_text.alias("file_text"), n_removed)
        )
