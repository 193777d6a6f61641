"""Audit previously exported files and reconcile them with the source table.

Restarts can write the same id any number of times. Comparisons therefore use a union and map-side
partial aggregation instead of a join or window over the duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions import parsing
from rowferry.functions.numbers import floor_divide
from rowferry.operators.latest import latest_per_key
from rowferry.sources import landed

DEFAULT_CHECKSUM_BLOCK = 10_000

# Sort columns that determine the most recently written record for an id.
_WRITE_ORDER = ("modified_at", "file_path", "good_no")


def audit_files(files_df: DataFrame) -> DataFrame:
    """Classify each file as 'published', 'unfinished' or 'stray', and validate published files."""
    is_published = landed.is_published()
    is_in_progress = landed.file_name().contains(".inprogress.")
    state = (
        F.when(is_published, "published")
        .when(is_in_progress, "unfinished")
        .otherwise("stray")
    )
    records, ids = F.col("records"), F.col("ids")
    is_last_truncated = parsing.is_truncated(F.try_element_at(records, F.lit(-1)))
    return (
        files_df.select(
            "file_path",
            state.alias("state"),
            F.octet_length("file_text").cast("bigint").alias("n_bytes"),
            F.when(is_published, parsing.split_records(F.col("file_text"))).alias(
                "records"
            ),
        )
        .withColumn(
            "ids", F.transform(F.filter(records, parsing.is_good), parsing.record_id)
        )
        .select(
            "file_path",
            "state",
            "n_bytes",
            F.array_size(ids).cast("bigint").alias("n_good"),
            (F.array_size(records) - F.array_size(ids)).cast("bigint").alias("n_bad"),
            ((F.array_size(records) > 0) & is_last_truncated).alias("is_cut"),
            F.array_min(ids).alias("min_id"),
            F.array_max(ids).alias("max_id"),
        )
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each id, with counts of its copies and distinct versions."""
    versions_df = records.groupBy("id", "name", "value").agg(
        F.count("*").alias("n_copies"), F.max(F.struct(*_WRITE_ORDER)).alias("written")
    )
    return (
        versions_df.groupBy("id")
        .agg(
            F.max_by(F.struct("name", "value", "written.file_path"), "written").alias(
                "last"
            ),
            F.sum("n_copies").alias("n_copies"),
            F.count("*").alias("n_versions"),
        )
        .select("id", "last.*", "n_copies", "n_versions")
    )


def reconcile(records: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return (id, n_copies, n_matching, status) for every id in the export or the source.

    The status is the first match among 'missing', 'extra', 'different', 'duplicated' and 'ok'.
    """
    n_copies = F.col("n_copies")
    n_matching = F.col("n_matching")
    in_source = F.col("in_table")
    versions_df = (
        _union_export_and_source(records, source_df)
        .groupBy("id", "name", "value")
        .agg(
            F.count_if(~in_source).alias("n_copies"), F.max(in_source).alias("in_table")
        )
    )
    counts_df = versions_df.groupBy("id").agg(
        F.sum(n_copies).alias("n_copies"),
        F.sum(F.when(in_source, n_copies).otherwise(0)).alias("n_matching"),
        F.max(in_source).alias("in_table"),
    )
    status = (
        F.when(n_copies == 0, "missing")
        .when(~in_source, "extra")
        .when(n_matching < n_copies, "different")
        .when(n_copies > 1, "duplicated")
        .otherwise("ok")
    )
    return counts_df.select("id", n_copies, n_matching, status.alias("status"))


def block_checksums(
    records: DataFrame, source_df: DataFrame, block_size: int = DEFAULT_CHECKSUM_BLOCK
) -> DataFrame:
    """Compare export and source by row count and order-independent checksum per block of ids.

    Only a few aggregates per block are shuffled, which makes this far cheaper than `reconcile`.
    """
    name = F.coalesce("name", F.lit(""))
    value = F.coalesce("value", F.lit(""))
    # Length-prefix the name so that ('a|', 'b') and ('a', '|b') do not collide.
    digest = F.md5(F.concat_ws("|", "id", F.octet_length(name), name, value))
    in_source = F.col("in_table")
    row_hash = F.col("row_hash")
    return (
        _union_export_and_source(records, source_df)
        .withColumn(
            "row_hash", F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        )
        .groupBy(floor_divide(F.col("id"), block_size).alias("block_no"))
        .agg(
            F.count_if(in_source).alias("source_rows"),
            F.count_if(~in_source).alias("landed_rows"),
            F.sum(F.when(in_source, row_hash).otherwise(0)).alias("source_sum"),
            F.sum(F.when(in_source, 0).otherwise(row_hash)).alias("landed_sum"),
        )
        .withColumn(
            "agrees", F.expr("source_rows = landed_rows AND source_sum = landed_sum")
        )
    )


def diff_against_export(records: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return (id, change_type, name, value) for each source change since the last export."""
    exported_df = records.select("id", "name", "value", *_WRITE_ORDER)
    before_df = latest_per_key(exported_df, ["id"], _WRITE_ORDER).select(
        "id", _content_struct().alias("old")
    )
    after_df = _normalize_for_comparison(source_df).select(
        "id", _content_struct().alias("new")
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return (
        before_df.join(after_df, "id", "full")
        .filter(~old.eqNullSafe(new))
        .select("id", change_type.alias("change_type"), "new.name", "new.value")
    )


def _content_struct() -> Column:
    return F.struct("name", "value")


def _normalize_for_comparison(source_df: DataFrame) -> DataFrame:
    """Replace empty strings with nulls to match a CSV round trip."""
    return source_df.selectExpr(
        "id", "nullif(name, '') AS name", "nullif(value, '') AS value"
    )


def _union_export_and_source(records: DataFrame, source_df: DataFrame) -> DataFrame:
    exported_df = records.select("id", "name", "value", F.lit(False).alias("in_table"))
    return exported_df.unionByName(
        _normalize_for_comparison(source_df).withColumn("in_table", F.lit(True))
    )
