"""Exact skew and coverage reports for a table's key ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import column
from rowferry.plans.ranges import DEFAULT_SPLITS, KeyRanges, check_range_count
from rowferry.session import create_small_dataframe

_LOAD_SCHEMA = (
    "split_id int, lo bigint, hi bigint, n_rows bigint, n_keys bigint, top_key bigint, "
    "top_key_rows bigint, load_ratio double"
)


def compute_range_loads(
    rows: DataFrame, key_col: str, n_ranges: int = DEFAULT_SPLITS
) -> DataFrame:
    """Report the row count and most frequent key of each equal-width range from min to max key.

    `load_ratio` is a range's row count divided by the mean. Its maximum indicates how much longer
    the slowest reader takes than it would without skew.
    """
    check_range_count(n_ranges)
    keys_df = rows.select(column(key_col).cast("bigint").alias("key")).filter(
        "key IS NOT NULL"
    )
    key_min, key_max, n_rows = keys_df.agg(
        F.min("key"), F.max("key"), F.count("*")
    ).first()
    if not n_rows:
        return create_small_dataframe(rows.sparkSession, [], _LOAD_SCHEMA)
    ranges = KeyRanges(key_min, key_max, n_ranges)
    bounds_df = create_small_dataframe(
        rows.sparkSession,
        [
            (split, ranges.boundary(split), ranges.boundary(split + 1))
            for split in ranges.splits
        ],
        "split_id int, lo bigint, hi bigint",
    )
    loads_df = (
        keys_df.groupBy("key")
        .agg(F.count("*").alias("key_rows"))
        .groupBy(ranges.split_id(F.col("key")).alias("split_id"), "key_rows")
        .agg(F.count("*").alias("n_keys"), F.min("key").alias("key"))
        .groupBy("split_id")
        .agg(
            F.sum(F.col("key_rows") * F.col("n_keys")).alias("n_rows"),
            F.sum("n_keys").alias("n_keys"),
            F.max_by("key", "key_rows").alias("top_key"),
            F.max("key_rows").alias("top_key_rows"),
        )
    )
    return (
        bounds_df.join(loads_df, "split_id", "left")
        .fillna(0, ["n_rows", "n_keys", "top_key_rows"])
        .withColumn("load_ratio", F.col("n_rows") / (n_rows / n_ranges))
    )


def range_coverage(
    rows: DataFrame, keys: Sequence[str], ranges: KeyRanges = KeyRanges()
) -> DataFrame:
    """Report, per key column and in one scan, how many rows an export over `ranges` would miss."""
    reports = []
    for name in keys:
        key = column(name).cast("bigint")
        n_in_range = F.count_if(ranges.covers(key))
        reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(key.isNull()).alias("n_null"),
                F.count_if(key < ranges.key_min).alias("n_below"),
                n_in_range.alias("n_inside"),
                F.count_if(key > ranges.key_max).alias("n_above"),
                F.min(key).alias("min_key"),
                F.max(key).alias("max_key"),
                F.try_divide(F.count("*") - n_in_range, F.count("*")).alias(
                    "lost_share"
                ),
            )
        )
    return rows.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
