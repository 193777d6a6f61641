"""Approximate key statistics computed in a single pass with bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import column

# Rank error near 0.02%. Unlike percentile_approx, this sketch keeps 64-bit keys exact.
_QUANTILE_SKETCH_SIZE = 16384
# 2^14 registers give a standard error of 0.8% on distinct counts.
_DISTINCT_SKETCH_BITS = 14
# Pre-aggregate partition sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def estimate_boundaries(rows: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Return (cut_no, cut_key, n_keyed) boundaries for ranges with similar row counts."""
    if num_ranges < 2:
        raise ValueError(f"cuts need at least 2 ranges, not {num_ranges}")
    ranks = ", ".join(
        f"{boundary_no / num_ranges!r}D" for boundary_no in range(1, num_ranges)
    )
    sketch_df = _build_sketch(
        rows,
        key,
        build=f"kll_sketch_agg_bigint(key, {_QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    boundaries = F.posexplode(
        F.expr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))")
    )
    return sketch_df.select(boundaries.alias("position", "cut_key"), "n_keyed").select(
        (F.col("position") + 1).alias("cut_no"), "cut_key", "n_keyed"
    )


def estimate_hot_keys(rows: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Return (key, est_rows, n_keyed) for keys with a frequency of about `share` or more.

    `share` is a fraction of the rows with a non-null key. The count error is below 10% of it and
    the threshold is 75%, so every key reaching `share` is reported, and none below half of it.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, not {share}")
    max_items_tracked = round(30 / share)
    top_k = round(2 / share)
    sketch_df = _build_sketch(
        rows,
        key,
        build=f"approx_top_k_accumulate(key, {max_items_tracked})",
        merge=f"approx_top_k_combine(sketch, {max_items_tracked})",
    )
    return (
        sketch_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_keyed"
        )
        .filter(F.col("count") >= F.col("n_keyed") * (0.75 * share))
        .toDF(key, "est_rows", "n_keyed")
    )


def profile_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null count, min, max and approximate cardinality per candidate key in one scan."""
    profiles = []
    for name in keys:
        key = column(name).cast("bigint")
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(key, _DISTINCT_SKETCH_BITS)
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("n_rows"),
                F.count_if(key.isNull()).alias("n_null"),
                F.min(key).alias("min_key"),
                F.max(key).alias("max_key"),
                F.least(approx_distinct, F.count(key)).alias("est_distinct"),
            )
        )
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _build_sketch(rows: DataFrame, key: str, build: str, merge: str) -> DataFrame:
    """Aggregate non-null keys into one (sketch, n_keyed) row, or no rows if there are none."""
    keys_df = rows.filter(column(key).isNotNull()).select(
        column(key).cast("bigint").alias("key"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches_df = keys_df.groupBy("merge_group").agg(
        F.expr(build).alias("sketch"), F.count("*").alias("n_keyed")
    )
    # An empty sketch cannot be queried, so group by a constant to get no rows for empty input.
    return partial_sketches_df.groupBy(F.lit(True)).agg(
        F.expr(merge).alias("sketch"), F.sum("n_keyed").alias("n_keyed")
    )
