"""Deduplicate rows, keeping the latest per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import column


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_cols` values for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = F.max_by(
        F.struct(*map(column, value_cols)), F.struct(*map(column, order_cols))
    )
    return (
        df.groupBy(*map(column, key_cols))
        .agg(latest_row.alias("_newest"))
        .select(*map(column, key_cols), "_newest.*")
        .select(*map(column, df.columns))
    )
