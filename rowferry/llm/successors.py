"""Pair each document with the next one by id, without sorting the corpus in a single task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.frames import id_sort_key, text_or_empty
from rowferry.session import get_task_count

_QUANTILE_ACCURACY = 100


def with_next_row(docs: DataFrame, derived_columns: Mapping[str, Column]) -> DataFrame:
    """Return `doc_id`, `text` and `derived_columns`, plus the next row's values as struct `next`.

    Rows are ordered by id (nulls last) and then by text; the last row wraps around to the first.
    Null text is treated as empty. Rows are range-partitioned by id, and each partition also gets a
    copy of the rows at the next one's lower bound, so texts are shuffled once and `derived_columns`
    are computed once.
    """
    n_ranges = get_task_count(docs.sparkSession)
    keyed_df = docs.select(
        "doc_id", text_or_empty().alias("text"), id_sort_key().alias("order")
    )
    probabilities = _array_literal((i / n_ranges for i in range(n_ranges)), "double")
    min_key, quantiles = keyed_df.agg(
        F.min("order"),
        F.percentile_approx("order", probabilities, _QUANTILE_ACCURACY * n_ranges),
    ).first()
    lower_bounds = sorted({min_key or 0, *(quantiles or ())})

    bounds_array = _array_literal(lower_bounds, "long")
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(lower_bounds).bit_length())))
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, index + step) <= F.col("order"), index + step
        ).otherwise(index)

    range_index = F.aggregate(steps, F.lit(0), binary_search_step)
    is_lower_bound = bounds_array[F.col("own")] == F.col("order")
    partitioned_df = (
        keyed_df.withColumn("own", range_index)
        .withColumn("lent", F.explode(F.sequence(F.lit(0), is_lower_bound.cast("int"))))
        .withColumn(
            "range", F.pmod(F.col("own") - F.col("lent"), F.lit(len(lower_bounds)))
        )
        .repartitionById(len(lower_bounds), "range")
        .sortWithinPartitions("range", "lent", "order", "text")
        .withColumns(dict(derived_columns))
    )
    window = Window.partitionBy("range").orderBy("lent", "order", "text")
    next_row = F.struct(
        *(F.lead(name).over(window).alias(name) for name in ("text", *derived_columns))
    )
    paired_df = partitioned_df.withColumn("next", next_row).filter(F.col("lent") == 0)
    return paired_df.select("doc_id", "text", *derived_columns, "next")


def _array_literal(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in one call regardless of length."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
