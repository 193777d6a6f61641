"""Compute exact range partitions for skewed keys by bisecting the key space.

Each pass scans only the key column and builds a histogram with a fixed number of cells, up to 12
bisections deep. Counts are aggregated map-side, so no sort is needed, hot keys add no cost, and
the result collected to the driver is bounded by the number of cells rather than the table size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions.text import column
from rowferry.plans.ranges import check_range_count, assign_range_index

_CELLS_PER_PASS = 4096
_MIN_LEVELS_PER_PASS = 4
# Overflow-safe floor((lo + hi) / 2).
_MIDPOINT_SQL = "((lo & hi) + shiftright(lo ^ hi, 1))"


@dataclass(frozen=True, order=True)
class KeySpan:
    """An inclusive key range from `lo` to `hi`, produced by `depth` bisections."""

    lo: int
    hi: int
    depth: int
    rows_before: int
    n_rows: int

    @property
    def middle(self) -> int:
        return (self.lo + self.hi) // 2

    def halves(self, rows_in_lower: int) -> tuple[KeySpan, KeySpan]:
        depth = self.depth + 1
        rows_before_upper = self.rows_before + rows_in_lower
        return (
            KeySpan(self.lo, self.middle, depth, self.rows_before, rows_in_lower),
            KeySpan(
                self.middle + 1,
                self.hi,
                depth,
                rows_before_upper,
                self.n_rows - rows_in_lower,
            ),
        )


def bisect_ranges(
    df: DataFrame, key_col: str, readers: int
) -> tuple[list[KeySpan], int]:
    """Bisect ranges until each has at most ceil(n / readers) rows or covers a single key.

    Returns the final ranges, including empty ones, and that row limit. Null keys are ignored.
    """
    check_range_count(readers)
    keys_df, full_span = _get_keys_and_span(df, key_col)
    if full_span is None:
        return [], 0
    capacity = -(-full_span.n_rows // readers)
    return (
        _bisect_while(keys_df, full_span, lambda span: span.n_rows > capacity),
        capacity,
    )


def compute_balanced_boundaries(
    df: DataFrame, key_col: str, n_ranges: int
) -> list[int]:
    """Return the `n_ranges - 1` exact quantiles that split non-null keys evenly by row count.

    Boundary i is the key at rank ceil(i * n / n_ranges) in ascending order, so a hot key can
    appear more than once. Returns an empty list if there are no non-null keys.
    """
    check_range_count(n_ranges)
    keys_df, full_span = _get_keys_and_span(df, key_col)
    if full_span is None:
        return []
    ranks = [-(-i * full_span.n_rows // n_ranges) for i in range(1, n_ranges)]

    def count_boundaries(span: KeySpan) -> int:
        last_rank = span.rows_before + span.n_rows
        return bisect_right(ranks, last_rank) - bisect_right(ranks, span.rows_before)

    spans = _bisect_while(keys_df, full_span, lambda span: count_boundaries(span) > 0)
    return [span.lo for span in spans for _ in range(count_boundaries(span))]


def _get_keys_and_span(df: DataFrame, key_col: str) -> tuple[DataFrame, KeySpan | None]:
    keys_df = df.select(column(key_col).cast("bigint").alias("key")).filter(
        "key IS NOT NULL"
    )
    lo, hi, n_rows = keys_df.agg(F.min("key"), F.max("key"), F.count("key")).first()
    return keys_df, KeySpan(lo, hi, 0, 0, n_rows) if n_rows else None


def _bisect_while(
    keys_df: DataFrame, full_span: KeySpan, should_split: Callable[[KeySpan], bool]
) -> list[KeySpan]:
    """Bisect spans while `should_split` holds, rescanning where the histogram is too coarse."""
    final_spans = []
    pending = [full_span]
    counts = _CellCounts([(full_span.lo, full_span.hi, full_span.n_rows)])
    while True:
        unresolved = []
        while pending:
            span = pending.pop()
            if span.lo == span.hi or not should_split(span):
                final_spans.append(span)
            elif counts.divides_at(span.middle):
                pending.extend(span.halves(counts.rows_between(span.lo, span.middle)))
            else:
                unresolved.append(span)
        if not unresolved:
            return sorted(final_spans)
        pending = sorted(unresolved)
        counts = _count_cells(keys_df, pending)


class _CellCounts:
    """A key histogram of disjoint cells, each given as (min key, max key, row count)."""

    def __init__(self, cells: list[tuple[int, int, int]]):
        self._smallest, self._largest, row_counts = zip(*sorted(cells))
        self._rows_before = [0, *accumulate(row_counts)]

    def divides_at(self, key: int) -> bool:
        """Return True if no cell contains both a key <= `key` and a key > `key`."""
        return bisect_right(self._smallest, key) == bisect_right(self._largest, key)

    def rows_between(self, lo: int, hi: int) -> int:
        start = bisect_left(self._smallest, lo)
        end = bisect_right(self._smallest, hi)
        return self._rows_before[end] - self._rows_before[start]


def _count_cells(keys_df: DataFrame, spans: list[KeySpan]) -> _CellCounts:
    bounds_sql = ", ".join(
        f"named_struct('lo', {span.lo}L, 'hi', {span.hi}L)" for span in spans
    )
    in_range_df = keys_df.filter(F.col("key").between(spans[0].lo, spans[-1].hi))
    cells_df = (
        assign_range_index(
            in_range_df, "key", [span.hi for span in spans[:-1]], "span_no"
        )
        .selectExpr("key", f"inline(slice(array({bounds_sql}), span_no + 1, 1))")
        .filter("key >= lo")
    )
    levels = max(_MIN_LEVELS_PER_PASS, (_CELLS_PER_PASS // len(spans)).bit_length() - 1)
    for _ in range(levels):
        cells_df = cells_df.selectExpr(
            "key",
            f"if(key > {_MIDPOINT_SQL}, {_MIDPOINT_SQL} + 1, lo) AS lo",
            f"if(key > {_MIDPOINT_SQL}, hi, {_MIDPOINT_SQL}) AS hi",
        )
    histogram_df = (
        cells_df.groupBy("lo")
        .agg(F.min("key"), F.max("key"), F.count("key"))
        .drop("lo")
    )
    return _CellCounts([tuple(cell) for cell in histogram_df.collect()])
