"""Equal-width key ranges and range assignment from explicit boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions.numbers import INT_MAX, LONG_MAX, LONG_MIN, truncating_divide
from rowferry.functions.text import quote_identifier

# Defaults for exports that do not configure key ranges.
DEFAULT_KEY_MIN = 1
DEFAULT_KEY_MAX = 10_000_000
DEFAULT_SPLITS = 8


@dataclass(frozen=True)
class KeyRanges:
    """`count` half-open ranges of equal width that cover `key_min` to `key_max` inclusive.

    The width is rounded down and the last range takes the remainder, or all keys when there
    are fewer keys than ranges. Null and out-of-bounds keys belong to no range.

    A configured `key_max` of 2^63-1 is rejected because the last range's end would overflow.
    It is allowed for bounds `measured` from a table, since that row must be exported too.
    """

    key_min: int = DEFAULT_KEY_MIN
    key_max: int = DEFAULT_KEY_MAX
    count: int = DEFAULT_SPLITS
    measured: bool = False

    def __post_init__(self) -> None:
        check_range_count(self.count)
        if not all(isinstance(bound, int) for bound in (self.key_min, self.key_max)):
            raise ValueError("key bounds must be integers")
        if self.key_min > self.key_max:
            raise ValueError(
                f"the key bounds are crossed: {self.key_min} > {self.key_max}"
            )
        if self.key_min < LONG_MIN or self.key_max > (
            LONG_MAX if self.measured else LONG_MAX - 1
        ):
            raise ValueError(
                f"the bounds {self.key_min} and {self.key_max} overflow 64 bits"
            )

    @property
    def width(self) -> int:
        return (self.key_max - self.key_min) // self.count

    @property
    def splits(self) -> range:
        return range(self.count)

    def boundary(self, split: int) -> int:
        """Return a split's first key, which is also the previous split's exclusive upper bound."""
        return (
            self.key_max + 1
            if split == self.count
            else self.key_min + split * self.width
        )

    def covers(self, key: Column, splits: range | None = None) -> Column:
        """Return a predicate matching keys in the given consecutive splits (all by default)."""
        splits = self.splits if splits is None else splits
        return in_key_range(
            key, self.boundary(splits.start), self.boundary(splits.stop)
        )

    def split_id(self, key: Column) -> Column:
        """Return the split ID for a key, which must be within the bounds."""
        if self.width == 0:
            return F.lit(self.count - 1)
        if self.key_max - self.key_min <= LONG_MAX:
            split_index = truncating_divide(
                key - F.lit(self.key_min).cast("bigint"), self.width
            )
        else:
            split_index = truncating_divide(
                key.cast("decimal(20,0)") - self.key_min, F.lit(Decimal(self.width))
            )
        return F.least(split_index, F.lit(self.count - 1)).cast("int")


def check_range_count(count: int) -> None:
    if not isinstance(count, int) or not 1 <= count <= INT_MAX:
        raise ValueError(
            f"the range count must be a positive 32-bit integer, not {count}"
        )


def in_key_range(key: Column, start: int, end: int) -> Column:
    """Return `start <= key < end` in a form that supports pushdown. Null keys never match."""
    return (key >= start) & (key < end if end <= LONG_MAX else key <= LONG_MAX)


def assign_range_index(
    df: DataFrame, key: str, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    """Add `output_col` with the number of ascending `boundaries` less than the row's key.

    Uses a binary search unrolled into one projection per step, so thousands of boundaries cost
    about a dozen comparisons per row and no join. Null keys get index 0.
    """
    boundaries_sql = f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    index_sql = quote_identifier(output_col)
    key_sql = quote_identifier(key)
    df = df.withColumn(output_col, F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        step = 1 << level
        exceeds_boundary = (
            f"try_element_at({boundaries_sql}, {index_sql} + {step}) < {key_sql}"
        )
        df = df.withColumn(
            output_col, F.expr(f"{index_sql} + if({exceeds_boundary}, {step}, 0)")
        )
    return df
