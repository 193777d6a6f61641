"""Tests comparing range plans and key estimates with brute-force results on Python lists."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowferry.functions.numbers import LONG_MAX, LONG_MIN
from rowferry.plans.halving import compute_balanced_boundaries, bisect_ranges
from rowferry.plans.load import compute_range_loads
from rowferry.plans.ranges import KeyRanges, assign_range_index
from rowferry.plans.sketches import estimate_boundaries, estimate_hot_keys, profile_keys
from rowferry.queries import ranges as queries
from tests.support import count_rows_by_value, physical_plan, run_sql

_rng = random.Random(6)
KEY_SETS = {
    "none": [],
    "one": [7] * 5,
    "extremes": [LONG_MIN, LONG_MIN + 1, -1, 0, LONG_MAX - 1, LONG_MAX] * 3,
    "hot and wide": [42] * 1000
    + [_rng.randint(LONG_MIN, LONG_MAX) for _ in range(2000)],
    "dense runs": [start + n for start in (-(10**15), 0, 10**18) for n in range(3000)],
}


def read_keys(data_dir, table, key):
    result = run_sql(
        f"SELECT {key} FROM {table} WHERE {key} IS NOT NULL ORDER BY 1", data_dir
    )
    return result.column(0).to_pylist()


def create_keys_df(spark, keys):
    return spark.createDataFrame([(key,) for key in [None, *keys]], "k bigint")


def reference_bisect(keys, num_readers):
    capacity = -(-len(keys) // num_readers)

    def split_range(lo, hi, depth):
        n_rows = bisect_right(keys, hi) - bisect_left(keys, lo)
        if n_rows <= capacity or lo == hi:
            return [(lo, hi, depth, n_rows, n_rows > capacity)]
        mid = lo + (hi - lo) // 2
        return split_range(lo, mid, depth + 1) + split_range(mid + 1, hi, depth + 1)

    return split_range(keys[0], keys[-1], 0) if keys else []


def assert_cuts_are_balanced(boundaries, keys, num_splits):
    assert [row.cut_no for row in boundaries] == (
        list(range(1, num_splits)) if keys else []
    )
    assert [row.cut_key for row in boundaries] == sorted(
        row.cut_key for row in boundaries
    )
    for cut_no, cut_key, n_keyed in boundaries:
        target_rank = cut_no * len(keys) / num_splits
        tolerance = len(keys) / 1000 + 1
        rank_lo = bisect_left(keys, cut_key)
        rank_hi = bisect_right(keys, cut_key)
        assert n_keyed == len(keys)
        assert (
            rank_lo < rank_hi
            and rank_lo <= target_rank + tolerance
            and rank_hi >= target_rank - tolerance
        )


def assert_hot_keys_are_found(hot_key_rows, keys):
    counts, total = Counter(keys), len(keys)
    reported_keys = [key for key, _, _ in hot_key_rows]
    assert len(set(reported_keys)) == len(reported_keys)
    assert {key for key, count in counts.items() if count >= total / 100} <= set(
        reported_keys
    )
    for key, estimate, n_keyed in hot_key_rows:
        assert n_keyed == total
        assert counts[key] >= total / 200 and abs(estimate - counts[key]) <= total / 200


@pytest.mark.parametrize(
    ("ranges", "boundaries"),
    [
        (
            KeyRanges(),
            [
                1,
                1250000,
                2499999,
                3749998,
                4999997,
                6249996,
                7499995,
                8749994,
                10000001,
            ],
        ),
        (KeyRanges(1, 1000), [1, 125, 249, 373, 497, 621, 745, 869, 1001]),
        (KeyRanges(1, 5), [1, 1, 1, 1, 1, 1, 1, 1, 6]),
        (KeyRanges(7, 7, 1), [7, 8]),
        (KeyRanges(-10, 10, 4), [-10, -5, 0, 5, 11]),
        (KeyRanges(LONG_MIN, LONG_MAX, 1, measured=True), [LONG_MIN, LONG_MAX + 1]),
        (KeyRanges(LONG_MIN, LONG_MAX, 2, measured=True), [LONG_MIN, -1, LONG_MAX + 1]),
    ],
)
def test_keys_within_bounds_are_assigned_to_correct_split(spark, ranges, boundaries):
    assert [ranges.boundary(split) for split in range(ranges.count + 1)] == boundaries
    candidate_keys = {
        boundary + offset for boundary in boundaries for offset in (-1, 0, 1)
    }
    keys = [key for key in candidate_keys if LONG_MIN <= key <= LONG_MAX]
    in_range_df = create_keys_df(spark, keys).filter(ranges.covers(F.col("k")))
    in_range_keys = [key for key in keys if boundaries[0] <= key < boundaries[-1]]
    expected = [(key, bisect_right(boundaries, key) - 1) for key in in_range_keys]
    assert count_rows_by_value(
        in_range_df.select("k", ranges.split_id(F.col("k")))
    ) == count_rows_by_value(expected)


@given(
    st.lists(st.integers(LONG_MIN, LONG_MAX - 1), min_size=2, max_size=2),
    st.integers(1, 100),
)
def test_ranges_cover_bounds_without_overlap(bounds, num_splits):
    ranges = KeyRanges(min(bounds), max(bounds), num_splits)
    boundaries = [ranges.boundary(split) for split in range(num_splits + 1)]
    assert (boundaries[0], boundaries[-1]) == (min(bounds), max(bounds) + 1)
    assert all(start <= end for start, end in pairwise(boundaries))


@pytest.mark.parametrize(
    "arguments",
    [(1, 9, 0), (9, 1, 8), (1, LONG_MAX, 8), (LONG_MIN - 1, 0, 8), ("1 OR 1", 9, 8)],
)
def test_invalid_ranges_are_rejected(arguments):
    with pytest.raises(ValueError):
        KeyRanges(*arguments)


def test_compute_range_loads_rejects_upper_bound_overflow(spark):
    with pytest.raises(ValueError, match="overflow"):
        compute_range_loads(create_keys_df(spark, [0, LONG_MAX]), "k")


def test_range_predicate_is_pushed_down_to_scan(spark, sample_dir, session_setting):
    session_setting("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(queries.key_range_filter(spark, sample_dir))
    assert "GreaterThanOrEqual(id,1), LessThan(id,10000001)" in plan


@pytest.mark.parametrize("cuts", [[], [0], [-3, 0, 0, 0, 5], list(range(-500, 500))])
def test_range_index_counts_boundaries_below_key(spark, cuts):
    keys = [LONG_MIN, *range(-7, 7), LONG_MAX]
    expected = [(None, 0), *((key, bisect_left(cuts, key)) for key in keys)]
    assert count_rows_by_value(
        assign_range_index(create_keys_df(spark, keys), "k", cuts, "n")
    ) == count_rows_by_value(expected)


@pytest.mark.parametrize("keys", KEY_SETS.values(), ids=KEY_SETS)
def test_bisection_finds_exact_boundaries_and_ranges(spark, keys):
    df = create_keys_df(spark, keys).cache()
    sorted_keys = sorted(keys)
    expected_boundaries = [
        sorted_keys[-(-i * len(keys) // 32) - 1] for i in range(1, 32) if keys
    ]
    assert compute_balanced_boundaries(df, "k", 32) == expected_boundaries
    ranges, capacity = bisect_ranges(df, "k", 16)
    actual = [(r.lo, r.hi, r.depth, r.n_rows, r.n_rows > capacity) for r in ranges]
    assert actual == reference_bisect(sorted_keys, 16)


def test_sketches_stay_within_error_bounds_when_keys_exceed_capacity(spark):
    key_expr = "if(id % 3 = 0, 5, CASE WHEN id >= 393000 THEN 6 WHEN id < 2900 THEN 7 ELSE id * id END)"
    df = spark.range(400_000).selectExpr(f"{2**60} + {key_expr} AS k")
    keys = sorted(df.toArrow()["k"].to_pylist())
    assert_cuts_are_balanced(estimate_boundaries(df, "k", 64).collect(), keys, 64)
    assert_hot_keys_are_found(estimate_hot_keys(df, "k").collect(), keys)
    assert profile_keys(df, ["k"]).first().est_distinct == pytest.approx(
        len(set(keys)), rel=0.05
    )


def test_bisect_heavy_ranges(spark, data_dir):
    expected = reference_bisect(read_keys(data_dir, "ledger_entries", "account_id"), 64)
    assert count_rows_by_value(
        queries.bisect_heavy_ranges(spark, data_dir)
    ) == count_rows_by_value(expected)


def test_export_bisected_ranges(spark, data_dir):
    keys = read_keys(data_dir, "ledger_entries", "account_id")
    non_empty_ranges = [
        (lo, hi, n_rows)
        for lo, hi, _, n_rows, _ in reference_bisect(keys, 16)
        if n_rows
    ]
    expected = [
        (split, keys[bisect_left(keys, lo)], keys[bisect_right(keys, hi) - 1], n_rows)
        for split, (lo, hi, n_rows) in enumerate(non_empty_ranges)
    ]
    if null_key_count := len(
        run_sql("FROM ledger_entries WHERE account_id IS NULL", data_dir)
    ):
        expected.append((-1, None, None, null_key_count))
    splits_df = queries.export_bisected_ranges(spark, data_dir)
    assert count_rows_by_value(splits_df.drop("total_amount")) == count_rows_by_value(
        expected
    )


def test_balanced_bounds_approx(spark, data_dir):
    boundaries = queries.balanced_bounds_approx(spark, data_dir).collect()
    assert_cuts_are_balanced(
        boundaries, read_keys(data_dir, "source_records", "id"), 64
    )


def test_hot_keys_approx(spark, data_dir):
    hot_key_rows = queries.hot_keys_approx(spark, data_dir).collect()
    assert_hot_keys_are_found(
        hot_key_rows, read_keys(data_dir, "ledger_entries", "account_id")
    )


def test_column_profile_approx(spark, data_dir):
    profiles = queries.column_profile_approx(spark, data_dir).collect()
    assert len(profiles) == 5
    for table, key, n_rows, n_null, min_key, max_key, estimate in profiles:
        keys = read_keys(data_dir, table, key)
        assert n_rows == n_null + len(keys) == len(run_sql(f"FROM {table}", data_dir))
        assert (min_key, max_key) == (min(keys, default=None), max(keys, default=None))
        assert estimate <= len(keys) and estimate == pytest.approx(
            len(set(keys)), rel=0.05, abs=2
        )
