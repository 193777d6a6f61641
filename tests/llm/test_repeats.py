"""Tests for repeated passage removal and the underlying longest common prefix (LCP) array."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import queries, repeats
from rowferry.llm.bwt import build_lcp_array, build_suffix_array
from rowferry.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_sql, joined_rows


def brute_force(rows, min_length):
    docs = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, _, data in sorted(docs, key=lambda doc: doc[0]):
        for offset in range(len(data) - min_length + 1):
            first_seen.setdefault(data[offset : offset + min_length], sort_key)
    for sort_key, doc_id, data in docs:
        removed_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if first_seen[data[offset : offset + min_length]] < sort_key:
                removed_mask[offset : offset + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )


def collect_outcomes(cleaned_df):
    return Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), r.kept_bytes)
        for r in cleaned_df.collect()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2, 256]), min_size=1, max_size=80),
    st.integers(1, 20),
)
def test_lcp_array_matches_sorted_rotations(symbols, limit):
    symbols = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    rotations = [
        np.resize(np.roll(symbols, -start), limit).tolist() for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == [0, *expected]


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 1, 40),
        passage,
    ]
    texts += [
        generate_text(seed, 20) + passage + generate_text(-seed, 9)
        for seed in range(3, 30)
    ]
    texts += [
        "x" * 49 + "y",
        "x" * 49 + "z",
        "x" * 50,
        "é" + passage[:70],
        "©" + passage[:70],
    ]
    rows = list(zip(random.Random(0).sample(range(-99, 99), len(texts)), texts))
    rows += [
        rows[20],
        (rows[22][0], passage + "twin id"),
        (None, passage),
        (None, generate_text(77, 40)),
    ]
    docs = create_documents_df(spark, rows, clashing=["owner", "spans", "removed"])
    cleaned_df = remove_repeats(docs)
    assert collect_outcomes(cleaned_df) == Counter(brute_force(rows, 50))
    assert cleaned_df.select("owner", "spans").distinct().collect() == [(7, 7)]


def test_splitting_skewed_passage_group_preserves_matches(spark):
    passage = generate_text(1, 14)
    rows = [
        (seed, generate_text(seed + 2, 4) + passage + generate_text(seed + 900, 4))
        for seed in range(600)
    ]
    cleaned_df = remove_repeats(
        create_documents_df(spark, rows), min_length=12, group_bytes=200
    )
    assert collect_outcomes(cleaned_df) == Counter(brute_force(rows, 12))


def test_long_runs_of_short_pattern_do_not_cause_join_explosion(spark):
    patterns = ["-", "ab ", "é🙂", "a line of a table |\n"]
    rows = [
        (
            seed,
            generate_text(seed, 5)
            + patterns[seed % 4] * (1500 + seed)
            + generate_text(seed + 900, 5),
        )
        for seed in range(80)
    ]
    rows += [
        (None, rows[5][1]),
        (7, rows[3][1] + "!"),
        (99, "-" * 70_000),
        (-1, "xy" * 9000),
    ]
    with joined_rows(spark) as join_row_counts:
        cleaned_df = remove_repeats(create_documents_df(spark, rows), group_bytes=4000)
    assert collect_outcomes(cleaned_df) == Counter(brute_force(rows, 50))
    assert max(join_row_counts) < sum(len(text) for _, text in rows) / 100


def test_phrase_in_many_contexts_does_not_cause_join_explosion(spark):
    phrase = "the same few words, over and over again"
    rows = [
        (seed, generate_text(seed, 9) + phrase + generate_text(seed + 900, 9))
        for seed in range(400)
    ]
    with joined_rows(spark) as join_row_counts:
        cleaned_df = remove_repeats(create_documents_df(spark, rows), group_bytes=2000)
    assert collect_outcomes(cleaned_df) == Counter(brute_force(rows, 50))
    assert max(join_row_counts) < 8 * len(rows)


@pytest.mark.parametrize("length", [1, 2, 9])
def test_minimum_group_size_matches_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("abé", [8, 2, 1], k=rng.randrange(60))) for _ in range(150)
    ]
    rows = [(rng.choice([None, *range(60)]), text) for text in texts]
    cleaned_df = remove_repeats(
        create_documents_df(spark, rows), min_length=length, group_bytes=2 * length
    )
    assert collect_outcomes(cleaned_df) == Counter(brute_force(rows, length))


def test_anchor_counts_are_independent_of_row_order(monkeypatch):
    monkeypatch.setattr(repeats, "_WORK_BYTES", 97)
    texts = [generate_text(1, 900), "a" * 300, generate_text(2, 30), "b" * 50]
    batches = (pa.record_batch({"text": rows}) for rows in (texts, texts[::-1]))
    first, second = (repeats._count_anchors(batch, 0, 50) for batch in batches)
    assert sorted(zip(first.keys, first.marks)) == sorted(
        zip(second.keys, second.marks)
    )


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    # In UTF-8, U+00A9 and U+00E9 share their last byte; U+00E9 and U+00E8 share their first.
    cleaned_df = remove_repeats(
        create_documents_df(spark, [(1, "©abcé"), (2, "<éabcè>")]), min_length=3
    )
    row = cleaned_df.filter("doc_id = 2").first()
    assert (row.kept_bytes, row.kept_text) == (b"<\xc3\xa8>", "<>")


def test_rejects_invalid_min_length(spark):
    with pytest.raises(ValueError):
        remove_repeats(create_documents_df(spark, []), min_length=0)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.repeated_passages(spark, sample_dir)
    assert_matches_sql(result, queries.REMOVED_BYTES_SQL, sample_dir)
