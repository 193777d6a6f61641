"""Tests for closed syncmers, fingerprints and positional matching."""

import hashlib

import pytest
import xxhash
from pyspark.sql import functions as F

from rowferry.llm.queries import syncmer_fingerprints
from rowferry.llm.syncmers import K, S, align, anchors
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_worker,
)
from tests.support import count_rows_by_value, physical_plan


def signed_xxhash64(data):
    return int.from_bytes(xxhash.xxh64_digest(data, seed=42), "big", signed=True)


def brute_force(text, k=K, s=S):
    data = (text or "").encode()
    smer_hashes = [
        signed_xxhash64(data[pos : pos + s]) for pos in range(len(data) - s + 1)
    ]
    windows = (
        (pos, smer_hashes[pos : pos + k - s + 1]) for pos in range(len(data) - k + 1)
    )
    syncmers = [
        (pos, signed_xxhash64(data[pos : pos + k]))
        for pos, w in windows
        if min(w) in (w[0], w[-1])
    ]
    return syncmers or [(0, signed_xxhash64(data))] * bool(data)


def expected_report(rows):
    rows = sorted(
        ((i, text or "") for i, text in rows), key=lambda r: (r[0] is None, r[0], r[1])
    )
    for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited_text = text[: len(text) - half] + next_text[:half]
        syncmers_per_text = map(brute_force, (text, edited_text, next_text))
        original, *others = (
            {hash64 % 2**64 >> 32 for _, hash64 in syncmers}
            for syncmers in syncmers_per_text
        )
        hex_fingerprints = (
            " ".join(f"{h:X}" for h in sorted(fingerprints))
            for fingerprints in (original, others[0])
        )
        jaccard_scores = (
            len(original & other) / len(original | other) if original | other else 1.0
            for other in others
        )
        yield doc_id, len(text), hashlib.sha256(
            edited_text.encode()
        ).hexdigest(), *hex_fingerprints, *jaccard_scores


@pytest.mark.parametrize("k, s", [(K, S), (5, 2), (2, 1)])
def test_anchors_are_closed_syncmers(spark, k, s):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400),
        *(generate_text(2, 9)[:size] for size in range(20, 44)),
    ]
    anchors_df = create_documents_df(spark, enumerate(texts)).select(
        "text", anchors(F.col("text"), k, s)
    )
    for text, actual_anchors in anchors_df.collect():
        assert list(map(tuple, actual_anchors)) == brute_force(text, k, s)


def test_align_finds_offset_of_shifted_passage(spark):
    passage = generate_text(1, 80)
    prefix = generate_text(2, 33)
    docs = create_documents_df(
        spark,
        enumerate([passage, prefix + passage + "end", generate_text(3, 80), None], 1),
    )
    pairs_df = spark.createDataFrame(
        [(1, n) for n in (2, 2, 3, 4, None)], ["doc_id", "other_id"]
    )
    (match,) = align(docs, pairs_df).collect()
    assert (match.other_id, match.shift) == (2, len(prefix.encode()))
    assert match.n_anchors == len(brute_force(passage))


ID_CASES = {
    "odd": [
        (7**i - 50, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(1, 9000), generate_text(2, 50)]
        )
    ],
    "ties": [
        (None, generate_text(1, 30)),
        (2, "b" * 60),
        *[(2, generate_text(2, 30))] * 2,
        (-(2**63), "z"),
    ],
    "single": [(5, generate_text(1, 40))],
    "empty": [],
}


@pytest.mark.parametrize("case", ID_CASES)
def test_query_compares_each_text_with_edited_copy_and_next_text(spark, tmp_path, case):
    docs = create_documents_df(spark, ID_CASES[case]).withColumn("next", F.lit(1))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = syncmer_fingerprints(spark, str(tmp_path))
    assert (
        not uses_python_worker(result) and physical_plan(result).count("Exchange") <= 1
    )
    assert count_rows_by_value(result) == count_rows_by_value(
        expected_report(ID_CASES[case])
    )
