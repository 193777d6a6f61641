"""Test corpus-wide counts, with direct and tree aggregation, against an in-memory count."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from rowferry.llm.arrays import hash_strings, split_words
from rowferry.llm.census import BlockKeyCounts, map_with_global_counts

WORD_COUNT_SCHEMA = "doc_id long, word string, count long, first long"
# Large enough that the hot key's count exceeds 32 bits in an intermediate aggregate, but not
# within a single block.
WEIGHT = 2**27


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str]]:
    rng = random.Random(1)
    samples = (rng.choices(range(900), k=rng.randint(0, 12)) for _ in range(300))
    nonempty_texts = [
        " ".join(["hot", *(f"w{n}" for n in word_ids)]) for word_ids in samples
    ]
    return list(enumerate([*nonempty_texts, *[""] * 40]))


def count_words(spark, texts, **options):
    def extract_keys(batch, _block):
        words = split_words(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()[words.row]

        def build_result(counts, min_doc_ids):
            columns = [
                doc_ids,
                words.distinct.take(words.index),
                counts,
                min_doc_ids.astype(np.int64),
            ]
            return pa.table(columns, ["doc_id", "word", "count", "first"])

        return BlockKeyCounts(
            hash_strings(words.distinct)[words.index], build_result, WEIGHT, doc_ids
        )

    docs_df = spark.createDataFrame(texts, "doc_id long, text string")
    return map_with_global_counts(
        docs_df, extract_keys, WORD_COUNT_SCHEMA, block_bytes=400, **options
    )


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize("fan_out", [4, 9, 1000])
def test_each_occurrence_gets_global_count_and_min_doc_id(spark, texts, exact, fan_out):
    occurrences = [(doc_id, word) for doc_id, text in texts for word in text.split()]
    counts = Counter(word for _, word in occurrences)
    min_doc_ids = {word: doc_id for doc_id, word in reversed(occurrences)}
    expected = [
        (doc_id, word, counts[word] * WEIGHT, min_doc_ids[word])
        for doc_id, word in occurrences
    ]
    actual = count_words(spark, texts, exact=exact, fan_out=fan_out).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("wordless", [[], [(1, ""), (2, " \n")]])
def test_tree_aggregation_handles_corpus_without_keys(spark, wordless):
    assert count_words(spark, wordless, exact=False, fan_out=3).collect() == []


def test_fan_out_limits_group_size_for_hot_key(spark, texts, monkeypatch):
    original_apply = GroupedData.applyInArrow
    max_group_sizes = []

    def record_max_group_size(grouped_data, *args):
        max_group_sizes.append(grouped_data.count().groupBy().max("count").first()[0])
        return original_apply(grouped_data, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_max_group_size)
    count_words(spark, texts, exact=True)
    assert max_group_sizes.pop() > 40
    count_words(spark, texts, exact=True, fan_out=9)
    assert max(max_group_sizes) <= 9
