"""Tests for text scoring with context-mixing and unigram models."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowferry.llm import context_mixing, queries
from rowferry.llm.context_mixing import ContextMixer
from rowferry.llm.unigram import UnigramScores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    by_id,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import run_sql


@pytest.fixture(scope="module")
def model(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 2000) for seed in range(20))]
    return ContextMixer.fit(create_documents_df(spark, enumerate(texts)), slot_bits=16)


def test_in_distribution_text_compresses_better_than_noise(spark, model):
    text = generate_text(99, 30_000)
    noise = "".join(random.Random(0).sample(text, 3000))
    docs = create_documents_df(
        spark, enumerate([text, text.upper().replace("É", "é"), noise])
    )
    held_out, upper_case, shuffled = model.score(
        docs.withColumn("bits", F.lit("clash"))
    ).collect()
    assert held_out.bits_per_byte < 2 and shuffled.bits_per_byte > 4
    assert held_out.score == pytest.approx(-held_out.bits * math.log10(2))
    assert upper_case.bits == held_out.bits


def test_next_byte_probabilities_sum_to_one(model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_END", b"")
    monkeypatch.setattr(context_mixing.pc, "ascii_lower", lambda texts: texts)
    prefix = generate_text(5, 40).encode()
    texts = pa.array([*(prefix + bytes([byte]) for byte in range(256)), prefix])
    *extended_bits, prefix_bits = context_mixing._code_lengths(texts, model.logits)
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_mixer_adapts_online_while_scoring(spark, model):
    foreign_text = generate_text(1, 20, "ot ak im ar en us")
    single, repeated = model.score(
        create_documents_df(spark, [(1, foreign_text), (2, foreign_text * 40)])
    ).collect()
    assert repeated.bits_per_byte < 0.8 * single.bits_per_byte


def test_scores_do_not_depend_on_other_rows(spark, model):
    docs = create_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(90))])
    )
    single_partition, multi_partition = (
        by_id(model.score(docs.repartition(n))) for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert single_partition[0].bits == single_partition[1].bits > 0


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = ContextMixer.fit(create_documents_df(spark, []), slot_bits=12)
    assert untrained.score(
        create_documents_df(spark, [(1, "abc")])
    ).first().bits == pytest.approx(32)


@pytest.mark.parametrize("training", ["doc_id % 3 > 0", "false"])
def test_unigram_scores_match_training_counts(spark, training):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 40 * n) for n in range(20))]
    rows = [*enumerate(texts), (4, "x"), (4, "x"), (None, "X y")]
    docs = create_documents_df(spark, rows).withColumn("learns", F.expr(training))
    scored_rows = UnigramScores.of(docs, F.col("learns")).add_to(docs).collect()
    tokens_per_doc = [
        [*split_words(ascii_lower(row.text)), None] for row in scored_rows
    ]
    counts = Counter(
        token
        for row, tokens in zip(scored_rows, tokens_per_doc)
        if row.learns
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    assert len(scored_rows) == len(rows)
    for row, tokens in zip(scored_rows, tokens_per_doc):
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            counts.total(),
        )
        log_probs = (
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(sum(log_probs))


def test_query_matches_reference_sql_and_compresses_held_out_texts(spark, sample_dir):
    actual = by_id(queries.context_mixing_scores(spark, sample_dir))
    expected = run_sql(queries.WORD_SCORES_SQL, sample_dir).to_pylist()
    assert len(actual) == len(expected)
    for row in expected:
        assert {name: actual[row["doc_id"]][name] for name in row} == pytest.approx(
            row, rel=1e-9
        )
    assert (
        np.median([row.bits_per_byte for row in actual.values() if row.held_out]) < 2.3
    )
