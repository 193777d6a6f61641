"""Tests for text statistics, robust estimates and quality filtering."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowferry.llm import queries
from rowferry.llm.frames import materialize
from rowferry.llm.mcd import chi_square_quantile, robust_estimates
from rowferry.llm.quality import evaluate_quality, add_text_statistics
from rowferry.session import create_small_dataframe, workspace
from rowferry.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    generate_text,
    uses_python_worker,
    split_words,
)
from tests.support import assert_matches_sql


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_capitals": sum(character.isupper() for character in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_statistics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "B ",
        "#\n",
        "\n",
        "\r\n",
        "🙂|",
        " ",
    ]
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", generate_text(1, 30_000)]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(80)]
    stats_df = add_text_statistics(
        create_documents_df(spark, enumerate(texts), ["n_words"]).repartition(2)
    )
    assert not uses_python_worker(stats_df)
    for row in stats_df.collect():
        expected = brute_force(row.text)
        assert {name: row[name] for name in expected} == expected


def test_estimates_are_robust_to_25_percent_clustered_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    rows = [(9, [1.0, 2.0, 3.0])] * 5
    for group in (0, 1):
        inliers = rng.multivariate_normal([10 * group, 0, 5], covariance, 3000)
        outliers = rng.normal([10 * group + 6, -6, 5], 1, (1000, 3))
        rows += [(group, x) for x in np.concatenate([inliers, outliers]).tolist()]
    points_df = create_small_dataframe(spark, rows, "group long, x array<double>")
    with workspace(spark) as temp_workspace:
        estimates = dict(
            robust_estimates(points_df, 3, 0.7, 0.01, 10, temp_workspace).collect()
        )
    assert estimates[9].center == pytest.approx([1, 2, 3])
    for group in (0, 1):
        estimated_cov = np.linalg.inv(np.reshape(estimates[group].precision, (3, 3)))
        assert estimates[group].n_rows == 4000
        assert estimates[group].center == pytest.approx([10 * group, 0, 5], abs=0.15)
        assert (
            estimated_cov / estimated_cov[0, 0] == pytest.approx(covariance, abs=0.4)
            and 1 < estimated_cov[0, 0] < 1.7
        )


def test_chi_square_quantiles():
    assert chi_square_quantile(0.5, 6) == pytest.approx(5.348, rel=0.01)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, rel=0.02)


def test_quality_is_evaluated_per_peer_group(spark):
    rows = [(i, generate_text(i, 150), "xx", None) for i in range(40)]
    rows += [(100 + i, generate_text(i, 150).upper(), None, "signs") for i in range(40)]
    uppercase_text = generate_text(50, 150).upper()
    plain_text = generate_text(51, 150)
    rows += [
        (200, uppercase_text, "xx", None),
        (201, plain_text, None, "signs"),
        (202, uppercase_text, "xx", "rare source"),
    ]
    rows += [(203, plain_text, "xx", "rare source")]
    rows += [(204, None, "xx", None), (205, "la " * 99, "xx", None)]
    docs = create_documents_df(spark, rows + rows[:1]).withColumns(
        {"x": F.lit(1), "kept": F.lit("clash")}
    )
    evaluated_rows = evaluate_quality(
        materialize(add_text_statistics(docs)), min_peers=30, max_steps=2
    ).collect()
    assert len(evaluated_rows) == len(rows) + 1
    assert {row.doc_id for row in evaluated_rows if row.base_failed} == {204, 205}
    assert {row.doc_id for row in evaluated_rows if not row.kept} == {
        200,
        201,
        202,
        204,
        205,
    }


@pytest.mark.parametrize(
    "texts", [[], [generate_text(1, 80), "!!! " * 20 + generate_text(2, 80).upper()]]
)
def test_falls_back_to_base_rules_with_too_few_peers(spark, texts):
    stats_df = materialize(
        add_text_statistics(create_documents_df(spark, enumerate(texts)))
    )
    evaluated_rows = evaluate_quality(stats_df, max_steps=2).collect()
    assert [(row.kept, row.distance) for row in evaluated_rows] == [(True, None)] * len(
        texts
    )


def test_query_matches_reference_sql_and_labels(spark, sample_dir):
    result = queries.quality_outliers(spark, sample_dir)
    assert not uses_python_worker(result)
    assert_matches_sql(
        result, queries.TEXT_COUNTS_SQL, sample_dir, ["kept", "distance"]
    )
    labels = by_id(read_table(spark, sample_dir, "labels"))
    predictions = by_id(result.filter("NOT base_failed"))
    confusion = Counter(
        (labels[i].quality, predictions[i].kept)
        for i in labels.keys() & predictions.keys()
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
