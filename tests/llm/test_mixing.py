"""Tests for raking token counts to target shares and sampling from the fitted mixture."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowferry.llm.mixing import Mixture, Tempered, keyword_topic
from rowferry.llm.queries import MIX_BUDGET, MIX_TARGETS, raked_mixture
from rowferry.session import create_small_dataframe
from tests.llm.corpora import create_documents_df
from tests.support import count_rows_by_value

SCHEMA = "doc_id long, source string, lang string, topic int, size long"
TARGETS = {
    "source": {"web": 5, "books": 3, None: 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": Tempered(0),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [12, 4, 3, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "de"
        rows.append(
            (doc_id, source, lang, rng.choice([0, 0, 1, 1, 2]), rng.randint(1, 200))
        )
    edge_case_rows = [(None, "web", "en", 0, None), (-1, "web", None, 1, -5), rows[0]]
    return create_small_dataframe(spark, rows + edge_case_rows, SCHEMA)


def compute_shares(rows, group_col, weight_col, size_col="size"):
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += max(row[size_col] or 0, 0) * (
            row[weight_col] if weight_col else 1
        )
    return {value: total / totals.total() for value, total in totals.items() if total}


def test_all_marginals_match_targets(docs):
    rows = Mixture.fit(docs, F.col("size"), TARGETS, budget=0.3).draw(docs).collect()
    source_shares = {"web": 0.5, "books": 0.3, None: 0.2}
    topic_shares = dict.fromkeys(range(3), 1 / 3)
    expected = TARGETS | {"source": source_shares, "topic": topic_shares}
    for column, target in expected.items():
        assert compute_shares(rows, column, "rate") == pytest.approx(target, abs=1e-6)
        assert compute_shares(rows, column, "n_copies") == pytest.approx(
            target, abs=0.025
        )
    assert len(rows) == 20_003 and {row.n_copies for row in rows} == {0, 1}


def test_underrepresented_value_is_sampled_at_max_rate(docs):
    targets = {"source": {"web": 1, "spam": 1}}
    for max_rate in (1, 3):
        mixture = Mixture.fit(
            docs, F.col("size"), targets, budget=0.4, max_rate=max_rate
        )
        web, spam = (mixture.marginals["source"][value] for value in ("web", "spam"))
        total = sum(
            marginal.observed for marginal in mixture.marginals["source"].values()
        )
        assert spam.expected == pytest.approx(max_rate * spam.observed)
        assert web.expected + spam.expected == pytest.approx(0.4 * total)
    spam_df = docs.filter("source = 'spam'").withColumn("rate", F.lit("clash"))
    assert count_rows_by_value(mixture.sample(spam_df)) == count_rows_by_value(
        3 * spam_df.collect()
    )


def test_sample_depends_on_seed_but_not_partitioning(docs):
    mixture = Mixture.fit(docs, F.col("size"), TARGETS, budget=0.3)
    assert count_rows_by_value(mixture.sample(docs)) == count_rows_by_value(
        mixture.sample(docs.repartition(5))
    )
    assert count_rows_by_value(mixture.sample(docs)) != count_rows_by_value(
        mixture.sample(docs, seed=1)
    )


def test_marginals_report_conflicting_targets(spark):
    correlated_df = create_small_dataframe(
        spark, [(1, "web", "en", 0, 100), (2, "books", "de", 0, 100)], SCHEMA
    )
    targets = {"source": {"web": 9, "books": 1}, "lang": {"en": 1, "de": 1}}
    web = Mixture.fit(correlated_df, F.col("size"), targets, budget=0.5).marginals[
        "source"
    ]["web"]
    assert (web.target, web.expected) == pytest.approx((90, 50))


def test_sample_is_empty_without_tokens(spark, docs):
    assert (
        Mixture.fit(docs.limit(0), F.col("size"), TARGETS, 0.5).sample(docs).isEmpty()
    )
    assert Mixture.fit(docs, F.lit(0), TARGETS, 0.5).sample(docs).isEmpty()


def test_fit_raises_when_max_cells_is_exceeded(docs):
    with pytest.raises(ValueError, match="combinations"):
        Mixture.fit(docs, F.col("size"), TARGETS, 0.5, max_cells=5)


def test_frequent_keywords_determine_topic(spark):
    texts = [
        "volcanoes " * 9 + "gardening",
        "some more volcanoes " * 5,
        None,
        "no long word",
    ]
    first, second, *rest = (
        create_documents_df(spark, enumerate(texts)).select(keyword_topic(8)).collect()
    )
    assert first == second and rest == [(0,), (0,)]


def test_query_applies_temperature_to_every_attribute(spark, sample_dir):
    rows = raked_mixture(spark, sample_dir).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    assert sum(row.n_tokens * row.rate for row in rows) == pytest.approx(
        MIX_BUDGET * total_tokens
    )
    for column in MIX_TARGETS:
        weights = {
            value: share**0.5
            for value, share in compute_shares(rows, column, None, "n_tokens").items()
        }
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert compute_shares(rows, column, "rate", "n_tokens") == pytest.approx(
            expected, abs=0.005
        )
