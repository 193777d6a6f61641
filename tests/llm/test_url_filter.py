"""Tests for the URL allow/block list and association rules mined from labelled URLs."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from rowferry.llm import queries
from rowferry.llm.url_filter import AssociationRules, apply_url_rules, filter_urls
from rowferry.session import create_small_dataframe
from tests.support import assert_matches_sql, count_rows_by_value

RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URL_SCHEMA = "url string, verdict string"


def labelled_urls():
    """Generate synthetic URLs, blocking `ads` paths and hosts with both `free` and `bets`."""
    rng, rows = random.Random(0), []
    for i in range(600):
        first = rng.choice(["free", "news", "shop"])
        second = rng.choice(["bets", "books"])
        path = rng.choice(["ads", "en", "de", "fr", "es"])
        is_blocked = (
            (first, second) == ("free", "bets") or path == "ads" or rng.random() < 0.02
        )
        url = f"http://{'www.' * (i % 7 == 0)}{first}-{second}.test/{path}/{i}"
        rows.append((url, "block" if is_blocked else "allow"))
    return rows


def brute_force(rows, min_support, min_confidence):
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in rows:
        *hosts, path = re.findall("[a-z]+", url)[1:]
        tokens = sorted([*(f"host:{host}" for host in hosts), f"path:{path}"])
        for itemset in (
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ):
            itemset_counts[itemset] += 1
            rule_counts[itemset, verdict] += 1
    confidences = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_support * len(rows)
    }
    for (tokens, verdict), confidence in confidences.items():
        subsets = (
            subset
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
        if confidence >= min_confidence and all(
            confidences[subset, verdict] < confidence for subset in subsets
        ):
            yield tokens, verdict, confidence, rule_counts[tokens, verdict] / len(rows)


@pytest.fixture(scope="module")
def mined(spark):
    rows = labelled_urls()
    edge_case_rows = [
        (None, "block"),
        ("http://unlabelled.test/", None),
        *[rows[0]] * 300,
    ]
    return AssociationRules.mine(
        create_small_dataframe(spark, rows + edge_case_rows, LABELLED_URL_SCHEMA),
        0.04,
        0.9,
        long_url=4,
    )


def test_longest_matching_rule_takes_precedence(spark):
    www = "www.example.com"
    cases = [
        ("https://WWW.Example.COM/en/1?x#y", www, "/en/1", f"{www}/en/", "allow"),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/x", "notexample.com", "/en/x", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?q=/en/", "example.com", "", None, None),
        ("x://net/es/a\nb://c", "net", "/es/a\nb://c", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ] * 2
    pages_df = create_small_dataframe(
        spark, [(url, 1, 2) for url, *_ in cases], "url string, host int, best int"
    )
    result = apply_url_rules(
        pages_df,
        create_small_dataframe(
            spark, [*queries.URL_LIST, (None, None, None)], RULES_SCHEMA
        ),
    )
    assert count_rows_by_value(
        result.select("url", "host", "path", "rule", "verdict")
    ) == count_rows_by_value(cases)


def test_mined_rules_match_brute_force(mined):
    actual = [
        (tuple(r.tokens), r.verdict, r.confidence, r.support)
        for r in mined.rules.collect()
    ]
    assert count_rows_by_value(actual) == count_rows_by_value(
        brute_force(labelled_urls(), 0.04, 0.9)
    )


def test_mined_rules_apply_only_to_unlisted_urls(spark, mined):
    cases = [
        ("http://bets.for.free.org/", None, "block"),
        ("http://other.org/" + "long/" * 5000 + "ads", None, "block"),
        ("http://other.org/ads", "allow", "allow"),
        ("http://free.org/bets", None, "allow"),
        (None, None, "allow"),
    ]
    urls_df = create_small_dataframe(
        spark, cases, f"{LABELLED_URL_SCHEMA}, expected string"
    )
    classified_rows = filter_urls(urls_df, mined).collect()
    assert [row.verdict == row.expected for row in classified_rows] == [True] * len(
        cases
    )


def test_mining_scales_to_many_cooccurring_tokens(spark):
    long_path = "/".join(
        first + second for first in "abcdefgh" for second in "abcdefgh"
    )
    rows = [(f"http://x.test/{long_path}/{n}", "block") for n in range(20)]
    rows += [("http://y.test/", "allow")]
    labelled_df = create_small_dataframe(spark, rows, LABELLED_URL_SCHEMA)
    matched_df = AssociationRules.mine(labelled_df).match(labelled_df)
    assert all(row.mined.verdict == row.verdict for row in matched_df.collect())


def test_long_urls_do_not_lower_min_support_or_drop_rules(spark, monkeypatch):
    # Synthetic URLs: `bets` reaches the minimum support only if its few short URLs are counted too.
    host_specs = [
        ("www.x.bets", "block", 18),
        ("bets", "block", 3),
        ("bets", "allow", 1),
    ]
    host_specs += [("www.x.news", "allow", 82), ("news", "allow", 96)]
    hosts = [
        (host, verdict) for host, verdict, count in host_specs for _ in range(count)
    ]
    rows = [
        (f"http://{host}.test/en/{n}", verdict)
        for n, (host, verdict) in enumerate(hosts)
    ]
    min_supports = []

    def fp_growth_spy(**options):
        min_supports.append(options["minSupport"])
        return FPGrowth(**options)

    monkeypatch.setattr("rowferry.llm.url_filter.FPGrowth", fp_growth_spy)
    rules_df = AssociationRules.mine(
        create_small_dataframe(spark, rows, LABELLED_URL_SCHEMA), 0.1, 0.9, long_url=3
    ).rules
    actual = [
        (tuple(r.tokens), r.verdict, r.confidence, r.support)
        for r in rules_df.collect()
    ]
    assert (("host:bets",), "block", 21 / 22, 21 / 200) in actual
    assert count_rows_by_value(actual) == count_rows_by_value(
        brute_force(rows, 0.1, 0.9)
    )
    assert min_supports == [pytest.approx(0.1, abs=0.01)]


def test_empty_table_returns_no_rows(spark, tmp_path):
    pages_df = create_small_dataframe(spark, [], "page_id long, url string")
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.url_verdicts(spark, str(tmp_path)).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    list_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    list_verdicts_df = result.select("page_id", "host", "path", "rule", list_verdict)
    assert_matches_sql(list_verdicts_df, queries.LISTED_URLS_SQL, sample_dir)
    assert {row.verdict for row in result.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
