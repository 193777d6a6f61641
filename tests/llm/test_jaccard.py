"""Test the n-gram similarity join and connected components against a brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rowferry.llm import queries
from rowferry.llm.components import connected_components
from rowferry.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    link_components,
    similar_pairs,
)
from rowferry.session import create_small_dataframe, workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, count_rows_by_value


def shingles(text, n):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def find_similar_pairs(rows, n=5, threshold=Fraction(4, 5)):
    shingle_sets = [shingles(text, n) for _, text in rows]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            yield i, j, overlap / len(left | right)


def find_connected_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for i, j, *_ in edges:
        merged = components[i] | components[j]
        for node in merged:
            components[node] = merged
    return components


def brute_force(rows, n=5, threshold=Fraction(4, 5)):
    for (doc_id, text), component in zip(
        rows,
        find_connected_components(len(rows), find_similar_pairs(rows, n, threshold)),
    ):
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingles(text, n)), min(ids, default=None)


def mixed_rows():
    base_text = generate_text(1, 150)
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "a b c",
        generate_text(2, 20_000),
        generate_text(2, 19_000),
    ]
    texts += [replace_random_words(base_text, seed, seed % 6) for seed in range(60)]
    # A chain of sliding-window near-duplicates, then sets exactly at and just below the threshold.
    texts += [
        " ".join(generate_text(3, 400).split()[8 * step : 8 * step + 100])
        for step in range(25)
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    return rows + [
        rows[30],
        (rows[31][0], generate_text(4, 30)),
        (None, base_text),
        (None, generate_text(5, 30)),
    ]


def test_components_handle_near_duplicates_chains_and_edge_cases(spark):
    docs_df = create_documents_df(
        spark, mixed_rows(), clashing=["digest", "component_id"]
    )
    components_df = link_components(docs_df)
    expected = brute_force(mixed_rows())
    assert count_rows_by_value(
        components_df.select("doc_id", "n_shingles", "component_id")
    ) == count_rows_by_value(expected)
    assert components_df.select("digest").distinct().collect() == [(7,)]


def test_frequent_ngrams_with_small_tiles_match_brute_force(spark):
    rng = random.Random(1)
    word_sets = (
        rng.sample("abcdefghijklmnopqr", rng.randint(3, 9)) for _ in range(250)
    )
    rows = list(enumerate(map(" ".join, word_sets)))
    components_df = link_components(
        create_documents_df(spark, rows), n=1, threshold=0.7, tile=8
    )
    expected = brute_force(rows, 1, Fraction(7, 10))
    assert count_rows_by_value(
        components_df.select("doc_id", "n_shingles", "component_id")
    ) == count_rows_by_value(expected)


def test_finds_each_similar_pair_once(spark):
    texts = {
        replace_random_words(generate_text(seed % 3, 60), seed, seed % 9)
        for seed in range(120)
    }
    rows = list(enumerate(sorted(texts)))
    pairs_df = similar_pairs(
        create_documents_df(spark, rows), n=3, threshold=0.6, tile=16
    )
    assert count_rows_by_value(pairs_df) == count_rows_by_value(
        find_similar_pairs(rows, 3, Fraction(3, 5))
    )


def test_link_counts_include_exact_duplicates(spark):
    rows = mixed_rows()
    degrees = Counter(node for edge in find_similar_pairs(rows) for node in edge[:2])
    counts_df = count_links(create_documents_df(spark, rows)).select(
        "doc_id", "n_links"
    )
    assert count_rows_by_value(counts_df) == count_rows_by_value(
        (doc_id, degrees[index]) for index, (doc_id, _) in enumerate(rows)
    )


def test_deduplication_keeps_one_document_per_component(spark):
    base_text = generate_text(1, 200)
    rows = [
        (3, base_text),
        (3, base_text),
        (4, replace_random_words(base_text, 1, 1)),
        (5, generate_text(2, 9)),
        (6, None),
        (7, None),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("row", F.lit(1))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 5, 6, 7]
    )


def test_finds_components_across_partitions(spark, session_setting):
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(2).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199)), (70, 70)]
    with workspace(spark) as temp_workspace:
        edges_df = create_small_dataframe(spark, edges, "a long, b long").repartition(8)
        actual = count_rows_by_value(connected_components(edges_df, temp_workspace))
    roots = map(min, find_connected_components(200, edges))
    assert actual == count_rows_by_value(
        (node, root) for node, root in enumerate(roots) if node != root
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        link_components(create_documents_df(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.jaccard_components(spark, sample_dir)
    assert_matches_sql(result_df, queries.LINKED_DOCUMENTS_SQL, sample_dir)
