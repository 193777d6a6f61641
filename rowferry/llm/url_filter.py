"""Allow or block URLs using a curated rule list and association rules mined from labelled URLs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.frames import ascii_lower, left_join_results, digest, let, materialize
from rowferry.session import Workspace, get_task_count, workspace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_QUERY = r"://[^?#]*\??([^#]*)"
_LABEL_PREFIX = "verdict:"


def url_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), ASCII lower-cased, or ''."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct alphabetic host, path and query tokens, like `host:www` and `path:en`."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), _QUERY, 1)

    def tokenize(component: str, text: Column) -> Column:
        words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    token_arrays = (
        tokenize("host", url_host(url)),
        tokenize("path", url_path(url)),
        tokenize("query", query),
    )
    return F.array_distinct(F.concat(*token_arrays))


def apply_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule` and its `verdict`.

    `rules` has columns (host, path, verdict) and may be of any size. A rule matches its host and
    all subdomains if its path is a prefix of the URL's; a null path is treated as empty. The
    longest rule takes precedence, then the longer host, then block over allow. `rule`, such as
    `example.com/en/`, is null if nothing matches.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host_suffixes = let(
        F.split(url_host(url), r"\."),
        lambda labels: F.transform(
            labels,
            lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."),
        ),
    )
    urls_df = pages.select(url.alias("url")).distinct()
    urls_df = urls_df.select(
        "url", url_path(url).alias("whole"), F.explode(host_suffixes).alias("host")
    )
    path = F.coalesce("path", F.lit(""))
    rules = rules.select(
        ascii_lower(F.col("host")).alias("host"), path.alias("path"), "verdict"
    )
    matched_df = urls_df.join(rules.dropna(), "host").filter(
        F.startswith("whole", "path")
    )
    rule = F.concat("host", "path")
    priority = F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    best_match_df = matched_df.groupBy("url").agg(F.max(priority).alias("best"))
    parsed_df = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    return left_join_results(
        parsed_df,
        best_match_df.select("url", "best.rule", "best.verdict"),
        {"url": url},
    )


@dataclass(frozen=True)
class AssociationRules:
    """Mined rules as (tokens, verdict, confidence, support, key); `key` is the rarest token."""

    rules: DataFrame

    @classmethod
    def mine(
        cls,
        labelled_urls: DataFrame,
        min_support: float = 0.01,
        min_confidence: float = 0.95,
        max_length: int = 3,
        long_url: int = 12,
    ) -> AssociationRules:
        """Use FP-growth to mine the sets of `url` tokens that predict the `verdict`.

        A rule has up to `max_length` tokens. At least `min_support` of the distinct labelled URLs
        must have both its tokens and its verdict, and at least `min_confidence` of the URLs with
        its tokens must have its verdict. A rule is pruned if a subset of its tokens is at least as
        confident. Rows containing nulls are ignored, and duplicates count once.

        FP-growth generates itemsets of every length, which is too many for a URL with more than
        `long_url` frequent tokens. The short itemsets of those URLs are enumerated directly and
        added to the FP-growth counts, so this setting does not affect the result.
        """
        url = F.col("url")
        label = F.concat(F.lit(_LABEL_PREFIX), "verdict").alias("label")
        examples_df = labelled_urls.select(url, label).dropna().distinct()
        examples_df = examples_df.select(digest(url), "label", url_tokens(url))
        with workspace(labelled_urls.sparkSession) as ws:
            examples_df = materialize(examples_df.toDF("id", "label", "tokens"), ws)
            n_examples = examples_df.count()
            min_count = max(1, math.ceil(min_support * n_examples))
            exploded_df = examples_df.withColumn("token", F.explode("tokens"))
            token_counts_df = exploded_df.groupBy("token").agg(
                F.count("*").alias("n_urls")
            )
            token_counts_df = materialize(
                token_counts_df.filter(F.col("n_urls") >= min_count), ws
            )
            frequent_tokens = F.sort_array(F.collect_list("token")).alias("tokens")
            baskets_df = (
                exploded_df.join(token_counts_df, "token")
                .groupBy("id", "label")
                .agg(frequent_tokens)
                .drop("id")
            )
            itemsets_df = _mine_frequent_itemsets(
                materialize(baskets_df, ws), min_count, max_length, long_url, ws
            )
            rules_df = materialize(
                _generate_confident_rules(materialize(itemsets_df, ws), min_confidence),
                ws,
            )
            rules_df = _prune_redundant_rules(rules_df).withColumn(
                "support", F.col("freq") / n_examples
            )
            rule_tokens_df = rules_df.withColumn("token", F.explode("tokens")).join(
                token_counts_df, "token"
            )
            rarest_token = F.min(F.struct("n_urls", "token"))["token"].alias("key")
            indexed_df = rule_tokens_df.groupBy(
                "tokens", "verdict", "confidence", "support"
            ).agg(rarest_token)
            return cls(materialize(indexed_df))

    def match(self, pages: DataFrame) -> DataFrame:
        """Add `mined`: the (tokens, verdict, confidence) of the best matching rule for each `url`.

        Rules rank by confidence, then support, then block over allow; null if nothing matches.
        The join key is each rule's rarest token, so a URL is compared with only a few rules.
        """
        url = F.col("url")
        urls_df = pages.select(url).distinct().withColumn("all", url_tokens(url))
        matched_df = (
            urls_df.withColumn("key", F.explode("all"))
            .join(self.rules, "key")
            .filter(F.size(F.array_except("tokens", "all")) == 0)
        )
        best_rule = F.max(F.struct("confidence", "support", "verdict", "tokens"))
        best_match_df = matched_df.groupBy("url").agg(best_rule.alias("best"))
        mined_rule = F.struct("best.tokens", "best.verdict", "best.confidence").alias(
            "mined"
        )
        return left_join_results(
            pages, best_match_df.select("url", mined_rule), {"url": url}
        )


def filter_urls(
    pages: DataFrame, mined_rules: AssociationRules, default: str = ALLOW
) -> DataFrame:
    """Fill null verdicts left by `apply_url_rules` from `mined_rules`, or else with `default`."""
    verdict = F.coalesce("verdict", "mined.verdict", F.lit(default))
    return mined_rules.match(pages).withColumn("verdict", verdict)


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_length: int, long_url: int, ws: Workspace
) -> DataFrame:
    """Return (tokens, label, freq) for the frequent itemsets, both with and without a label.

    An itemset that meets the minimum support overall also meets it in the short baskets or in the
    long ones. FP-growth can therefore keep the same support threshold however many baskets are
    long, and only itemsets frequent in the long baskets alone are recounted in the short ones.
    """
    is_long = F.size("tokens") > long_url
    short_df = baskets.filter(~is_long)
    long_df = baskets.filter(is_long)
    n_short, n_long = baskets.agg(F.count_if(~is_long), F.count_if(is_long)).first()
    short_min_count = max(1, min_count * n_short // max(n_short + n_long, 1))
    counts_df = _run_fp_growth(
        short_df, min((short_min_count - 0.5) / max(n_short, 1), 1), max_length
    )
    if n_long:
        short_counts_df = materialize(counts_df, ws)
        long_counts_df = materialize(
            _sum_frequencies(_enumerate_itemsets(long_df, max_length)), ws
        )
        candidates_df = long_counts_df.filter(
            F.col("freq") > min_count - short_min_count
        ).join(short_counts_df, "set", "left_anti")
        recounted_df = _enumerate_itemsets(short_df, max_length).join(
            materialize(candidates_df, ws), "set", "left_semi"
        )
        counts_df = _sum_frequencies(
            short_counts_df.union(long_counts_df).union(recounted_df)
        )
    return counts_df.filter(F.col("freq") >= min_count).select("set.*", "freq")


def _run_fp_growth(
    baskets: DataFrame, min_support: float, max_length: int
) -> DataFrame:
    """Return (set, freq) for the frequent itemsets found by FP-growth."""
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=get_task_count(baskets.sparkSession)
    )
    items_df = baskets.select(F.array_append("tokens", F.col("label")).alias("items"))
    itemsets_df = fp_growth.fit(items_df).freqItemsets.select(
        F.sort_array(
            F.filter("items", lambda item: ~item.startswith(_LABEL_PREFIX))
        ).alias("tokens"),
        F.get(F.filter("items", lambda item: item.startswith(_LABEL_PREFIX)), 0).alias(
            "label"
        ),
        "freq",
    )
    return _to_itemsets(itemsets_df, max_length)


def _enumerate_itemsets(baskets: DataFrame, max_length: int) -> DataFrame:
    """Return (set, freq) for every itemset of up to `max_length` tokens in each distinct basket."""
    basket_counts_df = baskets.groupBy("tokens", "label").agg(
        F.count("*").alias("freq")
    )
    itemsets_df = basket_counts_df.selectExpr(
        "tokens AS rest", "slice(tokens, 1, 0) AS tokens", "label", "freq"
    )
    for _ in range(max_length):
        # Extend each itemset with one of the remaining tokens, or terminate it with null.
        exploded_df = itemsets_df.select(
            "*", F.expr("posexplode(array_append(rest, NULL)) AS (at, token)")
        )
        remaining = F.slice("rest", F.col("at") + 2, F.size("rest"))
        tokens = F.array_compact(F.array_append("tokens", F.col("token")))
        itemsets_df = exploded_df.select(
            remaining.alias("rest"), tokens.alias("tokens"), "label", "freq"
        )
    itemsets_df = itemsets_df.selectExpr(
        "tokens", "explode(array(label, NULL)) AS label", "freq"
    )
    return _to_itemsets(itemsets_df, max_length)


def _to_itemsets(combinations: DataFrame, max_length: int) -> DataFrame:
    filtered_df = combinations.filter(F.size("tokens").between(1, max_length))
    return filtered_df.select(F.struct("tokens", "label").alias("set"), "freq")


def _sum_frequencies(counts: DataFrame) -> DataFrame:
    return counts.groupBy("set").agg(F.sum("freq").alias("freq"))


def _generate_confident_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    totals_df = itemsets.filter("label IS NULL").select(
        "tokens", F.col("freq").alias("total")
    )
    verdict = F.substr("label", F.lit(len(_LABEL_PREFIX) + 1))
    rules_df = itemsets.dropna().join(totals_df, "tokens")
    rules_df = rules_df.withColumns(
        {"verdict": verdict, "confidence": F.expr("freq / total")}
    )
    return rules_df.filter(F.col("confidence") >= min_confidence)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Keep rules more confident than every same-verdict rule on a proper subset of their tokens."""

    def select_subset(mask: Column) -> Column:
        return F.filter("tokens", lambda _, i: F.getbit(mask, i) == 1)

    masks = F.sequence(F.lit(0), F.expr("shiftleft(1, size(tokens)) - 2"))
    subsets = F.transform(masks, select_subset)
    subrules_df = rules.select("tokens", "verdict", "confidence").toDF(
        "part", "verdict", "rival"
    )
    joined_df = rules.withColumn("part", F.explode(subsets)).join(
        subrules_df, ["part", "verdict"]
    )
    redundant_df = joined_df.filter("rival >= confidence").select("tokens", "verdict")
    return rules.join(redundant_df, ["tokens", "verdict"], "left_anti")
