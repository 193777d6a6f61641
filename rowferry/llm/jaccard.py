"""Link documents by the Jaccard similarity of their word n-gram sets, using prefix filtering.

The filters are those of Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection" (2008). With every set sorted by ascending n-gram frequency, two sufficiently similar
sets must share an n-gram in their prefixes, so only prefixes are joined. The length, positional
and suffix filters then prune most candidate pairs, and each remaining pair is verified once. None
of the filters introduces false negatives.

Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `n` words yields one
n-gram; a null or blank text yields none and is never linked. N-grams are compared by 56-bit
hashes. Identical texts are deduplicated before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    to_list_array,
    sha256_digests,
    hash_strings,
    lengths_to_offsets,
    run_starts,
    mix64,
    split_words,
    expand_ranges,
)
from rowferry.llm.census import BlockKeyCounts, map_with_global_counts
from rowferry.llm.components import connected_components
from rowferry.llm.frames import (
    left_join_results,
    digest,
    temp_column_name,
    materialize,
    text_or_empty,
)
from rowferry.session import Workspace, create_small_dataframe, workspace

SHINGLE_SIZE = 5
THRESHOLD = 0.8
TILE_SIZE = 1024

_HASH_BITS = 56
_SUFFIX_PARTS = 64
# Leader passes continue while each leaves at most this fraction of the unresolved hot-key postings.
_PROGRESS_RATIO = 0.9


def link_components(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Add `n_shingles`, the size of the n-gram set, and `component_id`.

    Two documents are linked when their Jaccard similarity is at least `threshold`. `component_id`
    is the smallest `doc_id` in the document's connected component. Cost is roughly linear in the
    size of a near-duplicate cluster, because pairs that are already connected are never generated.
    Texts sharing an n-gram are joined in tiles of about `tile`, which does not affect the result.

    Rows are matched on text alone, regardless of id. Null `doc_id`s are ignored when labeling a
    component, so `component_id` is null only if every member's `doc_id` is null.
    """
    group_col = temp_column_name()
    return _with_component_ids(docs, group_col, n, threshold, tile).drop(group_col)


def drop_near_duplicates(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Keep the first row of each `link_components` component, ordered by `doc_id`, then text."""
    group_col = temp_column_name()
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    min_id_rows = _with_component_ids(rows, group_col, n, threshold, tile).filter(
        "doc_id <=> component_id"
    )
    window = Window.partitionBy(group_col, "doc_id").orderBy("row.text")
    return (
        min_id_rows.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return (doc_id, other_id, similarity) for each link between distinct texts, smaller id first.

    Exact duplicates are represented by their smallest `doc_id`. The output is quadratic in the size
    of a near-duplicate cluster; `link_components` finds the clusters without listing every pair.
    """
    with workspace(docs.sparkSession) as work:
        join = _PrefixJoin(docs, n, threshold, tile, work)
        ids = join.texts.select("node", "doc_id")
        pairs = (
            join.links().join(ids, "node").join(ids.toDF("other", "other_id"), "other")
        )
        pair_ids = F.array_sort(F.array("doc_id", "other_id"))
        return materialize(
            pairs.select(
                pair_ids[0].alias("doc_id"), pair_ids[1].alias("other_id"), "similarity"
            )
        )


def count_links(
    docs: DataFrame,
    n: int = SHINGLE_SIZE,
    threshold: float = THRESHOLD,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Add `n_links`, the number of other rows linked to each row, including exact duplicates.

    Like `similar_pairs`, this verifies every link between distinct texts.
    """
    with workspace(docs.sparkSession) as work:
        join = _PrefixJoin(docs, n, threshold, tile, work)
        symmetric_links = join.links().selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbors = symmetric_links.join(
            join.texts.selectExpr("node AS other", "n_copies"), "other"
        )
        neighbor_counts = neighbors.groupBy("node").agg(
            F.sum("n_copies").alias("n_others")
        )
        n_links = "if(size > 0, n_copies - 1, 0) + coalesce(n_others, 0) AS n_links"
        counts = materialize(
            join.texts.join(neighbor_counts, "node", "left").selectExpr(
                "digest", n_links
            )
        )
    return left_join_results(docs, counts, {"digest": digest(text_or_empty())})


def _with_component_ids(
    docs: DataFrame, group_col: str, n: int, threshold: float, tile: int
) -> DataFrame:
    with workspace(docs.sparkSession) as work:
        join = _PrefixJoin(docs, n, threshold, tile, work)
        texts = join.texts.join(join.components(), "node", "left").select(
            "digest",
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "node").alias(group_col),
        )
        min_ids = texts.groupBy(group_col).agg(F.min("doc_id").alias("component_id"))
        components = materialize(
            left_join_results(
                texts.drop("doc_id"), min_ids, {group_col: F.col(group_col)}
            )
        )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    joined = left_join_results(docs, components, {"digest": digest(text_or_empty())})
    return joined.withColumn("component_id", component_id)


class _PrefixJoin:
    """Prefix-filtered similarity self-join, with one graph node per distinct text.

    A posting records that `gram` is at `position` in `node`'s sorted set of `size` n-grams.
    """

    def __init__(
        self, docs: DataFrame, n: int, threshold: float, tile: int, work: Workspace
    ):
        if n < 1 or tile < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n and tile must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile, self._work = tile, work
        self._no_pairs = create_small_dataframe(
            docs.sparkSession, [], "node long, root long"
        )

        text = text_or_empty()
        count_fn = partial(_count_ngrams, n=n, threshold=self._threshold)
        schema = "digest binary, size long, grams array<long>"
        ngram_sets = map_with_global_counts(
            docs.select(text.alias("text")), count_fn, schema, exact=False
        )
        text_stats = docs.groupBy(digest(text).alias("digest")).agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        )
        nodes = ngram_sets.join(text_stats, "digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
        self.texts = materialize(nodes, work)

    def links(self) -> DataFrame:
        """Return (node, other, similarity) for every link."""
        return self._verify(
            self._pairs_apart(self._unsettled(self._postings(), self._no_pairs))
        )

    def components(self) -> DataFrame:
        """Return (node, root) for each node connected to a node with a smaller id.

        Each text is first compared with one leader, which connects most of a cluster. The final
        pass checks every remaining cross-component candidate pair, so the result is exact.
        """
        roots = self._no_pairs
        checked_pairs = self._no_pairs.toDF("node", "other")
        n_hot = math.inf
        postings = self._unsettled(self._postings(), roots)
        is_final_pass = False
        while not postings.isEmpty():
            pairs = (
                self._pairs_apart(postings)
                if is_final_pass
                else self._pairs_with_leaders(postings)
            )
            pairs = materialize(
                pairs.join(checked_pairs, ["node", "other"], "left_anti"), self._work
            )
            links = materialize(self._verify(pairs), self._work)
            roots = connected_components(
                links.select("node", "other").union(roots), self._work
            )
            if is_final_pass:
                break
            checked_pairs = checked_pairs.union(pairs.select("node", "other"))
            postings = self._unsettled(postings, roots)
            hot_postings = postings.filter(
                F.col("outside") & (F.col("n_outside") > self._tile)
            )
            prev_n_hot, n_hot = n_hot, hot_postings.count()
            is_final_pass = not 0 < n_hot <= _PROGRESS_RATIO * prev_n_hot
        return roots

    def _postings(self) -> DataFrame:
        """Build postings for prefix n-grams shared with other texts, each with its predecessor."""
        size = F.col("size")
        n_unshared = F.col("size") - F.size("grams")
        numerator, denominator = self._threshold.as_integer_ratio()
        prefix_length = (
            F.expr(f"size * {denominator - numerator} div {denominator} + 1")
            - n_unshared
        )
        prefixes = self.texts.filter(F.size("grams") > 0).select(
            "node",
            size,
            n_unshared.alias("skipped"),
            F.slice("grams", 1, prefix_length).alias("prefix"),
        )
        return prefixes.select("*", F.posexplode("prefix").alias("at", "gram")).select(
            "gram",
            "node",
            "size",
            (F.col("skipped") + F.col("at")).alias("position"),
            F.get("prefix", F.col("at") - 1).alias("previous"),
        )

    def _unsettled(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Keep postings whose n-gram spans several components; flag those outside the largest."""
        postings = postings.select("gram", "node", "size", "position", "previous")
        root = F.coalesce("root", "node")
        postings = postings.join(roots, "node", "left").withColumn("root", root)
        component_counts = postings.groupBy("gram", "root").count()
        gram_stats = component_counts.groupBy("gram").agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.sum("count").alias("n_texts"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
        gram_stats = materialize(gram_stats.filter(F.col("n_outside") > 0), self._work)
        flagged = postings.join(gram_stats, "gram").withColumn(
            "outside", F.expr("root != largest")
        )
        return materialize(flagged.drop("largest"), self._work)

    def _pairs_apart(self, postings: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs.

        One side is always outside the n-gram's largest component, which avoids self-joining it.
        """
        n_tiles = F.ceil(F.col("n_texts") / self._tile)
        posting = _posting()
        all_tiles = F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("tile")
        replicated = postings.filter("outside").select(
            "gram", posting.alias("a"), all_tiles
        )
        tile_id = F.pmod(F.xxhash64("node"), n_tiles).alias("tile")
        salted = postings.select("gram", posting.alias("b"), tile_id, "outside")
        a, b = F.col("a"), F.col("b")
        is_canonical = ~F.col("outside") | (a["node"] < b["node"])
        # Postings with the same preceding n-gram were already paired on that n-gram.
        is_new_pair = F.coalesce(a["previous"] != b["previous"], F.lit(True))
        candidates = replicated.join(salted, ["gram", "tile"]).filter(
            is_canonical & is_new_pair & self._may_link()
        )
        return _distinct_pairs(candidates)

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return (node, other, similarity) for the candidate pairs that meet the threshold."""
        ngram_sets = self.texts.filter(F.size("grams") > 0).select(
            "node", "size", "grams"
        )
        other_sets = ngram_sets.toDF("other", "other_size", "other_grams")
        joined = pairs.join(ngram_sets, "node").join(other_sets, "other")
        verify_fn = partial(_verify, threshold=self._threshold)
        return joined.mapInArrow(verify_fn, "node long, other long, similarity double")

    def _pairs_with_leaders(self, postings: DataFrame) -> DataFrame:
        """Pair each text with at most one candidate: the leader of one of its n-grams.

        An n-gram's leader is the text with the fewest rarer n-grams, so it is closest to the
        cluster's shared content. Once a largest component has formed, leaders come from outside it.
        """
        is_eligible = F.col("outside") | (F.col("n_outside") == F.col("n_texts") - 1)
        leaders = (
            postings.filter(is_eligible)
            .groupBy("gram")
            .agg(F.min(_posting()).alias("a"))
        )
        members = postings.select("gram", "n_texts", _posting().alias("b"))
        candidates = left_join_results(
            members, leaders, {"gram": F.col("gram")}
        ).filter(self._may_link())
        best = candidates.groupBy("b.node").agg(
            F.max(F.struct("n_texts", "a", "b")).alias("best")
        )
        return _distinct_pairs(best.select("best.*"))

    def _may_link(self) -> Column:
        """Build length and positional filters for postings `a` and `b` of the first shared n-gram."""
        a, b = F.col("a"), F.col("b")
        numerator, denominator = self._threshold.as_integer_ratio()
        length_filter = denominator * F.least(
            a["size"], b["size"]
        ) >= numerator * F.greatest(a["size"], b["size"])
        max_overlap = F.least(a["size"] - a["position"], b["size"] - b["position"])
        positional_filter = (numerator + denominator) * max_overlap >= numerator * (
            a["size"] + b["size"]
        )
        return (a["root"] != b["root"]) & length_filter & positional_filter


def _posting() -> Column:
    return F.struct("position", "node", "size", "previous", "root")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    node_cols = "a.node", "b.node"
    return candidates.select(
        F.least(*node_cols).alias("node"), F.greatest(*node_cols).alias("other")
    ).distinct()


def _count_ngrams(
    rows: pa.RecordBatch, _block: int, n: int, threshold: Fraction
) -> BlockKeyCounts:
    """Count each n-gram's document frequency, then sort each text's set by that frequency.

    An n-gram unique to one text sorts first and cannot match, so it only contributes to the set
    size. If a text's entire prefix is unique, all of its n-grams are dropped.
    """
    grams, row_idx = _distinct_ngram_hashes(rows["text"], n)

    def build_sorted_sets(counts: np.ndarray, _marks: np.ndarray) -> pa.Table:
        sizes = np.bincount(row_idx, minlength=len(rows))
        n_shared = np.bincount(row_idx[counts > 1], minlength=len(rows))
        n_shared[n_shared * threshold.denominator < sizes * threshold.numerator] = 0
        keep_mask = (counts > 1) & (n_shared > 0)[row_idx]
        # Pack the log frequency into the high bits so that rare n-grams sort first.
        log_counts = np.minimum(3 * np.log2(counts[keep_mask]), 127).astype(np.int64)
        sort_keys = (log_counts << _HASH_BITS) | (
            grams[keep_mask] >> np.uint64(64 - _HASH_BITS)
        ).view(np.int64)
        _sort_segments(sort_keys, n_shared)
        ngram_sets = to_list_array(sort_keys, n_shared)
        return pa.table(
            {"digest": sha256_digests(rows["text"]), "size": sizes, "grams": ngram_sets}
        )

    return BlockKeyCounts(grams, build_sorted_sets)


def _distinct_ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct n-grams, and the row index of each hash."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.bincount(words.row, minlength=len(texts))
    # Zero-pad each text so that one with fewer than n words still yields an n-gram.
    offsets = lengths_to_offsets(n_words + n)
    hashes = np.zeros(offsets[-1] + n, np.uint64)
    hashes[expand_ranges(offsets[:-1], n_words)] = hash_strings(words.distinct)[
        words.index
    ]
    grams = np.zeros(offsets[-1], np.uint64)
    for shift in range(n):
        grams = mix64(grams + hashes[shift : shift + len(grams)])
    n_grams = np.maximum(n_words - n + 1, n_words > 0)
    grams = grams[expand_ranges(offsets[:-1], n_grams)]
    row_idx = np.repeat(np.arange(len(texts)), n_grams)
    _sort_segments(grams, n_grams)
    distinct_idx = run_starts(grams, row_idx)
    return grams[distinct_idx], row_idx[distinct_idx]


def _sort_segments(values: np.ndarray, lengths: np.ndarray) -> None:
    for segment in np.split(values, np.cumsum(lengths)):
        segment.sort()


def _verify(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        total_size = batch["size"].to_numpy() + batch["other_size"].to_numpy()
        min_overlap = -(-total_size * numerator // (numerator + denominator))
        overlaps = np.zeros(len(batch), np.int64)
        for i, pair in enumerate(zip(batch["grams"], batch["other_grams"])):
            left, right = (grams.values.to_numpy() for grams in pair)
            if _suffix_overlap_bound(left, right) >= min_overlap[i]:
                overlaps[i] = len(np.intersect1d(left, right, assume_unique=True))
        similarity = pa.array(overlaps / (total_size - overlaps))
        links = batch.select(["node", "other"]).append_column("similarity", similarity)
        yield links.filter(overlaps >= min_overlap)


def _suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Upper-bound the overlap: split both sets at the same pivots and sum the smaller part sizes."""
    left_bounds = np.arange(_SUFFIX_PARTS + 1) * len(left) // _SUFFIX_PARTS
    right_bounds = np.append(right.searchsorted(left[left_bounds[:-1]]), len(right))
    return np.minimum(np.diff(left_bounds), np.diff(right_bounds)).sum()
