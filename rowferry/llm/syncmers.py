"""Fingerprint texts by their closed syncmers, with built-in functions only.

A k-mer (k consecutive bytes of the UTF-8 text) is a closed syncmer when, of all its substrings of
s bytes, the first or the last has the least hash (Edgar, "Syncmers are more sensitive than
minimizers for selecting conserved k-mers in biological sequences", 2021). That depends on nothing
outside the k-mer, so a passage has the same anchors wherever it stands. About 2 in k - s + 1
k-mers are chosen, and texts that share 2k - s - 1 bytes always share an anchor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.frames import let

K = 24
S = 8


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """The text's closed syncmers in order, each a struct of its byte `position` and its `hash`.

    A tie for the least hash counts for the edge. A text too short to have a syncmer is its own
    single anchor; a null or empty text has none.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and less than k")

    def of_bytes(data: Column) -> Column:
        def hash_at(position: Column, length: Column | int) -> Column:
            return F.xxhash64(F.substring(data, position + 1, length))

        def anchor(position: Column, length: Column | int) -> Column:
            return F.struct(
                position.alias("position"), hash_at(position, length).alias("hash")
            )

        inner = F.transform(
            F.sequence(F.lit(0), F.length(data) - s), lambda at: hash_at(at, s)
        )
        chosen = let(inner, lambda hashes: _closed_syncmer_starts(hashes, k - s))
        found = F.when(
            F.length(data) >= k, F.transform(chosen, lambda at: anchor(at, k))
        )
        whole = F.filter(
            F.array(anchor(F.lit(0), F.length(data))), lambda _: F.length(data) > 0
        )
        return let(found, lambda some: F.when(F.size(some) > 0, some).otherwise(whole))

    return let(F.coalesce(text, F.lit("")).cast("binary"), of_bytes)


def fingerprint(text: Column, k: int = K, s: int = S) -> Column:
    """The sorted set of the upper 32 bits of the anchors' hashes. Equal texts have equal sets."""
    halves = F.transform(
        anchors(text, k, s)["hash"], lambda full: F.shiftrightunsigned(full, 32)
    )
    return F.sort_array(F.array_distinct(halves))


def fingerprint_to_hex(prints: Column) -> Column:
    """A fingerprint as hexadecimal numbers with one space between them."""
    return F.array_join(F.transform(prints, lambda value: F.hex(value)), " ")


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two fingerprints, from 0 to 1. Two empty ones are alike."""
    total = F.size(first) + F.size(second)
    return let(
        F.size(F.array_intersect(first, second)),
        lambda shared: F.coalesce(F.try_divide(shared, total - shared), F.lit(1.0)),
    )


def align(docs: DataFrame, pairs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Where the texts of the given (doc_id, other_id) pairs run alike.

    Returns a row for each pair and `shift`, the distance from an anchor of the first text to the
    same anchor's first place in the other, with `n_anchors` and their `first_position` and
    `last_position` in the first text. A pair without a common anchor, or with a null or unknown id,
    has no row. Repeated pairs and rows count once; texts with the same id count as one document.
    """
    found = docs.select("doc_id", F.inline(anchors(F.col("text"), k, s))).distinct()
    others = found.groupBy(F.col("doc_id").alias("other_id"), "hash").agg(
        F.min("position").alias("there")
    )
    asked = pairs.select("doc_id", "other_id").distinct()
    return (
        asked.join(found, "doc_id")
        .join(others, ["other_id", "hash"])
        .groupBy(
            "doc_id", "other_id", (F.col("there") - F.col("position")).alias("shift")
        )
        .agg(
            F.count("*").alias("n_anchors"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )


def _closed_syncmer_starts(hashes: Column, last: int) -> Column:
    """The starts of the runs of `last` + 1 hashes whose least is their first or their last.

    Every run holds a whole one of some fixed blocks. Most runs are ruled out by that block's least
    hash, so that few have all their hashes compared.
    """
    bits = ((last + 1) // 2).bit_length() - 1
    final = F.size(hashes) - 1 - last

    def least(start: Column, steps: range) -> Column:
        found = [hashes[start + step] for step in steps]
        return F.least(*found) if len(found) > 1 else found[0]

    def closed(lows: Column) -> Column:
        def is_closed(start: Column) -> Column:
            edge = F.least(hashes[start], hashes[start + last])
            may_be = edge <= lows[F.shiftright(start, bits)]
            return may_be & (edge <= least(start, range(1, last + 1)))

        return F.filter(F.sequence(F.lit(0), final), is_closed)

    next_block = range(1 << bits, 2 << bits)
    block_starts = F.sequence(F.lit(0), final, F.lit(1 << bits))
    return let(
        F.transform(block_starts, lambda start: least(start, next_block)), closed
    )
