"""Compute corpus-wide counts for each text's keys (words, n-grams, anchors).

One row per occurrence would make the shuffle many times larger than the corpus, and a hot key
would overload one task. Instead, texts are hash-partitioned into blocks of a few megabytes. Each
block pre-aggregates its keys and sends one packed request row per key bucket. Each bucket sums the
blocks' counts and responds in the same key order.

There are as many buckets as blocks. If millions of blocks all wrote to every bucket, a row would
hold a single key and a hot key's bucket would receive a row from every block. Counts are therefore
routed through enough relay levels to keep fan-in and fan-out within `FAN_OUT`, with partial
aggregation at each relay.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import pack_binary, run_starts, unpack_binary
from rowferry.session import get_task_count

BLOCK_BYTES = 4 * 1024**2
# One hop supports 64 GiB of text, and two support 1 PiB.
FAN_OUT = 2**14
NO_MARK = np.uint32(2**32 - 1)

_ROW_BYTES = 32
_HALF = np.uint64(32)
_REQUEST_SCHEMA = "place int, asker int, keys binary, counts binary, marks binary"
_RESPONSE_SCHEMA = "place int, asker int, counts binary, marks binary"


class BlockKeyCounts(NamedTuple):
    """A block's key occurrences and the callback to run once global counts are available."""

    # Uniformly distributed unsigned 64-bit hashes.
    keys: np.ndarray
    # Receives the global count and minimum mark of each occurrence's key.
    finish: Callable[[np.ndarray, np.ndarray], pa.Table]
    # Each occurrence's contribution to its key's count.
    counts: np.ndarray | int = 1
    # An unsigned 32-bit value per occurrence, aggregated to the minimum per key.
    marks: np.ndarray | int = 0


def map_with_global_counts(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch, int], BlockKeyCounts],
    schema: str,
    *,
    exact: bool,
    distinct: bool = True,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the output of `extract_keys(block_rows, block_id).finish` for every block.

    `rows` must have a non-null `text` column. Rows are assigned to blocks by hashing all columns.
    If `distinct`, rows are deduplicated before the shuffle. `extract_keys` runs twice per block,
    and its keys, counts and marks must not depend on row order.

    Unless `exact`, only 32 bits of a key are sent to its bucket. About one key in 5,000 then
    collides with another, at any corpus size, so a count may be too high but never too low.

    A task holds about `block_bytes` of text, or the keys for that much text in at most `fan_out`
    rows. Neither setting affects exact counts.
    """
    if block_bytes < 1 or fan_out < 2:
        raise ValueError("block_bytes must be positive and fan_out at least 2")
    n_bytes = rows.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(get_task_count(rows.sparkSession), math.ceil(n_bytes / block_bytes))
    topology = _ShuffleTopology.among(n_blocks, fan_out, exact)

    def aggregate_block(block: pa.Table) -> tuple[BlockKeyCounts, _KeyTotals]:
        block_rows = block["rows"].combine_chunks().flatten()
        key_counts = extract_keys(
            pa.RecordBatch.from_struct_array(block_rows), block["block"][0].as_py()
        )
        return key_counts, _aggregate_by_key(
            topology.as_counted(key_counts.keys), key_counts.counts, key_counts.marks
        )

    def build_requests(block: pa.Table) -> pa.Table:
        return topology.questions(aggregate_block(block)[1], block["block"][0].as_py())

    def finish_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        key_counts, local_totals = aggregate_block(block)
        return key_counts.finish(*local_totals.answered(responses).by_occurrence())

    block_id = (
        F.pmod(F.xxhash64(*rows.columns), F.lit(topology.n_places))
        .cast("int")
        .alias("block")
    )
    collect = F.collect_set if distinct else F.collect_list
    blocks = rows.groupBy(block_id).agg(collect(F.struct(*rows.columns)).alias("rows"))
    responses = topology.answers(
        blocks.groupBy("block").applyInArrow(build_requests, _REQUEST_SCHEMA)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(finish_block, schema)
    )


class _KeyTotals(NamedTuple):
    """Sorted distinct keys, their counts and minimum marks, and each occurrence's key index."""

    keys: np.ndarray
    counts: np.ndarray
    marks: np.ndarray
    index: np.ndarray

    def answered(self, responses: pa.Table) -> _KeyTotals:
        """Return a copy with the global counts and marks from `responses`."""
        responses = responses.sort_by("place")
        marks = unpack_binary(responses["marks"], np.uint32)[0] ^ self.marks
        return self._replace(
            counts=unpack_binary(responses["counts"], np.int64)[0], marks=marks
        )

    def by_occurrence(self) -> tuple[np.ndarray, np.ndarray]:
        return self.counts[self.index], self.marks[self.index]


class _ShuffleTopology(NamedTuple):
    """Multi-hop routing from every block to every bucket.

    Blocks, relays and buckets are nodes whose ids (`place`) have `n_hops` digits in base `radix`.
    Each hop replaces one digit of a key's current node id with the corresponding digit of its
    bucket id, most significant first.
    """

    radix: int
    n_hops: int
    exact: bool

    @classmethod
    def among(cls, n_blocks: int, fan_out: int, exact: bool) -> _ShuffleTopology:
        n_hops = 1
        while fan_out**n_hops < n_blocks:
            n_hops += 1
        return cls(min(fan_out, math.ceil(n_blocks ** (1 / n_hops))), n_hops, exact)

    @property
    def n_places(self) -> int:
        return self.radix**self.n_hops

    def as_counted(self, keys: np.ndarray) -> np.ndarray:
        """Return keys unchanged if exact; otherwise replace their high 32 bits with the bucket id."""
        return (
            keys
            if self.exact
            else (self._buckets(keys) << _HALF) | keys.astype(np.uint32)
        )

    def questions(self, totals: _KeyTotals, sender_id: int, hop: int = 0) -> pa.Table:
        """Pack a node's totals into one request row per next-hop destination."""
        stride = self.radix ** (self.n_hops - 1 - hop)
        prefixes = (
            self._buckets(totals.keys) if self.exact else totals.keys >> _HALF
        ) // np.uint64(stride)
        starts = run_starts(prefixes)
        offsets = np.append(starts, len(prefixes))
        digit_delta = (
            prefixes[starts].astype(np.int32) % self.radix
            - sender_id // stride % self.radix
        )
        key_type, count_type = self._sent_as(hop)
        return pa.table(
            {
                "place": (sender_id + digit_delta * stride).astype(np.int32),
                "asker": np.full(len(starts), sender_id, np.int32),
                "keys": pack_binary(totals.keys.astype(key_type), offsets),
                "counts": pack_binary(totals.counts.astype(count_type), offsets),
                "marks": pack_binary(totals.marks, offsets),
            }
        )

    def answers(self, requests_df: DataFrame, hop: int = 0) -> DataFrame:
        """Return one response row per request, with global totals in the request's key order."""
        key_type, count_type = self._sent_as(hop)

        def aggregate_requests(requests: pa.Table) -> _KeyTotals:
            dtypes = {"keys": key_type, "counts": count_type, "marks": np.uint32}
            return _aggregate_by_key(
                *(
                    unpack_binary(requests[name], dtype)[0]
                    for name, dtype in dtypes.items()
                )
            )

        def respond(requests: pa.Table) -> pa.Table:
            return _build_responses(requests, aggregate_requests(requests))

        def forward_requests(requests: pa.Table) -> pa.Table:
            return self.questions(
                aggregate_requests(requests), requests["place"][0].as_py(), hop + 1
            )

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_responses(
                requests, aggregate_requests(requests).answered(responses)
            )

        by_node = requests_df.groupBy("place")
        if hop == self.n_hops - 1:
            return by_node.applyInArrow(respond, _RESPONSE_SCHEMA)
        responses_df = self.answers(
            by_node.applyInArrow(forward_requests, _REQUEST_SCHEMA), hop + 1
        )
        return by_node.cogroup(responses_df.groupBy("asker")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> _HALF) * np.uint64(self.n_places)) >> _HALF

    def _sent_as(self, hop: int) -> tuple[type, type]:
        """Return a hop's key and count dtypes. Relays need full keys; their sums may exceed 32 bits."""
        needs_full_key = self.exact or hop < self.n_hops - 1
        return np.uint64 if needs_full_key else np.uint32, (
            np.int64 if hop else np.uint32
        )


def _build_responses(requests: pa.Table, totals: _KeyTotals) -> pa.Table:
    counts, marks = totals.by_occurrence()
    request_marks, offsets = unpack_binary(requests["marks"], np.uint32)
    # XOR-encode each mark against the requester's, so most transmitted values are zero.
    return (
        requests.select(["place", "asker"])
        .append_column("counts", pack_binary(counts, offsets))
        .append_column("marks", pack_binary(marks ^ request_marks, offsets))
    )


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray | int, marks: np.ndarray | int
) -> _KeyTotals:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    min_marks = np.full(len(unique_keys), NO_MARK)
    np.add.at(totals, inverse, np.asarray(counts, np.int64))
    np.minimum.at(min_marks, inverse, np.asarray(marks, np.uint32))
    return _KeyTotals(unique_keys, totals, min_marks, inverse)
