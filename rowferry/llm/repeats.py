"""Exact substring deduplication: remove passages that already appear in an earlier document.

A suffix array of the whole corpus would not fit in one task, so the corpus is partitioned into
groups of segments such that identical windows of `min_length` bytes are always in the same group:

1. A window's anchor (minimizer) is the minimum hash of its substrings, so identical windows share
   an anchor. A window whose anchor appears in no other text cannot be a duplicate and is skipped.
2. The remaining windows are assigned to groups by anchor. A rare anchor maps to one of the text
   chunks that contain it, so a long duplicate is shuffled as one segment. A common anchor gets its
   own group.
3. Identical segments are deduplicated. Oversized groups are split by longer anchors, and finally
   into single windows. A piece that recurs in its segment is shuffled once, with its start offsets.

Tasks then build the Burrows-Wheeler transform of a few groups at a time and use interval expansion
to find suffixes with a common prefix of `min_length` bytes. Hashes only determine the grouping: a
collision adds work but never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sha256_digests,
    sliding_uint64_windows,
    flatten_bytes,
    hash_strings,
    lengths_to_offsets,
    pack_binary,
    portions,
    run_starts,
    mix64,
    expand_ranges,
)
from rowferry.llm.bwt import build_lcp_array, build_suffix_array
from rowferry.llm.census import BLOCK_BYTES, BlockKeyCounts, map_with_global_counts
from rowferry.llm.frames import (
    left_join_results,
    digest,
    id_sort_key,
    temp_column_name,
    materialize,
    text_or_empty,
    with_computed_columns,
)
from rowferry.session import Workspace, get_task_count, workspace

MIN_LENGTH = 50
GROUP_BYTES = 2 * 1024**2

# Anchors with more occurrences than this are treated as common.
_RARE_ANCHOR_LENGTH = 256
# Number of windows per text chunk.
_CHUNK_LENGTH = 2048
# Bytes hashed or indexed at a time, sized so that the arrays stay in the CPU cache.
_WORK_BYTES = 64 * 1024
# Bytes of overlapping pieces copied and compared at a time when splitting segments.
_PIECE_BYTES = 256 * 1024

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"owner binary, first long, spans {_SPANS_TYPE}"
_SEGMENTS_SCHEMA = (
    "owner binary, segments array<struct<start: long, group: long, bytes: binary>>"
)
_PIECES_SCHEMA = (
    "owner binary, first long, starts array<long>, group long, bytes binary"
)


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every window of `min_length` bytes that also appears under a smaller `doc_id`.

    Adds `removed`, the merged removed spans as half-open (start, end) offsets into the UTF-8 text;
    `kept_bytes`, the remaining bytes; and `kept_text`, which also drops partially removed
    characters. Windows are matched against the original input and never cross documents. Each
    indexed group is capped at `group_bytes`, which bounds task memory without affecting the result.

    Null text is treated as empty. Duplicates within one text, or between rows with the same
    `doc_id`, are not removed. A null `doc_id` sorts last.
    """
    if min_length < 1 or group_bytes < 2 * min_length:
        raise ValueError("min_length must be positive and at most half of group_bytes")
    text = text_or_empty()
    with workspace(docs.sparkSession) as work:
        texts_df = docs.select(text.alias("text")).filter(
            F.octet_length("text") >= min_length
        )
        count_anchors = partial(_count_anchors, min_length=min_length)
        candidates_df = materialize(
            map_with_global_counts(
                texts_df, count_anchors, _SEGMENTS_SCHEMA, exact=False
            ),
            work,
        )
        first_ids_df = docs.groupBy(digest(text).alias("owner")).agg(
            F.min(id_sort_key()).alias("first")
        )
        first_ids_df = materialize(first_ids_df, work)
        segments = candidates_df.join(first_ids_df, "owner").select(
            "owner", "first", F.inline("segments")
        )
        segments = materialize(segments, work).withColumn("starts", F.array("start"))
        _, *next_anchor_lengths = _anchor_lengths(min_length)
        spans = _find_repeated_spans(
            segments, min_length, group_bytes, next_anchor_lengths, work
        )
        matches_df = materialize(
            first_ids_df.join(spans.drop("first"), "owner", "left")
        )

    match_col = temp_column_name()
    match = F.col(match_col)
    size = F.octet_length(text)
    matches_df = matches_df.select("owner", F.struct("first", "spans").alias(match_col))
    is_duplicate = (id_sort_key() > match["first"]) & (size >= min_length)
    spans = F.when(is_duplicate, _full_span(size)).otherwise(
        F.sort_array(match["spans"])
    )
    return with_computed_columns(
        left_join_results(docs, matches_df, {"owner": digest(text)}),
        F.struct(text.cast("binary").alias("bytes"), spans.alias("spans")),
        _remove_spans,
        f"removed {_SPANS_TYPE}, kept_bytes binary, kept_text string",
    ).drop(match_col)


def _find_repeated_spans(
    segments: DataFrame,
    min_length: int,
    group_bytes: int,
    next_anchor_lengths: Sequence[int],
    work: Workspace,
) -> DataFrame:
    """Return (owner, first, spans) with each owner's spans that occur in a document before `first`.

    Each input row holds the `bytes` found at every offset in `starts` within `owner`, which is a
    text or a longer segment. Identical segments share a group, so each joins to exactly one result.
    """
    n_partitions = get_task_count(segments.sparkSession)
    distinct_df = materialize(
        segments.groupBy("group", "bytes").agg(F.min("first").alias("first")), work
    )
    sizes_df = distinct_df.groupBy("group").agg(F.sum(F.length("bytes")).alias("size"))
    # Single windows share a group only on a hash collision, and cannot be split further.
    oversized_df = materialize(
        sizes_df.filter((F.col("size") > group_bytes) & bool(next_anchor_lengths)), work
    )
    segment_digest = digest(F.col("bytes")).alias("owner")
    matches_df = (
        distinct_df.join(oversized_df, "group", "left_anti")
        .repartition(n_partitions, "group")
        .sortWithinPartitions("group")
        .select("*", segment_digest)
        .mapInArrow(
            partial(_find_segment_matches, min_length=min_length), _MATCHES_SCHEMA
        )
    )
    if not oversized_df.isEmpty():
        anchor_length, *remaining_lengths = next_anchor_lengths
        split_segments = partial(
            _split_by_anchor, min_length=min_length, anchor_length=anchor_length
        )
        pieces_df = (
            distinct_df.join(oversized_df, "group", "left_semi")
            .select(segment_digest, "first", "bytes")
            .repartition(n_partitions, "owner")
            .mapInArrow(split_segments, _PIECES_SCHEMA)
        )
        submatches_df = _find_repeated_spans(
            materialize(pieces_df, work),
            min_length,
            group_bytes,
            remaining_lengths,
            work,
        )
        submatches_df = submatches_df.withColumn(
            "spans", F.sort_array("spans")
        ).mapInArrow(_merge_segment_spans, _MATCHES_SCHEMA)
        matches_df = matches_df.unionByName(submatches_df)

    matches_df = matches_df.toDF("segment", "earliest", "spans")
    occurrences_df = segments.select(
        "owner",
        "first",
        "starts",
        segment_digest.alias("segment"),
        F.length("bytes").alias("size"),
    )
    segment_spans = F.when(
        F.col("earliest") < F.col("first"), _full_span(F.col("size"))
    )
    segment_spans = segment_spans.otherwise(F.col("spans"))
    owner_spans = F.flatten(
        F.transform("starts", lambda start: _shift_spans(segment_spans, start))
    )
    return (
        occurrences_df.join(matches_df, "segment")
        .groupBy("owner", "first")
        .agg(F.flatten(F.collect_list(owner_spans)).alias("spans"))
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def _full_span(size: Column) -> Column:
    return F.array(_span(F.lit(0), size))


def _shift_spans(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda span: _span(span["start"] + by, span["end"] + by))


def _anchor_lengths(min_length: int) -> tuple[int, int, int]:
    """Return the initial anchor length (about half a window) and two to split oversized groups."""
    shortest = min_length * 9 // 16 or 1
    return shortest, (shortest + min_length) // 2, min_length


def _count_anchors(
    rows: pa.RecordBatch, _block: int, min_length: int
) -> BlockKeyCounts:
    """Count a block's anchors, then extract the segments whose anchors appear in other texts."""
    data, offsets = flatten_bytes(rows["text"])
    text_digests = sha256_digests(rows["text"])
    starts, ends, anchors = _anchor_runs(
        data, offsets, min_length, _anchor_lengths(min_length)[0]
    )
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    seeds = hash_strings(text_digests)
    chunk_hashes = mix64(
        seeds[row_ids]
        + ((starts - offsets[row_ids]) // _CHUNK_LENGTH).astype(np.uint64)
    )

    def extract_segments(counts: np.ndarray, chunk_ids: np.ndarray) -> pa.Table:
        runs = np.flatnonzero(counts > 1)
        runs = runs[np.argsort(anchors[runs], kind="stable")]
        counts_in_text = np.diff(
            run_starts(anchors[runs], row_ids[runs]), append=len(runs)
        )
        runs = np.sort(runs[counts[runs] > np.repeat(counts_in_text, counts_in_text)])

        group_keys = np.where(
            counts[runs] <= _RARE_ANCHOR_LENGTH, chunk_ids[runs], anchors[runs]
        ).view(np.int64)
        first_runs = run_starts(group_keys, row_ids[runs], runs - np.arange(len(runs)))
        segment_starts = starts[runs[first_runs]]
        segment_rows = row_ids[runs[first_runs]]
        sizes = (
            np.maximum.reduceat(ends[runs], first_runs)
            - segment_starts
            + min_length
            - 1
        )
        contents = pack_binary(
            data[expand_ranges(segment_starts, sizes)], lengths_to_offsets(sizes)
        )
        segments = pa.StructArray.from_arrays(
            [segment_starts - offsets[segment_rows], group_keys[first_runs], contents],
            ["start", "group", "bytes"],
        )
        segments_per_text = np.bincount(segment_rows, minlength=len(text_digests))
        columns = {
            "owner": text_digests,
            "segments": to_list_array(segments, segments_per_text),
        }
        return pa.table(columns).filter(segments_per_text > 0)

    return BlockKeyCounts(
        anchors,
        extract_segments,
        marks=(chunk_hashes >> np.uint64(32)).astype(np.uint32),
    )


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (start, end, anchor) for each run of consecutive same-anchor windows within a text."""
    n_windows = len(data) - min_length + 1
    # Each even-indexed bound and the next one delimit the valid window starts of one text.
    bounds = np.column_stack([offsets[:-1], offsets[1:] - min_length + 1]).ravel()
    starts, anchors, prev_hash = [], [], np.uint64(0)
    for chunk_start in range(0, n_windows, _WORK_BYTES):
        chunk = data[chunk_start : chunk_start + _WORK_BYTES + min_length - 1]
        min_hashes = _window_min_hashes(chunk, min_length, anchor_length)
        # Continue runs across chunks; otherwise they would depend on the text's buffer offset.
        is_run_start = np.append(
            min_hashes[0] != prev_hash, min_hashes[1:] != min_hashes[:-1]
        )
        prev_hash = min_hashes[-1]
        is_run_start[
            bounds[
                slice(
                    *np.searchsorted(
                        bounds, [chunk_start, chunk_start + len(min_hashes)]
                    )
                )
            ]
            - chunk_start
        ] = True
        positions = np.flatnonzero(is_run_start)
        starts.append(chunk_start + positions)
        anchors.append(min_hashes[positions])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    is_valid = np.searchsorted(bounds, starts, "right") % 2 == 1
    return (
        starts[is_valid],
        np.append(starts[1:], n_windows)[is_valid],
        mix64(anchors[is_valid]),
    )


def _window_min_hashes(
    data: np.ndarray, min_length: int, anchor_length: int
) -> np.ndarray:
    """Return each window's minimum hash over its substrings of `anchor_length` bytes."""
    n_substrings = len(data) - anchor_length + 1
    partial_hashes = mix64(
        sliding_uint64_windows(data) << np.uint64(8 * max(8 - anchor_length, 0))
    )
    hashes = np.zeros(n_substrings, np.uint64)
    for start in [*range(0, anchor_length - 8, 8), max(anchor_length - 8, 0)]:
        hashes ^= partial_hashes[start : start + n_substrings]
        hashes *= GOLDEN_RATIO_64
    width = 1
    target_width = min_length - anchor_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _split_by_anchor(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Split segments into pieces whose windows share an anchor, which becomes the group key."""
    for batch in batches:
        for rows in portions(batch["bytes"], _WORK_BYTES):
            data, offsets = flatten_bytes(batch["bytes"][rows])
            starts, ends, anchors = _anchor_runs(
                data, offsets, min_length, anchor_length
            )
            if anchor_length == min_length:
                # A run of one repeated byte still has a single anchor and can be arbitrarily long.
                starts, anchors = expand_ranges(starts, ends - starts), np.repeat(
                    anchors, ends - starts
                )
                ends = starts + 1
            sizes = ends - starts + min_length - 1
            split_points = run_starts(lengths_to_offsets(sizes)[:-1] // _PIECE_BYTES)[
                1:
            ]
            for part in zip(
                *(np.split(values, split_points) for values in (starts, sizes, anchors))
            ):
                yield _deduplicate_pieces(batch[rows], *part)


def _deduplicate_pieces(
    segments: pa.RecordBatch, starts: np.ndarray, sizes: np.ndarray, anchors: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct piece per segment. `starts` indexes the concatenated segments."""
    data, offsets = flatten_bytes(segments["bytes"])
    row_ids = np.searchsorted(offsets, starts, "right") - 1
    contents = pack_binary(
        data[expand_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )
    content_ids = contents.dictionary_encode().indices.to_numpy()
    order = np.lexsort([content_ids, row_ids])
    group_starts = run_starts(row_ids[order], content_ids[order])
    piece_starts = to_list_array(
        (starts - offsets[row_ids])[order], np.diff(group_starts, append=len(order))
    )
    unique_indices = order[group_starts]
    return (
        segments.select(["owner", "first"])
        .take(row_ids[unique_indices])
        .append_column("starts", piece_starts)
        .append_column("group", pa.array(anchors[unique_indices].view(np.int64)))
        .append_column("bytes", contents.take(unique_indices))
    )


def _find_segment_matches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Find each segment's spans that also occur in a segment with an earlier `first` document."""
    for batch in _rebatch_by_group(batches):
        data, offsets = flatten_bytes(batch["bytes"])
        byte_ranks = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
        # Terminate each segment with a zero sentinel; windows that include it are ignored.
        symbols = np.insert(byte_ranks[data], offsets[1:], 0)
        sizes = np.diff(offsets) + 1
        suffix_array = build_suffix_array(symbols, min_length)
        interval_starts = np.flatnonzero(
            build_lcp_array(symbols[suffix_array - 1], min_length) < min_length
        )

        doc_keys = np.repeat(batch["first"].to_numpy(), sizes)[suffix_array]
        min_doc_keys = np.minimum.reduceat(doc_keys, interval_starts)
        is_duplicate = np.zeros(len(symbols), bool)
        is_duplicate[suffix_array] = doc_keys > np.repeat(
            min_doc_keys, np.diff(interval_starts, append=len(symbols))
        )
        bounds = lengths_to_offsets(sizes)
        is_duplicate[bounds[1:, None] - np.arange(1, min_length + 1)] = False

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        row_ids = np.searchsorted(bounds, starts, "right") - 1
        spans = _span_lists(starts, ends + min_length - 1, row_ids, bounds)
        yield batch.select(["owner", "first"]).append_column("spans", spans)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by group into small batches without splitting any group."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        group_starts = run_starts(batch["group"].to_numpy())
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[
            group_starts
        ]
        split_points = group_starts[run_starts(byte_offsets // _WORK_BYTES)]
        yield from (
            batch[start:end] for start, end in zip(split_points, split_points[1:])
        )
        remainder = [batch[split_points[-1] :]]
    yield from remainder


def _merge_segment_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each segment's sorted spans before they are joined to all of its occurrences."""
    for batch in batches:
        # No binary value is longer than this stride, so rows cannot overlap.
        offsets = np.arange(len(batch) + 1) * 2**31
        spans = _span_lists(*_merge_intervals(batch["spans"], offsets), offsets)
        yield batch.select(["owner", "first"]).append_column("spans", spans)


def _remove_spans(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans and remove them from the text."""
    for batch in batches:
        for rows in portions(batch.field("bytes"), BLOCK_BYTES):
            texts, spans = batch[rows].flatten()
            data, offsets = flatten_bytes(texts)
            starts, ends, row_ids = _merge_intervals(spans, offsets)

            kept_starts, kept_ends = np.append(offsets[:-1], ends), np.append(
                offsets[1:], starts
            )
            kept_parts = [
                data[start:end].tobytes()
                for start, end in zip(np.sort(kept_starts), np.sort(kept_ends))
            ]
            bounds = lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)) + 1)
            parts_by_text = [
                kept_parts[start:end] for start, end in zip(bounds, bounds[1:])
            ]
            decoded_texts = [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in parts_by_text
            ]
            yield pa.record_batch(
                {
                    "removed": _span_lists(starts, ends, row_ids, offsets),
                    "kept_bytes": pa.array(map(b"".join, parts_by_text), pa.binary()),
                    "kept_text": pa.array(decoded_texts, pa.string()),
                }
            )


def _merge_intervals(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's sorted spans into (start, end, row), positioned in the concatenated rows."""
    row_ids = spans.value_parent_indices().to_numpy()
    starts, ends = (
        offsets[row_ids] + field.to_numpy() for field in spans.flatten().flatten()
    )
    running_max_end = np.maximum.accumulate(ends)
    first_spans = run_starts(row_ids, np.cumsum(starts > np.roll(running_max_end, 1)))
    return (
        starts[first_spans],
        np.maximum.reduceat(ends, first_spans),
        row_ids[first_spans],
    )


def _span_lists(
    starts: np.ndarray, ends: np.ndarray, row_ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert spans over concatenated rows into one list per row, with row-relative offsets."""
    relative_bounds = [starts - offsets[row_ids], ends - offsets[row_ids]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    return to_list_array(spans, np.bincount(row_ids, minlength=len(offsets) - 1))
