"""Score texts with a bitwise context-mixing language model.

The design follows Mahoney, "Adaptive weighing of context models for lossless data compression"
(2005). Each bit of a text is predicted from several hashed contexts of preceding bytes, using
counts over the whole training corpus. A logistic mixer combines the predicted logits with a set of
weights selected by a gate, and an adaptive map then refines the mixed logit. The mixer and map are
trained online during scoring, with one gradient update every `STEP` bytes. Both are reset for each
text, so a score never depends on other rows or on the partitioning. ASCII letters are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rowferry.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_windows,
    flatten_bytes,
    pack_binary,
    portions,
    run_starts,
    unpack_binary,
)
from rowferry.llm.frames import text_or_empty, with_computed_columns

# Context length of each predictor, in bytes.
ORDERS = (1, 2, 3, 5)
STEP = 64
SLOT_BITS = 20

# Sentinel bytes that never occur in UTF-8: start padding and an end marker, which is also predicted.
_START, _END = b"\xfe" * 7, b"\xff"
_PRIOR_COUNT = 0.4
# Quantisation step for logits stored as int8.
_LOGIT_UNIT = 1 / 12
_MAX_LOGIT = 12
_MIXER_RATE = 0.004
_MAP_RATE = 0.002
# Initial mixer weights for when the longest context is unseen and seen, respectively.
_INITIAL_WEIGHTS = ((0.15, 0.25, 0.5, 0.0), (0.03, 0.07, 0.3, 0.65))
# Classes of the preceding byte used by the gate: whitespace, punctuation and digits, letters, other.
_BYTE_CLASSES = np.searchsorted([0x21, 0x41, 0x80], np.arange(256), "right")
_N_BYTE_CLASSES = 4

_METRIC_COLUMNS = ["bits", "bits_per_byte", "score"]
_PAGE_BITS = 16
_TEXT_BATCH_SIZE = 64
_WORK_BYTES = 16 * 1024


@dataclass(frozen=True)
class ContextMixer:
    """A model backed by a logit table with one slot per hashed context and one cell per next nibble.

    Each cell stores the logits of its four bits, each conditioned on the preceding bits.
    """

    logits: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, slot_bits: int = SLOT_BITS) -> ContextMixer:
        """Fit a table of 2^slot_bits 64-byte slots on every byte of `text`, treating null as empty."""
        if not _PAGE_BITS - 4 <= slot_bits <= 24:
            raise ValueError(f"slot_bits must be from {_PAGE_BITS - 4} to 24")
        count_contexts = partial(_count_contexts, slot_bits=slot_bits)
        pages = (
            docs.select(text_or_empty())
            .mapInArrow(count_contexts, "page int, cells binary, counts binary")
            .groupBy("page")
            .applyInArrow(_page_logits, "page int, logits binary")
            .toArrow()
        )
        logits = np.zeros((16 << slot_bits >> _PAGE_BITS, 1 << _PAGE_BITS), np.uint32)
        for page, cells in zip(*pages.columns):
            logits[page.as_py()] = np.frombuffer(cells.as_buffer(), np.uint32)
        return cls(logits.ravel())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `bits` (code length of the UTF-8 text and end marker), `bits_per_byte` and `score`.

        `score` is the text's log10 probability. The end marker counts as one byte, so null and
        empty texts also have finite metrics. An untrained model gives 8 bits per byte.
        """
        broadcast_logits = docs.sparkSession.sparkContext.broadcast(self.logits)

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
            for texts in batches:
                sizes = pc.binary_length(texts).to_numpy() + len(_END)
                longest_first = np.argsort(-sizes)
                bits = np.zeros(len(texts))
                for start in range(0, len(texts), _TEXT_BATCH_SIZE):
                    row_indices = longest_first[start : start + _TEXT_BATCH_SIZE]
                    bits[row_indices] = _code_lengths(
                        texts.take(row_indices), broadcast_logits.value
                    )
                scores = -bits * math.log10(2)
                yield pa.record_batch([bits, bits / sizes, scores], _METRIC_COLUMNS)

        schema = ", ".join(f"{name} double" for name in _METRIC_COLUMNS)
        return with_computed_columns(docs, text_or_empty(), score_batches, schema)


def _context_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return eight-byte windows whose high byte is the target, and each text's start offset."""
    padded = pc.binary_join_element_wise(
        _START, pc.ascii_lower(texts).cast(pa.binary()), _END, b""
    )
    data, offsets = flatten_bytes(padded)
    return sliding_uint64_windows(data)[: -len(_START)], offsets[:-1]


def _cell_indices(windows: np.ndarray, slot_bits: int) -> np.ndarray:
    """Return cell indices for both nibbles of each target byte, shaped (predictor, window, nibble)."""
    high_nibble = windows >> 60
    low_nibble = (windows >> 56) & 15
    shifts = np.array([64 - 8 * order for order in ORDERS], np.uint64)[:, None]
    contexts = ((((windows << 8) >> shifts) << 8) | shifts) * GOLDEN_RATIO_64
    contexts ^= contexts << 29
    cells = np.empty((*contexts.shape, 2), np.uint64)
    cells[..., 0] = (contexts >> (64 - slot_bits) << 4) | high_nibble
    cells[..., 1] = (
        (contexts + (high_nibble + 1) * GOLDEN_RATIO_64) >> (64 - slot_bits) << 4
    ) | low_nibble
    return cells.view(np.int64)


def _count_contexts(
    batches: Iterator[pa.RecordBatch], slot_bits: int
) -> Iterator[pa.RecordBatch]:
    """Count cell occurrences in a partition, emitting one row per page of cells."""
    counts = np.zeros(16 << slot_bits, np.uint32)
    for batch in batches:
        for row_slice in portions(batch[0], 64 * _WORK_BYTES):
            windows, _ = _context_windows(batch[0][row_slice])
            for start in range(0, len(windows), _WORK_BYTES):
                chunk = windows[start : start + _WORK_BYTES]
                cells = _cell_indices(chunk[chunk >> 56 != _START[0]], slot_bits)
                np.add.at(counts, cells.ravel(), np.uint32(1))
    cells = np.flatnonzero(counts)
    starts = run_starts(cells >> _PAGE_BITS)
    offsets = np.append(starts, len(cells))
    yield pa.record_batch(
        {
            "page": (cells[starts] >> _PAGE_BITS).astype(np.int32),
            "cells": pack_binary(cells.astype(np.uint16), offsets),
            "counts": pack_binary(counts[cells], offsets),
        }
    )


def _page_logits(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _PAGE_BITS)
    for batch in batches:
        cells = unpack_binary(batch["cells"], np.uint16)[0]
        partial_counts = unpack_binary(batch["counts"], np.uint32)[0]
        counts += np.bincount(cells, partial_counts, len(counts))
    logits = np.empty((len(counts), 4), np.int8)
    for bit, width in enumerate((8, 4, 2, 1)):
        log_counts = np.log(counts.reshape(-1, 2, width).sum(axis=2) + _PRIOR_COUNT)
        quantised = np.clip(
            np.rint((log_counts - log_counts[:, ::-1]) / _LOGIT_UNIT), -127, 127
        )
        logits[:, bit] = np.repeat(quantised.ravel(), width)
    yield pa.record_batch({"page": pa.array(key), "logits": [logits.tobytes()]})


def _code_lengths(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each text in a batch, which must be sorted longest first."""
    windows, starts = _context_windows(texts)
    sizes = pc.binary_length(texts).to_numpy() + len(_END)
    slot_bits = len(table).bit_length() - 5
    initial_weights = np.repeat(
        np.array(_INITIAL_WEIGHTS, np.float32).T, _N_BYTE_CLASSES, axis=1
    )
    # One weight per (predictor, text, gate, bit), and one gain per (text, logit magnitude).
    weights = np.tile(initial_weights[:, None, :, None], (1, len(texts), 1, 8))
    gains = np.ones(len(texts) * (_MAX_LOGIT + 1), np.float32)
    gain_offsets = np.arange(len(texts))[:, None, None] * (_MAX_LOGIT + 1)
    one_hot = np.eye(2 * _N_BYTE_CLASSES, dtype=np.float32)
    nats = np.zeros(len(texts))

    for start in range(0, sizes[0], STEP):
        n_active = np.count_nonzero(sizes > start)
        positions = np.arange(start, start + STEP)
        mask = (positions < sizes[:n_active, None]).astype(np.float32)[..., None]
        step_windows = windows[
            np.minimum(starts[:n_active, None] + positions, len(windows) - 1)
        ]
        quantised = (
            table.take(_cell_indices(step_windows.ravel(), slot_bits))
            .view(np.int8)
            .reshape(-1, n_active, STEP, 8)
        )
        # Each logit is for the observed bit value.
        logits = quantised * np.float32(_LOGIT_UNIT)
        byte_classes = _BYTE_CLASSES.take((step_windows >> 48).astype(np.uint8))
        gates = (
            one_hot.take(
                byte_classes + _N_BYTE_CLASSES * (quantised[-1, ..., 0] != 0), axis=0
            )
            * mask
        )

        mixed = (
            ((gates @ weights[:, :n_active]) * logits)
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT)
        )
        gain_indices = gain_offsets[:n_active] + np.abs(mixed).astype(np.intp)
        inverse_odds = np.exp(-mixed * gains.take(gain_indices))
        nats[:n_active] += (
            (np.log1p(inverse_odds) * mask).reshape(n_active, -1).sum(axis=1)
        )

        logits *= np.float32(_MIXER_RATE) / (1 + np.exp(mixed))
        weights[:, :n_active] += gates.transpose(0, 2, 1) @ logits
        gain_updates = np.float32(_MAP_RATE) * mixed * inverse_odds / (1 + inverse_odds)
        np.add.at(gains, gain_indices.ravel(), gain_updates.ravel())
        gains.clip(0.25, 4, out=gains)
    return nats / math.log(2)
