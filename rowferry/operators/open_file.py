"""Find file boundaries in Arrow batches of timestamps and sizes, the only sequential rolling step.

Size and age reset with each new file, so every boundary depends on the previous one, which a
window function cannot express. The boundary search is vectorised, so Python loops per file and
batch rather than per row. Record payloads stay in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (max size in bytes, max age in microseconds, max idle time in microseconds)
RollingLimits = tuple[int, int, int]

CELL_RESULT_SCHEMA = pa.schema(
    {
        "lane": pa.string(),
        "cell": pa.int64(),
        "starts": pa.list_(pa.int64()),
        "opened": pa.bool_(),
        "guessed": pa.bool_(),
    }
)


class OpenFileState:
    """Size and timestamps of the open file in one lane (a time-ordered sequence of records)."""

    def __init__(self, lane: str, limits: RollingLimits):
        self.lane = lane
        self.max_bytes, self.max_age, self.max_idle = limits
        self.opened_at = self.last_at = 0
        # Start above the size limit so that the lane's first record opens a new file.
        self.n_bytes = self.max_bytes + 1

    def add(self, timestamps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Add records and return the indices of those that start a new file."""
        offsets = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        gap_indices = np.flatnonzero(
            np.diff(timestamps, prepend=self.last_at) > self.max_idle
        )
        gap_indices = np.append(gap_indices, len(timestamps))
        file_starts = []
        start = -1
        file_offset = -self.n_bytes
        while True:
            start = min(
                np.searchsorted(offsets, file_offset + self.max_bytes, side="right"),
                np.searchsorted(timestamps, self.opened_at + self.max_age),
                gap_indices[np.searchsorted(gap_indices, start, side="right")],
            )
            if start == len(timestamps):
                break
            file_starts.append(start)
            file_offset, self.opened_at = int(offsets[start]), int(timestamps[start])
        self.n_bytes, self.last_at = int(offsets[-1]) - file_offset, int(timestamps[-1])
        return np.array(file_starts, dtype=np.int64)

    def try_add_whole(self, last_at: int, n_bytes: int) -> bool:
        """Add records by total size and last timestamp, or return False if the file might roll."""
        within_limits = (
            self.n_bytes + n_bytes <= self.max_bytes
            and last_at - self.opened_at < self.max_age
            and last_at - self.last_at <= self.max_idle
        )
        if within_limits:
            self.n_bytes, self.last_at = self.n_bytes + n_bytes, last_at
        return within_limits


def walk_cells(
    limits: RollingLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find file boundaries in each cell (a block of consecutive records) from its summary row.

    A cell that may contain a boundary is flagged `opened` and needs per-record timestamps and
    sizes. If those are missing, they are linearly interpolated and the cell is flagged `guessed`.
    """
    state = None
    for batch in batches:
        results = []
        summaries = batch.drop_columns(["times", "sizes"]).to_pylist()
        for cell, timestamps, sizes in zip(summaries, batch["times"], batch["sizes"]):
            if state is None or state.lane != cell["lane"]:
                state = OpenFileState(cell["lane"], limits)
            cell.update(starts=[], opened=False, guessed=False)
            if not state.try_add_whole(cell["last_at"], cell["n_bytes"]):
                if timestamps.is_valid:
                    file_starts = state.add(
                        timestamps.values.to_numpy(), sizes.values.to_numpy()
                    )
                else:
                    file_starts = state.add(*_interpolate_cell_records(cell))
                cell.update(
                    starts=file_starts, opened=True, guessed=not timestamps.is_valid
                )
            results.append(cell)
        yield pa.RecordBatch.from_pylist(results, CELL_RESULT_SCHEMA)


def _interpolate_cell_records(cell: dict) -> tuple[np.ndarray, np.ndarray]:
    elapsed = np.linspace(
        0, cell["last_at"] - cell["first_at"], cell["n_rows"], dtype=np.int64
    )
    offsets = np.linspace(0, cell["n_bytes"], cell["n_rows"] + 1, dtype=np.int64)
    return cell["first_at"] + elapsed, np.diff(offsets)
