"""A ranged export that commits incrementally and can resume from a checkpoint within a range."""

from __future__ import annotations

import itertools
import math
import time
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial
from threading import Lock

from pyspark.sql import Column
from pyspark.sql.types import StructType

from rowferry.columns import SERIES
from rowferry.functions.clock import run_folder
from rowferry.functions.text import column
from rowferry.jobs.ranged import RangeRun, get_or_create_plan, estimate_records_per_file
from rowferry.operators.counters import (
    RECORDS_PROCESSED,
    RecordConverter,
    record_counter,
)
from rowferry.operators.encoding import LineMapping
from rowferry.operators.rolling import DEFAULT_MAX_BYTES
from rowferry.plans.ranges import DEFAULT_SPLITS
from rowferry.session import run_concurrently
from rowferry.sinks.export import DEFAULT_COMMIT_INTERVAL, Export
from rowferry.sources.tables import Table

DEFAULT_MAX_SCANS = 4

# Progress is tracked by dividing each range, from its min key to its max key, into this many units.
_PROGRESS_UNITS = 4096
_MAX_GROWTH = 16


def export_in_steps(
    table: Table,
    export: Export,
    key: str,
    *,
    commit_interval: timedelta = DEFAULT_COMMIT_INTERVAL,
    max_scans: int = DEFAULT_MAX_SCANS,
    splits: int = DEFAULT_SPLITS,
    bounds: tuple[int, int] | None = None,
    columns: Sequence[str] = (),
    schema: StructType | None = None,
    bad: Column | None = None,
    mapping: LineMapping | None = None,
    run_time: datetime | None = None,
    max_bytes: int = DEFAULT_MAX_BYTES,
    ranges_at_once: int | None = None,
) -> RangeRun:
    """Like `export_by_ranges`, but read and commit each range in steps, in ascending key order.

    The first step is small. Later steps are sized from the previous step's duration to target
    `commit_interval`. Each commit checkpoints progress along with its files, so a restart reads
    only the remaining keys. A key never spans steps, and a range with multiple keys takes at least
    two commits.

    Database ranges advance independently, while the ranges of a file-based table advance together.
    A file-based table is rescanned on every step, so it is limited to `max_scans` steps, even if
    they exceed `commit_interval`.
    """
    if max_scans < 2:
        raise ValueError(f"steps need at least two scans, not {max_scans}")
    job = {
        "commits": "in steps",
        "columns": list(columns),
        "schema": schema and schema.toDDL(),
    }
    plan = get_or_create_plan(
        table, export, key, splits=splits, bounds=bounds, job=job, run_time=run_time
    )
    saved_bounds = export.pin(
        "extremes", {}, partial(table.extremes_by_range, plan.key, plan.ranges)
    )
    split_bounds = {int(split): min_max for split, min_max in saved_bounds.items()}
    run_no = export.begin_run()
    commits = export.commits()
    checkpoints = {
        split: commit.facts["reached"]
        for commit in commits
        for split in commit.facts["splits"]
    }
    pending_splits = [
        split
        for split in sorted(split_bounds)
        if checkpoints.get(split, 0) < _PROGRESS_UNITS
    ]
    if not pending_splits:
        return RangeRun(run_no, plan, [], 0)

    converter = RecordConverter(plan.key, columns, schema, bad, mapping)
    commit_numbers = itertools.count(commits[-1].number + 1 if commits else 0)
    commit_lock = Lock()
    stage = partial(
        export.stage,
        folder=run_folder(plan.run_time),
        metrics=record_counter(),
        max_records=estimate_records_per_file(table, max_bytes, columns),
    )

    def export_step(split_ids: list[int], start: int, end: int) -> int:
        spans = [
            (
                _next_unread_key(*split_bounds[n], start),
                _next_unread_key(*split_bounds[n], end),
            )
            for n in split_ids
        ]
        df = table.scan_spans(plan.key, [span for span in spans if span[0] < span[1]])
        labelled_df = df.withColumn(SERIES, plan.ranges.split_id(column(plan.key)))
        with stage(converter.apply(labelled_df)) as staged, commit_lock:
            metadata = {"run_no": run_no, "splits": split_ids, "reached": end}
            export.commit(next(commit_numbers), staged.files, staged.metrics | metadata)
        return staged.metrics[RECORDS_PROCESSED]

    def export_splits(split_ids: list[int]) -> int:
        min_step_size = (
            1 if table.seeks_ranges else math.ceil(_PROGRESS_UNITS / max_scans)
        )
        position = checkpoints.get(split_ids[0], 0)
        step_size = min_step_size
        n_records = 0
        while position < _PROGRESS_UNITS:
            start_time = time.perf_counter()
            end = min(position + step_size, _PROGRESS_UNITS)
            n_records += export_step(split_ids, position, end)
            scale_factor = commit_interval.total_seconds() / (
                time.perf_counter() - start_time
            )
            position = end
            step_size = max(
                min_step_size, int(step_size * min(scale_factor, _MAX_GROWTH))
            )
        return n_records

    split_groups = (
        [[split] for split in pending_splits]
        if table.seeks_ranges
        else [pending_splits]
    )
    with converter.counting_errors(partial(table.scan_ranges, plan.key, plan.ranges)):
        counts = run_concurrently(
            table.spark, export_splits, split_groups, ranges_at_once
        )
    return RangeRun(run_no, plan, pending_splits, sum(counts))


def _next_unread_key(key_min: int, key_max: int, position: int) -> int:
    """Return the first unread key at the given progress position."""
    return (
        key_max + 1
        if position == _PROGRESS_UNITS
        else key_min - (key_min - key_max) * position // _PROGRESS_UNITS
    )
