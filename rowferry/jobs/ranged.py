"""Exports that read a table in parallel key ranges.

Each read task streams its rows into its own files, so there is no shuffle or sort. Files roll over
at about `max_bytes`, using a record limit estimated from the size of the first rows.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.columns import FOLDER, SERIES
from rowferry.functions.clock import to_naive_utc, run_folder
from rowferry.functions.text import column, quote_identifier
from rowferry.operators.counters import (
    RECORDS_PROCESSED,
    RecordConverter,
    record_counter,
)
from rowferry.operators.encoding import LineMapping
from rowferry.operators.rolling import DEFAULT_MAX_BYTES
from rowferry.plans.halving import compute_balanced_boundaries
from rowferry.plans.ranges import DEFAULT_SPLITS, KeyRanges, assign_range_index
from rowferry.session import run_concurrently
from rowferry.sinks.export import Commit, Export, ResumeError
from rowferry.sources.live import LiveTable
from rowferry.sources.tables import Table

NULL_KEY_SPLIT = -1
BELOW, ABOVE, NO_KEY = "below", "above", "no_key"

_SIZE_SAMPLE_ROWS = 1000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RangePlan:
    """The plan created by an export's first run and reused by all later runs."""

    key: str
    ranges: KeyRanges
    run_time: datetime


@dataclass(frozen=True)
class RangeRun:
    """The result of one run of a ranged export."""

    run_no: int
    plan: RangePlan
    splits: list[int]
    records_processed: int


class _ReadBatch(NamedTuple):
    """The input of one Spark job: consecutive splits of a file group or a database table."""

    group: int
    splits: range


def get_or_create_plan(
    table: Table,
    export: Export,
    key: str,
    *,
    splits: int,
    bounds: tuple[int, int] | None,
    job: Mapping[str, Any],
    run_time: datetime | None = None,
) -> RangePlan:
    """Return the export's key ranges and run time, persisting them on the first run.

    If `bounds` is omitted, the key's min and max are read from the table. Resuming with a different
    table, key, split count, bounds, file type or `job` value is rejected, since it would drop or
    duplicate rows.
    """
    explicit_ranges = KeyRanges(*bounds, splits) if bounds else None
    key = table.key_name(key)

    def build_plan() -> dict:
        ranges = explicit_ranges or table.measure_ranges(key, splits)
        return {
            "ranges": asdict(ranges),
            "run_time": to_naive_utc(run_time).isoformat(),
        }

    identity = {
        "table": table.identity,
        "key": key,
        "splits": splits,
        "table columns": table.schema.simpleString(),
        "file names": [export.prefix, export.suffix],
        **job,
    }
    saved_plan = export.pin("plan", identity, build_plan)
    ranges = KeyRanges(**saved_plan["ranges"])
    same_bounds = (
        tuple(bounds) == (ranges.key_min, ranges.key_max) if bounds else ranges.measured
    )
    if not same_bounds:
        raise ResumeError(f"{export.root.uri} was started with other bounds")
    return RangePlan(key, ranges, datetime.fromisoformat(saved_plan["run_time"]))


def export_by_ranges(
    table: Table,
    export: Export,
    key: str,
    *,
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
    """Export a table in equal-width key ranges to the hour folder of the first run.

    Each range has its own files and commits. Database ranges run concurrently, by default up to
    the cluster's capacity, and each commits on completion even if others fail. A file-based table
    is scanned once, in file groups, and each group commits its part of every range on completion.
    A rerun processes only uncommitted work.

    `columns`, `schema`, `bad` and `mapping` are passed to `RecordConverter`. Rows with a null or
    out-of-bounds key are skipped; use `export_with_remainders` to include them.
    """
    job = {
        "commits": "by range",
        "columns": list(columns),
        "schema": schema and schema.toDDL(),
    }
    plan = get_or_create_plan(
        table, export, key, splits=splits, bounds=bounds, job=job, run_time=run_time
    )
    run_no = export.begin_run()
    batches = _get_pending_read_batches(table, export, plan.ranges)
    if not batches:
        return RangeRun(run_no, plan, [], 0)
    converter = RecordConverter(plan.key, columns, schema, bad, mapping)
    stage = partial(
        export.stage,
        folder=run_folder(plan.run_time),
        metrics=record_counter(),
        max_records=estimate_records_per_file(table, max_bytes, columns),
    )

    def export_batch(batch: _ReadBatch) -> int:
        (group, split_ids), key_col = batch, column(plan.key)
        if table.seeks_ranges:
            df = table.scan_ranges(plan.key, plan.ranges, split_ids)
        else:
            df = table.scan_portion(plan.key, plan.ranges, group)
            df = df.filter(plan.ranges.covers(key_col, split_ids))
        labelled_df = df.withColumn(SERIES, plan.ranges.split_id(key_col))
        with stage(converter.apply(labelled_df)) as staged:
            files_by_split = defaultdict(list)
            for file in staged.files:
                files_by_split[int(file.series)].append(file)
            for split in split_ids:
                export.commit(
                    group * splits + split, files_by_split[split], {"run_no": run_no}
                )
        return staged.metrics[RECORDS_PROCESSED]

    with converter.counting_errors(partial(table.scan_ranges, plan.key, plan.ranges)):
        counts = run_concurrently(table.spark, export_batch, batches, ranges_at_once)
    processed_splits = sorted({split for batch in batches for split in batch.splits})
    return RangeRun(run_no, plan, processed_splits, sum(counts))


def export_snapshot(
    table: LiveTable, export: Export, key: str, **options
) -> tuple[int, RangeRun]:
    """Export a live table as of the start of the first run; return the snapshot time and the run.

    The snapshot time is persisted before any rows are read, so all ranges and restarts see a
    consistent state. `options` are passed to `export_by_ranges`.
    """
    snapshot = export.pin(
        "snapshot", {"table": table.identity}, lambda: {"moment": table.now()}
    )
    return snapshot["moment"], export_by_ranges(
        table.as_of(snapshot["moment"]), export, key, **options
    )


def export_with_remainders(
    table: Table,
    export: Export,
    key: str,
    ranges: KeyRanges = KeyRanges(),
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> Commit:
    """Export every row, even if the bounds are stale, into one folder per split.

    Range n is written to `rn/`. The remaining rows go to `below/`, `above/` and `no_key/`, and are
    counted under those names in the commit's `facts`. Out-of-bounds keys may make up most of the
    table, so for a database each side is read in as many ranges as the in-bounds keys.
    """
    if existing_commit := export.find(0):
        return existing_commit
    key = table.key_name(key)
    key_col = column(key)
    split_name = (
        F.when(key_col.isNull(), NO_KEY)
        .when(key_col < ranges.key_min, BELOW)
        .when(ranges.covers(key_col), F.concat(F.lit("r"), ranges.split_id(key_col)))
        .otherwise(ABOVE)
    )
    spans = [
        ranges,
        *(_out_of_bounds_ranges(table, key, ranges) if table.seeks_ranges else ()),
    ]
    lower_bounds = [span.boundary(split) for span in spans for split in span.splits]
    routed_df = table.scan_divided(key, [*lower_bounds, ranges.key_max + 1]).withColumn(
        FOLDER, split_name
    )
    remainder_metrics = {
        name: F.count_if(F.col(FOLDER) == name) for name in (BELOW, ABOVE, NO_KEY)
    }
    records_per_file = estimate_records_per_file(table, max_bytes)
    commit = export.write(
        routed_df,
        metrics=record_counter() | remainder_metrics,
        max_records=records_per_file,
    )
    if remainder_counts := {
        name: commit.facts[name] for name in remainder_metrics if commit.facts[name]
    }:
        log.warning(
            "%s has rows outside the bounds of %s: %s",
            table.identity,
            key,
            remainder_counts,
        )
    return commit


def export_by_row_count(
    table: Table,
    export: Export,
    key: str,
    splits: int,
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> Commit:
    """Export every row in up to `splits` key ranges of similar row count, to handle key skew.

    Rows with the same key stay in one range, so a hot key leaves some split numbers unused.
    """
    key = table.key_name(key)
    return export.find(0) or export_by_split_points(
        table,
        export,
        key,
        compute_balanced_boundaries(table.scan_keyed(key, splits), key, splits),
        max_bytes,
    )


def export_by_split_points(
    table: Table,
    export: Export,
    key: str,
    split_points: Sequence[int],
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> Commit:
    """Export every row in key ranges ending at `split_points`, from any plan in `rowferry.plans`.

    A file's series is its split index: the number of split points below its keys, or -1 for null
    keys. The split points are stored in the commit's `facts`.
    """
    key, split_points = table.key_name(key), sorted(split_points)
    df = assign_range_index(
        table.scan_divided(key, [point + 1 for point in split_points]),
        key,
        split_points,
        SERIES,
    )
    split = F.when(column(key).isNull(), NULL_KEY_SPLIT).otherwise(F.col(SERIES))
    return export.find(0) or export.write(
        df.withColumn(SERIES, split),
        metrics=record_counter(),
        facts={"cuts": split_points},
        max_records=estimate_records_per_file(table, max_bytes),
    )


def estimate_records_per_file(
    table: Table, max_bytes: int, columns: Sequence[str] = ()
) -> int:
    """Estimate how many records fit in `max_bytes` of text, using `columns` (default: all)."""
    if max_bytes < 1:
        raise ValueError(f"the size limit must be positive, not {max_bytes}")
    cast_exprs = [
        f"string({quote_identifier(name)})" for name in columns or table.schema.names
    ]
    size = F.expr(
        f"octet_length(concat_ws('', {', '.join(cast_exprs)})) + {len(cast_exprs)}"
    )
    sizes = [
        size for (size,) in table.first_rows(_SIZE_SAMPLE_ROWS).select(size).collect()
    ] or [1]
    return max(1, max_bytes * len(sizes) // sum(sizes))


def _out_of_bounds_ranges(
    table: Table, key: str, ranges: KeyRanges
) -> Iterator[KeyRanges]:
    """Yield ranges covering the table's keys below and above the bounds, if there are any."""
    actual_ranges = table.measure_ranges(key)
    if actual_ranges.key_min < ranges.key_min:
        yield KeyRanges(
            actual_ranges.key_min,
            min(actual_ranges.key_max, ranges.key_min - 1),
            ranges.count,
        )
    if actual_ranges.key_max > ranges.key_max:
        lower_bound = max(actual_ranges.key_min, ranges.key_max + 1)
        yield KeyRanges(lower_bound, actual_ranges.key_max, ranges.count, measured=True)


def _get_pending_read_batches(
    table: Table, export: Export, ranges: KeyRanges
) -> list[_ReadBatch]:
    committed = {divmod(commit.number, ranges.count) for commit in export.commits()}
    if table.seeks_ranges:
        return [
            _ReadBatch(0, range(n, n + 1))
            for n in ranges.splits
            if (0, n) not in committed
        ]
    file_groups, batches = table.portions(ranges), []
    saved_groups = export.pin("portions", {}, file_groups._asdict)
    for group in range(saved_groups["count"]):
        pending_splits = [
            split for split in ranges.splits if (group, split) not in committed
        ]
        for _, consecutive in groupby(
            enumerate(pending_splits), lambda pair: pair[1] - pair[0]
        ):
            split_ids = [split for _, split in consecutive]
            batches.append(_ReadBatch(group, range(split_ids[0], split_ids[-1] + 1)))
    if batches and saved_groups != file_groups._asdict():
        raise ResumeError(f"{export.root.uri} was started with other table files")
    return batches
