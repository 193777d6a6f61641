"""Roll files on size, age or idle time, whichever limit is reached first."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rowferry.columns import (
    CLOCK,
    HOUR,
    LABEL_COLUMNS,
    LINE,
    ORDER,
    PART,
    SERIES,
    existing_columns,
)
from rowferry.functions.clock import to_micros
from rowferry.functions.numbers import truncating_divide, floor_divide
from rowferry.functions.records import record_bytes
from rowferry.functions.text import column
from rowferry.operators.layout import assign_writers
from rowferry.operators.open_file import CELL_RESULT_SCHEMA, RollingLimits, walk_cells
from rowferry.operators.rolling import (
    DEFAULT_MAX_AGE,
    DEFAULT_MAX_BYTES,
    DEFAULT_MAX_IDLE,
)
from rowferry.session import Workspace

DEFAULT_CELL_ROWS = 8192
_READERS_PER_SHARD = 16


@dataclass(frozen=True)
class RollingPolicy:
    """Thresholds for rolling to a new file. Size, age and idle time reset with each file.

    A record starts a new file if the current one already exceeds `max_bytes`, or if it comes at
    least `max_age` after the file's first record or more than `max_idle` after its last.
    """

    max_bytes: int = DEFAULT_MAX_BYTES
    max_age: timedelta = DEFAULT_MAX_AGE
    max_idle: timedelta = DEFAULT_MAX_IDLE

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError(f"all rolling limits must be positive: {self}")

    @property
    def limits(self) -> RollingLimits:
        return self.max_bytes, to_micros(self.max_age), to_micros(self.max_idle)


def roll_in_slots(
    records: DataFrame, policy: RollingPolicy, writers: int, writer_offset: int = 0
) -> DataFrame:
    """Assign each record a writer and a file within the policy's limits, in one shuffle and sort.

    Records with a `_clock` are bucketed into clock-aligned slots of `max_age`, and each input
    partition assigns its slots to writers round-robin, shifted by `writer_offset`. Other records
    are hashed across all writers. Files also roll after each gap longer than `max_idle` and at each
    multiple of `max_bytes`, so they may close early; use `roll_across_tasks` for exact boundaries.

    Only a few adjacent input partitions share a file, which bounds the size of each sort
    regardless of how many records a slot has.
    """
    has_clock = CLOCK in records.columns
    slot = (
        floor_divide(F.col(CLOCK), to_micros(policy.max_age)) if has_clock else F.lit(0)
    )
    shard = F.concat_ws(
        "-", slot, truncating_divide(F.spark_partition_id(), _READERS_PER_SHARD)
    )
    routing_key = slot + writer_offset if has_clock else None
    sharded_df = assign_writers(records, writers, routing_key).withColumn(PART, shard)
    window = Window.partitionBy(*existing_columns(sharded_df, *LABEL_COLUMNS)).orderBy(
        CLOCK if has_clock else SERIES
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size_bucket = truncating_divide(
        F.sum(record_bytes(LINE)).over(running_window) - record_bytes(LINE),
        policy.max_bytes,
    )
    if not has_clock:
        return sharded_df.withColumn(PART, F.concat_ws("-", PART, size_bucket))
    is_idle_gap = F.col(CLOCK) - F.lag(CLOCK).over(window) > to_micros(policy.max_idle)
    flagged_df = sharded_df.withColumns({"_filled": size_bucket, "_pause": is_idle_gap})
    file_id = F.concat_ws(
        "-", PART, "_filled", F.count_if("_pause").over(running_window)
    )
    return flagged_df.withColumn(PART, file_id).drop("_filled", "_pause")


def roll_across_tasks(
    records: DataFrame,
    policy: RollingPolicy,
    workspace: Workspace,
    tiebreak_cols: Sequence[str] = (),
    rows_per_cell: int = DEFAULT_CELL_ROWS,
) -> DataFrame:
    """Roll each lane (an hour and series) in parallel, exactly as a sequential writer would.

    Each lane is ordered by `_clock` and `tiebreak_cols`. The result has this sort key as `_order`,
    a zero-based `file_no` per lane, and a `_series` suffixed with that file number.

    Records are materialized without repartitioning, so the source is read once. Only their sort
    keys and sizes are sorted across the cluster and summarised in cells of `rows_per_cell`. One
    task scans a lane's summaries, with per-record timestamps and sizes for the cells that contain
    file boundaries. Each record then finds its file by binary search over those boundaries.
    """
    # Break ties by row ID so that many identical records can still be split across files.
    sort_key = F.struct(
        CLOCK,
        *map(column, tiebreak_cols),
        F.monotonically_increasing_id().alias("_row"),
    )
    materialized_df = workspace.keep(
        records.withColumns({ORDER: sort_key, "_size": record_bytes(LINE)})
    )
    lane = F.concat_ws("/", HOUR, SERIES)
    sizes_df = materialized_df.select(lane.alias("lane"), ORDER, "_size")
    cells_df = workspace.keep(_summarise_cells(sizes_df, rows_per_cell))
    boundaries_df = _resolve_file_boundaries(
        cells_df.drop("places"), rows_per_cell, policy, workspace
    )

    start_keys = F.transform("starts", lambda start: F.col("places")[start])
    file_starts_df = workspace.keep(
        cells_df.join(boundaries_df.where(F.size("starts") > 0), ["lane", "cell"])
        .groupBy(F.col("lane").alias("_lane"))
        .agg(F.sort_array(F.flatten(F.collect_list(start_keys))).alias("_starts"))
    )
    max_files_per_lane = file_starts_df.agg(F.max(F.size("_starts"))).first()[0] or 1
    rolled_df = materialized_df.join(file_starts_df, lane == F.col("_lane")).withColumn(
        "file_no", F.lit(0)
    )
    for bit in reversed(range((max_files_per_lane - 1).bit_length())):
        candidate = F.col("file_no") + (1 << bit)
        next_file_no = F.when(F.get("_starts", candidate) <= F.col(ORDER), candidate)
        rolled_df = rolled_df.withColumn(
            "file_no", next_file_no.otherwise(F.col("file_no"))
        )
    labelled_df = rolled_df.withColumn(SERIES, F.concat_ws("-", SERIES, "file_no"))
    return labelled_df.drop("_lane", "_starts", "_size")


def _summarise_cells(sizes_df: DataFrame, rows_per_cell: int) -> DataFrame:
    cell_id = truncating_divide(F.monotonically_increasing_id(), rows_per_cell)
    timestamp = F.col(ORDER)[CLOCK]
    return (
        sizes_df.repartitionByRange("lane", ORDER)
        .sortWithinPartitions("lane", ORDER)
        .withColumn("cell", cell_id)
        .groupBy("lane", "cell")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("_size").alias("n_bytes"),
            F.min(timestamp).alias("first_at"),
            F.max(timestamp).alias("last_at"),
            F.sort_array(F.collect_list(F.struct(ORDER, "_size"))).alias("records"),
        )
        .withColumns(
            {"places": F.col("records")[ORDER], "sizes": F.col("records._size")}
        )
        .withColumn("times", F.col("places")[CLOCK])
        .drop("records")
    )


def _resolve_file_boundaries(
    cells_df: DataFrame, rows_per_cell: int, policy: RollingPolicy, workspace: Workspace
) -> DataFrame:
    """Scan all lanes repeatedly until no file boundary depends on interpolated data.

    The first pass has per-record timestamps and sizes for partial cells, which covers small lanes.
    Later passes have them around the cells last flagged `opened`, doubling the margin each time.
    """
    input_df = cells_df.withColumn("wanted", F.col("n_rows") < rows_per_cell)
    margin = 1
    while True:
        boundaries_df = workspace.keep(
            input_df.withColumns(
                {c: F.when(F.col("wanted"), F.col(c)) for c in ("times", "sizes")}
            )
            .repartition("lane")
            .sortWithinPartitions("lane", "cell")
            .mapInArrow(
                partial(walk_cells, policy.limits),
                from_arrow_schema(CELL_RESULT_SCHEMA),
            )
        )
        if boundaries_df.where("guessed").isEmpty():
            return boundaries_df
        nearby_cells = F.explode(
            F.sequence(F.col("cell") - margin, F.col("cell") + margin)
        )
        required_cells_df = (
            boundaries_df.where("opened")
            .select("lane", nearby_cells.alias("cell"))
            .distinct()
        )
        input_df = cells_df.join(
            required_cells_df.withColumn("wanted", F.lit(True)),
            ["lane", "cell"],
            "left",
        )
        margin *= 2
