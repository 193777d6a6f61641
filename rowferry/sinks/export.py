"""An export directory of named files, written incrementally through numbered commits.

Spark cannot control output file names or tell a restarted job which files were committed, so
exports use their own commit protocol:

1. Spark writes the rows to a hidden staging directory.
2. A small manifest, `_commits/<number>.json`, maps the staged files to their final names.
   Creating it is the commit point. Large manifests spill into extra pages, which are written first.
3. The files are renamed to `<folder>/<prefix>-<number>-<series>-<part><suffix>`.

A failure before step 2 leaves no visible output; after it, the next run completes the commit.
Jobs assign each unit of work a fixed commit number, so a restart never publishes it twice.
Published files are never modified or deleted; only `replace` moves them, to `_superseded/`.
Concurrent runs must not write to the same export.
"""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowferry.columns import (
    FILE,
    FOLDER,
    HOUR,
    LABEL_COLUMNS,
    LINE,
    ORDER,
    SERIES,
    payload_fields,
    existing_columns,
)
from rowferry.functions.clock import Layout, hour_folder_name
from rowferry.functions.records import csv_record
from rowferry.functions.text import column
from rowferry.session import session_settings
from rowferry.sinks.formats import CSV, FileFormat
from rowferry.storage import NO_CHECKSUM_OPTIONS, Folder, escape_glob

DEFAULT_PREFIX = "data"
DEFAULT_SERIES = "part"
DEFAULT_COMMIT_INTERVAL = timedelta(seconds=60)

_COMMITS_DIR = "_commits"
_STAGING_DIR = "_staging"
_SUPERSEDED_DIR = "_superseded"
_FILES_PER_PAGE = 5000
# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# AQE does not account for the cost of opening files, so keep it from coalescing small partitions.
_COMMON_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
# Text writers use little memory, so let each task keep several open instead of sorting rows.
_TEXT_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

log = logging.getLogger(__name__)


class ResumeError(RuntimeError):
    """Raised when resuming an export that was started with different parameters."""


@dataclass(frozen=True)
class StagedFile:
    """A fully written but unpublished file. `path` is relative to the export root."""

    path: str
    folder: str
    series: str


@dataclass(frozen=True)
class StagedWrite:
    """The staged files and observed metrics from one Spark write."""

    files: list[StagedFile]
    metrics: dict[str, Any]


@dataclass(frozen=True)
class Commit:
    """A published unit of work, with its file renames and job metadata (`facts`)."""

    number: int
    moves: dict[str, str]
    facts: dict[str, Any]
    # Maps each file superseded by this commit to its archive path.
    retired: dict[str, str] = field(default_factory=dict)

    @property
    def files(self) -> list[str]:
        return sorted(self.moves.values())


def check_prefix(prefix: str) -> None:
    if prefix.startswith((".", "_")):
        raise ValueError(
            "a prefix that starts with a dot or an underscore would hide the files"
        )
    check_suffix(prefix)


def check_suffix(suffix: str) -> None:
    if any(char in suffix for char in "/:\0"):
        raise ValueError("a file name must not hold a slash, a colon or NUL")


class Export:
    """An export directory with a given file format and naming scheme.

    The `before_commit` hook receives the commit number after the files are staged but before
    they are committed. If it raises, the run aborts and the files remain unpublished.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = CSV,
        *,
        prefix: str = DEFAULT_PREFIX,
        suffix: str | None = None,
        before_commit: Callable[[int], None] | None = None,
    ):
        suffix = file_format.suffix if suffix is None else suffix
        check_prefix(prefix)
        check_suffix(suffix)
        self.spark = spark
        self.root = Folder(spark, path)
        self.file_format = file_format
        self.prefix = prefix
        self.suffix = suffix + file_format.compression_suffix
        self._before_commit = before_commit

    def write(
        self,
        rows: DataFrame,
        number: int = 0,
        *,
        folder: str = "",
        layout: Layout = Layout.FLAT,
        metrics: Mapping[str, Column] | None = None,
        facts: Mapping[str, Any] | None = None,
        max_records: int | None = None,
        writers: int | None = None,
    ) -> Commit:
        """Stage `rows` and publish them as commit `number`, unless that commit already exists.

        Observed `metrics` are stored in the commit along with `facts`. If `writers` is set, files
        are assigned round-robin to that many series.
        """
        if existing_commit := self.find(number):
            log.info(
                "%s has commit %d already; nothing is written", self.root.uri, number
            )
            return existing_commit
        options = {"folder": folder, "layout": layout, "max_records": max_records}
        with self.stage(rows, metrics=metrics, **options) as staged:
            files = staged.files
            if writers:
                files = [
                    replace(file, series=str(i % writers))
                    for i, file in enumerate(files)
                ]
            return self.commit(number, files, staged.metrics | dict(facts or {}))

    def replace(
        self,
        rows: DataFrame,
        layout: Layout = Layout.FLAT,
        facts: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Overwrite the folders that `rows` map to, using the next commit number (starting at 1).

        Previously committed files in those folders move to `_superseded/<number>/` before the new
        files are published, so a listing never includes duplicate rows. Other files are unaffected.
        """
        history = self.commits()
        active_files = {file for commit in history for file in commit.files}
        active_files -= {file for commit in history for file in commit.retired}
        with self.stage(rows, layout=layout) as staged:
            folders = {file.folder for file in staged.files}
            superseded = sorted(
                file for file in active_files if posixpath.dirname(file) in folders
            )
            return self.commit(
                history[-1].number + 1 if history else 1,
                staged.files,
                facts,
                superseded,
            )

    @contextmanager
    def stage(
        self,
        rows: DataFrame,
        *,
        folder: str = "",
        layout: Layout = Layout.FLAT,
        metrics: Mapping[str, Column] | None = None,
        max_records: int | None = None,
    ) -> Iterator[StagedWrite]:
        """Write `rows` to staging without a shuffle. Commit the files inside the `with` block.

        Destinations under `folder` are determined by the reserved columns in `rowferry.columns`,
        with hourly partitions named according to `layout`. `metrics` are aggregates computed by
        the write tasks; retried tasks are counted only once.
        """
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        output_df = self._prepare(rows)
        partition_cols = existing_columns(output_df, *LABEL_COLUMNS)
        writer = output_df.write.format(self.file_format.writer).partitionBy(
            partition_cols
        )
        writer = writer.options(**self.file_format.write_options, **NO_CHECKSUM_OPTIONS)
        conf = _COMMON_WRITE_CONF | (
            _TEXT_WRITE_CONF if self.file_format.holds_lines else {}
        )
        with self.root.working_subfolder(_STAGING_DIR) as staging_dir:
            with session_settings(rows.sparkSession, conf):
                writer.save(
                    self.root.path(staging_dir), maxRecordsPerFile=max_records or 0
                )
            paths = self.root.glob(f"{staging_dir}/{'*/' * len(partition_cols)}part-*")
            files = [_parse_staged_file(path, folder, layout) for path in paths]
            yield StagedWrite(files, observation.get if metrics else {})

    def commit(
        self,
        number: int,
        files: Iterable[StagedFile],
        facts: Mapping[str, Any] | None,
        superseded: Iterable[str] = (),
    ) -> Commit:
        """Record staged files as commit `number` and rename them to their final paths."""
        if self._before_commit:
            self._before_commit(number)
        moves, part_counts = {}, Counter()
        for file in files:
            stem = posixpath.join(file.folder, f"{self.prefix}-{number}-{file.series}")
            moves[file.path] = f"{stem}-{part_counts[stem]}{self.suffix}"
            part_counts[stem] += 1
        archive_moves = {
            file: f"{_SUPERSEDED_DIR}/{number}/{file}" for file in superseded
        }
        commit = Commit(number, moves, dict(facts or {}), archive_moves)
        self._save(commit)
        if archive_moves:
            self.root.finish_moving(archive_moves)
        self.root.move(moves)
        log.info("%s: commit %d published %d files", self.root.uri, number, len(moves))
        return commit

    def find(self, number: int) -> Commit | None:
        """Return commit `number` if it exists, publishing any files left by an interrupted run."""
        manifest_path = f"{_COMMITS_DIR}/{number}.json"
        if not self.root.exists(manifest_path):
            return None
        commit = self._recall(manifest_path)
        staging_dirs = {"/".join(path.split("/")[:2]) for path in commit.moves}
        if any(map(self.root.exists, staging_dirs)):
            self.root.finish_moving(commit.retired)
            self.root.finish_moving(commit.moves)
        return commit

    def commit_numbers(self) -> list[int]:
        manifests = self.root.glob(f"{_COMMITS_DIR}/[0-9]*.json")
        return sorted(
            int(posixpath.basename(path).removesuffix(".json")) for path in manifests
        )

    def commits(self) -> list[Commit]:
        return [self.find(number) for number in self.commit_numbers()]

    def latest(self) -> Commit | None:
        numbers = self.commit_numbers()
        return self.find(numbers[-1]) if numbers else None

    def pin(
        self,
        name: str,
        identity: Mapping[str, Any],
        compute: Callable[[], Mapping[str, Any]] = dict,
    ) -> dict[str, Any]:
        """Return settings that are computed once and reused by every run of this export.

        The first run calls `compute` and persists the result with `identity`. Later runs load the
        saved result, or raise `ResumeError` if their identity differs.
        """
        state_path = f"{_COMMITS_DIR}/{name}.json"
        if not self.root.exists(state_path):
            self.root.create_text(
                state_path, json.dumps({"identity": identity, "decided": compute()})
            )
        saved = json.loads(self.root.read_text(state_path))
        current = json.loads(json.dumps(identity))
        if changed_keys := [
            key for key in current if saved["identity"].get(key) != current[key]
        ]:
            raise ResumeError(
                f"{self.root.uri} was started with other {', '.join(changed_keys)}"
            )
        return saved["decided"]

    def begin_run(self) -> int:
        """Write a marker file for a new run and return its 1-based run number."""
        run_no = len(self.root.glob(f"{_COMMITS_DIR}/run-*")) + 1
        self.root.create_text(f"{_COMMITS_DIR}/run-{run_no}", "")
        return run_no

    def read(
        self,
        schema: StructType | str | None = None,
        folders: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the published rows, adding a `_file` struct of source file metadata.

        If `folders` is given, only those folders are listed and read. `schema` is optional for
        Parquet and Avro. The read fails if a record does not match the schema.
        """
        reader = self.spark.read.format(self.file_format.reader)
        reader = reader.options(**self.file_format.read_options)
        return self._load(reader if schema is None else reader.schema(schema), folders)

    def read_bytes(self) -> DataFrame:
        """Return one row per published file, with its `length`, binary `content` and `_file`."""
        return self._load(self.spark.read.format("binaryFile"), None)

    def read_records(self, num_fields: int) -> DataFrame:
        """Read published CSV records with `num_fields` fields as `_line` and `_file`.

        Records can span multiple lines, so they are parsed by the CSV reader and re-serialized.
        The serialization is canonical, so the result matches the file byte for byte.
        """
        fields = [StructField(f"field_{i}", StringType()) for i in range(num_fields)]
        return self.read(StructType(fields)).select(
            csv_record(fields).alias(LINE), FILE
        )

    def _save(self, commit: Commit) -> None:
        """Persist a commit, writing the manifest last so a failed attempt's pages are ignored."""
        entries = {
            "moves": list(commit.moves.items()),
            "retired": list(commit.retired.items()),
        }

        def build_page(offset: int) -> dict[str, dict[str, str]]:
            return {
                key: dict(entries[key][offset : offset + _FILES_PER_PAGE])
                for key in entries
            }

        offsets = range(
            _FILES_PER_PAGE, max(map(len, entries.values())), _FILES_PER_PAGE
        )
        page_paths = [
            f"{_COMMITS_DIR}/pages/{commit.number}-{uuid.uuid4().hex}.json"
            for _ in offsets
        ]
        for page_path, offset in zip(page_paths, offsets):
            self.root.create_text(page_path, json.dumps(build_page(offset)))
        manifest = vars(commit) | build_page(0) | {"pages": page_paths}
        self.root.create_text(
            f"{_COMMITS_DIR}/{commit.number}.json", json.dumps(manifest)
        )

    def _recall(self, manifest_path: str) -> Commit:
        manifest = json.loads(self.root.read_text(manifest_path))
        for page_path in manifest.pop("pages", ()):
            for key, files in json.loads(self.root.read_text(page_path)).items():
                manifest[key] |= files
        return Commit(**manifest)

    def _load(
        self, reader: DataFrameReader, folders: Iterable[str] | None
    ) -> DataFrame:
        if folders is None:
            folders = [""] if self.root.exists() else []
        df = reader.load(
            [escape_glob(self.root.path(folder)) for folder in folders],
            recursiveFileLookup=True,
            pathGlobFilter=f"{escape_glob(self.prefix)}-*{escape_glob(self.suffix)}",
        )
        return df.select("*", self._file_facts().alias(FILE))

    def _prepare(self, rows: DataFrame) -> DataFrame:
        """Select the data and partition columns, sorting within partitions if `_order` exists."""
        fields = payload_fields(rows)
        partition_cols = [
            _label_column(rows.schema[name])
            for name in existing_columns(rows, *LABEL_COLUMNS)
        ]
        if self.file_format.holds_lines:
            data_cols = [
                F.col(LINE) if LINE in rows.columns else csv_record(fields).alias(LINE)
            ]
            # Without a partition column, Spark would write an empty file for an empty DataFrame.
            partition_cols = partition_cols or [F.lit(DEFAULT_SERIES).alias(SERIES)]
        else:
            data_cols = [column(f.name) for f in fields]
        output_df = rows.select(
            *data_cols, *partition_cols, *existing_columns(rows, ORDER)
        )
        if ORDER not in rows.columns:
            return output_df
        return output_df.sortWithinPartitions(
            *existing_columns(output_df, *LABEL_COLUMNS, ORDER)
        ).drop(ORDER)

    def _file_facts(self) -> Column:
        """Parse the file path into a metadata struct. Avoids regexes because it runs per row."""
        path = _decode_uri_sql("_metadata.file_path")
        name = _decode_uri_sql("_metadata.file_name")
        stem = _trim_bytes_sql(
            name, len(self.prefix.encode()) + 1, len(self.suffix.encode())
        )
        number = f"substring_index({stem}, '-', 1)"
        part = f"substring_index({stem}, '-', -1)"
        folder = _trim_bytes_sql(
            path, len(self.root.uri.encode()) + 1, f"octet_length({name}) + 1"
        )
        series = _trim_bytes_sql(
            stem, f"octet_length({number}) + 1", f"octet_length({part}) + 1"
        )
        return F.expr(
            f"struct({folder} AS folder, {name} AS name, _metadata.file_size AS bytes, "
            f"try_cast({number} AS BIGINT) AS commit_no, {series} AS series)"
        )


def _decode_uri_sql(uri: str) -> str:
    return f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"


def _trim_bytes_sql(expr: str, prefix_bytes: str | int, suffix_bytes: str | int) -> str:
    length = f"octet_length({expr}) - ({prefix_bytes}) - ({suffix_bytes})"
    return f"string(substring(binary({expr}), {prefix_bytes} + 1, {length}))"


def _label_column(partition_field: StructField) -> Column:
    # With a nullable string partition column, Spark would replace the `_order` sort with its own.
    if isinstance(partition_field.dataType, StringType):
        return F.coalesce(partition_field.name, F.lit("")).alias(partition_field.name)
    return F.col(partition_field.name)


def _parse_staged_file(path: str, parent: str, layout: Layout) -> StagedFile:
    """Derive a staged file's destination from its `column=value` partition directories."""
    segments = (unquote(part).partition("=") for part in path.split("/")[2:-1])
    partition_spec = {
        name: None if value == _HIVE_DEFAULT_PARTITION else value
        for name, _, value in segments
    }
    folder_parts = [parent, partition_spec.get(FOLDER)]
    if HOUR in partition_spec:
        folder_parts.append(
            hour_folder_name(partition_spec[HOUR] and int(partition_spec[HOUR]), layout)
        )
    folder = "/".join(filter(None, folder_parts))
    series = partition_spec.get(SERIES) or DEFAULT_SERIES
    if folder.startswith("/") or any(
        part.startswith((".", "_")) for part in folder.split("/")
    ):
        raise ValueError(f"the folder {folder!r} is hidden or lies outside the export")
    check_suffix(series)
    return StagedFile(path, folder, series)
