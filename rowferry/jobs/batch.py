"""Run multiple exports at once, from a table of job settings or for all tables in a schema."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowferry.functions.clock import to_naive_utc
from rowferry.functions.text import column
from rowferry.jobs.configured import run_export
from rowferry.jobs.ranged import export_by_ranges
from rowferry.operators.counters import RowError
from rowferry.plans.ranges import DEFAULT_SPLITS
from rowferry.session import run_concurrently, create_small_dataframe
from rowferry.settings import DEFAULT_KEY, ExportOptions, Output, SettingError, Settings
from rowferry.sinks.export import Export
from rowferry.sources.tables import Table

_JOB_SETTINGS = "table key path splits writers key_min key_max prefix suffix".split()
# The name length limit on common file systems, and the largest part number that must fit within it.
_MAX_NAME_BYTES = 255
_MAX_PARTS = 999_999
_REPORT_SCHEMA = "job_name string, bad_setting string, records_processed bigint, min_key bigint, max_key bigint"


@dataclass(frozen=True)
class _Job:
    table: Table
    output: Output
    options: ExportOptions


def run_batch(
    settings_df: DataFrame, tables: Mapping[str, Table], root: str
) -> DataFrame:
    """Validate jobs given as (line_no, job_name, setting, setting_value) and run the valid ones.

    Jobs may export only the given `tables`, and only under `root`. Returns one row per job,
    containing either its first invalid setting or its counters.
    """
    spark = settings_df.sparkSession
    jobs = {}
    rejected_jobs = []
    catalog = {_ascii_lower(name): table for name, table in tables.items()}
    for job in _get_latest_settings(settings_df).collect():
        raw_settings = {
            name: job[name] for name in _JOB_SETTINGS if job[name] is not None
        }
        try:
            jobs[job.job_name] = _validate_job(raw_settings, catalog)
        except SettingError as error:
            rejected_jobs.append((job.job_name, error.setting, None, None, None))
    paths = _assign_unique_paths({name: job.output.path for name, job in jobs.items()})

    def run_job(name: str) -> tuple:
        export = replace(jobs[name].output, path=f"{root}/{paths[name]}").open(spark)
        report = run_export(jobs[name].table, export, jobs[name].options)
        return name, None, report.records_processed, report.min_key, report.max_key

    return create_small_dataframe(
        spark, run_concurrently(spark, run_job, jobs) + rejected_jobs, _REPORT_SCHEMA
    )


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, Table],
    root: str,
    splits: int = DEFAULT_SPLITS,
    run_time: datetime | None = None,
) -> dict[str, Export]:
    """Export each table to `<root>/<name>`, in key ranges spanning its first column's min and max.

    That column must be numeric. A row with a null key falls outside every range and fails the
    table's export with a `RowError`. Tables run concurrently so that small ones do not leave the
    cluster idle. Progress is tracked per table, and a restart reads no rows from completed tables.
    """
    run_time = to_naive_utc(run_time)
    exports = {
        name: Export(spark, f"{root}/{_sanitize_folder_name(name)}") for name in tables
    }

    def export_table(name: str) -> None:
        key = tables[name].schema.names[0]
        null_keys_df = tables[name].scan().filter(column(key).isNull())
        if not exports[name].commit_numbers() and not null_keys_df.isEmpty():
            raise RowError(null_keys_df.count(), key, None)
        export_by_ranges(
            tables[name], exports[name], key, splits=splits, run_time=run_time
        )

    run_concurrently(spark, export_table, tables)
    return exports


def _get_latest_settings(settings_df: DataFrame) -> DataFrame:
    """Pivot to one row per job, taking the value with the highest `line_no` for each setting."""

    def latest_value(name: str) -> Column:
        line_no = F.when(F.col("setting") == name, F.col("line_no"))
        return F.max_by("setting_value", line_no).alias(name)

    return settings_df.groupBy("job_name").agg(*map(latest_value, _JOB_SETTINGS))


def _validate_job(raw_settings: dict[str, str], catalog: Mapping[str, Table]) -> _Job:
    table_name = _ascii_lower(raw_settings.get("table", ""))
    if table_name not in catalog:
        raise SettingError("table", "must name one of the tables that may be exported")
    key = _ascii_lower(raw_settings.get("key", DEFAULT_KEY))
    if key not in {
        _ascii_lower(f.name)
        for f in catalog[table_name].schema
        if f.dataType == LongType()
    }:
        raise SettingError("key", "must be a bigint column of the table")
    settings = Settings(raw_settings)
    path = settings.required("path")
    options = ExportOptions.parse(settings)
    available_bytes = _MAX_NAME_BYTES - len(
        f"-{options.splits}-{options.writers}-{_MAX_PARTS}"
    )
    prefix = _escape_leading_char(
        _escape_illegal_chars(raw_settings.get("prefix", Output.prefix))
    )
    suffix = _escape_illegal_chars(raw_settings.get("suffix", Output.suffix))
    prefix = _truncate_with_digest(
        prefix, max(available_bytes - len(suffix.encode()), available_bytes // 2)
    )
    suffix = _truncate_with_digest(suffix, available_bytes - len(prefix.encode()))
    return _Job(catalog[table_name], Output(path, prefix, suffix), options)


def _assign_unique_paths(requested_paths: Mapping[str, str]) -> dict[str, str]:
    """Return each job's path relative to the root. Jobs that share a path each get a subfolder."""
    sanitized_paths = {
        job: "/".join(_sanitize_folder_name(part) for part in path.split("/") if part)
        for job, path in requested_paths.items()
    }
    path_counts = Counter(sanitized_paths.values())
    return {
        job: (
            path
            if path_counts[path] == 1
            else f"{path}/{_sanitize_folder_name(f'job@{job}')}"
        )
        for job, path in sanitized_paths.items()
    }


def _sanitize_folder_name(text: str) -> str:
    """Convert a string to a valid folder name, leaving already valid names unchanged."""
    return _truncate_with_digest(
        _escape_leading_char(_escape_illegal_chars(text)), _MAX_NAME_BYTES
    )


def _escape_illegal_chars(text: str) -> str:
    """Percent-encode characters that Hadoop file systems do not allow in a name."""
    return re.sub("[/:\0]", _percent_encode, text)


def _escape_leading_char(name: str) -> str:
    """Percent-encode a leading dot or underscore to prevent hidden files and path traversal."""
    return re.sub(r"\A[._]", _percent_encode, name)


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def _truncate_with_digest(name: str, max_bytes: int) -> str:
    """Truncate a name that exceeds `max_bytes`, appending a digest to avoid collisions."""
    if len(name.encode()) <= max_bytes:
        return name
    digest_suffix = f"~{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    return (
        name.encode()[: max_bytes - len(digest_suffix)].decode(errors="ignore")
        + digest_suffix
    )


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()
