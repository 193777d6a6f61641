"""Utilities for the Spark session, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.storage import NO_CHECKSUM_OPTIONS, Folder, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_settings_lock = Lock()
# Active overrides: (session ID, setting name) -> (original value, reference count).
_setting_overrides: dict[tuple[int, str], tuple[str | None, int]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for exports. The library also works with any existing session."""
    builder = (
        SparkSession.builder.appName("rowferry")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowferry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Workspace:
    """A location on shared storage for a job's intermediate tables."""

    def __init__(self, path: str):
        self._path = path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and return a DataFrame that reads it back.

        The table survives executor loss, and Spark knows its size: a join broadcasts it when
        it is under the session's broadcast threshold and shuffles it otherwise.
        """
        path = f"{self._path}/{uuid.uuid4().hex}"
        df.write.options(**NO_CHECKSUM_OPTIONS).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace whose tables are deleted when the block exits successfully."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    with shared_folder.working_subfolder() as name:
        yield Workspace(shared_folder.path(name))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. If blocks overlap, the last to exit restores them."""
    with _settings_lock:
        for name, value in settings.items():
            initial_state = spark.conf.get(name, None), 0
            original_value, ref_count = _setting_overrides.get(
                (id(spark), name), initial_state
            )
            spark.conf.set(name, value)
            _setting_overrides[id(spark), name] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                original_value, ref_count = _setting_overrides.pop((id(spark), name))
                if ref_count > 1:
                    _setting_overrides[id(spark), name] = original_value, ref_count - 1
                elif original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work that adaptive query execution cannot size by data volume."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a plan or report, via Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Run a Spark job for each item, by default with enough concurrency to saturate the cluster.

    If a job fails, its exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(
        get_task_count(spark) if at_once is None else at_once
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
