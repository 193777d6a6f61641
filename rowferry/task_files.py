"""File access from inside Spark tasks, for the hidden and empty files that Spark's readers skip."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified_at": pa.timestamp("us", "UTC")}
)


def list_files(
    root: str, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Recursively list the files in the given entries of `root` as (file_path, modified_at)."""
    file_system, base_path = _resolve_filesystem(root)
    for batch in entries:
        for entry in file_system.get_file_info(
            [f"{base_path}/{name}" for name in batch[0]]
        ):
            selector = FileSelector(entry.path, recursive=True)
            files = [
                {
                    "file_path": file.path[len(base_path) + 1 :],
                    "modified_at": file.mtime,
                }
                for file in (
                    [entry] if entry.is_file else file_system.get_file_info(selector)
                )
                if file.is_file
            ]
            yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)


def add_content(root: str, files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each listed file into a `content` column, yielding one file per batch."""
    file_system, base_path = _resolve_filesystem(root)
    for batch in files:
        for row_index, file_path in enumerate(batch["file_path"]):
            with file_system.open_input_stream(
                f"{base_path}/{file_path}", compression=None
            ) as stream:
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([stream.read()])
                )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe="/:@"))
