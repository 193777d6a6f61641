"""Read WARC files into a DataFrame with one row per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,9})\s*$", re.I | re.M
)
_BATCH_BYTES = 8 * 1024**2


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read (path, record) rows from the uncompressed or gzip-compressed files matching `path`.

    A task holds one raw file in memory and decompresses it record by record. Bytes between records
    are skipped. If the gzip stream is corrupt, the rest of the file becomes a single null record.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(_split_files, "path string, record binary")


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
        is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
        records = _iter_records(gzip.GzipFile(fileobj=stream) if is_gzipped else stream)
        while batch_records := _take_batch(records):
            columns = [
                pa.repeat(path, len(batch_records)),
                pa.array(batch_records, pa.binary()),
            ]
            yield pa.record_batch(columns, ["path", "record"])


def _iter_records(stream: BinaryIO) -> Iterator[bytes | None]:
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                header = bytearray(line)
                while line.strip():
                    header += (line := stream.readline())
                length_match = _CONTENT_LENGTH_PATTERN.search(header)
                yield bytes(header) + stream.read(
                    int(length_match[1]) if length_match else 0
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _take_batch(records: Iterator[bytes | None]) -> list[bytes | None]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record or b"")
        if n_bytes >= _BATCH_BYTES:
            break
    return batch
