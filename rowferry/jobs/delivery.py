"""Verifiable exports: CSV files with a manifest, or the same data in multiple formats."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.columns import FILE, ORDER, SERIES
from rowferry.functions.numbers import LONG_MAX, floor_divide
from rowferry.functions.text import column
from rowferry.operators.layout import repartition_by_file
from rowferry.session import run_concurrently, create_small_dataframe
from rowferry.sinks.export import DEFAULT_SERIES, Export
from rowferry.sinks.formats import CSV, JSON, PARQUET, FileFormat
from rowferry.storage import Folder, escape_glob

DEFAULT_FILE_BLOCK_SIZE = 1_000_000
SUCCESS_MARKER = "_SUCCESS"

_DATA_COMMIT, _MANIFEST_COMMIT = 0, 1
_MANIFEST_SCHEMA = (
    "block_no bigint, file_name string, n_rows bigint, min_id bigint, max_id bigint, "
    "n_bytes bigint, sha256 string"
)


def export_with_manifest(
    df: DataFrame, export: Export, key: str, block_size: int = DEFAULT_FILE_BLOCK_SIZE
) -> DataFrame:
    """Write one CSV file per key block, sorted by key, then write and return the manifest.

    `key` must be unique. File names and contents are deterministic for a given table. Each file
    has at most `block_size` rows; choose it so that one file fits in a task's memory for hashing.
    The manifest is computed from the published files.
    """
    block_no = floor_divide(column(key), block_size)
    export.write(
        repartition_by_file(df.withColumns({SERIES: block_no, ORDER: column(key)})),
        _DATA_COMMIT,
    )
    _get_manifest_export(export).write(
        describe_files(export, df.schema, key), _MANIFEST_COMMIT
    )
    return read_manifest(export)


def read_manifest(export: Export) -> DataFrame:
    manifest_df = _get_manifest_export(export).read(_MANIFEST_SCHEMA)
    return manifest_df.filter(F.col(FILE)["folder"] == "").drop(FILE)


def check_against_manifest(export: Export) -> DataFrame:
    """Return (block_no, file_name, n_bytes, status) for each file in the manifest or the folder.

    The status is 'ok', 'missing', 'unlisted' or 'altered'. Every visible file except the manifest
    is checked, regardless of name or size, and `file_name` is its path relative to the folder.
    The check is meant for downstream consumers, so it only needs access to the folder.
    """
    manifest_df = read_manifest(export)
    manifest_export = _get_manifest_export(export)
    max_bytes = manifest_df.agg(F.max("n_bytes")).first()[0] or 0
    manifest_pattern = rf"\A{manifest_export.prefix}-{_MANIFEST_COMMIT}-{DEFAULT_SERIES}-\d+\{manifest_export.suffix}\z"
    actual_df = _list_visible_files(export).filter(
        ~F.col("file_name").rlike(manifest_pattern)
    )
    # A file larger than every manifest entry cannot match any of them, so skip reading it.
    checksums_df = file_checksums(export, max_bytes).drop("n_bytes")
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.isnull("n_bytes"), "missing")
        .when(F.col("sha256") == F.col("listed"), "ok")
        .otherwise("altered")
    )
    expected_df = manifest_df.select(
        "block_no", "file_name", F.col("sha256").alias("listed")
    )
    joined_df = expected_df.join(actual_df, "file_name", "full").join(
        checksums_df, "file_name", "left"
    )
    return joined_df.select("block_no", "file_name", "n_bytes", status.alias("status"))


def describe_files(export: Export, schema: StructType, key: str) -> DataFrame:
    """Return each published file's block number, record count, key range, size and checksum."""
    file = F.col(FILE)
    stats_df = (
        export.read(schema)
        .groupBy(
            file.series.cast("bigint").alias("block_no"),
            file["name"].alias("file_name"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.min(column(key)).alias("min_id"),
            F.max(column(key)).alias("max_id"),
        )
    )
    joined_df = stats_df.join(file_checksums(export), "file_name")
    return joined_df.select(*stats_df.columns, "n_bytes", "sha256")


def file_checksums(export: Export, max_bytes: int = LONG_MAX) -> DataFrame:
    """Return (file_name, n_bytes, sha256) per published file, with paths relative to the export."""
    file = F.col(FILE)
    path = F.concat_ws("/", F.nullif(file["folder"], F.lit("")), file["name"]).alias(
        "file_name"
    )
    files_df = export.read_bytes().filter(F.col("length") <= max_bytes)
    checksum = F.sha2("content", 256).alias("sha256")
    return files_df.select(path, F.col("length").alias("n_bytes"), checksum)


def export_in_formats(
    df: DataFrame, path: str, extra_formats: Sequence[FileFormat] = (CSV, JSON)
) -> dict[str, Export]:
    """Export a snapshot of `df` as Parquet and in `extra_formats`, with one folder per format.

    The source is read once and written to Parquet, and the other formats are derived from those
    files. This keeps the outputs consistent even if the source changes or the job restarts.
    The `_SUCCESS` marker is written last.
    """
    spark = df.sparkSession
    exports = {
        fmt.name: Export(spark, f"{path}/{fmt.name}", fmt) for fmt in extra_formats
    }
    parquet_export = Export(spark, f"{path}/{PARQUET.name}", PARQUET)
    parquet_export.write(df)
    snapshot_df = parquet_export.read(df.schema).drop(FILE)
    run_concurrently(spark, lambda export: export.write(snapshot_df), exports.values())
    root = Folder(spark, path)
    if not root.exists(SUCCESS_MARKER):
        root.create_text(SUCCESS_MARKER, "")
    return exports | {PARQUET.name: parquet_export}


def _get_manifest_export(export: Export) -> Export:
    return Export(export.spark, export.root.uri, JSON, prefix="manifest")


def _list_visible_files(export: Export) -> DataFrame:
    """Return (file_name, n_bytes) for all visible files.

    Spark lists empty files but returns no rows for them, so sizes are joined onto the listing.
    """
    reader = export.spark.read.format("binaryFile")
    files_df = reader.load(escape_glob(export.root.uri), recursiveFileLookup=True)
    root_depth = len(urlsplit(quote(export.root.uri, safe="/:")).path.split("/"))
    paths = [
        "/".join(unquote(urlsplit(uri).path).split("/")[root_depth:])
        for uri in files_df.inputFiles()
    ]
    sizes_df = files_df.select(
        F.substr("path", F.lit(len(export.root.uri) + 2)), "length"
    )
    listing_df = create_small_dataframe(export.spark, zip(paths), "file_name string")
    return listing_df.join(
        sizes_df.toDF("file_name", "n_bytes"), "file_name", "left"
    ).fillna(0)
