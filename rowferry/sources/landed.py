"""Files that earlier exports of (id, name, value) left on shared storage.

They are handled as a table of (file_path, modified_at, file_text), one row per file. Splitting
and parsing happen within each row and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import parsing
from rowferry.functions.clock import UNKNOWN_HOUR
from rowferry.session import create_small_dataframe, get_task_count
from rowferry.storage import UNLIMITED_FILE_AGE_OPTIONS, Folder, escape_glob
from rowferry.task_files import add_content, list_files

_HOUR_FOLDER_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}(?:--|/)[0-9]{2})/"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(spark: SparkSession, path: str, *, follow: bool = False) -> DataFrame:
    """Read the visible, non-empty files under `path`, streaming them as they arrive if `follow`.

    Spark skips names that start with a dot or an underscore. Returned paths are relative to `path`.
    """
    root_uri = Folder(spark, path).uri
    reader = (
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS) if follow else spark.read
    )
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(escape_glob(root_uri), recursiveFileLookup=True).selectExpr(
        f"substring(path, {len(root_uri) + 2}) AS file_path",
        "modificationTime AS modified_at",
        "cast(content AS STRING) AS file_text",
    )


def read_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under `path` for auditing, including hidden and empty files.

    Subdirectories are listed on the executors, then the listing is repartitioned for reading.
    """
    root = Folder(spark, path)
    num_partitions = get_task_count(spark)
    listing_schema = "file_path string, modified_at timestamp"
    return (
        create_small_dataframe(spark, zip(root.glob("*")), "entry string")
        .repartition(num_partitions, "entry")
        .mapInArrow(partial(list_files, root.uri), listing_schema)
        .repartition(num_partitions, "file_path")
        .mapInArrow(partial(add_content, root.uri), f"{listing_schema}, content binary")
        .selectExpr("file_path", "modified_at", "cast(content AS STRING) AS file_text")
    )


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def is_published() -> Column:
    """Check whether a file is finalized: its name ends in .csv and does not start with a dot."""
    return file_name().endswith(".csv") & ~file_name().startswith(".")


def nested_hour() -> Column:
    """Extract a file's hourly partition as yyyy-MM-dd/HH, regardless of directory layout."""
    hour = F.replace(
        F.regexp_extract("file_path", _HOUR_FOLDER_PATTERN, 1), F.lit("--"), F.lit("/")
    )
    return F.when(hour == "", UNKNOWN_HOUR).otherwise(hour)


def record_counts() -> list[Column]:
    """Count each file's valid (`n_good`) and invalid (`n_unreadable`) non-empty records."""
    records = parsing.split_records(F.col("file_text"))
    valid_count = F.size(F.filter(records, parsing.is_good)).cast("bigint")
    return [
        valid_count.alias("n_good"),
        (F.size(records) - valid_count).alias("n_unreadable"),
    ]


def parse_valid_records(files_df: DataFrame) -> DataFrame:
    """Parse the valid records in published files, keeping all file columns except `file_text`.

    Adds id, name, value and `raw_text` (the record without its trailing LF). `record_no` is the
    1-based position among a file's non-empty records, and `good_no` among its valid records.
    """
    record = F.col("record")
    return (
        _explode_matching_records(files_df, parsing.is_good)
        .withColumn("good_no", F.col("position") + 1)
        .withColumns(parsing.parse_record_fields(record))
        .withColumn("raw_text", parsing.strip_line_terminator(record))
        .drop("position", "record")
    )


def parse_invalid_records(files_df: DataFrame) -> DataFrame:
    """Return (file_path, record_no, status, raw_text) for truncated ('cut') or malformed records."""
    record = F.col("record")
    is_truncated = parsing.is_truncated(record)
    return _explode_matching_records(
        files_df, lambda record: ~parsing.is_good(record)
    ).select(
        "file_path",
        "record_no",
        F.when(is_truncated, "cut").otherwise("malformed").alias("status"),
        F.when(is_truncated, record)
        .otherwise(parsing.strip_line_terminator(record))
        .alias("raw_text"),
    )


def _explode_matching_records(
    files_df: DataFrame, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per matching `record`, with its 0-based `position` among its file's matches."""
    numbered_records = F.transform(
        parsing.split_records(F.col("file_text")),
        lambda record, index: F.struct(
            (index + 1).alias("record_no"), record.alias("record")
        ),
    )
    exploded = F.posexplode(
        F.filter(numbered_records, lambda entry: predicate(entry.record))
    )
    metadata_cols = [name for name in files_df.columns if name != "file_text"]
    return (
        files_df.filter(is_published())
        .select(*metadata_cols, exploded.alias("position", "entry"))
        .select(*metadata_cols, "position", "entry.*")
    )
