"""Shared helpers for the predefined queries: export setup and file metadata columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.columns import FILE, LINE
from rowferry.session import new_scratch_path
from rowferry.sinks.export import Export
from rowferry.sinks.formats import CSV, FileFormat
from rowferry.sources.tables import read_table
from rowferry.streaming.run import StreamRun


def create_export(
    spark: SparkSession, label: str, file_format: FileFormat = CSV, **options
) -> Export:
    """Create an empty export in the cluster's shared scratch directory."""
    return Export(spark, new_scratch_path(spark, label), file_format, **options)


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Create a bounded stream run with a new checkpoint and one state partition per core."""
    num_cores = spark.sparkContext.defaultParallelism
    return StreamRun(
        new_scratch_path(spark, "progress"), bounded=True, state_partitions=num_cores
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_table_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    table_columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run `report_fn` on each table's columns and union the results, prepending `table_name`."""
    reports = {
        name: report_fn(read_table(spark, data_dir, name), table_columns[name])
        for name in table_columns
    }
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )


def bucket() -> Column:
    return F.col(FILE)["folder"].alias("bucket")


def file_name() -> Column:
    return F.col(FILE)["name"].alias("file_name")


def file_bytes() -> Column:
    return F.col(FILE)["bytes"].alias("file_bytes")


def commit_no() -> Column:
    return F.col(FILE)["commit_no"].alias("commit_no")


def series(alias: str, data_type: str = "int") -> Column:
    """Return the series label from the file name, such as the split or writer ID."""
    return F.col(FILE)["series"].cast(data_type).alias(alias)


def line() -> Column:
    return F.col(LINE).alias("line")


def leading_id(alias: str) -> Column:
    """Parse the first field of a CSV record as a bigint."""
    return F.substring_index(LINE, ",", 1).cast("bigint").alias(alias)


def row_count() -> Column:
    return F.count("*").alias("n_rows")


def total_amount() -> Column:
    return F.sum(F.col("amount").cast("decimal(38,2)")).alias("total_amount")
