"""Test helpers for comparing results with DuckDB and inspecting exported files without Spark."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rowferry.sinks.drills import fail_before_commit
from rowferry.sinks.export import Export


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, query: str, data_dir: str, ignored_columns: Iterable[str] = ()
) -> None:
    """Assert that `result`, excluding `ignored_columns`, matches the query's schema and rows."""
    actual = result.toArrow().drop_columns(list(ignored_columns))
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(expected)
    actual_rows = _table_multiset(actual)
    expected_rows = _table_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"


def count_rows_by_value(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each distinct row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def create_failing_export(
    spark: SparkSession, root: Path, commit_number: int, of: int | None = None
) -> Export:
    """Create an export that fails after staging commit `commit_number` but before committing it."""
    return Export(spark, root, before_commit=fail_before_commit(commit_number, of))


def read_published_files(root: Path) -> dict[str, bytes]:
    """Return file contents by relative path, skipping hidden (`.` or `_`) files and directories."""
    paths = sorted(path.relative_to(root) for path in root.rglob("*") if path.is_file())
    visible_paths = [
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    ]
    return {str(path): (root / path).read_bytes() for path in visible_paths}


def split_csv_records(content: bytes) -> list[str]:
    """Split CSV content into records, dropping each record's trailing LF."""
    return re.findall(r'((?:[^"\n]|"[^"]*")*)\n', content.decode())


def read_published_records(root: Path) -> Counter:
    return Counter(
        record
        for content in read_published_files(root).values()
        for record in split_csv_records(content)
    )


def csv_line(row: Iterable) -> str:
    """Format a row of integers and strings as a CSV record."""
    fields = ["" if value is None else str(value) for value in row]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if set(f) & set(',"\n') else f for f in fields
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def file_writes(spark: SparkSession) -> Iterator[list[Counter]]:
    """Yield a list, populated on exit, of plan operator counts per export write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    operator_counts = []

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(100)
        return [executions.apply(index) for index in range(executions.size())]

    baseline_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield operator_counts
    for execution in get_recent_executions():
        plan = execution.physicalPlanDescription()
        if execution.executionId() > baseline_id and "/_staging/" in plan:
            plan_tree = plan.split("\n\n")[0].split("== Initial Plan ==")[0]
            operator_counts.append(Counter(re.findall(r"(\w+) \(\d+\)", plan_tree)))


@contextmanager
def joined_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list, populated on exit, of output row counts for each join run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    row_counts = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_recent_execution_ids() -> list[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return [
            execution.executionId()
            for execution in as_java(status_store.executionsList().takeRight(100))
        ]

    baseline_id = max(get_recent_execution_ids(), default=-1)
    yield row_counts
    for execution_id in (i for i in get_recent_execution_ids() if i > baseline_id):
        metric_values = {
            pair._1(): pair._2()
            for pair in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        nodes = as_java(status_store.planGraph(execution_id).allNodes())
        joins = [node for node in nodes if "Join" in node.name()]
        for metric in (metric for join in joins for metric in as_java(join.metrics())):
            if (
                metric.name() == "number of output rows"
                and metric.accumulatorId() in metric_values
            ):
                row_counts.append(
                    int(metric_values[metric.accumulatorId()].replace(",", ""))
                )


def _column_types(table: pa.Table) -> list[tuple]:
    return list(zip(table.schema.names, table.schema.types))


def _table_multiset(table: pa.Table) -> Counter:
    # Compare rows by repr so that NaN equals NaN and 0.0 differs from -0.0.
    return Counter(map(repr, zip(*(column.to_pylist() for column in table.columns))))
