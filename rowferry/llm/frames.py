"""Shared DataFrame helpers for corpus operators: text, keys, materialization and result columns."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.session import Workspace, new_scratch_path, session_settings

WHITE_SPACE = r"\x20\x09-\x0D"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 digest used as a text's join key."""
    return F.unhex(F.sha2(value, 256))


def id_sort_key() -> Column:
    """Return a numeric sort key for `doc_id` that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns(
        {field: F.col(temp_name)[field] for field in field_names}
    ).drop(temp_name)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Add the columns that `compute` produces from each task's `input_col` batches, in row order.

    Only `input_col` is transferred from the JVM to Python.
    """

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (batch.to_struct_array() for batch in compute(batches))

    # Mark the UDF nondeterministic so filter pushdown on an output column does not evaluate it again.
    return with_struct_fields(
        df, F.arrow_udf(compute_fields, schema).asNondeterministic()(input_col)
    )


def left_join_results(
    df: DataFrame, results: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `results`, which must be unique on the join keys in `on`."""
    join_keys = {name: temp_column_name() for name in on}
    result_col = temp_column_name()
    keyed = df.withColumns({join_keys[name]: expr for name, expr in on.items()})
    conditions = [
        F.col(key) == F.col(result_col)[name] for name, key in join_keys.items()
    ]
    joined = keyed.join(
        results.select(F.struct("*").alias(result_col)), conditions, "left"
    )
    return with_struct_fields(joined, F.col(result_col).dropFields(*on)).drop(
        result_col, *join_keys.values()
    )


def materialize(df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Write `df` to a table in shared storage and clean up its shuffle files.

    The table has the same lifetime as `workspace`. Without a workspace, it is retained so that
    results can still be read from it.
    """
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP):
        return (workspace or Workspace(new_scratch_path(spark, "corpus"))).keep(df)
