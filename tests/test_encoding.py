"""Tests for string conversion, CSV encoding, custom mappings and schema binding."""

import json
import os
import random
import struct
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from rowferry.columns import FILE
from rowferry.functions.text import UnsupportedColumnsError
from rowferry.jobs.unsplit import export_result
from rowferry.operators.binding import RECORD_SCHEMA, SchemaBinding, bind_to_schema
from rowferry.operators.encoding import (
    encode_csv,
    encode_tsv,
    flatten_columns,
    stringify,
    make_worker_mapping,
)
from rowferry.queries.encoding import export_nested_columns
from rowferry.sinks.export import Export
from tests.awkward_tables import dirty_records
from tests.support import (
    count_rows_by_value,
    physical_plan,
    read_published_files,
    read_published_records,
    run_sql,
)

EDGE_CASE_ROWS = [
    ((1, "plain", "x"), "1,plain,x"),
    ((2, "a,b", "x"), '2,"a,b",x'),
    ((3, 'say "hi"', "x"), '3,"say ""hi""",x'),
    ((4, "l1\nl2", "x"), '4,"l1\nl2",x'),
    ((5, None, "x"), "5,,x"),
    ((6, "", "x"), "6,,x"),
    ((7, " pad ", "x"), "7, pad ,x"),
    ((8, "a\rb", "x"), "8,a\rb,x"),
    ((9, "a\\b", "x"), "9,a\\b,x"),
    ((10, "é漢😀", "x"), "10,é漢😀,x"),
    ((11, '"', ","), '11,"""",","'),
    ((12, "a\r\nb", "x"), '12,"a\r\nb",x'),
    ((None, None, None), ",,"),
]


def test_csv_export_writes_expected_bytes(spark, out):
    df = spark.createDataFrame(
        [row for row, _ in EDGE_CASE_ROWS], RECORD_SCHEMA
    ).coalesce(1)
    Export(spark, out).write(df)
    expected = "".join(f"{line}\n" for _, line in EDGE_CASE_ROWS).encode()
    assert read_published_files(out) == {"data-0-part-0.csv": expected}


def test_csv_round_trip_preserves_values_except_empty_strings(spark, out):
    rows = dirty_records(seed=2, count=5000)
    export = Export(spark, out)
    export.write(spark.createDataFrame(rows, RECORD_SCHEMA))
    expected = [(key, name or None, value or None) for key, name, value in rows]
    assert count_rows_by_value(
        export.read(RECORD_SCHEMA).drop(FILE)
    ) == count_rows_by_value(expected)


def test_encode_csv_uses_codegen_without_python_udf_or_shuffle(spark, sample_dir):
    plan = physical_plan(
        encode_csv(spark.read.parquet(f"{sample_dir}/ledger_entries.parquet"))
    )
    assert plan.startswith("*(1) Project")
    assert "Python" not in plan and "Exchange" not in plan


def test_stringify_uses_shortest_round_trip_float_representation(spark):
    rng = random.Random(3)
    pairs = [struct.unpack("<df", rng.randbytes(12)) for _ in range(5000)]
    pairs = [pair for pair in pairs if np.isfinite(pair).all()]
    string_rows = stringify(
        spark.createDataFrame(pairs, "wide double, narrow float")
    ).collect()
    for (double_value, float_value), row in zip(pairs, string_rows, strict=True):
        assert Decimal(row.wide) == Decimal(repr(double_value))
        assert Decimal(row.narrow) == Decimal(
            np.format_float_scientific(np.float32(float_value))
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_stringify_is_independent_of_session_config(spark, session_setting, ansi):
    session_setting("spark.sql.ansi.enabled", ansi)
    ts = datetime(2024, 3, 31, 2, 30)
    row = (
        Decimal("0.00000001"),
        ts,
        ts.replace(microsecond=120_000, tzinfo=timezone.utc),
    )
    df = spark.createDataFrame(
        [row], "`a.b` decimal(20,8), `c``d` timestamp_ntz, e timestamp"
    )
    expected = ("0.00000001", "2024-03-31 02:30:00.0", "2024-03-31 02:30:00.12")
    assert stringify(df).first() == expected


def test_unsupported_columns_are_reported_before_writing(spark, sample_dir, out):
    attachments_df = spark.read.parquet(f"{sample_dir}/attachments.parquet")
    with pytest.raises(UnsupportedColumnsError) as exc_info:
        Export(spark, out).write(attachments_df)
    assert exc_info.value.columns == ["thumbnail", "keywords", "scan_info"]
    assert not out.exists()


def test_exported_arrays_round_trip_through_json(spark, data_dir):
    exported = {
        row.attachment_id: row.keywords_json and json.loads(row.keywords_json)
        for row in export_nested_columns(spark, data_dir).collect()
    }
    source = run_sql(
        "SELECT attachment_id, keywords FROM attachments", data_dir
    ).to_pydict()
    assert exported == dict(zip(source["attachment_id"], source["keywords"]))


def test_flatten_columns_recurses_into_nested_structs(spark):
    df = spark.sql(
        "SELECT named_struct('a', named_struct('b', X'0A', 'c', map('k', NULL))) AS s"
    )
    assert flatten_columns(df).first().asDict() == {
        "s_a_b_hex": "0A",
        "s_a_c_json": '{"k":null}',
    }


def test_encode_tsv_maps_distinct_rows_to_distinct_lines(spark):
    rows = list(
        {*dirty_records(seed=4, count=3000), (1, None, ""), (1, "\\N", ""), (1, "", "")}
    )
    lines = [
        line
        for (line,) in encode_tsv(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()
    ]
    assert len(set(lines)) == len(rows)
    assert all(line.count("\t") == 2 and not set(line) & set("\r\n") for line in lines)


def test_worker_mapping_runs_setup_and_teardown_once_per_task(spark, tmp_path, out):
    log_path = str(tmp_path / "journal")

    @contextmanager
    def uppercase_mapper():
        log_fd = os.open(log_path, os.O_WRONLY | os.O_CREAT | os.O_APPEND)
        os.write(log_fd, b"open ")
        yield lambda batch: pc.utf8_upper(batch["name"])
        os.write(log_fd, b"close ")
        os.close(log_fd)

    df = spark.range(0, 30, 1, 3).selectExpr(
        "id", "concat('n', id) AS name", "'v' AS value"
    )
    export_result(df, Export(spark, out), mapping=make_worker_mapping(uppercase_mapper))
    assert read_published_records(out) == {f"N{n}": 1 for n in range(30)}
    assert (
        sorted((tmp_path / "journal").read_text().split())
        == ["close"] * 3 + ["open"] * 3
    )


def test_worker_mapping_raises_if_rows_are_dropped(spark):
    @contextmanager
    def row_dropping_mapper():
        yield lambda batch: batch["name"][1:]

    with pytest.raises(PythonException, match="one line for each row"):
        make_worker_mapping(row_dropping_mapper)(
            spark.createDataFrame([(1, "a", "b")], RECORD_SCHEMA)
        ).collect()


def test_binding_rejects_column_count_mismatch(spark):
    with pytest.raises(ValueError, match="3 columns are declared, but the input has 1"):
        bind_to_schema(spark.range(1))


@pytest.mark.parametrize(
    ("value", "target", "expected", "misfit"),
    [
        ("12.0000000000BD", "bigint", 12, None),
        ("-0.5BD", "bigint", None, "fraction"),
        ("9223372036854775808BD", "bigint", None, "overflow"),
        ("9223372036854775808D", "bigint", None, "overflow"),
        ("4611686018427387904D", "bigint", 2**62, None),
        ("3000000000L", "int", None, "overflow"),
        ("1.005BD", "decimal(4,2)", None, "fraction"),
        ("100.5BD", "decimal(4,2)", None, "overflow"),
        ("'1.005'", "decimal(4,2)", None, "fraction"),
        ("'1.50'", "decimal(4,1)", Decimal("1.5"), None),
        ("'12'", "bigint", 12, None),
        ("'12x'", "bigint", None, "unreadable"),
        ("cast(NULL AS STRING)", "date", None, None),
    ],
)
def test_binding_never_rounds_or_wraps(spark, value, target, expected, misfit):
    df = spark.sql(f"SELECT {value} AS loose")
    binding = SchemaBinding(df.schema.fields, StructType.fromDDL(f"typed {target}"))
    assert df.select(*binding.fields, binding.misfit).first() == (expected, misfit)
