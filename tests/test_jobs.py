"""End-to-end tests for export jobs: failures, restarts, validation errors and metrics."""

import hashlib
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowferry.columns import FILE
from rowferry.jobs.configured import run_export
from rowferry.jobs.delivery import (
    check_against_manifest,
    export_in_formats,
    export_with_manifest,
    file_checksums,
)
from rowferry.jobs.ranged import (
    export_by_ranges,
)
from rowferry.jobs.unsplit import export_or_quarantine, export_result
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.operators.counters import RowError
from rowferry.settings import ExportOptions
from rowferry.sinks.drills import PlannedStop
from rowferry.sinks.export import Export, ResumeError
from rowferry.sinks.formats import PARQUET
from rowferry.sources.tables import FileTable
from tests.awkward_tables import dirty_records
from tests.support import (
    count_rows_by_value,
    csv_line,
    read_published_files,
    read_published_records,
    create_failing_export,
)

ROWS = dirty_records(seed=8, count=300)
KEYED_ROWS = [row for row in ROWS if row[0] is not None]
DENSE_ROWS = [(n, f"name {n}", "a,b") for n in range(81)]
UNVALIDATED_SCHEMA = (
    "row_no bigint, ref_no decimal(30,10), caption string, quantity int"
)
UNVALIDATED_ROWS = [
    (n, Decimal(ref_no), "c", -n) for n, ref_no in enumerate(["1", "2.5", "3", "1e19"])
]
EVENING = datetime(2024, 4, 1, 23, 30)
MORNING = datetime(2024, 4, 2, 6)


def expected_csv_lines(rows):
    return Counter(map(csv_line, rows))


def file_fingerprints(root):
    """Return the inode and mtime of each published file, for detecting rewrites."""
    stats = {name: (root / name).stat() for name in read_published_files(root)}
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in stats.items()}


@pytest.mark.parametrize("readers", [1, 4])
def test_unsplit_export_restarted_in_later_hour_writes_rows_exactly_once(
    spark, out, readers
):
    df = spark.createDataFrame(ROWS, RECORD_SCHEMA).repartition(readers)
    run = partial(export_result, df, redistribute=readers == 1)
    with pytest.raises(PlannedStop):
        run(create_failing_export(spark, out, 0), run_time=EVENING)
    for run_time in (MORNING, EVENING):
        commit = run(Export(spark, out), run_time=run_time)
        assert commit.facts == {"records_processed": len(ROWS)}
    assert list(read_published_files(out)) == [
        f"2024-04-02--06/data-0-{writer}-0.csv" for writer in range(4)
    ]
    assert read_published_records(out) == expected_csv_lines(ROWS)


def test_unsplit_export_supports_parquet(spark, out):
    export = Export(spark, out, PARQUET)
    export_result(spark.createDataFrame(ROWS, RECORD_SCHEMA), export)
    assert count_rows_by_value(export.read().drop(FILE)) == count_rows_by_value(ROWS)


def test_invalid_rows_are_reported_and_nothing_is_published(spark, out):
    df = spark.createDataFrame(UNVALIDATED_ROWS, UNVALIDATED_SCHEMA)
    with pytest.raises(RowError, match="row_no = 1") as exc_info:
        export_result(df, Export(spark, out), columns=df.columns[1:])
    assert (exc_info.value.errors, exc_info.value.first_bad) == (2, 1)
    assert read_published_files(out) == {}


def test_quarantine_preserves_original_values_partitioned_by_reason(spark, out):
    df = spark.createDataFrame(UNVALIDATED_ROWS, UNVALIDATED_SCHEMA).drop("row_no")
    commit = export_or_quarantine(df, Export(spark, out), RECORD_SCHEMA)
    assert commit.facts == {"records_processed": 2, "errors": 2}
    assert read_published_records(out / "export") == {"1,c,0": 1, "3,c,-2": 1}
    assert read_published_records(out / "quarantine/fraction") == {
        "2.5000000000,c,-1": 1
    }
    assert read_published_records(out / "quarantine/overflow") == {
        f"{10**19}.0000000000,c,-3": 1
    }


def test_failure_in_one_source_file_leaves_other_file_groups_published(
    spark, tmp_path, out
):
    spark.range(0, 400, 1, 20).write.parquet(str(tmp_path / "t.parquet"))
    table = FileTable(spark, tmp_path, "t")
    export = Export(spark, out)
    with pytest.raises(RowError):
        export_by_ranges(table, export, "id", splits=3, bad=F.col("id") == 399)
    published_ids = [int(line) for line in read_published_records(out)]
    retry_result = export_by_ranges(
        table, export, "id", splits=3, bad=F.col("id").isin(published_ids)
    )
    assert published_ids and retry_result.records_processed == 400 - len(published_ids)
    assert read_published_records(out) == expected_csv_lines(zip(range(400)))


def test_configured_export_rejects_resume_when_source_files_change(
    spark, tmp_path, out
):
    writer = spark.range(5).write.mode("append")
    writer.parquet(str(tmp_path / "t.parquet"))
    run_export(
        FileTable(spark, tmp_path, "t"), Export(spark, out), ExportOptions(splits=2)
    )
    writer.parquet(str(tmp_path / "t.parquet"))
    with pytest.raises(ResumeError, match="other table files"):
        run_export(
            FileTable(spark, tmp_path, "t"), Export(spark, out), ExportOptions(splits=2)
        )


def test_manifest_export_is_independent_of_row_order(spark, tmp_path):
    rows = [(n * 7 - 300, name, value) for n, (_, name, value) in enumerate(ROWS)]
    for name, ordered_rows in (("one", rows), ("two", rows[::-1])):
        export = Export(spark, tmp_path / name)
        manifest_df = export_with_manifest(
            spark.createDataFrame(ordered_rows, RECORD_SCHEMA), export, "id", 500
        )
    files = read_published_files(tmp_path / "two")
    assert read_published_files(tmp_path / "one") == files
    expected = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
        if name.endswith(".csv")
    ]
    assert count_rows_by_value(
        manifest_df.select("file_name", "n_bytes", "sha256")
    ) == count_rows_by_value(expected)
    assert count_rows_by_value(file_checksums(export)) == count_rows_by_value(expected)


def test_manifest_check_detects_altered_missing_and_unlisted_files(
    spark, tmp_path, out
):
    source_export = Export(spark, tmp_path / "sent")
    export_with_manifest(
        spark.createDataFrame(DENSE_ROWS, RECORD_SCHEMA), source_export, "id", 20
    )
    files = read_published_files(tmp_path / "sent")
    # Simulate transfer errors: modified, emptied or repeated content, and renamed, copied or extra files.
    files["data-0-1-0.csv"] = files["data-0-1-0.csv"].upper()
    files["data-0-2-0.csv.bak"] = files.pop("data-0-2-0.csv")
    files["data-0-3-0.csv"] *= 2
    files["data-0-4-0.csv"] = files["extra 100%.csv"] = b""
    files["old/data-0-0-0.csv"] = files["data-0-0-0.csv"]
    (out / "old").mkdir(parents=True)
    for name, content in files.items():
        (out / name).write_bytes(content)
    results = {
        row.file_name: row
        for row in check_against_manifest(Export(spark, out)).collect()
    }
    assert {name: (row.block_no, row.status) for name, row in results.items()} == {
        "data-0-0-0.csv": (0, "ok"),
        "data-0-1-0.csv": (1, "altered"),
        "data-0-2-0.csv": (2, "missing"),
        "data-0-3-0.csv": (3, "altered"),
        "data-0-4-0.csv": (4, "altered"),
        "data-0-2-0.csv.bak": (None, "unlisted"),
        "extra 100%.csv": (None, "unlisted"),
        "old/data-0-0-0.csv": (None, "unlisted"),
    }
    assert all(
        row.n_bytes == len(files[name])
        for name, row in results.items()
        if name in files
    )


def test_manifest_is_not_published_before_data_files(spark, out):
    with pytest.raises(PlannedStop):
        export_with_manifest(
            spark.createDataFrame(DENSE_ROWS, RECORD_SCHEMA),
            create_failing_export(spark, out, 0),
            "id",
        )
    assert read_published_files(out) == {}


def test_all_formats_use_original_snapshot_after_restart(spark, out, monkeypatch):
    original_write = Export.write

    def fail_for_json(export, df):
        if export.file_format.name == "json":
            raise PlannedStop
        return original_write(export, df)

    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(Export, "write", fail_for_json)
        export_in_formats(spark.createDataFrame(DENSE_ROWS, RECORD_SCHEMA), str(out))
    assert not (out / "_SUCCESS").exists()
    exports = export_in_formats(spark.createDataFrame(ROWS, RECORD_SCHEMA), str(out))
    assert (out / "_SUCCESS").exists() and exports.keys() == {"csv", "json", "parquet"}
    for export in exports.values():
        assert count_rows_by_value(
            export.read(RECORD_SCHEMA).drop(FILE)
        ) == count_rows_by_value(DENSE_ROWS)
