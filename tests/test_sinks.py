"""Tests for the commit protocol, file naming, output formats and upsert tables."""

import bz2
import gzip
import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rowferry.columns import FILE, FOLDER, SERIES
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.operators.counters import record_counter
from rowferry.sinks.drills import PlannedStop
from rowferry.sinks.export import Export, ResumeError
from rowferry.sinks.formats import AVRO, CSV, JSON, PARQUET
from rowferry.sinks.latest_table import UpsertTable
from rowferry.storage import Folder
from tests.awkward_tables import dirty_records
from tests.support import (
    count_rows_by_value,
    csv_line,
    read_published_files,
    read_published_records,
    split_csv_records,
    create_failing_export,
)


def create_numbered_rows(spark, count=6):
    df = spark.range(0, count, 1, 1)
    return df.selectExpr(
        "id", f"concat('day/', id % 2) AS {FOLDER}", f"id % 3 - 1 AS {SERIES}"
    )


def test_file_naming_and_file_metadata_on_read(spark, out):
    export = Export(spark, out, prefix="my-table 1", suffix=".da-ta")
    commit = export.write(create_numbered_rows(spark), 7)
    assert commit.files == list(read_published_files(out))
    assert read_published_files(out)["day/1/my-table 1-7--1-0.da-ta"] == b"3\n"
    row = export.read("id bigint").filter("id = 3").first()
    assert row[FILE] == ("day/1", "my-table 1-7--1-0.da-ta", 2, 7, "-1")


def test_successful_write_leaves_only_data_files_and_commit_record(spark, out):
    Export(spark, out).write(create_numbered_rows(spark, 1))
    remaining_files = {
        str(path.relative_to(out)) for path in out.rglob("*") if path.is_file()
    }
    assert remaining_files == {"day/0/data-0--1-0.csv", "_commits/0.json"}


def test_write_is_idempotent_per_commit_number(spark, out):
    first_commit = Export(spark, out).write(
        create_numbered_rows(spark), facts={"by": "first"}
    )
    files_before = read_published_files(out)
    assert (
        Export(spark, out).write(
            create_numbered_rows(spark, 100), facts={"by": "second"}
        )
        == first_commit
    )
    assert read_published_files(out) == files_before


def test_failure_before_commit_publishes_nothing_and_retry_has_no_duplicates(
    spark, out
):
    with pytest.raises(PlannedStop):
        create_failing_export(spark, out, 0).write(create_numbered_rows(spark))
    assert read_published_files(out) == {}
    assert Export(spark, out).read("id bigint").isEmpty()
    Export(spark, out).write(create_numbered_rows(spark))
    assert read_published_records(out) == {str(n): 1 for n in range(6)}


def test_next_run_completes_interrupted_renames(spark, out, monkeypatch):
    original_move = Folder.move

    def move_two_then_fail(folder, moves):
        original_move(folder, dict(list(moves.items())[:2]))
        raise PlannedStop

    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(Folder, "move", move_two_then_fail)
        Export(spark, out).write(create_numbered_rows(spark))
    assert len(read_published_files(out)) == 2
    Export(spark, out).write(create_numbered_rows(spark, 100))
    assert read_published_records(out) == {str(n): 1 for n in range(6)}


def test_rename_interrupted_after_copy_is_not_repeated(spark, out, monkeypatch):
    def copy_one_then_fail(folder, moves):
        source, target = next(iter(moves.items()))
        (out / target).parent.mkdir(parents=True)
        (out / target).write_bytes((out / source).read_bytes())
        raise PlannedStop

    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(Folder, "move", copy_one_then_fail)
        Export(spark, out).write(create_numbered_rows(spark))
    Export(spark, out).write(create_numbered_rows(spark))
    assert read_published_records(out) == {str(n): 1 for n in range(6)}


def test_large_commit_publishes_all_files(spark, out):
    commit = Export(spark, out).write(spark.range(600), max_records=1)
    assert commit.files == list(read_published_files(out)) and len(commit.files) == 600


@pytest.mark.parametrize("stop_at", ["_commits/2.json", "_superseded/", "day/1/"])
def test_multi_page_commit_is_atomic(spark, out, monkeypatch, stop_at):
    monkeypatch.setattr("rowferry.sinks.export._FILES_PER_PAGE", 2)
    export = Export(spark, out)
    original_rename = Folder._rename
    first_commit = export.replace(create_numbered_rows(spark))

    def rename_or_fail(folder, source, target):
        if target.startswith(stop_at):
            raise PlannedStop
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(Folder, "_rename", rename_or_fail)
        export.replace(create_numbered_rows(spark, 3))
    oldest_commit, *later_commits = export.commits()
    assert oldest_commit == first_commit and bool(later_commits) == (
        stop_at != "_commits/2.json"
    )
    assert read_published_records(out) == {
        str(n): 1 for n in range(3 if later_commits else 6)
    }
    pages = [
        json.loads(path.read_text()) for path in (out / "_commits").rglob("*.json")
    ]
    assert max(len(page[key]) for page in pages for key in ("moves", "retired")) == 2


def test_existing_target_file_is_never_overwritten(spark, out):
    out.mkdir()
    (out / "data-0-part-0.csv").write_text("from another job\n")
    for _ in range(2):
        with pytest.raises(FileExistsError):
            Export(spark, out).write(spark.range(0, 1, 1, 1))
    assert read_published_files(out) == {"data-0-part-0.csv": b"from another job\n"}


def test_failed_task_attempt_output_is_not_published_or_counted(spark, out):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    df = spark.range(0, 90_000, 1, 3).mapInArrow(fail_on_first_attempt, "id bigint")
    commit = Export(spark, out).write(df, metrics=record_counter())
    assert commit.facts == {"records_processed": 90_000}
    assert read_published_records(out) == {str(n): 1 for n in range(90_000)}


def test_concurrent_runs_cannot_commit_same_number(spark, out):
    def commit_competing_run(commit_number):
        Export(spark, out).write(create_numbered_rows(spark), commit_number)

    with pytest.raises(FileExistsError):
        Export(spark, out, before_commit=commit_competing_run).write(
            create_numbered_rows(spark, 100)
        )
    assert read_published_records(out) == {str(n): 1 for n in range(6)}


def test_unrelated_files_are_preserved_and_ignored(spark, out):
    (out / "day" / "0").mkdir(parents=True)
    (out / "day" / "0" / "notes.csv").write_text("not a number\n")
    export = Export(spark, out)
    export.write(create_numbered_rows(spark))
    assert read_published_files(out)["day/0/notes.csv"] == b"not a number\n"
    assert export.read("id bigint").count() == 6


@pytest.mark.parametrize("folder", ["../elsewhere", "/top", "_commits", "a/.hidden"])
def test_rejects_partition_path_that_is_hidden_or_outside_export(spark, out, folder):
    with pytest.raises(ValueError, match="hidden or lies outside"):
        Export(spark, out).write(spark.range(1).withColumn(FOLDER, F.lit(folder)))
    assert read_published_files(out.parent) == {}


def test_pinned_values_persist_across_runs(spark, out):
    assert Export(spark, out).pin("plan", {"key": "a"}, lambda: {"n": 1}) == {"n": 1}
    assert Export(spark, out).pin("plan", {"key": "a"}, lambda: {"n": 2}) == {"n": 1}
    with pytest.raises(ResumeError, match="other key"):
        Export(spark, out).pin("plan", {"key": "b"})


def test_read_scans_only_requested_partitions(spark, out):
    export = Export(spark, out, PARQUET)
    export.write(create_numbered_rows(spark))
    partition_df = export.read(folders=["day/1"])
    assert count_rows_by_value(partition_df.select("id")) == count_rows_by_value(
        [(1,), (3,), (5,)]
    )
    assert all("/day/1/" in path for path in partition_df.inputFiles())


@pytest.mark.parametrize(
    ("codec", "ending", "tool"), [("gzip", ".gz", gzip), ("bzip2", ".bz2", bz2)]
)
def test_each_compressed_file_contains_complete_records(
    spark, out, codec, ending, tool
):
    rows = dirty_records(seed=5, count=300)
    export = Export(spark, out, CSV.compressed(codec))
    export.write(spark.createDataFrame(rows, RECORD_SCHEMA))
    files = read_published_files(out)
    assert all(name.endswith(".csv" + ending) for name in files)
    decompressed = [
        line
        for content in files.values()
        for line in split_csv_records(tool.decompress(content))
    ]
    assert sorted(decompressed) == sorted(map(csv_line, rows))
    assert export.read(RECORD_SCHEMA).count() == len(rows)


def test_rejects_unknown_compression_codec():
    with pytest.raises(ValueError, match="unknown compression format 'rar'"):
        CSV.compressed("rar")


# The malformed records are synthetic test data.
@pytest.mark.parametrize("record", ["x,a,b", "1,a", "1,a,b,c", "1.5,a,b"])
def test_read_fails_on_schema_mismatch(spark, out, record):
    out.mkdir()
    (out / "data-0-part-0.csv").write_text(f"1,a,b\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        Export(spark, out).read(RECORD_SCHEMA).collect()


def test_json_lines_preserve_nulls_and_numeric_precision(spark, out):
    df = spark.sql(
        """SELECT 9223372036854775807L AS n, cast(NULL AS STRING) AS nothing, double('NaN') AS odd,
        123456789012.00000001BD AS exact, TIMESTAMP_NTZ '2024-03-31 02:30:00' AS at,
        'a\nb' AS text"""
    )
    Export(spark, out, JSON).write(df)
    (content,) = read_published_files(out).values()
    assert content.count(b"\n") == 1
    assert json.loads(content, parse_float=str) == {
        "n": 2**63 - 1,
        "nothing": None,
        "odd": "NaN",
        "exact": "123456789012.00000001",
        "at": "2024-03-31T02:30:00.000000",
        "text": "a\nb",
    }


def test_avro_files_declare_logical_types(spark, sample_dir, out):
    Export(spark, out, AVRO).write(
        spark.read.parquet(f"{sample_dir}/ledger_entries.parquet")
    )
    for content in read_published_files(out).values():
        assert content.startswith(b"Obj\x01")
        for logical_type in ("decimal", "date", "local-timestamp-micros"):
            assert f'"logicalType":"{logical_type}"'.encode() in content


@pytest.mark.parametrize("moves_before_the_stop", [0, 1, 3])
def test_partition_overwrite_replaces_old_rows_after_recovery(
    spark, out, monkeypatch, moves_before_the_stop
):
    export = Export(spark, out)
    original_rename = Folder._rename
    moved_paths = []
    export.replace(create_numbered_rows(spark))
    (out / "day/0/data-9-foreign-0.csv").write_text("99\n")
    other_partition_files = read_published_files(out / "day/1")

    def rename_or_fail(folder, source, target):
        if not target.startswith("_commits"):
            if len(moved_paths) == moves_before_the_stop:
                raise PlannedStop
            moved_paths.append(source)
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(Folder, "_rename", rename_or_fail)
        export.replace(spark.range(0, 1, 1, 1).withColumn(FOLDER, F.lit("day/0")))
    assert set(read_published_records(out).values()) == {1}
    assert export.latest().number == 2
    assert read_published_records(out / "day/0") == {"0": 1, "99": 1}
    assert read_published_files(out / "day/1") == other_partition_files
    assert read_published_records(out / "_superseded") == {"0": 1, "2": 1, "4": 1}


def test_upsert_table_keeps_latest_versions_and_compacts_layers(spark, out):
    schema = spark.sql("SELECT 1 AS key, 1 AS version").schema
    table = UpsertTable(
        Export(spark, out, PARQUET), schema, ["key"], newest_by=["version"]
    )
    assert table.read().isEmpty()
    batches = [[(1, 5), (2, 1)], [(1, 4)], [], [(2, 3), (2, 2)]]
    batches += [[(3, 1), (1, 6)], [(3, 0)], [(2, 9)]]
    expected = {}
    for batch_id, batch in enumerate(batches):
        commit = table.upsert(spark.createDataFrame(batch, schema), batch_id)
        for key, version in batch:
            expected[key] = max(version, expected.get(key, version))
        assert count_rows_by_value(table.read()) == count_rows_by_value(
            expected.items()
        )
        assert len(commit.facts["layers"]) == (batch_id + 1).bit_count()
    table.upsert(spark.createDataFrame([(1, 99)], schema), 3)
    assert count_rows_by_value(table.read()) == count_rows_by_value(expected.items())
    assert table.superseded() == ["layer-000000", "layer-000001", "layer-000004"]
