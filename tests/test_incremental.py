"""Tests for incremental exports, including failure recovery and idempotent reruns."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest

from rowferry.columns import FILE
from rowferry.jobs.changes import ChangeExport
from rowferry.jobs.incremental import KeyedExport, export_increment, refresh_hours
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.sinks.drills import PlannedStop, fail_before_commit
from rowferry.sinks.export import Export, ResumeError
from tests.support import (
    count_rows_by_value,
    csv_line,
    read_published_files,
    read_published_records,
)

CHANGES_SCHEMA = "id bigint, name string, value string, version int"


@pytest.mark.parametrize(
    ("kind", "marks"),
    [
        ("bigint", [9, 10, 11]),
        ("date", [date(2024, 1, day) for day in (1, 2, 3)]),
        ("timestamp_ntz", [datetime(2024, 3, 31, 2, 30, 0, n) for n in range(3)]),
        (
            "timestamp",
            [datetime(2024, 10, 27, 1, 30, 0, n, timezone.utc) for n in range(3)],
        ),
    ],
)
def test_failure_before_watermark_commit_does_not_lose_or_duplicate_rows(
    spark, out, kind, marks
):
    rows = [(n, marks[n // 2]) for n in range(6)]

    def run(row_count, **options):
        source_df = spark.createDataFrame(rows[:row_count], f"id int, stored {kind}")
        return export_increment(source_df, Export(spark, out, **options), "stored")

    assert run(0).facts == {"records_processed": 0, "mark": None}
    run(2)
    files_before = read_published_files(out)
    with pytest.raises(PlannedStop):
        run(4, before_commit=fail_before_commit(3))
    assert [run(6).facts["records_processed"] for _ in range(3)] == [4, 0, 0]
    assert files_before.items() <= read_published_files(out).items()
    assert sorted(
        record[0] for record in read_published_records(out).elements()
    ) == list("012345")


def test_backfill_writes_only_hourly_partitions_with_new_rows(spark, out):
    hours = [datetime(2024, 3, 31, hour) for hour in range(4)]
    initial_rows = [(0, hours[0]), (1, hours[1]), (2, hours[2])]
    updated_rows = [*initial_rows, (3, hours[1]), (4, hours[3]), (5, None)]
    schema = "id int, booked timestamp_ntz"

    def run(rows, **options):
        target = Export(spark, out, **options)
        return refresh_hours(spark.createDataFrame(rows, schema), target, "booked")

    assert run(initial_rows) == ["2024-03-31/00", "2024-03-31/01", "2024-03-31/02"]
    unchanged_files = read_published_files(out / "2024-03-31/02")
    with pytest.raises(PlannedStop):
        run(updated_rows, before_commit=fail_before_commit(2))
    assert run(updated_rows) == ["2024-03-31/01", "2024-03-31/03", "unknown"]
    assert run(updated_rows) == []
    assert run([*updated_rows, (6, None)]) == ["unknown"]
    full_export = Export(spark, out.parent / "fresh")
    refresh_hours(
        spark.createDataFrame([*updated_rows, (6, None)], schema), full_export, "booked"
    )
    assert read_published_records(out) == read_published_records(out.parent / "fresh")
    assert read_published_files(out / "2024-03-31/02") == unchanged_files


def test_merge_is_idempotent_and_rewrites_only_affected_blocks(spark, tmp_path, out):
    null_key_export = Export(spark, tmp_path / "keyless")
    initial_rows = [(1, "a", "b"), (2, "c,", "d"), (10, "e", "f")]
    first_batch = [
        (1, "new", None, 2),
        (1, "older", "x", 1),
        (-1, "added", "x", None),
        (None, "no id", "x", 9),
    ]

    def merge(changes, batch_id, **options):
        keyed_export = KeyedExport(
            Export(spark, out, **options), RECORD_SCHEMA, "id", block_size=10
        )
        keyed_export.create(spark.createDataFrame(initial_rows, RECORD_SCHEMA))
        keyed_export.merge(
            spark.createDataFrame(changes, CHANGES_SCHEMA),
            ["version"],
            batch_id,
            null_key_export,
        )
        return keyed_export

    with pytest.raises(PlannedStop):
        merge(first_batch, 1, before_commit=fail_before_commit(2))
    merge(first_batch, 1)
    merge([(-1, "newest", "y", 1)], 2)
    keyed_export = merge(first_batch, 1)
    expected = [(-1, "newest", "y"), (1, "new", None), (2, "c,", "d"), (10, "e", "f")]
    assert count_rows_by_value(keyed_export.read().drop(FILE)) == count_rows_by_value(
        expected
    )
    assert read_published_records(out) == Counter(map(csv_line, expected))
    commit_prefixes = {
        name.rpartition("-part")[0] for name in read_published_files(out)
    }
    assert commit_prefixes == {"-1/data-3", "0/data-2", "1/data-1"}
    assert read_published_records(tmp_path / "keyless") == {",no id,x,9": 1}


def test_keyed_export_rejects_block_size_change(spark, out):
    KeyedExport(Export(spark, out), RECORD_SCHEMA, "id", block_size=10)
    with pytest.raises(ResumeError, match="block size"):
        KeyedExport(Export(spark, out), RECORD_SCHEMA, "id", block_size=20)


def test_merge_with_sparse_ids_reads_and_replaces_only_affected_blocks(
    spark, tmp_path, out
):
    keyed_export = KeyedExport(Export(spark, out), RECORD_SCHEMA, "id", block_size=1)
    keyed_export.create(
        spark.createDataFrame([(n, "old", None) for n in (5, 6, 65_526)], RECORD_SCHEMA)
    )
    # Inject a corrupt record that would fail the merge if its file were read.
    (out / "6/data-1-part-0.csv").write_text("damaged\n")
    changes_df = spark.createDataFrame(
        [(5, "new", None, 1), (2**62, "new", None, 1)], CHANGES_SCHEMA
    )
    commit = keyed_export.merge(
        changes_df, ["version"], 1, Export(spark, tmp_path / "keyless")
    )
    assert list(commit.retired) == ["5/data-1-part-0.csv"]
    assert read_published_records(out) == Counter(
        ["5,new,", "damaged", "65526,old,", f"{2**62},new,"]
    )


def test_hourly_change_export_resumes_after_failure_without_gaps_or_overlap(spark, out):
    def timestamp_at(hour):
        return datetime(2024, 3, 31, hour)

    changes = [
        (0, 1, "a"),
        (0, 2, "b"),
        (1, 1, "x"),
        (1, 1, "a"),
        (2, 2, None),
        (3, 1, "A"),
    ]
    rows = [
        (n, timestamp_at(hour), key, not name, name)
        for n, (hour, key, name) in enumerate(changes)
    ]
    schema = "change_no int, committed_at timestamp_ntz, id int, is_delete boolean, name string"

    def advance(hour, **options):
        changelog_df = spark.createDataFrame(rows, schema)
        ChangeExport(
            changelog_df, Export(spark, out, **options), timestamp_at(1)
        ).advance(timestamp_at(hour))

    advance(2)
    files_before = read_published_files(out)
    with pytest.raises(PlannedStop):
        advance(3, before_commit=fail_before_commit(2))
    advance(4)
    advance(4)
    assert files_before.items() <= read_published_files(out).items()
    expected = ["1,insert,a", "2,insert,b", "2,delete,", "1,update,A"]
    assert read_published_records(out) == Counter(expected)
