"""Tests for loading, cleaning and compacting landed files on disk."""

from collections import Counter

import pytest

from rowferry.columns import FILE
from rowferry.jobs.landed import (
    compact_files,
    export_changes,
    load_files,
    deduplicate_replays,
    repair_blocks,
)
from rowferry.operators.binding import RECORD_SCHEMA
from rowferry.operators.reconcile import audit_files
from rowferry.sinks.export import Export
from rowferry.sinks.formats import PARQUET
from rowferry.sources.landed import read_all_files, read_folder
from tests.support import (
    count_rows_by_value,
    read_published_files,
    read_published_records,
    split_csv_records,
)

# Synthetic files with intentional defects.
FILES = {
    "2024-03-29--20/a.csv": 'id,name,value\n1,"x\n""y""",\n\n02,"needless",\r\n3,"cut\n',
    "2024-03-29/20/b c.csv": "1,newer,z\n4,no,end",
    "2024-03-29/20/.c.csv.inprogress.1": "5,un,finished\n",
    "2024-03-29/20/d.csv.bak": "6,stray,copy\n",
    "elsewhere/e.csv": "7,a,b\n",
    "empty.csv": "",
}
INVALID_RECORDS = [
    ("2024-03-29--20/a.csv", 1, "malformed", "id,name,value"),
    ("2024-03-29--20/a.csv", 4, "cut", '3,"cut\n'),
    ("2024-03-29/20/b c.csv", 2, "cut", "4,no,end"),
]


@pytest.fixture
def files(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "landed [old]" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return read_folder(spark, tmp_path / "landed [old]")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Export(spark, tmp_path / "quarantine", PARQUET)


def test_audit_includes_hidden_and_empty_files(spark, files, tmp_path):
    all_files_df = read_all_files(spark, tmp_path / "landed [old]")
    assert count_rows_by_value(
        all_files_df.select("file_path", "file_text")
    ) == count_rows_by_value(FILES.items())
    audit_df = audit_files(all_files_df).join(files, "file_path", "left_anti")
    assert count_rows_by_value(
        audit_df.select("state", "n_bytes")
    ) == count_rows_by_value([("unfinished", 14), ("published", 0)])


def test_load_quarantines_invalid_records_with_raw_text(spark, files, quarantine, out):
    target = Export(spark, out, PARQUET)
    for _ in range(2):
        load_files(files, target, quarantine)
    valid_rows = [
        (1, 'x\n"y"', None),
        (2, "needless", "\r"),
        (1, "newer", "z"),
        (7, "a", "b"),
    ]
    assert count_rows_by_value(
        target.read().select(*RECORD_SCHEMA.names)
    ) == count_rows_by_value(valid_rows)
    assert count_rows_by_value(quarantine.read().drop(FILE)) == count_rows_by_value(
        INVALID_RECORDS
    )


def test_compaction_copies_records_byte_for_byte(spark, files, quarantine, out):
    compact_files(files, Export(spark, out), quarantine)
    assert len(read_published_files(out)) == 2
    expected_hour_records = Counter(['1,"x\n""y""",', '02,"needless",\r', "1,newer,z"])
    assert read_published_records(out / "2024-03-29/20") == expected_hour_records
    assert read_published_records(out / "unknown") == {"7,a,b": 1}
    assert count_rows_by_value(quarantine.read().drop(FILE)) == count_rows_by_value(
        INVALID_RECORDS
    )


def test_compaction_rolls_files_at_record_boundaries(spark, files, quarantine, out):
    compact_files(files, Export(spark, out), quarantine, max_bytes=5)
    assert [
        len(split_csv_records(content))
        for content in read_published_files(out).values()
    ] == [1] * 4


def test_deduplicate_replays_keeps_one_record_per_id(spark, files, tmp_path, out):
    deduplicate_replays(
        files, Export(spark, out), Export(spark, tmp_path / "report", PARQUET)
    )
    assert read_published_records(out) == Counter(
        ["1,newer,z", "2,needless,\r", "7,a,b"]
    )


def test_repair_exports_only_mismatched_blocks(spark, files, tmp_path, out):
    source_df = spark.createDataFrame(
        [(1, "newer", "z"), (7, "a", "b"), (9, "new", "")], RECORD_SCHEMA
    )
    block_report = Export(spark, tmp_path / "blocks", PARQUET)
    repair_blocks(files, source_df, Export(spark, out), block_report, block_size=2)
    assert count_rows_by_value(
        block_report.read().select("block_no", "source_rows")
    ) == count_rows_by_value([(0, 1), (1, 0), (4, 1)])
    assert read_published_records(out) == Counter(["1,newer,z", "9,new,"])
