"""Tests for streaming jobs, including restarts and reruns after a failure at commit time."""

import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.columns import FILE
from rowferry.operators.encoding import encode_json
from rowferry.sinks.drills import PlannedStop
from rowferry.sinks.export import Export
from rowferry.sinks.formats import LINES, PARQUET
from rowferry.sinks.latest_table import UpsertTable
from rowferry.sources.landed import read_folder
from rowferry.sources.tables import FileTable
from rowferry.streaming import exports
from rowferry.streaming.monitors import BucketCounters, IdleGroups
from rowferry.streaming.run import StreamRun
from tests.support import (
    count_rows_by_value,
    physical_plan,
    read_published_files,
    read_published_records,
)

SCHEMA = (
    "n bigint, origin string, sent_at timestamp_ntz, changed_at timestamp_ntz, id bigint, "
    "name string"
)


def at_minute(minutes):
    return datetime(2024, 3, 31, 2) + timedelta(minutes=minutes)


FIRST_BATCH = [
    (1, "a", at_minute(0), at_minute(-1), 7, "new"),
    (2, "a", at_minute(10), None, None, "x"),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    FIRST_BATCH[0],
    (3, "a", at_minute(5), at_minute(-90), 7, "old"),
    (4, "b", at_minute(60), at_minute(0), 8, ""),
]


class ParquetStreamSource:
    def __init__(self, spark, folder):
        self._spark, self._path = spark, folder / "inbox"
        self._path.mkdir()
        self.stream = spark.readStream.schema(SCHEMA).parquet(str(self._path))
        self.run = StreamRun(str(folder / "progress"), bounded=True, state_partitions=2)

    def add(self, rows):
        batch_df = self._spark.createDataFrame(rows, SCHEMA).coalesce(1)
        batch_df.write.parquet(str(self._path), mode="append")


@pytest.fixture
def inbox(spark, tmp_path):
    return ParquetStreamSource(spark, tmp_path)


@pytest.fixture(params=["before the commit", "after the commit"])
def rough_ride(request, inbox, monkeypatch):
    """Run a job on two batches, fail the second, restart, then rerun with no new input."""
    original_commit = Export.commit

    def failing_commit(*args):
        if request.param == "after the commit":
            original_commit(*args)
        raise PlannedStop

    def run_with_failure(start_query):
        inbox.add(FIRST_BATCH)
        start_query(inbox.run).awaitTermination()
        inbox.add(SECOND_BATCH)
        expected_failure = pytest.raises(StreamingQueryException, match="PlannedStop")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(Export, "commit", failing_commit)
            start_query(inbox.run).awaitTermination()
        start_query(inbox.run).awaitTermination()
        start_query(inbox.run).awaitTermination()

    return run_with_failure


def test_every_input_row_is_committed_exactly_once(spark, inbox, rough_ride, out):
    export = Export(spark, out)
    rough_ride(
        lambda run: exports.export_stream(inbox.stream, export, run, "sent_at", ["n"])
    )
    assert read_published_records(out / "2024-03-31--02") == {"1": 3, "2": 1, "3": 1}
    assert read_published_records(out / "2024-03-31--03") == {"4": 1}
    assert export.commit_numbers() == [0, 1]
    assert [commit.facts["records_processed"] for commit in export.commits()] == [2, 4]


def test_deduplicates_across_batches_and_restarts(spark, inbox, rough_ride, out):
    def start_query(run):
        export = Export(spark, out)
        return exports.export_deduplicated_stream(
            inbox.stream, export, run, "n", "sent_at", ["n"]
        )

    rough_ride(start_query)
    inbox.add(FIRST_BATCH + SECOND_BATCH)
    start_query(inbox.run).awaitTermination()
    assert read_published_records(out) == Counter("1234")


def test_routes_late_and_undated_rows_to_separate_partitions(
    spark, inbox, rough_ride, out
):
    export = Export(spark, out)
    time_cols = ("changed_at", "sent_at")
    rough_ride(
        lambda run: exports.export_by_lateness(inbox.stream, export, run, *time_cols)
    )
    assert count_rows_by_value(export.read(SCHEMA).select("n", f"{FILE}.folder")) == {
        (1, "on_time/2024-03-31--01"): 3,
        (2, "undated/2024-03-31--02"): 1,
        (3, "late/2024-03-31--02"): 1,
        (4, "on_time/2024-03-31--02"): 1,
    }


def test_upsert_ignores_stale_updates(spark, inbox, rough_ride, out):
    schema = inbox.stream.select("id", "changed_at", "name").schema
    table = UpsertTable(
        Export(spark, out, PARQUET), schema, ["id"], newest_by=["changed_at"]
    )
    rough_ride(lambda run: exports.upsert_stream(inbox.stream, table, run))
    assert count_rows_by_value(table.read()) == count_rows_by_value(
        [(7, at_minute(-1), "new"), (8, at_minute(0), "")]
    )


def test_counters_do_not_double_count_rows(inbox, rough_ride, out):
    counters = BucketCounters(
        inbox.stream,
        out,
        sender="origin",
        sent_at="sent_at",
        changed_at="changed_at",
        key="id",
        record=["name"],
    )
    rough_ride(counters.start)
    inbox.add(SECOND_BATCH[-1:])
    counters.start(inbox.run).awaitTermination()
    assert count_rows_by_value(counters.read()) == count_rows_by_value(
        [
            ("a", "2024-03-31--02", 5, 1, 18, 95 * 60 * 10**6),
            ("b", "2024-03-31--03", 2, 0, 2, 60 * 60 * 10**6),
        ]
    )


def test_late_row_merges_two_sessions(inbox, rough_ride, out):
    sessions = IdleGroups(inbox.stream, out, sender="origin", sent_at="sent_at")
    session_counts = []

    def start_query(run):
        session_counts.append(sessions.read().filter("origin = 'a'").count())
        return sessions.start(run)

    rough_ride(start_query)
    assert session_counts[:2] == [0, 2]
    assert count_rows_by_value(sessions.read()) == count_rows_by_value(
        [
            ("a", "2024-03-31/02", at_minute(0), at_minute(10), at_minute(15), 5),
            ("b", "2024-03-31/03", at_minute(60), at_minute(60), at_minute(65), 1),
        ]
    )


def test_running_export_publishes_each_commit_without_modifying_files(
    spark, inbox, out
):
    run = StreamRun(inbox.run.checkpoint, commit_interval=timedelta(milliseconds=100))
    query = exports.export_stream(inbox.stream, Export(spark, out), run, columns=["n"])
    try:
        inbox.add(FIRST_BATCH)
        query.processAllAvailable()
        first_files = read_published_files(out)
        assert read_published_records(out) == Counter("12")
        inbox.add(SECOND_BATCH)
        query.processAllAvailable()
    finally:
        query.stop()
    assert first_files.items() < read_published_files(out).items()
    assert read_published_records(out) == Counter("121134")


def test_backlog_is_committed_in_micro_batches(spark, inbox, tmp_path, out):
    spark.range(0, 9, 1, 3).write.parquet(str(tmp_path / "backlog.parquet"))
    stream = FileTable(spark, tmp_path, "backlog").stream(portion_bytes=1)
    export = Export(spark, out)
    exports.export_stream(stream, export, inbox.run).awaitTermination()
    assert export.commit_numbers() == [0, 1, 2]
    assert read_published_records(out) == Counter("012345678")


def test_export_rejects_restart_with_different_checkpoint(spark, inbox, tmp_path, out):
    inbox.add(FIRST_BATCH)
    exports.export_stream(
        inbox.stream, Export(spark, out), inbox.run
    ).awaitTermination()
    other_run = StreamRun(str(tmp_path / "other"), bounded=True)
    with pytest.raises(StreamingQueryException, match="started with other checkpoint"):
        exports.export_stream(
            inbox.stream, Export(spark, out), other_run
        ).awaitTermination()


def test_stateful_stream_writes_use_aqe_for_skewed_partitions(spark, inbox, out):
    export, plans = Export(spark, out), []

    def write_batch(batch_df, batch_id):
        plans.append(physical_plan(batch_df.hint("rebalance")))
        return export.write(batch_df, batch_id)

    inbox.add(FIRST_BATCH)
    inbox.run.start(
        inbox.stream.distinct(), export, write_batch, stateful=True
    ).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_starting_stream_preserves_spark_session_config(spark, inbox, out):
    inbox.add(FIRST_BATCH)
    original_conf = spark.conf.getAll
    export = Export(spark, out)
    query = exports.export_deduplicated_stream(
        inbox.stream, export, inbox.run, "n", "sent_at"
    )
    query.awaitTermination()
    assert spark.conf.getAll == original_conf


def test_file_stream_ingests_each_file_once_regardless_of_age(
    spark, inbox, tmp_path, out
):
    landing_dir = tmp_path / "landed"
    (landing_dir / "hour").mkdir(parents=True)
    table = Export(spark, out, PARQUET)
    quarantine = Export(spark, tmp_path / "bad", PARQUET)
    # The second file is deliberately truncated, and its mtime is decades before the first's.
    input_files = [
        ("a.csv", "1,a,b\n", 54),
        ("hour/b.csv", "1,a,b\n2,cut", 1),
        ("c.tmp", "3,,\n", 54),
    ]
    for name, text, years_since_epoch in input_files:
        (landing_dir / name).write_text(text)
        os.utime(landing_dir / name, (0, years_since_epoch * 365 * 86_400))
        file_stream = read_folder(spark, landing_dir, follow=True)
        exports.ingest_file_stream(
            file_stream, table, quarantine, inbox.run
        ).awaitTermination()
    assert count_rows_by_value(
        table.read().select("file_path", "id")
    ) == count_rows_by_value([("a.csv", 1), ("hour/b.csv", 1)])
    assert count_rows_by_value(
        quarantine.read().select("file_path", "raw_text")
    ) == count_rows_by_value([("hour/b.csv", "2,cut")])


@pytest.mark.parametrize("job", ["routes", "counters", "groups"])
def test_table_file_with_old_mtime_is_not_skipped(spark, inbox, tmp_path, out, job):
    table_dir = tmp_path / "feed.parquet"
    time_cols = {"sent_at": "sent_at", "changed_at": "changed_at"}

    def append_file(rows, days_ago):
        existing_files = set(table_dir.glob("*.parquet"))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(
            str(table_dir), mode="append"
        )
        (new_file,) = set(table_dir.glob("*.parquet")) - existing_files
        os.utime(new_file, (0, new_file.stat().st_mtime - days_ago * 86_400))

    def run_and_count_rows():
        stream = FileTable(spark, tmp_path, "feed").stream()
        export = Export(spark, out)
        if job == "routes":
            exports.export_by_lateness(
                stream, export, inbox.run, **time_cols
            ).awaitTermination()
            return read_published_records(out).total()
        if job == "counters":
            monitor = BucketCounters(
                stream, out, sender="origin", key="id", record=["n"], **time_cols
            )
        else:
            monitor = IdleGroups(stream, out, sender="origin", sent_at="sent_at")
        monitor.start(inbox.run).awaitTermination()
        count_col = "records_processed" if job == "counters" else "n_rows"
        return monitor.read().groupBy().sum(count_col).first()[0]

    append_file(FIRST_BATCH, days_ago=0)
    assert run_and_count_rows() == len(FIRST_BATCH)
    append_file(SECOND_BATCH, days_ago=30)
    assert run_and_count_rows() == len(FIRST_BATCH + SECOND_BATCH)


def test_stream_export_applies_schema_mapping_and_writer_partitioning(
    spark, inbox, out
):
    def run_export(schema_ddl, **options):
        options |= {
            "schema": StructType.fromDDL(schema_ddl),
            "mapping": encode_json,
            "writers": 3,
        }
        args = (
            inbox.stream,
            Export(spark, out, LINES),
            inbox.run,
            "sent_at",
            ["n", "name"],
        )
        exports.export_stream(*args, **options).awaitTermination()

    inbox.add([(n, "a", at_minute(0), None, None, None) for n in range(130)])
    with pytest.raises(ValueError, match="1 columns are declared"):
        run_export("a int")
    with pytest.raises(
        StreamingQueryException, match="3 rows cannot be exported.* n = 5"
    ):
        run_export("a tinyint, b string", bad=F.col("n") == 5)
    assert read_published_files(out) == {}
    run_export("a string, b string")
    assert read_published_records(out) == {
        f'{{"a":"{n}","b":null}}': 1 for n in range(130)
    }
    assert {name.split("-")[-2] for name in read_published_files(out)} == {
        "0",
        "1",
        "2",
    }
