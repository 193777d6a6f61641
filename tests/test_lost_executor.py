"""Tests that simulate executor loss by dropping all shuffle output during a write."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from rowferry.operators.counters import record_counter
from rowferry.operators.encoding import encode_csv
from rowferry.operators.layout import send_to_writers
from rowferry.operators.policy import RollingPolicy, roll_in_slots
from rowferry.sinks.export import Export
from tests.support import read_published_records


def roll_for_writers(rows, writers):
    return roll_in_slots(encode_csv(rows), RollingPolicy(max_bytes=500), writers)


@pytest.mark.parametrize("route", [send_to_writers, roll_for_writers])
def test_source_recomputed_in_different_order_is_written_exactly_once(
    spark, session_setting, tmp_path, out, route
):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    session_setting("spark.sql.shuffle.partitions", str(num_tasks))
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    read_log, write_marker, loss_marker = (
        tmp_path / name for name in ("readings", "writing", "lost")
    )

    def wait_for(marker):
        deadline = time.monotonic() + 60
        while not marker.exists() and time.monotonic() < deadline:
            time.sleep(0.05)

    def read_in_random_order(batches):
        with read_log.open("a") as log_file:
            log_file.write("read\n")
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )

    def pause_until_shuffle_loss(batches):
        yield from batches
        write_marker.touch()
        wait_for(loss_marker)

    def drop_shuffle_output():
        wait_for(write_marker)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        loss_marker.touch()

    source_df = spark.range(0, 5000, 1, 2).mapInArrow(read_in_random_order, "id bigint")
    partitioned_df = route(source_df, writers=num_tasks)
    with ThreadPoolExecutor() as pool:
        loss_future = pool.submit(drop_shuffle_output)
        paused_df = partitioned_df.mapInArrow(
            pause_until_shuffle_loss, partitioned_df.schema
        )
        commit = Export(spark, out).write(paused_df, metrics=record_counter())
    loss_future.result()
    assert read_log.read_text().count("read") > 2
    assert commit.facts == {"records_processed": 5000}
    assert read_published_records(out) == {str(n): 1 for n in range(5000)}
