"""Start streaming queries that write each micro-batch as one export commit.

Spark logs a batch's input before running it, and replays it with the same batch ID after a restart.
The export publishes each batch ID once. Together they commit every input row exactly once, and
plain directory listings show only committed files, which Spark's own file sink cannot guarantee.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowferry.session import session_settings
from rowferry.sinks.export import DEFAULT_COMMIT_INTERVAL, Commit, Export

_ADAPTIVE = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    A `bounded` run processes the available data and stops, without waiting for the interval.
    `state_partitions` defaults to the session's shuffle partitions and is fixed by the first run.
    """

    checkpoint: str
    commit_interval: timedelta = DEFAULT_COMMIT_INTERVAL
    bounded: bool = False
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        export: Export,
        write_batch: Callable[[DataFrame, int], Commit],
        *,
        stateful: bool = False,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call `write_batch` with each micro-batch and its ID, unless `export` has committed it.

        A `stateful` query runs in update mode, emitting the rows each batch added or changed.
        `settings` are Spark configuration overrides for this query only.
        """
        spark = stream.sparkSession
        # Spark disables adaptive query execution in stateful streams, including for batch writes.
        write_settings = {
            name: spark.conf.get(name) for name in (_ADAPTIVE, _SHUFFLE_PARTITIONS)
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint would restart IDs at 0, so its batches would be mistaken for replays.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            export.pin("stream", {"checkpoint": query_id})
            if not export.find(batch_id):
                with session_settings(batch_df.sparkSession, write_settings):
                    write_batch(batch_df, batch_id)
            elif stateful:
                # The files already exist, but the batch must be computed to update the state store.
                batch_df.write.format("noop").mode("append").save()

        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode("update" if stateful else "append")
            .option("checkpointLocation", str(self.checkpoint))
            .trigger(**self._trigger())
        )
        stream_settings = dict(settings or {})
        if self.state_partitions:
            stream_settings[_SHUFFLE_PARTITIONS] = str(self.state_partitions)
        with session_settings(spark, stream_settings):
            return writer.start()

    def _trigger(self) -> dict:
        if self.bounded:
            return {"availableNow": True}
        interval_ms = self.commit_interval // timedelta(milliseconds=1)
        return {"processingTime": f"{interval_ms} milliseconds"}
