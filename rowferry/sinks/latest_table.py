"""A table of the latest row per key, maintained through frequent small upserts.

To avoid rewriting the whole table for every micro-batch, it uses LSM-style compaction: a batch
is merged only with layers that cover no more batches than it has accumulated. After n batches
there are at most log2(n) + 1 layers, and each row has been rewritten at most log2(n) times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowferry.columns import FILE, FOLDER
from rowferry.operators.latest import latest_per_key
from rowferry.sinks.export import Commit, Export


class UpsertTable:
    """A table deduplicated by `key`, keeping the row with the highest `newest_by` values."""

    def __init__(
        self,
        export: Export,
        schema: StructType,
        key: Sequence[str],
        newest_by: Sequence[str],
    ):
        self.export = export
        self.schema = schema
        self.key = key
        self._newest_by = newest_by

    def upsert(self, updates_df: DataFrame, batch_id: int) -> Commit:
        """Upsert the next batch idempotently. Older rows never overwrite newer ones."""
        if existing_commit := self.export.find(batch_id):
            return existing_commit
        previous_commit = self.export.find(batch_id - 1) or self.export.latest()
        layers = _get_layers(previous_commit)
        layers_to_merge = []
        batch_count = 1
        while layers and layers[-1]["portions"] <= batch_count:
            layers_to_merge.append(layers.pop())
            batch_count += layers_to_merge[-1]["portions"]
        if layers_to_merge:
            updates_df = updates_df.unionByName(self._read_layers(layers_to_merge))
        new_layer = {"folder": f"layer-{batch_id:06d}", "portions": batch_count}
        latest_df = self._newest(updates_df).withColumn(
            FOLDER, F.lit(new_layer["folder"])
        )
        return self.export.write(
            latest_df, batch_id, facts={"layers": [*layers, new_layer]}
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        layers = _get_layers(self.export.latest())
        df = self._read_layers(layers)
        return self._newest(df) if len(layers) > 1 else df

    def superseded(self) -> list[str]:
        """List the layer folders that have been compacted into newer layers."""
        active_folders = {
            layer["folder"] for layer in _get_layers(self.export.latest())
        }
        return [
            folder
            for folder in self.export.root.glob("layer-*")
            if folder not in active_folders
        ]

    def _read_layers(self, layers: list[dict]) -> DataFrame:
        folders = [
            layer["folder"]
            for layer in layers
            if self.export.root.exists(layer["folder"])
        ]
        return self.export.read(self.schema, folders).drop(FILE)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, self._newest_by)


def _get_layers(commit: Commit | None) -> list[dict]:
    return commit.facts["layers"] if commit else []
