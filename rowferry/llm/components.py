"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.frames import materialize
from rowferry.session import Workspace

_EDGE_SCHEMA = "node long, root long"
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's minimum id.

    `edges` has two long columns. Each task contracts its edges into stars. Stars are then
    repartitioned by leaf, never by centre, so a high-degree node does not cause partition skew.
    """
    stars = materialize(
        edges.toDF("node", "root").mapInArrow(_contract_to_stars, _EDGE_SCHEMA),
        workspace,
    )
    while not _are_stars_disjoint(stars):
        parents = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        reparented = stars.join(parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        stars = materialize(
            reparented.repartition("node").mapInArrow(_contract_to_stars, _EDGE_SCHEMA),
            workspace,
        )
    return stars


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no leaf is also a leaf or the centre of another star."""
    endpoints = stars.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n_edges"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("n_edges") > 1)).isEmpty()


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        ]
        nodes, endpoints = np.unique(np.concatenate(endpoints), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            endpoints = roots[endpoints]
        is_leaf = roots != np.arange(len(nodes))
        yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})
