"""Connected components of an undirected graph of any size and diameter.

Uses randomised local contraction (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via
Local Contractions", 2018). Each iteration repartitions the edges evenly and merges every node into the
lowest-hash node reachable within any single partition. This removes at least a constant fraction of the nodes,
so even a long chain needs only a logarithmic number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from kerbline.operators.execution import (
    materialise,
    materialise_and_count,
    pickle_by_value,
)
from kerbline.operators.joins import join_salted

_EDGE_COLUMNS = ("src", "dst")


def connected_components(edges: DataFrame, edges_per_task: int = 200_000) -> DataFrame:
    """Label each ``node`` with a ``component`` ID, which is the ID of one of the nodes in that component.

    ``src`` and ``dst`` must be non-null. ``edges_per_task`` sets the partition size, and so the memory per task.
    """
    edges, edge_count = materialise_and_count(edges.select(*_EDGE_COLUMNS))
    mappings: list[DataFrame] = []
    while edge_count:
        repartitioned = edges.repartition(math.ceil(edge_count / edges_per_task))
        mappings.append(
            materialise(_select_representatives(repartitioned, seed=len(mappings)))
        )
        edges, edge_count = materialise_and_count(_contract_edges(edges, mappings[-1]))

    labels = (mappings.pop().drop("degree") if mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(mappings):
        labels = materialise(_propagate_labels(leaders, labels))
    return labels


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and ``leader``, the lowest-hash node reachable within any single partition."""
    hashed = edges.withColumns(
        {
            f"{endpoint}_hash": xxhash64(endpoint, lit(seed))
            for endpoint in _EDGE_COLUMNS
        }
    )
    schema = edges.toDF("node", "leader").schema.add("degree", "long")
    candidates = hashed.mapInArrow(pickle_by_value(_label_partition), schema)
    min_by_hash = F.min(struct(xxhash64("leader", lit(seed)), "leader"))
    return candidates.groupBy("node").agg(
        min_by_hash["leader"].alias("leader"), F.sum("degree").alias("degree")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace endpoints with their leaders, then drop self-loops and duplicate edges.

    The joins are salted to spread the edges of high-degree nodes across tasks.
    """
    edges = edges.withColumn("edge", F.hash(*_EDGE_COLUMNS))
    for endpoint in _EDGE_COLUMNS:
        lookup = leaders.withColumnsRenamed({"node": endpoint, "degree": "row_count"})
        joined = join_salted(
            edges,
            lookup.select(endpoint, "leader"),
            endpoint,
            salt="edge",
            sizes=lookup,
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    ordered = edges.select(
        least(*_EDGE_COLUMNS).alias("src"), greatest(*_EDGE_COLUMNS).alias("dst")
    )
    return ordered.filter(F.col("src") != F.col("dst")).distinct()


def _propagate_labels(leaders: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node its leader's component. A leader with no remaining edges forms its own component."""
    joined = join_salted(
        leaders,
        labels.withColumnRenamed("node", "leader"),
        "leader",
        salt="node",
        how="left",
    )
    return joined.select("node", coalesce("component", "leader").alias("component"))


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label one partition's nodes using union-find with path compression, linking roots to lower-hash roots."""
    batches = list(batches)
    if not batches:
        return
    encoded = pa.concat_arrays(
        [batch[col] for col in _EDGE_COLUMNS for batch in batches]
    ).dictionary_encode()
    nodes = encoded.dictionary
    endpoints = encoded.indices.to_numpy()
    hashes = np.empty(len(nodes), np.int64)
    hashes[endpoints] = np.concatenate(
        [batch[f"{col}_hash"] for col in _EDGE_COLUMNS for batch in batches]
    )
    hash_order = np.argsort(hashes)
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1).T
    degrees = np.bincount(endpoints.ravel())

    root = np.arange(len(nodes))
    while len(endpoints := endpoints[root[endpoints[:, 0]] != root[endpoints[:, 1]]]):
        np.minimum.at(root, root[endpoints].max(axis=1), root[endpoints].min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
    yield pa.record_batch(
        {
            "node": nodes.take(hash_order),
            "leader": nodes.take(hash_order[root]),
            "degree": degrees,
        }
    )
