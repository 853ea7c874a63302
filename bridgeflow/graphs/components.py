"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond".

Edges always point from a `node` to a smaller `parent`. Two steps alternate until the edges form
stars centered on each component's smallest node. Neither step increases the edge count or collects
all neighbors of a high-degree node in one task.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import lookup_join
from bridgeflow.sources.scratch import materialize

MERGE_BYTES = 64 << 20

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` table with the smallest node in its component.

    A self-loop or an edge with a null endpoint contributes only its node. `edges` is read twice.
    """
    endpoints = ", ".join(edges.columns)
    parents = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS parent"
    )
    parents = materialize(_merge_within_partitions(parents.filter("node != parent")))
    while not _is_star_forest(parents):
        parents = materialize(_merge_within_partitions(_link_to_grandparents(parents)))
    nodes = edges.selectExpr(f"explode(array({endpoints})) AS node").dropna().distinct()
    return nodes.join(parents, "node", "left").selectExpr(
        "node", "coalesce(parent, node) AS component"
    )


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Relink every node to the smallest parent of its parent, if there is one."""
    grandparents = aggregate(edges, ["node"], grandparent="min(parent)").toDF(
        "parent", "above"
    )
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.selectExpr("node", "coalesce(above, parent) AS parent")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has at most one parent and every parent is a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, parents)")
    degrees = aggregate(endpoints, ["member"], parents="sum(parents)", links="count(*)")
    return degrees.filter("parents > 0 AND links > 1").isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest node in its partition-local component.

    Rebalancing co-locates a node's edges and keeps partitions at the advisory size.
    A partition that is still oversized is merged in sorted chunks of `MERGE_BYTES`.
    """

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= MERGE_BYTES:
                yield contract_to_stars(pa.Table.from_batches(buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield contract_to_stars(pa.Table.from_batches(buffer))

    sorted_edges = edges.hint("rebalance", "node").sortWithinPartitions("node")
    return sorted_edges.mapInArrow(merge_batches, edges.schema)


def contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    endpoints = pa.chunked_array(
        [*edges["node"].chunks, *edges["parent"].chunks], edges["node"].type
    )
    nodes = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    parents = np.arange(len(nodes))
    while left.size:
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[left] != parents[right]
        left = parents[left[is_unmerged]]
        right = parents[right[is_unmerged]]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(parents[non_roots])}
    )
