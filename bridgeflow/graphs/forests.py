"""Compute node roots and depths in a forest using pointer doubling."""

from pyspark.sql import DataFrame

from bridgeflow.sources.scratch import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each node in an acyclic (node, parent) table.

    Each iteration doubles the distance the pointers span, so an n-node path takes log n iterations.
    """
    pointers = materialize(
        parents.selectExpr("node", "parent AS root", "1L AS depth", "false AS arrived")
    )
    while not (unresolved := pointers.filter("NOT arrived")).isEmpty():
        ancestors = pointers.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS onward"
        )
        updated = unresolved.join(ancestors, "root", "left").selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.arrived, true) AS arrived",
        )
        pointers = materialize(updated.unionByName(pointers.filter("arrived")))
    return pointers.drop("arrived")
