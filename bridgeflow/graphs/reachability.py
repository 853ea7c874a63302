"""Earliest-arrival reachability in a temporal graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bridgeflow.operators.frames import aggregate
from bridgeflow.operators.joins import SIZE_AGGREGATES, fits_broadcast
from bridgeflow.sources.scratch import materialize, allocate_scratch_dir

_MIN_ARRIVAL_MICROS = "unix_micros(min(reached_at))"


def find_earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each `node` reachable from `origins` (node, reached_at) and its earliest `reached_at`.

    An edge (source, target, departs, arrives) is traversable if its source is reached by its
    departure time; it must not arrive before it departs. Each iteration expands only the frontier
    (nodes whose arrival time improved in the previous iteration) and writes only its own updates.
    Edges are materialized once, sorted by departure time, so that each iteration can skip those
    departing before any frontier node is reached.
    """
    spark = edges.sparkSession
    edges = edges.select("source", "target", "departs", "arrives").dropna()
    edges = materialize(
        edges.filter("source != target").sortWithinPartitions("departs")
    )
    scratch_dir = allocate_scratch_dir(spark)
    reader = spark.read.schema(origins.schema)
    updates = origins
    for i in count():
        updates.write.parquet(f"{scratch_dir}/{i}")
        frontier = reader.parquet(f"{scratch_dir}/{i}")
        visited = reader.parquet(f"{scratch_dir}/*")
        *size_stats, min_arrival = frontier.selectExpr(
            *SIZE_AGGREGATES, _MIN_ARRIVAL_MICROS
        ).first()
        if min_arrival is None:
            return aggregate(visited, ["node"], reached_at="min(reached_at)")
        is_traversable = expr("source = node AND reached_at <= departs")
        frontier = frontier.hint(
            "broadcast" if fits_broadcast(*size_stats) else "merge"
        )
        out_edges = edges.filter(f"departs >= timestamp_micros({min_arrival})").join(
            frontier, is_traversable
        )
        candidates = aggregate(out_edges, ["target"], arrives="min(arrives)")
        already_reached = expr("target = node AND reached_at <= arrives")
        updates = candidates.join(visited, already_reached, "left_anti").toDF(
            "node", "reached_at"
        )
