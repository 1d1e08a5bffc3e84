"""Connected components of a graph too large for one machine, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import stored

# A graph that has shrunk to this many edges is finished in one task.
FEW_EDGES = 300_000


def joined_nodes(edges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node of a small graph is connected with."""
    group: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := group.setdefault(node, node)) != node:
            group[node] = node = group[above]
        return node

    for batch in edges:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            group[max(a, b)] = min(a, b)
    nodes = list(group)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(node) for node in nodes], pa.int64())], ["node", "to"])


def components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (a, b), as (node, component).

    In each round every node joins the neighbour that comes first in a random order
    drawn anew, and the joined nodes become one. Some node of every edge joins the
    other side or a common one, so the graph shrinks by a constant factor on average
    and the number of rounds grows with its logarithm. Each round is written to
    shared storage. Once few edges are left, one task finishes them. The component is
    named by one of its nodes.
    """
    edges = stored(edges.where("a != b").distinct(), "edges")
    maps: list[DataFrame] = []
    while many := edges.count():
        if many <= FEW_EDGES:
            maps.append(stored(edges.coalesce(1).mapInArrow(joined_nodes, "node long, to long"), "joined"))
            break
        order = lambda name: F.struct(F.xxhash64(F.lit(len(maps)), F.col(name)).alias("rank"), F.col(name).alias("id"))
        both = edges.union(edges.select("b", "a"))
        first = F.least(F.min(order("b")), F.first(order("a")))
        joined = stored(both.groupBy("a").agg(first.alias("to")).select(F.col("a").alias("node"), F.col("to.id").alias("to")), "joined")
        maps.append(joined)
        ends = edges.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
        edges = stored(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    if not maps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = maps[0].toDF("node", "component")
    for later in maps[1:]:
        moved = result.join(later.toDF("component", "to"), "component", "left")
        result = moved.select("node", F.coalesce("to", "component").alias("component"))
    return stored(result, "components")
