"""Connectivity in graphs of any size and depth. Reliable checkpoints truncate lineage each pass."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.operators.salting import reset_output_partitioning
from clickwarden.session import materialize

# Components with more memberships than this are never searched by a single task.
MAX_SEARCHED_MEMBERSHIPS = 200_000

_DISTANCE_SCHEMA = pa.schema(
    [("node", pa.string()), ("hops", pa.int32()), ("nearest", pa.string())]
)


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``smallest``, using a join Spark can split on skew."""
    min_neighbors = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return reset_output_partitioning(
        edges.join(reset_output_partitioning(min_neighbors), "node")
    )


def _select_edges(df: DataFrame, node: str, other: str) -> DataFrame:
    return df.select(F.col(node).alias("node"), F.col(other).alias("other"))


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. Edges always point to the smaller node."""
    node = F.col("node")
    other = F.col("other")
    smallest = F.col("smallest")
    neighbors = _with_min_neighbor(edges.union(_select_edges(edges, "other", "node")))
    large_star = neighbors.filter(other > node).select(
        other.alias("node"), F.least(node, smallest).alias("other")
    )
    relinked_node = F.when(other == smallest, node).otherwise(other)
    return (
        _with_min_neighbor(large_star)
        .select(relinked_node.alias("node"), smallest.alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``component``.

    Nodes that share a ``clique`` are adjacent, and isolated nodes are omitted. Each clique is
    replaced by a star to avoid generating all of its pairs. The alternating algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), then converges in a number of
    iterations that in practice is logarithmic in the graph diameter.
    """
    stars = _select_edges(
        _with_min_neighbor(_select_edges(memberships, "clique", "node")),
        "other",
        "smallest",
    )
    edges = materialize(stars.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_contract_stars(edges))
    roots = _select_edges(edges, "other", "other").distinct()
    return edges.union(roots).withColumnRenamed("other", "component")


def _bfs_in_task(component: pa.Table) -> pa.Table:
    cliques_by_node = defaultdict(list)
    nodes_by_clique = defaultdict(list)
    sources = set()
    for row in component.to_pylist():
        cliques_by_node[row["node"]].append(row["clique"])
        nodes_by_clique[row["clique"]].append(row["node"])
        if row["source"]:
            sources.add(row["node"])
    # The queue stays ordered by distance and then by source, so the first visit is optimal.
    queue = [(source, 0, source) for source in sorted(sources)]
    visited = set(sources)
    for node, hops, nearest in queue:
        for clique in cliques_by_node[node]:
            reached = [
                member
                for member in nodes_by_clique.pop(clique, ())
                if member not in visited
            ]
            visited.update(reached)
            queue.extend((member, hops + 1, nearest) for member in reached)
    return pa.table(list(zip(*queue)), schema=_DISTANCE_SCHEMA)


def _bfs_by_joins(memberships: DataFrame) -> DataFrame:
    """Run a breadth-first search, materializing only the cliques and nodes reached at each hop.

    The graph is undirected, so a hop can only revisit the previous frontier.
    """
    sources = memberships.filter("source").select("node").distinct()
    frontiers = [
        materialize(sources.withColumns({"hops": F.lit(0), "nearest": F.col("node")}))
    ]
    clique_frontier = memberships.select("clique").limit(0)
    nearest = F.min("nearest").alias("nearest")
    while not (frontier := frontiers[-1]).isEmpty():
        adjacent_cliques = (
            memberships.join(frontier, "node").groupBy("clique").agg(nearest)
        )
        clique_frontier = materialize(
            adjacent_cliques.join(clique_frontier, "clique", "left_anti")
        )
        hops = F.lit(len(frontiers)).alias("hops")
        reached = (
            memberships.join(clique_frontier, "clique")
            .groupBy("node")
            .agg(hops, nearest)
        )
        frontiers.append(materialize(reached.join(frontier, "node", "left_anti")))
    return reduce(DataFrame.union, frontiers)


def find_nearest_sources(
    memberships: DataFrame,
    sources: DataFrame,
    max_searched: int = MAX_SEARCHED_MEMBERSHIPS,
) -> DataFrame:
    """Return each reachable ``node`` with its ``nearest`` source and the distance in ``hops``.

    Ties go to the smallest source. A join-based BFS takes one pass per hop, so a single long path
    would slow down the whole search. The graph is therefore split into components first. Those
    with at most ``max_searched`` memberships are searched in parallel, each within a single task,
    and only larger ones use joins.
    """
    nodes = connected_components(memberships).join(
        sources.distinct().withColumn("source", F.lit(True)), "node", "left"
    )
    labeled_memberships = materialize(memberships.join(nodes.fillna(False), "node"))
    components = materialize(
        labeled_memberships.groupBy("component")
        .agg(
            (F.count("*") <= max_searched).alias("small"),
            F.bool_or("source").alias("reachable"),
        )
        .filter("reachable")
    )

    def filter_memberships(small: bool) -> DataFrame:
        return labeled_memberships.join(
            components.filter(F.col("small") == small), "component", "left_semi"
        )

    small_component_distances = (
        filter_memberships(small=True)
        .groupBy("component")
        .applyInArrow(_bfs_in_task, "node string, hops int, nearest string")
    )
    if components.filter(~F.col("small")).isEmpty():
        return small_component_distances
    return small_component_distances.union(
        _bfs_by_joins(materialize(filter_memberships(small=False)))
    )
