"""Iterative graph algorithms that run until they converge.

No iteration collects all neighbours of a node in one task, so a high-degree node costs no more than
its edges. Each iteration is materialized in the shared checkpoint directory, which truncates
lineage and tolerates executor loss.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from trawlwatch.operators.skew import skew_join
from trawlwatch.runtime import add_library_to_worker_path
from trawlwatch.sources.frames import create_small_dataframe
from trawlwatch.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    new_scratch_path,
)
from trawlwatch.sources.writing import save

EDGES_PER_BLOCK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(node, neighbour)`` edges with no self-loops.

    The component ID is its smallest node. Alternating large-star and small-star steps (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014) contract each component into a star.
    The number of iterations grows with the logarithm of the component's size, not its diameter.
    """
    endpoint_cols = ("node", "neighbour")
    current = edges.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    current, edge_count = materialize_with_count(current)
    # The edge count never grows, so this is enough partitions regardless of the session's setting.
    num_partitions = max(1, math.ceil(edge_count / EDGES_PER_BLOCK))
    digest = {"edges": edge_count}
    previous_digest = None
    while digest["edges"] and digest != previous_digest:
        previous, previous_digest = current, digest
        contracted = _small_star(_large_star(previous.coalesce(num_partitions)))
        current, digest = _materialize_edges(
            contracted.distinct().coalesce(num_partitions)
        )
        release(previous)
    members = explode(array("high", "low")).alias("node")
    return (
        current.coalesce(num_partitions)
        .select(members, col("low").alias("component"))
        .distinct()
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    observation = Observation()
    metrics = count("*").alias("edges"), bit_xor(xxhash64("high", "low")).alias(
        "checksum"
    )
    return materialize(edges.observe(observation, *metrics)), observation.get


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    new_low = coalesce("lowest", "low").alias("low")
    return skew_join(edges, min_neighbours, ["low"], "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return skew_join(edges, _min_neighbours(edges), ["high"]).select(
        new_high.alias("high"), col("lowest").alias("low")
    )


def forest_roots(nodes: DataFrame) -> DataFrame:
    """Return ``(node, parent, root, depth)`` for a ``(node, parent)`` forest, including its roots.

    Uses pointer jumping: each iteration replaces a node's known ancestor with that ancestor's,
    doubling the distance covered. Nodes that have reached their root leave the working set, and
    only those that are parents are read again.
    """
    is_unresolved = ~col("settled")
    nodes = materialize(nodes)
    parents = nodes.select(
        col("parent").alias("node"), lit(True).alias("is_parent")
    ).distinct()
    current, unresolved_count = materialize_with_count(
        nodes.join(parents, "node", "left").select(
            "node",
            "parent",
            "is_parent",
            coalesce("parent", "node").alias("root"),
            col("parent").isNotNull().cast("int").alias("depth"),
            col("parent").isNull().alias("settled"),
        ),
        is_unresolved,
    )
    release(nodes)
    resolved_dfs = []
    while unresolved_count:
        parent_nodes = reduce(DataFrame.union, resolved_dfs, current).filter(
            "is_parent"
        )
        ancestors = parent_nodes.select(
            col("node").alias("root"), struct("root", "depth", "settled").alias("above")
        )
        depth = (col("depth") + col("above.depth")).alias("depth")
        joined = current.filter(is_unresolved).join(ancestors, "root")
        resolved_dfs.append(current.filter("settled"))
        current, unresolved_count = materialize_with_count(
            joined.select(
                "node", "parent", "is_parent", "above.root", depth, "above.settled"
            ),
            is_unresolved,
        )
    return reduce(DataFrame.union, resolved_dfs, current).drop("is_parent", "settled")


def hop_distances(
    edges: DataFrame, start: str, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, hops)`` for every node reachable from ``start``.

    The directed ``(source, target)`` edges are range-partitioned by source into blocks of about
    ``edges_per_block``. In each iteration, every block fully traverses its local edges from the
    nodes whose distance just decreased (Tian et al., "From 'Think Like a Vertex' to 'Think Like a
    Graph'", 2013). The pages of a listing sort together, so a long path costs one iteration per
    block it enters rather than one per edge. Edges into nodes whose distance is final are pruned,
    which reduces the number of blocks.
    """
    spark = edges.sparkSession
    add_library_to_worker_path(spark)
    is_candidate = (col("target") != col("source")) & (col("target") != start)
    edges, edge_count = materialize_with_count(edges.filter(is_candidate).distinct())
    start_rows = [{"node": start, "hops": 0, "is_fresh": True}]
    distances = create_small_dataframe(
        spark, "node string, hops int, is_fresh boolean", start_rows
    )
    output_path = f"{new_scratch_path(spark, 'hops')}/rows"
    while edge_count:
        frontier = distances.filter("is_fresh").selectExpr("node AS source", "hops")
        new_distances = (
            skew_join(edges, frontier, ["source"], "left")
            .repartitionByRange(
                math.ceil(edge_count / edges_per_block), "source", "target"
            )
            .mapInArrow(_block_shortest_paths, "node string, hops int")
        )
        distances, min_frontier_hops = _merge_min_hops(distances, new_distances)
        if min_frontier_hops is None:
            break
        # Any later path passes through a frontier node, so it is longer than min_frontier_hops.
        is_final = col("hops") <= min_frontier_hops + 1
        save(distances.filter(is_final).drop("is_fresh"), output_path, mode="append")
        previous_edges = edges
        finalized = distances.filter(is_final).selectExpr("node AS target")
        edges, edge_count = materialize_with_count(
            skew_join(edges, finalized, ["target"], "left_anti")
        )
        distances = distances.filter(~is_final | col("is_fresh"))
        release(previous_edges)
    save(distances.drop("is_fresh"), output_path, mode="append")
    return spark.read.schema("node string, hops int").parquet(output_path).distinct()


def _merge_min_hops(
    distances: DataFrame, new_distances: DataFrame
) -> tuple[DataFrame, int | None]:
    """Return the minimum hops per node, with ``is_fresh`` if improved, and the lowest new value."""
    candidates = distances.withColumn("is_fresh", lit(False)).union(
        new_distances.select("*", lit(True))
    )
    shortest = candidates.groupBy("node").agg(
        F.min(struct("hops", "is_fresh")).alias("best")
    )
    observation = Observation()
    min_frontier_hops = F.min(when(col("is_fresh"), col("hops"))).alias("nearest")
    return (
        materialize(
            shortest.select("node", "best.*").observe(observation, min_frontier_hops)
        ),
        observation.get["nearest"],
    )


def _block_shortest_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run multi-source Dijkstra on one block of edges, starting from sources with known hops."""
    adjacency, hops = defaultdict(list), {}
    for batch in batches:
        for edge in batch.to_pylist():
            adjacency[edge["source"]].append(edge["target"])
            if edge["hops"] is not None:
                hops[edge["source"]] = edge["hops"]
    queue = [(distance, node) for node, distance in hops.items()]
    heapify(queue)
    while queue:
        distance, node = heappop(queue)
        for target in adjacency.pop(node, ()):
            if distance + 1 < hops.get(target, math.inf):
                hops[target] = distance + 1
                heappush(queue, (distance + 1, target))
    if hops:
        yield pa.record_batch(
            {"node": list(hops), "hops": pa.array(hops.values(), pa.int32())}
        )
