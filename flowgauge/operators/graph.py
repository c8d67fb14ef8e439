"""Graph algorithms on edge DataFrames with ``src`` and ``dst`` columns.

Iterations are materialised to shared storage, which truncates lineage and limits recomputation
after executor loss to one step. High-degree nodes never concentrate in one task: neighbours are
reduced by partial aggregation, and joins run between materialised tables, where adaptive query
execution splits skewed partitions.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from flowgauge.operators.stats import total
from flowgauge.session import create_local_df
from flowgauge.storage import cached, checkpoint, spool

EDGES_PER_TASK = 100_000
_ITERATIONS_PER_CHECKPOINT = 4
_MAX_HOPS_PER_ROUND = 8


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    lookup = representatives.select(
        col("node").alias(column), col("leader").alias("_new")
    )
    relabelled_df = df.join(lookup, column, "left").withColumn(
        column, coalesce("_new", column)
    )
    return relabelled_df.select(*df.columns)


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    priorities = (
        struct(xxhash64(endpoint, lit(seed)).alias("lot"), col(endpoint).alias("node"))
        for endpoint in ("src", "dst")
    )
    endpoints = explode(array("src", "dst")).alias("node")
    candidates = edges.select(endpoints, least(*priorities).alias("best"))
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.select(*endpoints).distinct()


def find_component_representatives(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the representative (``leader``) of its undirected connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes merge into a neighbouring
    representative until no edges remain. The graph shrinks geometrically, so even a long chain
    takes a logarithmic number of iterations. The hash seed is reused for a few iterations, so a hub
    inherits the lowest hash in its neighbourhood and then absorbs all its neighbours at once.
    """
    remaining_edges = spool(_to_undirected_edges(edges))
    mappings = []
    for iteration in count():
        mapping = spool(
            _select_representatives(
                remaining_edges, seed=iteration // _ITERATIONS_PER_CHECKPOINT
            )
        )
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(remaining_edges, "src", mapping), "dst", mapping
        )
        remaining_edges = spool(_to_undirected_edges(contracted.filter("src != dst")))
        if remaining_edges.isEmpty():
            break
    return reduce(
        lambda roots, mapping: _relabel_nodes(mapping, "leader", roots),
        reversed(mappings),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its undirected ``component`` (lowest node ID) and its ``size``."""
    roots = spool(find_component_representatives(edges))
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return roots.join(spool(components), "leader").drop("leader")


def _add_self_loops(edges: DataFrame) -> DataFrame:
    """Deduplicate edges and add a self-loop at each destination to retain its state across hops."""
    return edges.select(explode(array("src", "dst")).alias("src"), "dst").distinct()


def _propagate_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance one hop and keep each node's minimum distance; ties go to the lowest predecessor."""
    current = struct("hops", "via")
    extended = struct((col("hops") + 1).alias("hops"), col("src").alias("via"))
    shortest = F.min(when(col("src") == col("dst"), current).otherwise(extended)).alias(
        "way"
    )
    messages = edges.join(distances.withColumnRenamed("node", "src"), "src")
    return (
        messages.groupBy(col("dst").alias("node")).agg(shortest).select("node", "way.*")
    )


def shortest_hops(edges: DataFrame, origin: str) -> DataFrame:
    """Return the shortest distance in ``hops`` to each ``node`` reachable from ``origin``.

    ``via`` is the lowest predecessor on a shortest path. The breadth-first search prunes edges into
    visited nodes, so its long tail runs on little data. A write then costs more than a hop, so the
    number of hops between writes increases with depth.
    """
    schema = "node STRING, hops INT, via STRING"
    frontier = create_local_df(edges.sparkSession, [(origin, 0, None)], schema)
    visited = [frontier]
    remaining_edges = _add_self_loops(edges.filter(col("dst") != origin))
    depth = 0
    while not frontier.isEmpty():
        remaining_edges = spool(remaining_edges)
        for _ in range(min(depth // 2 + 1, _MAX_HOPS_PER_ROUND)):
            frontier = _propagate_distances(frontier, remaining_edges)
            depth += 1
        distances = spool(frontier)
        visited.append(distances)
        frontier = distances.filter(col("hops") == depth)
        remaining_edges = remaining_edges.join(
            distances.select(col("node").alias("dst")), "dst", "left_anti"
        )
    return reduce(DataFrame.union, visited)


def _compute_degrees(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Compute each node's weighted in- and out-degree and the shard count for its out-edges."""
    outgoing = edges.select(col("src").alias("node"), col("weight").alias("sent"))
    incoming = edges.select(col("dst").alias("node"), col("weight").alias("received"))
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            total("received").alias("weight_in"),
            total("sent").alias("weight_out"),
            (floor(F.count("sent") / edges_per_task) + 1).alias("n_shards"),
        )
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_partitions: int
) -> DataFrame:
    """Compute edge transition probabilities, partitioned and sorted once for all iterations."""
    sources = nodes.select(col("node").alias("src"), "weight_out", "n_shards")
    normalised_edges = edges.join(sources, "src").select(
        "src",
        pmod(xxhash64("dst"), "n_shards").alias("shard"),
        col("dst").alias("node"),
        (col("weight") / col("weight_out")).alias("share"),
    )
    transitions = normalised_edges.join(nodes.select("node", "n_shards"), "node")
    return transitions.repartition(n_partitions, "src", "shard").sortWithinPartitions(
        "src", "shard"
    )


def _propagate_mass(transitions: DataFrame, mass_df: DataFrame) -> DataFrame:
    """Propagate each node's ``mass`` one step along its edges. Mass at dangling nodes is lost."""
    shard = explode(sequence(lit(0), col("n_shards") - 1)).alias("shard")
    sources = mass_df.select(col("node").alias("src"), shard, "mass")
    contributions = transitions.join(sources.hint("merge"), ["src", "shard"])
    mass = F.sum(col("share") * col("mass")).alias("mass")
    return contributions.groupBy("node", "n_shards").agg(mass)


def _compute_walk_length_weights(
    mass_by_length: Mapping[int, float], iterations: int, damping: float
) -> list[float]:
    """Compute the weight of each random walk length from the mass remaining at that length.

    Each iteration extends all walks by one step, and the mass they lose restarts as a new walk.
    """
    weights = [1.0]
    for _ in range(iterations):
        damped = [damping * weight for weight in weights]
        retained_mass = sum(
            weight * mass_by_length.get(length, 0)
            for length, weight in enumerate(damped, start=1)
        )
        weights = [1 - retained_mass, *damped]
    return weights


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute ``weight_in`` and the PageRank ``score`` per ``node`` from distinct weighted edges.

    Mass lost to damping or dangling nodes is redistributed uniformly. The result is therefore a
    weighted sum of the random walk distributions for each length from a uniform start, and the
    weights can be computed at the end instead of by a global sum in every iteration. Edges are
    partitioned once, with high-degree nodes sharded, so iterations only shuffle the mass.
    """
    edges = spool(edges)
    nodes = spool(_compute_degrees(edges, edges_per_task))
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use at least two partitions, since Spark would reshuffle a single one for every join.
    n_partitions = max(2, min(edges.count() // edges_per_task + 1, max_partitions))

    mass_df = nodes.select(
        "node", "n_shards", lit(1 / max(nodes.count(), 1)).alias("mass")
    )
    distributions = [mass_df.withColumn("length", lit(0))]
    with cached(_build_transitions(edges, nodes, n_partitions)) as transitions:
        for length in range(1, iterations + 1):
            mass_df = checkpoint(_propagate_mass(transitions, mass_df))
            distributions.append(mass_df.withColumn("length", lit(length)))

    distributions_df = reduce(DataFrame.union, distributions)
    mass_by_length = dict(distributions_df.groupBy("length").sum("mass").collect())
    weight = lit(_compute_walk_length_weights(mass_by_length, iterations, damping))[
        col("length")
    ]
    scores = distributions_df.groupBy("node").agg(
        F.sum(weight * col("mass")).alias("score")
    )
    return nodes.select("node", "weight_in").join(scores, "node")
