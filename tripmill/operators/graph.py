"""Iterative graph algorithms implemented with joins and aggregations.

Each algorithm runs until convergence and truncates its lineage with reliable checkpoints.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from tripmill.errors import ArgumentError
from tripmill.operators.combine import MAX_BROADCAST_ROWS, broadcast_if_small, union_all
from tripmill.session import checkpointed

_STEPS_PER_CHECKPOINT = 8


def stationary_distribution(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute weighted PageRank, returning the stationary probability (``share``) per ``node``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. The random walk follows an edge
    with probability ``damping``. Otherwise, or from a dangling node, it teleports to a random
    node. Iteration stops once the L1 change of a single step is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ArgumentError("The damping must be at least 0 and below 1.")
    endpoints = union_all(
        [edges.select("source", "weight"), edges.select("target").toDF("source")]
    )
    nodes = checkpointed(
        endpoints.groupBy("source").agg(F.sum("weight").alias("outflow"))
    )
    uniform_prob = 1 / max(nodes.count(), 1)

    # Route dangling nodes through a virtual node (null id) that links to every node, so each
    # iteration needs only one join. Ids are wrapped in structs to make the null id joinable.
    transition_dfs = [
        edges.join(nodes, "source").withColumn(
            "p", damping * col("weight") / col("outflow")
        ),
        nodes.filter(isnull("outflow")).withColumn("p", lit(damping)),
        nodes.select(col("source").alias("target"), lit(uniform_prob).alias("p")),
    ]
    src, dst = (struct(col(endpoint).alias("id")) for endpoint in ("source", "target"))
    transitions = union_all(transition_dfs).select(
        src.alias("node"), dst.alias("to"), "p"
    )
    transitions = broadcast_if_small(transitions)
    num_partitions = 1 + transitions.count() // MAX_BROADCAST_ROWS
    initial_rank = when(isnotnull("node.id"), uniform_prob).otherwise(0.0)
    next_rank = (F.sum(col("share") * col("p")) + (1 - damping) * initial_rank).alias(
        "share"
    )
    next_delta = F.sum(col("change") * col("p")).alias("change")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = (
            ranks.join(transitions, "node").drop("node").withColumnRenamed("to", "node")
        )
        return contributions.groupBy("node").agg(next_rank, next_delta)

    # The delta between iterations follows the same recurrence, so propagate it with the ranks.
    ranks = nodes.select(src.alias("node")).withColumns(
        {"share": initial_rank, "change": lit(0.0)}
    )
    ranks = update_ranks(ranks).withColumn("change", col("share") - initial_rank)
    while True:
        ranks = ranks.repartition(num_partitions, "node")
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = update_ranks(ranks)
        ranks = checkpointed(ranks)
        if (ranks.agg(F.sum(F.abs("change"))).first()[0] or 0) < tolerance:
            return ranks.select(col("node.id").alias("node"), "share").filter(
                isnotnull("node")
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths: the minimum ``cost`` and the fewest ``legs`` at that cost.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``cost``. Iteration k
    extends only the paths that improved in the previous iteration, which all have k - 1 legs, and
    only along edges for which no cheaper indirect path has been found.
    """
    edges = checkpointed(edges.select("source", "target", "cost"))
    can_broadcast = edges.count() <= MAX_BROADCAST_ROWS
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    best_paths = frontier = edges.withColumn("legs", lit(1))
    for num_legs in count(2):
        direct_edges = best_paths.filter(col("legs") == 1).drop("legs")
        next_edges = direct_edges.toDF("target", "next_target", "next_cost")
        # The join fans out, so repartition its input even when it is small.
        candidates = (
            frontier.repartition(num_partitions, "source")
            .join(broadcast(next_edges) if can_broadcast else next_edges, "target")
            .filter(col("source") != col("next_target"))
            .select(
                "source",
                col("next_target").alias("target"),
                (col("cost") + col("next_cost")).alias("offer"),
            )
        )
        is_improved = F.min("cost").isNull() | (F.min("offer") < F.min("cost"))
        best_paths = checkpointed(
            union_all([best_paths, candidates])
            .groupBy("source", "target")
            .agg(
                least(F.min("cost"), F.min("offer")).alias("cost"),
                when(is_improved, num_legs).otherwise(F.min("legs")).alias("legs"),
            )
        )
        frontier = best_paths.filter(col("legs") == num_legs)
        if frontier.isEmpty():
            break
    return best_paths


def successor_components(successors: DataFrame) -> DataFrame:
    """Add a connected ``component`` label to a graph whose nodes have at most one outgoing edge.

    ``successors`` has one row per ``node``, with a ``successor`` that is a node or null. Edges are
    treated as undirected for connectivity. All paths in a component end in the same cycle, so
    pointer jumping doubles each node's lookahead per iteration until the labels converge on that
    cycle's minimum node.
    """
    first_hop = coalesce("successor", "node")
    state = checkpointed(
        successors.withColumns({"_far": first_hop, "_lowest": first_hop})
    )
    while True:
        jump_targets = state.select("node", "_far", "_lowest").toDF(
            "_far", "_farther", "component"
        )
        labelled = checkpointed(state.join(jump_targets, "_far"))
        successor_labels = labelled.select("node", "component").toDF(
            "successor", "_component_ahead"
        )
        label_pairs = labelled.join(successor_labels, "successor")
        if label_pairs.filter(col("component") != col("_component_ahead")).isEmpty():
            return labelled.select(*successors.columns, "component")
        state = labelled.select(
            *successors.columns,
            col("_farther").alias("_far"),
            least("_lowest", "component").alias("_lowest"),
        )
