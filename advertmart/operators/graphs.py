"""Pagination chain traversal and connected components of adverts, in O(log n) iterations."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.operators.joins import join_null_safe, union_by_name
from advertmart.scratch import materialize

_GROWTH_PER_PASS = 4
EDGES_PER_TASK = 1_000_000


def follow_chains(starts: DataFrame, successors: DataFrame) -> DataFrame:
    """Traverse each chain from its start until it ends, cycles or reaches ``max_length`` nodes.

    ``starts`` has a unique ``start`` and its ``max_length`` (null for no limit); ``successors``
    has a unique ``node`` and its ``successor``. Returns ``start``, ``node`` and a 1-based ``step``.

    Uses pointer jumping. Each iteration starts with the first ``stride`` nodes of every path and
    shortcuts pointing ``stride`` nodes ahead. Following those three times quadruples both, so a
    million-node chain takes ten iterations. Shortcuts are stored with the paths, with a null step.
    Completed paths are set aside, and rows with no successor are excluded from the next join.
    """
    is_path = F.col("step").isNotNull()
    within_limit = "step IS NULL OR max_length IS NULL OR step <= max_length"
    first_steps = starts.selectExpr(
        "start", "start AS node", "1L AS step", "max_length"
    )
    shortcuts = successors.selectExpr("node AS start", "successor AS node")
    state = materialize(union_by_name([first_steps.where(within_limit), shortcuts]))
    completed, stride = [], 1
    while True:
        paths = state.where(is_path)
        active = paths.where(
            f"step = {stride} AND (max_length > step) IS NOT FALSE"
        ).select("start")
        if active.isEmpty():
            return union_by_name([*completed, paths]).select("start", "node", "step")
        completed.append(paths.join(active, "start", "left_anti"))
        shortcuts = state.where(~is_path).selectExpr("start AS node", "node AS ahead")
        hops = [
            state.where(~is_path).unionByName(paths.join(active, "start", "left_semi"))
        ]
        while len(hops) < _GROWTH_PER_PASS:
            columns = (
                "start",
                "ahead AS node",
                f"step + {stride}L AS step",
                "max_length",
            )
            hops.append(
                hops[-1]
                .join(shortcuts, "node")
                .selectExpr(*columns)
                .where(within_limit)
            )
        state = materialize(
            union_by_name([*(hop.where(is_path) for hop in hops[:-1]), hops[-1]])
            .groupBy("start", "node", "max_length", is_path.alias("is_walk"))
            .agg(F.min("step").alias("step"))
            .drop("is_walk")
        )
        stride *= _GROWTH_PER_PASS


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given edges between ``a`` and ``b``.

    Nodes are binary values. Each iteration range-partitions the edges evenly, regardless of skew,
    and contracts each partition's local components to single nodes. Nodes shared across partitions
    produce the next iteration's edges. Partitioning follows the column order of ``edges``, so a
    leading column that neighbours tend to share lets the first iteration do most of the work.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    mappings = []
    edges = materialize(edges)
    while edge_count := edges.count():
        num_partitions = max(
            math.ceil(edge_count / edges_per_task), 1 if mappings else parallelism
        )
        partitioned = edges.repartitionByRange(num_partitions, *edges.columns).select(
            "a", "b"
        )
        roots = materialize(_find_roots_per_partition(partitioned, seed=len(mappings)))
        mappings.append(roots.groupBy("node").agg(F.min("root").alias("component")))
        if num_partitions == 1:
            break
        shared_nodes = join_null_safe(roots, mappings[-1], ["node"]).where(
            "root != component"
        )
        edges = materialize(
            shared_nodes.selectExpr("component AS a", "root AS b").distinct()
        )

    labels = (
        mappings.pop() if mappings else edges.selectExpr("a AS node", "b AS component")
    )
    for mapping in reversed(mappings):
        relabelled = join_null_safe(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _find_roots_per_partition(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find within each partition and return each node with its root. Roots are chosen by
    a hash reseeded every iteration, so that node id order cannot slow convergence on a chain.
    """

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endpoints = [batch.to_numpy().ravel() for batch in batches]
        if not endpoints:
            return
        codes, nodes = pd.factorize(np.concatenate(endpoints))
        hash_order = np.argsort(
            pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False)
        )
        pairs = np.argsort(hash_order)[codes].reshape(-1, 2)
        parent = np.arange(len(nodes))
        while len(pairs := pairs[pairs[:, 0] != pairs[:, 1]]):
            np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            pairs = parent[pairs]
        yield pd.DataFrame(
            {"node": nodes[hash_order], "root": nodes[hash_order[parent]]}
        )

    return edges.mapInPandas(find_roots, "node binary, root binary")
