"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.batches import chunk_batches
from tallyhouse.operators.joins import lookup
from tallyhouse.scratch import materialize


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum id reachable from ``node_col`` via two-column ``edges``.

    Each iteration attaches every node to its minimum neighbour and contracts the resulting trees
    to their roots. Two iterations at least halve the number of nodes with edges, so even long
    chains converge quickly. No step collects a node's adjacency list.
    """
    edges = _simplify_edges(edges)
    root_mappings = []
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        roots = _compress_paths(parents)
        root_mappings.append(roots)
        edges = _simplify_edges(
            _replace_with_root(_replace_with_root(edges, "high", roots), "low", roots)
        )

    labelled = nodes.withColumn(output_col, F.col(node_col))
    if not root_mappings:
        return labelled
    roots = (
        root_mappings[0]
        if len(root_mappings) == 1
        else _compress_paths(reduce(DataFrame.unionByName, root_mappings))
    )
    return _replace_with_root(labelled, output_col, roots)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Return a reduced set of ``high``-to-``low`` edges with the same connectivity."""
    endpoint_cols = edges.columns
    oriented = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    deduplicated = oriented.filter(F.col("high") != F.col("low")).distinct()
    return materialize(deduplicated.mapInArrow(_contract_to_stars, deduplicated.schema))


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the minimum id reachable within a chunk, to save iterations."""
    for edges in chunk_batches(batches):
        nodes, endpoints = np.unique([edges["high"], edges["low"]], return_inverse=True)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        is_child = nodes[root] != nodes
        yield pa.record_batch({"high": nodes[is_child], "low": nodes[root][is_child]})


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Map every node to its root by pointer jumping, halving the tree depth each iteration."""
    while True:
        forest = materialize(forest)
        parent_nodes = forest.select(F.col("root").alias("node")).distinct()
        if parent_nodes.join(forest, "node", "left_semi").isEmpty():
            return forest
        forest = _replace_with_root(forest, "root", forest)


def _replace_with_root(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    root_mapping = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_moved")
    )
    joined = lookup(df, root_mapping, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_moved", node_col)).select(
        *df.columns
    )
