"""Connected components of graphs of intersecting shapes or neighbouring points."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.geometry import fingerprint
from quadrille.operators.filters import drop_empty_shapes
from quadrille.operators.spatial_join import self_join
from quadrille.plans.limits import Limits, task_count_for_rows
from quadrille.plans.skew import lookup_join
from quadrille.plans.stages import Batches, materialize


def connected_shapes(layer: DataFrame, id_column: str) -> DataFrame:
    """Run :func:`connected_components` on intersecting shapes, keyed by a unique integer id."""
    fingerprinted = drop_empty_shapes(layer).select(
        F.col(id_column).alias("b"), "geometry", fingerprint("geometry").alias("shape")
    )
    # Link duplicate shapes to one representative, since a self-join would emit all their pairs.
    distinct_shapes = materialize(
        fingerprinted.groupBy("shape").agg(
            F.min("b").alias("a"), F.first("geometry").alias("geometry")
        )
    )
    duplicate_pairs = lookup_join(
        fingerprinted.select("shape", "b"),
        distinct_shapes.select("shape", "a"),
        ["shape"],
    )
    intersecting_pairs = self_join(
        distinct_shapes.select("a", "geometry"), "intersects"
    )
    intersecting_pairs = intersecting_pairs.selectExpr(
        "left_a AS a", "right_a AS b"
    ).where("a <= b")
    return connected_components(
        intersecting_pairs.unionByName(duplicate_pairs.where("a != b").drop("shape"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges between integer nodes ``a`` and ``b``.

    Returns ``node``, ``component`` (the smallest node id in the component) and ``size``.

    Edges from a spatial join are already grouped by location, so merging within each partition
    resolves most components. Only cross-partition edges need further passes, and the number of
    passes is logarithmic in the size of the graph, regardless of its diameter.
    """
    local_labels = materialize(_merge_within_partitions(edges))
    # No later DataFrame is larger, so cap the task count here regardless of the session default.
    num_tasks = task_count_for_rows(edges.sparkSession, local_labels.count())
    labels = materialize(
        local_labels.groupBy("node")
        .agg(F.min("label").alias("label"))
        .coalesce(num_tasks)
    )
    cross_partition_edges = local_labels.toDF("node", "a").join(
        labels.toDF("node", "b"), "node"
    )
    labels = materialize(
        _merge_labels(labels, cross_partition_edges, num_tasks, seed=0)
    )
    components = labels.groupBy("label").agg(
        F.expr("min(node) component"), F.expr("count(*) size")
    )
    labelled = lookup_join(
        labels, materialize(components.coalesce(num_tasks)), ["label"]
    )
    return labelled.select("node", "component", "size")


def _merge_labels(
    labels: DataFrame, edges: DataFrame, num_tasks: int, seed: int
) -> DataFrame:
    """Relabel the nodes, merging labels that are directly or transitively connected."""
    ordered_edges = edges.where("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges = materialize(ordered_edges.distinct().coalesce(num_tasks))
    if (edge_count := edges.count()) == 0:
        return labels
    if edge_count <= Limits.of(edges.sparkSession).task_rows:
        merged = _merge_within_partitions(edges.coalesce(1))
    else:
        merged = _contract(edges, num_tasks, seed)
    relabelled = lookup_join(
        labels, materialize(merged.toDF("label", "merged")), ["label"], "left"
    )
    return relabelled.select("node", F.coalesce("merged", "label").alias("label"))


def _contract(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Label a large graph by randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each node maps to the node with the lowest hash among itself and its neighbours. This removes
    a constant fraction of the nodes on average, and a high-degree node costs no more than a
    partial aggregation.
    """
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, label)")
    min_hash_label = F.min(F.struct(F.xxhash64("label", F.lit(seed)), "label"))["label"]
    representatives = materialize(
        neighbours.groupBy("node").agg(min_hash_label.alias("label"))
    )
    for endpoint in "ab":
        edges = lookup_join(edges, representatives.toDF(endpoint, "leader"), [endpoint])
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return _merge_labels(representatives, edges, num_tasks, seed + 1)


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node reachable within a size-limited chunk of edges."""
    max_rows = Limits.of(edges.sparkSession).task_rows

    def label_partition(batches: Batches) -> Batches:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count > max_rows:
                yield _label(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield _label(buffer)

    return edges.selectExpr("bigint(a)", "bigint(b)").mapInArrow(
        label_partition, "node long, label long"
    )


def _label(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    return pa.record_batch([nodes, nodes[parent]], ["node", "label"])
