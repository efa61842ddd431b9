"""Connected components of a graph with integer nodes.

Each iteration attaches every node to its smallest neighbour, halves the depth of the resulting trees and
moves the remaining edges towards the roots (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
components", 2019). A path of n nodes takes about log n iterations. Edges of high-degree nodes are salted.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join
from shelfcast.sinks.scratch import materialize, materialized

_BATCHES_PER_CHUNK = 100


def _collapse_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each bounded chunk of edges with star graphs of the same connectivity, to save global iterations."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([col.to_numpy() for col in edges.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while ((roots := parent[endpoints])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        is_leaf = nodes != nodes[parent]
        yield pa.record_batch(
            {"node": nodes[is_leaf], "smaller": nodes[parent][is_leaf]}
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicates, orient edges from ``node`` to ``smaller``, collapse to stars and materialize."""
    src, dst = edges.columns
    directed = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).cast("long").alias("node"),
        F.least(src, dst).cast("long").alias("smaller"),
    )
    return materialize(
        directed.distinct().mapInArrow(_collapse_to_stars, "node long, smaller long")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select("node").union(edges.select("smaller").distinct())
    return endpoints.groupBy("node").count().filter(F.col("count") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with ``component``, the smallest node id in its component.

    Isolated nodes and the smallest node of each component are omitted from the result.
    """
    edges = _normalize_edges(edges)
    while not _is_star_forest(edges):
        with materialized(
            edges.groupBy("node").agg(F.min("smaller").alias("parent"))
        ) as parents:
            with_parent = lookup_join(edges, parents, ["node"])
            joined = lookup_join(
                with_parent, parents.toDF("smaller", "above"), ["smaller"], "left"
            )
            src = F.when(F.col("smaller") == F.col("parent"), F.col("node")).otherwise(
                F.col("parent")
            )
            edges = _normalize_edges(
                joined.select(
                    src.alias("start"), F.coalesce("above", "smaller").alias("end")
                )
            )
    return edges.withColumnRenamed("smaller", "component")


def with_component(df: DataFrame, node: str, edges: DataFrame, name: str) -> DataFrame:
    """Add the component id as column ``name``: the smallest node reachable from the row's ``node`` via ``edges``."""
    components = connected_components(edges).toDF(node, name)
    return (
        df.join(components, node, "left")
        .withColumn(name, F.coalesce(name, node))
        .select(*df.columns, name)
    )
