"""Distributed connected components; the graph is never collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.spread import (
    N_ROWS,
    SALT,
    compute_salt_counts,
    salt_join_inputs,
)
from riskloom.workspace import checkpoint, materialize_as_parquet


def find_min_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum parent (``lowest``) and degree of each ``vertex``, given ``node`` to ``parent`` edges."""
    endpoints = F.array(
        F.struct(F.col("node").alias("vertex"), F.col("parent").alias("above")),
        F.struct(
            F.col("parent").alias("vertex"), F.lit(None).cast("long").alias("above")
        ),
    )
    by_vertex = edges.select(F.inline(endpoints)).groupBy("vertex")
    return by_vertex.agg(F.min("above").alias("lowest"), F.count("*").alias(N_ROWS))


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges from a ``node`` to a smaller ``parent`` to one edge per node, pointing to its component's minimum.

    Each iteration shortcuts the edge to a node's minimum parent to that parent's minimum parent, and rewires the other
    edges to the minimum parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve, and no edges are added.
    """
    while True:
        edges = materialize_as_parquet(
            edges.filter(F.col("node") != F.col("parent")).distinct(), "links"
        )
        internal_vertices = checkpoint(
            find_min_parents(edges).filter(F.col(N_ROWS) > 1)
        )
        n_unconverged, total_degree = internal_vertices.agg(
            F.count("lowest"), F.sum(N_ROWS)
        ).first()
        if not n_unconverged:
            return edges
        for endpoint in ("node", "parent"):
            lookup = internal_vertices.withColumnsRenamed(
                {"vertex": endpoint, "lowest": f"above_{endpoint}"}
            )
            edges, lookup = salt_join_inputs(
                edges,
                lookup.dropna(),
                endpoint,
                compute_salt_counts(lookup, endpoint, total_degree),
            )
            edges = edges.join(lookup, [endpoint, SALT], "left").drop(SALT, N_ROWS)
        min_parent = F.coalesce("above_node", "parent")
        grandparent = F.coalesce("above_parent", "parent")
        new_node = F.when(min_parent == F.col("parent"), F.col("node")).otherwise(
            min_parent
        )
        endpoints = (new_node, grandparent)
        edges = edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
