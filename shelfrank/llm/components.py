"""Connected components of similarity links, inside a task and across the cluster."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.tasks import prepare_workers
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize, drop_materialized

EDGE_SCHEMA = "node long, root long"
LINK_SCHEMA = "node long, root long, links long"
EDGES_PER_TASK = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place, so each index points directly to its component's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


class LinkAccumulator:
    """Accumulates the links found by a task, storing only per-node link counts and a spanning forest."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._roots = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add links between pairs of row indices, updating the counts of both endpoints."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        union_edges(self._roots, left, right)

    def rows(self) -> pa.RecordBatch:
        """Return a ``LINK_SCHEMA`` row for each node with at least one link."""
        linked_indices = np.flatnonzero(self._links)
        nodes = self._nodes[linked_indices]
        roots = self._nodes[self._roots[linked_indices]]
        return pa.record_batch(
            {"node": nodes, "root": roots, "links": self._links[linked_indices]}
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, root`` for every endpoint in ``edges``, where the root is the smallest node of the component.

    Each task contracts its partition of the edges into stars. While stars from different partitions still overlap,
    a large-star and a small-star step (Kiveris et al., 2014) shorten the paths between them. ``edges`` is read twice.
    """
    prepare_workers(edges.sparkSession)
    intermediates = []
    while True:
        num_partitions = math.ceil(max(edges.count(), 1) / edges_per_task)
        stars = materialize(
            edges.repartition(num_partitions).mapInArrow(_contract_edges, EDGE_SCHEMA),
            "stars",
        )
        drop_materialized(*intermediates)
        if num_partitions == 1:
            return stars
        if (
            stars.groupBy("node")
            .agg((F.min("root") < F.max("root")).alias("torn"))
            .where("torn")
            .isEmpty()
        ):
            return stars.distinct()
        large_star_edges = materialize(_large_star(stars), "edges")
        edges = materialize(_small_star(large_star_edges), "edges")
        intermediates = [stars, large_star_edges, edges]


def clique_links(members: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``LINK_SCHEMA`` rows that treat each group as a clique, weighting each ``node`` by its ``copies``."""
    members = members.select(*keys, "node", "copies")
    group_totals = members.groupBy(*keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return join_lookup(members, group_totals, keys).select(
        "node", "root", (F.col("total") - F.col("copies")).alias("links")
    )


def summarise_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest, n_links, leader`` for each node that has duplicates or links.

    A node represents ``copies`` duplicate rows with the same ``digest``, of which ``first`` sorts first. ``links`` is
    the output of ``LinkAccumulator``. The leader is the smallest ``first`` in the node's component.
    """
    links = materialize(links, "links")
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = materialize(
        nodes.join(
            totals.join(connected_components(links.select("node", "root")), "node"),
            "node",
            "left",
        )
        .select(
            "digest",
            "first",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
        .where(F.col("n_links") > 0),
        "members",
    )
    leaders = members.groupBy("root").agg(F.min("first").alias("leader"))
    summary = materialize(
        join_lookup(members, leaders, ["root"]).select("digest", "n_links", "leader"),
        "leaders",
    )
    drop_materialized(links, members)
    return summary


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(nodes))
        union_edges(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood. All edges have ``root <= node``."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return (
        join_lookup(edges, min_neighbours, ["root"])
        .select("node", F.col("smallest").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return (
        join_lookup(edges, min_neighbours, ["node"])
        .select(endpoints, F.col("smallest").alias("root"))
        .distinct()
    )
