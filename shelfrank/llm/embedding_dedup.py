"""Near-duplicate detection for embeddings, using an inverted-file index with product quantisation (IVF-PQ)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import (
    LINK_SCHEMA,
    LinkAccumulator,
    clique_links,
    summarise_links,
)
from shelfrank.llm.crowds import NO_CLUSTER, DenseClusters
from shelfrank.llm.quantisers import Quantiser
from shelfrank.llm.ragged import Ragged
from shelfrank.llm.sampling import bottom_k_sample
from shelfrank.llm.tasks import fingerprint, quoted_col, prepare_workers
from shelfrank.llm.vectors import as_matrix, is_finite
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize, drop_materialized

_LIST = ["scope", "cell", "crowd"]
_TILE = [*_LIST, "probe_slice", "member_slice"]
_ENTRIES = (
    "scope binary, node long, cell binary, crowd long, is_member boolean, is_probe boolean, "
    "probe binary, step float, code binary, error float"
)
_VECTORS_AT_ONCE = 512
# Exceeds the worst-case error of a squared distance computed from float32 lookup tables.
_ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Sizing parameters for the IVF-PQ index.

    Codebooks are trained on a hash-based sample of at most ``training_vectors``, with enough cells to give the
    largest label inverted lists of about ``list_size``. A vector probes every cell within ``probe_deviations``
    standard deviations of the offset, along any one direction, to a neighbour at the threshold; ``math.inf``
    guarantees full recall. A task compares at most about ``slice_size`` probes with the same number of members.
    """

    training_vectors: int = 8192
    list_size: int = 256
    probe_deviations: float = 3.5
    slice_size: int = 1024


def link_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return each row's id, ``n_links`` (cosine similarity >= ``threshold``), ``component_id`` and ``kept``.

    Identical vectors are deduplicated first. Each vector is assigned to the inverted list for its label and coarse
    cell, along with the PQ code of its residual, and probes all nearby lists. Lookup tables give its distance to
    each code in those lists, and a member is pruned if that distance exceeds the radius by more than its
    quantisation error. Full vectors are fetched only for the remaining candidates, which are reranked by exact
    cosine similarity in double precision. ``component_id`` is the smallest id in the connected component.

    A dense cluster of near-duplicates larger than one slice gets its own list, probed only by non-members. Its
    members lie within half the threshold angle of one centre, so their links are counted without pairwise comparison.

    Only vectors with the same length and the same non-null label are compared; ``label_column=None`` ignores labels.
    Vectors that are null, empty, zero or contain a null or non-finite element have no links. The threshold is
    inclusive. Duplicate rows link to each other; a row with a null id can link, but never supplies the component id.
    Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(vectors.sparkSession)
    vector = quoted_col(vector_column).cast("array<double>")
    label = F.lit(0) if label_column is None else quoted_col(label_column)
    is_valid = (
        label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        quoted_col(id_column).alias("id"),
        vector.alias("vector"),
        fingerprint(label, F.size(vector)).alias("scope"),
        F.when(is_valid, fingerprint(label, vector)).alias("digest"),
    )
    nodes = materialize(
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest", "scope")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first"),
            F.first("vector").alias("vector"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )
    summary = _summarise_components(nodes, threshold, settings)
    drop_materialized(nodes)
    component_id = F.coalesce("leader", "id")
    return join_lookup(rows.select("id", "digest"), summary, ["digest"], "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _summarise_components(
    nodes: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    quantiser, clusters = map(
        nodes.sparkSession.sparkContext.broadcast,
        _fit_index(nodes, threshold, settings),
    )
    radius = math.sqrt(max(0.0, 2 - 2 * threshold))
    probe_radius = (radius + _ROUNDING_MARGIN) * min(
        1.0, settings.probe_deviations / math.sqrt(quantiser.value.width)
    )
    assignments = nodes.select("scope", "node", "vector").mapInArrow(
        lambda batches: _assign_inverted_lists(
            quantiser.value, clusters.value, probe_radius, batches
        ),
        _ENTRIES,
    )
    entries = materialize(assignments, "lists")
    tiles = _tiles(entries, settings.slice_size)
    shortlist_schema = tiles.select(*_TILE, "node", "is_member").schema
    pruned = tiles.groupBy(*_TILE).applyInArrow(
        lambda tile: _shortlist_candidates(quantiser.value, radius, tile).select(
            shortlist_schema.names
        ),
        shortlist_schema,
    )
    shortlists = materialize(pruned, "shortlists")
    candidates = shortlists.join(
        nodes.select("node", "copies", "vector"), "node"
    ).groupBy(*_TILE)
    links = candidates.applyInArrow(lambda tile: _rerank(threshold, tile), LINK_SCHEMA)
    if len(clusters.value):
        cluster_members = entries.where(~F.col("is_probe")).join(
            nodes.select("node", "copies"), "node"
        )
        links = links.union(clique_links(cluster_members, _LIST))
    summary = summarise_links(nodes, links)
    drop_materialized(entries, shortlists)
    return summary


def _fit_index(
    nodes: DataFrame, threshold: float, settings: IndexSettings
) -> tuple[Quantiser, DenseClusters]:
    """Train the quantiser and detect dense clusters on a sample of the vectors.

    Vectors are truncated or padded to the largest label's dimension for indexing, which never increases a distance.
    """
    scopes = nodes.groupBy("scope").agg(
        F.count("*").alias("size"), F.max(F.size("vector")).alias("width")
    )
    largest_scope, total = scopes.agg(
        F.max(F.struct("size", "width")), F.sum("size")
    ).first()
    size, width = largest_scope or (1, 1)
    hashed = nodes.select(
        F.xxhash64("digest").alias("lot"), F.slice("vector", 1, width).alias("vector")
    )
    sample = bottom_k_sample(hashed, settings.training_vectors).toArrow()
    points = (
        _l2_normalize(as_matrix(sample["vector"], width))
        if len(sample)
        else np.zeros((1, width))
    )
    clusters = DenseClusters.find(
        points, threshold, least=settings.slice_size * len(points) / (total or 1)
    )
    return (
        Quantiser.fit(clusters.thinned(points), math.ceil(size / settings.list_size)),
        clusters,
    )


def _tiles(entries: DataFrame, slice_size: int) -> DataFrame:
    """Explode each entry into one row per tile and role, skipping lists with no pairs to compare."""
    sizes = entries.groupBy(*_LIST).agg(
        F.count("*").alias("size"),
        F.count_if("is_probe").alias("probes"),
        F.count_if("is_member").alias("members"),
    )
    with_sizes = join_lookup(
        entries,
        sizes.where((F.col("size") > 1) & (F.least("probes", "members") > 0)),
        _LIST,
    )
    return with_sizes.select(
        *entries.drop("is_member", "is_probe").columns,
        F.inline(_tile_roles(slice_size))
    )


def _tile_roles(slice_size: int) -> Column:
    """Return an array of an entry's tile assignments within its list, as a probe and as a member."""
    probe_slices = F.ceil(F.col("probes") / slice_size)
    member_slices = F.ceil(F.col("members") / slice_size)
    node_hash = F.xxhash64("node")

    def role(probe_slice: Column, member_slice: Column, is_member: bool) -> Column:
        return F.struct(
            probe_slice.alias("probe_slice"),
            member_slice.alias("member_slice"),
            F.lit(is_member).alias("is_member"),
        )

    as_probe = F.transform(
        F.sequence(F.lit(0), member_slices - 1),
        lambda j: role(F.pmod(node_hash, probe_slices), j, False),
    )
    as_member = F.transform(
        F.sequence(F.lit(0), probe_slices - 1),
        lambda i: role(i, F.pmod(node_hash, member_slices), True),
    )
    return (
        F.when(~F.col("is_probe"), as_member)
        .when(F.col("is_member"), F.concat(as_probe, as_member))
        .otherwise(as_probe)
    )


def _assign_inverted_lists(
    quantiser: Quantiser,
    clusters: DenseClusters,
    reach: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one entry per vector and nearby inverted list.

    A vector is a member of one of these lists and probes all of them except its own dense cluster's. A cluster's
    list belongs to the cell containing its centre. Probes are quantised to int8 with scale factor ``step``.
    """
    cluster_cells = quantiser.coarse.encode(clusters.centres)
    for batch in (
        source[i : i + _VECTORS_AT_ONCE]
        for source in batches
        for i in range(0, len(source), _VECTORS_AT_ONCE)
    ):
        points = _to_index_points(batch["vector"], quantiser.width)
        assigned_cells = quantiser.coarse.encode(points)
        assigned_clusters = clusters.of(points)
        assigned_cells[assigned_clusters != NO_CLUSTER] = cluster_cells[
            assigned_clusters[assigned_clusters != NO_CLUSTER]
        ]
        residuals = points - quantiser.coarse.decode(assigned_cells)
        codes = quantiser.residual.encode(residuals)
        errors = np.linalg.norm(residuals - quantiser.residual.decode(codes), axis=1)
        (cell_rows, cells), (cluster_rows, cluster_ids) = quantiser.coarse.cells_near(
            points, reach
        ), clusters.near(points)
        row_idx = np.append(cell_rows, cluster_rows)
        cells = np.vstack([cells, cluster_cells[cluster_ids]])
        cluster_ids = np.append(np.full(len(cell_rows), NO_CLUSTER), cluster_ids)
        is_member = (cells == assigned_cells[row_idx]).all(axis=1) & (
            cluster_ids == assigned_clusters[row_idx]
        )
        scales = np.abs(points).max(axis=1, initial=1e-30) / np.float32(127)
        entries = {
            "scope": batch["scope"].take(row_idx),
            "node": batch["node"].take(row_idx),
            "cell": _matrix_to_binary(cells),
            "crowd": cluster_ids,
            "is_member": is_member,
            "is_probe": ~is_member | (cluster_ids == NO_CLUSTER),
            "probe": _matrix_to_binary(
                np.rint(points / scales[:, None]).astype(np.int8)[row_idx]
            ),
            "step": scales[row_idx],
            "code": _matrix_to_binary(codes[row_idx]),
            "error": errors[row_idx],
        }
        yield pa.record_batch(entries)


def _shortlist_candidates(
    quantiser: Quantiser, radius: float, tile: pa.Table
) -> pa.Table:
    """Return the tile's probes and members that appear in at least one pair not pruned by PQ distance."""
    members, probes, pair_mask = _split_members_and_probes(tile)
    centroid = quantiser.coarse.decode(_binary_to_matrix(tile["cell"][:1]))
    scales = tile["step"].to_numpy()[probes]
    tables = quantiser.residual.tables(
        _binary_to_matrix(tile["probe"])[probes].view(np.int8) * scales[:, None]
        - centroid
    )
    codes = _binary_to_matrix(tile["code"])[members]
    squared_distances = sum(
        np.ascontiguousarray(table.T)[code]
        for table, code in zip(tables, codes.T, strict=True)
    )
    max_distances = (
        radius
        + tile["error"].to_numpy()[members]
        + scales.max(initial=0) * math.sqrt(quantiser.width) / 2
    )
    is_candidate = pair_mask & (
        squared_distances <= max_distances[:, None] ** 2 + _ROUNDING_MARGIN
    )
    return tile.take(
        np.concatenate(
            [members[is_candidate.any(axis=1)], probes[is_candidate.any(axis=0)]]
        )
    )


def _rerank(threshold: float, tile: pa.Table) -> pa.Table:
    """Verify a tile's shortlist by exact cosine similarity and aggregate the resulting links."""
    members, probes, pair_mask = _split_members_and_probes(tile)
    vectors = _rescale_rows(as_matrix(tile["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (
        vectors[members] @ vectors[probes].T / np.outer(norms[members], norms[probes])
    )
    member_idx, probe_idx = np.nonzero(pair_mask & (cosines >= threshold))
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    accumulator.add(members[member_idx], probes[probe_idx])
    return pa.table(accumulator.rows())


def _split_members_and_probes(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return member indices, probe indices and a mask (probe node < member node) that counts each pair once."""
    nodes = tile["node"].to_numpy()
    is_member = tile["is_member"].to_numpy()
    members = np.flatnonzero(is_member)
    probes = np.flatnonzero(~is_member)
    return members, probes, nodes[members, None] > nodes[probes]


def _to_index_points(vectors: pa.Array, width: int) -> np.ndarray:
    points = _l2_normalize(as_matrix(vectors))[:, :width].astype(np.float32)
    return np.pad(points, [(0, 0), (0, width - points.shape[1])])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(np.float64).tiny
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return (
        Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
        .to_binary()
        .cast(pa.binary())
    )


def _binary_to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return Ragged.of_texts(rows.combine_chunks()).values.reshape(len(rows), -1)
