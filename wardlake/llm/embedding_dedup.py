"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

The top level of each label's tree is distributed across the cluster: sampled centres partition the label
into cells, and each cell is split into an inner and an outer node. A query vector is routed only to nodes
that cannot be pruned by their covering radius, and nodes entirely within range are counted without
traversal. At each node, a cover tree of the queries is traversed against a cover tree of the node's
points. Links are counted and reduced to spanning edges locally, so the full pair list is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import run_offsets
from wardlake.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_chord_distance,
    link_trees,
    l2_normalize,
)
from wardlake.llm.frames import (
    group_for_block_join,
    restore_columns,
    alias_extra_columns,
    materialize_to_scratch,
)
from wardlake.operators import lookup
from wardlake.operators.components import with_component
from wardlake.sources import release

VECTORS_PER_CELL = 2048
MAX_CENTRE_BYTES = 64 << 20

_COLUMNS = ("vec_id", "embedding", "label")
_CELL_KEY_COLUMNS = ("label", "space", "node")
_DISTANCE_BATCH_SIZE = 1 << 18


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _group_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    rows = rows.sort_by([("space", "ascending"), ("member", "ascending")])
    spaces = rows["space"].to_numpy()
    offsets = run_offsets(spaces).tolist()
    return (
        (int(spaces[start]), rows[start:end])
        for start, end in zip(offsets, offsets[1:])
    )


def _compute_centre_distances(
    batches: Iterator[pa.RecordBatch], centres: dict
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield batches of rows from a single space, with their distances to that space's centres, if any."""
    for batch in batches:
        for space, rows in _group_by_space(batch):
            space_centres = centres.get(space, np.zeros((0, len(rows["embedding"][0]))))
            batch_size = _DISTANCE_BATCH_SIZE // (len(space_centres) + 1) + 1
            for start in range(0, len(rows), batch_size):
                sub_batch = rows[start : start + batch_size]
                yield space, sub_batch, cosine_to_chord_distance(
                    l2_normalize(_to_embedding_matrix(sub_batch)) @ space_centres.T
                )


def _sample_centres(points: DataFrame, cell_vectors: int) -> Broadcast:
    """Sample and broadcast the centres of each space.

    Centres are capped at ``MAX_CENTRE_BYTES``. Past that limit, cells grow and are later split into blocks.
    """
    count, max_dim = points.agg(F.count("*"), F.max(F.size("embedding"))).first()
    max_centres = MAX_CENTRE_BYTES // (8 * (max_dim or 0) + 256)
    sample = points.filter(
        F.pmod(
            F.xxhash64("embedding"), F.lit(max(cell_vectors, count // max_centres + 1))
        )
        == 0
    )
    centres = sample.select("space", "member", "embedding").limit(max_centres).toArrow()
    return points.sparkSession.sparkContext.broadcast(
        {
            space: l2_normalize(_to_embedding_matrix(rows))
            for space, rows in _group_by_space(centres)
        }
    )


def _assign_to_nodes(
    points: DataFrame, centres: Broadcast, max_distance: float
) -> DataFrame:
    """Add each point's ``node`` and its ``distance`` from the centre. A space without centres has a single node."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, distances in _compute_centre_distances(batches, centres.value):
            distances = distances if distances.size else np.zeros((len(rows), 1))
            nodes = 2 * distances.argmin(1) + (distances.min(1) > max_distance / 4)
            yield rows.append_column("node", pa.array(nodes)).append_column(
                "distance", pa.array(distances.min(1))
            )

    return points.mapInArrow(
        assign_batches,
        points.schema.toNullable().add("node", "long").add("distance", "double"),
    )


def _route_to_candidate_nodes(
    indexed_points: DataFrame, centres: Broadcast, max_distance: float
) -> DataFrame:
    """Return one row per point and candidate node. ``whole`` flags nodes whose points are all known to match."""
    spark = indexed_points.sparkSession
    spaces = F.broadcast(
        spark.createDataFrame(
            pa.table({"space": pa.array(list(centres.value), pa.int64())})
        )
    )
    radii = {
        space: np.full(2 * len(space_centres), np.nan)
        for space, space_centres in centres.value.items()
    }
    for space, node, radius in (
        indexed_points.join(spaces, "space")
        .groupBy("space", "node")
        .max("distance")
        .collect()
    ):
        radii[space][node] = radius
    broadcast_radii = spark.sparkContext.broadcast(radii)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for space, rows, distances in _compute_centre_distances(batches, centres.value):
            is_candidate = np.ones((len(rows), 1), bool)
            is_full_match = np.zeros((len(rows), 1), bool)
            if distances.size:
                space_centres = centres.value[space]
                radius = broadcast_radii.value[space]
                # A match in another cell lies beyond the hyperplane halfway between that centre and the point's own.
                centre_gaps = cosine_to_chord_distance(
                    space_centres[distances.argmin(1)] @ space_centres.T
                )
                cell_in_range = (
                    distances**2 - distances.min(1, keepdims=True) ** 2
                    <= 2 * max_distance * centre_gaps + DISTANCE_TOLERANCE
                )
                node_distances = np.repeat(distances, 2, 1)
                is_candidate = np.repeat(cell_in_range, 2, 1) & (
                    node_distances - radius <= max_distance + DISTANCE_TOLERANCE
                )
                is_full_match = (
                    node_distances + radius <= max_distance - DISTANCE_TOLERANCE
                )
            row_indices, nodes = np.nonzero(is_candidate)
            queries = rows.take(row_indices).append_column("node", pa.array(nodes))
            yield queries.append_column("whole", pa.array(is_full_match[is_candidate]))

    points = indexed_points.drop("node", "distance")
    return points.mapInArrow(
        route_batches,
        points.schema.toNullable().add("node", "long").add("whole", "boolean"),
    )


def _match_within_nodes(
    indexed_points: DataFrame, queries: DataFrame, threshold: float, cell_vectors: int
) -> DataFrame:
    """Return partial ``links`` counts for each ``member``, along with edges from ``vec_id`` to ``connected``."""

    def match_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("visiting", "descending"), ("member", "ascending")])
        n_queries = pc.sum(block["visiting"]).as_py()
        ids = block["vec_id"].to_numpy()
        link_counts = np.zeros(len(block), np.int64)
        components = np.arange(len(block))
        if 0 < n_queries < len(block):
            trees = CoverTree(_to_embedding_matrix(block[:n_queries])), CoverTree(
                _to_embedding_matrix(block[n_queries:])
            )
            link_counts[:n_queries], components = link_trees(
                *trees, block["copies"].to_numpy()[n_queries:], threshold
            )
        matches = pa.table(
            {
                "member": block["member"],
                "vec_id": ids,
                "links": link_counts,
                "connected": ids[components],
            }
        )
        return matches.filter((link_counts > 0) | (ids != ids[components]))

    columns = [
        *_CELL_KEY_COLUMNS,
        "member",
        "vec_id",
        "copies",
        "embedding",
        F.lit(1).alias("size"),
    ]
    blocks = group_for_block_join(
        indexed_points.select(columns),
        queries.filter("NOT whole").select(columns),
        _CELL_KEY_COLUMNS,
        cell_vectors,
    )
    block_matches = blocks.applyInArrow(
        match_block, "member long, vec_id long, links long, connected long"
    )
    node_stats = indexed_points.groupBy(*_CELL_KEY_COLUMNS).agg(
        F.sum("copies").alias("links"), F.min("vec_id").alias("connected")
    )
    full_matches = lookup(
        queries.filter("whole").drop("embedding"), node_stats, _CELL_KEY_COLUMNS
    )
    # When a query matches an entire node, all of the node's points are connected through that query.
    matched_nodes = node_stats.join(
        queries.filter("whole").select(*_CELL_KEY_COLUMNS).distinct(),
        list(_CELL_KEY_COLUMNS),
    ).withColumn("links", F.lit(0))
    intra_node_edges = lookup(
        indexed_points.drop("embedding"), matched_nodes, _CELL_KEY_COLUMNS
    )
    return block_matches.union(full_matches.select(block_matches.columns)).union(
        intra_node_edges.select(block_matches.columns)
    )


def link_embeddings(
    vectors: DataFrame, *, threshold: float = 0.98, cell_vectors: int = VECTORS_PER_CELL
) -> DataFrame:
    """Link rows that share a ``label`` and have an ``embedding`` cosine similarity of at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the lowest ``vec_id``
    in the connected component; and ``kept``, whether that is the row's own id. Similarity is computed in
    double precision, and the threshold is inclusive. ``cell_vectors`` affects memory use, not the result.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked to
    each other, and rows that share an id belong to the same component.
    """
    aliased = alias_extra_columns(vectors, _COLUMNS)
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = (
        aliased.select(*_COLUMNS)
        .dropna()
        .filter(is_finite & F.exists("embedding", lambda value: value != 0))
    )
    distinct_vectors = valid_vectors.groupBy("label", "embedding").agg(
        F.min("vec_id").cast("long").alias("vec_id"), F.count("*").alias("copies")
    )
    id_columns = {
        "member": F.monotonically_increasing_id(),
        "space": F.xxhash64("label", F.size("embedding")),
    }
    points = materialize_to_scratch(distinct_vectors.withColumns(id_columns))
    max_distance = float(cosine_to_chord_distance(threshold))

    centres = _sample_centres(points, cell_vectors)
    indexed_points = materialize_to_scratch(
        _assign_to_nodes(points, centres, max_distance)
    )
    queries = materialize_to_scratch(
        _route_to_candidate_nodes(indexed_points, centres, max_distance)
    )
    matches = materialize_to_scratch(
        _match_within_nodes(indexed_points, queries, threshold, cell_vectors)
    )

    # Subtract one to exclude each point's self-match.
    link_counts = matches.groupBy("member").agg((F.sum("links") - 1).alias("links"))
    point_stats = materialize_to_scratch(
        points.join(link_counts, "member").selectExpr(
            "label", "embedding", "links", "vec_id AS first"
        )
    )
    duplicate_edges = lookup(valid_vectors, point_stats, ("label", "embedding")).select(
        "vec_id", "first"
    )
    edges = matches.select("vec_id", "connected").union(duplicate_edges)
    clustered = with_component(
        lookup(aliased, point_stats, ("label", "embedding"), "left"),
        "vec_id",
        edges,
        "component",
    )
    release(points, indexed_points, queries, matches)
    return restore_columns(
        clustered,
        vectors,
        _COLUMNS,
        n_links=F.coalesce(F.when(F.isnotnull("vec_id"), F.col("links")), F.lit(0)),
        component_id=F.col("component"),
        kept=F.col("vec_id").eqNullSafe(F.col("component")),
    )
