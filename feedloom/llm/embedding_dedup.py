"""Near-duplicate detection for embeddings, using an exact range join on the unit sphere.

For unit vectors, cosine similarity >= c is equivalent to distance <= r = sqrt(2 - 2c). Vectors are partitioned into
cells by nearest pivot, and cells are joined independently (Das Sarma, He and Chaudhuri, "ClusterJoin", 2014). The line
between matching vectors in two cells crosses the boundary between their pivots, so by the triangle inequality their
distances to it sum to at most r. Only vectors within r / 2 of a boundary are therefore replicated to the neighbouring
cell. If two vectors are each replicated to the other's cell, the pair is counted in the lower-numbered cell.

By the same inequality, all vectors within r / 2 of a pivot (the cell's core) are linked without pairwise comparison,
so a tight cluster takes linear time regardless of its size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_lists,
    union_components,
    unpack_lists,
)
from feedloom.llm.documents import sample_by_hash, materialize_with_row_ids
from feedloom.llm.linking import (
    BOTH,
    LEFT,
    RIGHT,
    into_tiles,
    apply_per_tile,
    min_per_component,
)
from feedloom.llm.tasks import broadcast_with_code
from feedloom.operators.joins import join_lookup
from feedloom.scratch import materialize, materialize_result

PIVOT_SAMPLE_ELEMENTS = 2_000_000
CHUNK_VECTORS = 4096

# Joins per cell: the rim (non-core vectors) with itself, the rim with replicas, and the core with nearby vectors.
_WITHIN_RIM = 0
_RIM_AND_VISITORS = 1
_AROUND_CORE = 2

_TILE_ASSIGNMENT_TYPE = "struct<pivot: bigint, part: bigint, side: bigint>"
_CELL_ASSIGNMENT_TYPE = f"struct<home: bigint, lower_visits: array<bigint>, seats: array<{_TILE_ASSIGNMENT_TYPE}>>"

# Deriving distances from cosines loses half the significant digits near zero, so every bound allows this tolerance.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 256


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    chunk_vectors: int = CHUNK_VECTORS,
    pivot_sample_numbers: int = PIVOT_SAMPLE_ELEMENTS,
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows with equal labels and cosine similarity of at least `min_cosine`.

    Returns, per input row, `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the smallest
    id in its connected component) and `kept` (whether it has that id). A row has no links if its label is null or its
    vector is null, empty, zero or has a null or non-finite element. Vectors of different dimensions never link.
    Duplicate rows link to each other. Null ids sort last. Other columns are ignored; empty input gives an empty result.

    Pivots are chosen from a sample of at most `pivot_sample_numbers` vector elements, and a task holds about twice
    `chunk_vectors` vectors at a time. Neither setting affects the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"{min_cosine} is no cosine")
    digest = F.when(
        _is_comparable(),
        F.unhex(F.sha2(F.to_json(F.struct("label", "embedding")), 256)),
    )
    space = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    df = vectors.select(
        "vec_id", "embedding", digest.alias("digest"), space.alias("space")
    )

    def compute_components() -> DataFrame:
        nodes = _distinct_vectors(df)
        radius = math.sqrt(2 - 2 * min_cosine)
        assignments = _seats(
            nodes, _choose_pivots(nodes, radius, pivot_sample_numbers), radius
        )
        compare = partial(_compare_tile_vectors, min_cosine=min_cosine)
        tile_links = apply_per_tile(
            into_tiles(assignments, F.lit(1), chunk_vectors),
            compare,
            "node long, root long, links long",
        )
        links = materialize(tile_links.union(_link_within_cores(assignments)), "links")
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = min_per_component(
            nodes, links.select("node", "root"), "first_id"
        ).join(link_counts, "node")
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        node_results = nodes.join(components, "node", "left")
        node_results = node_results.select(
            "digest", n_links, F.coalesce("least", "first_id").alias("first_id")
        )
        return join_lookup(
            df.select("vec_id", "digest"),
            node_results.where(F.col("n_links") > 0),
            ["digest"],
            "left",
        )

    component_id = F.coalesce("first_id", "vec_id")
    return materialize_result(
        vectors.sparkSession, compute_components, "components"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate identical vectors into a single `node` before any comparison."""
    first_cols = (F.first(name).alias(name) for name in ("space", "embedding"))
    nodes = df.groupBy("digest").agg(
        F.count("digest").alias("copies"),
        F.min("vec_id").alias("first_id"),
        *first_cols,
    )
    return materialize_with_row_ids(nodes.where(F.col("copies") > 0), "node")


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a scaled matrix, with its row norms.

    Each row is scaled by a power of two, which prevents overflow without changing any cosine.
    """
    matrix = unpack_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _group_by_vector_space(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, pa.RecordBatch, np.ndarray]]:
    """Group rows by label and dimension, yielding each group's key, rows and unit vectors."""
    spaces = batch["space"].to_pandas()
    for space, indices in spaces.groupby(spaces).indices.items():
        rows = batch.take(indices)
        matrix, norms = _to_scaled_matrix(rows["embedding"])
        yield space, rows, matrix / norms[:, None]


def _choose_pivots(
    nodes: DataFrame, radius: float, max_sample_elements: int
) -> dict[str, np.ndarray]:
    """Choose about sqrt(n) / 8 pivots per space of n vectors, each the centroid of a sampled vector's neighbourhood."""
    num_nodes, max_dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not num_nodes:
        return {}
    max_rows = max(1, max_sample_elements // max_dim)
    fraction = min(1.0, max_rows / num_nodes)
    sample_df = sample_by_hash(nodes, "digest", max_rows).select("space", "embedding")
    pivots = {}
    for batch in sample_df.toArrow().combine_chunks().to_batches():
        for space, _, unit_vecs in _group_by_vector_space(batch):
            space_pivots = unit_vecs[:0]
            for seed in unit_vecs[
                : math.ceil(math.sqrt(len(unit_vecs) / fraction) / 8)
            ]:
                centroid = unit_vecs[
                    _cosine_to_euclidean(unit_vecs @ seed)
                    <= min(radius, 1) + _TOLERANCE
                ].mean(axis=0)
                centroid /= np.linalg.norm(centroid)
                if (
                    _cosine_to_euclidean(space_pivots @ centroid) > radius + _TOLERANCE
                ).all():
                    space_pivots = np.vstack([space_pivots, centroid])
            pivots[space] = space_pivots
    return pivots


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _seats(nodes: DataFrame, pivots: dict[str, np.ndarray], radius: float) -> DataFrame:
    """Return one row for each join a node is assigned to. Unsampled spaces use their first basis vector as pivot."""
    broadcast_pivots = broadcast_with_code(nodes.sparkSession, pivots)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space, rows, unit_vecs in _group_by_vector_space(batch):
                space_pivots = broadcast_pivots.value.get(
                    space, np.eye(1, unit_vecs.shape[1])
                )
                for start in range(0, len(unit_vecs), _ROWS_PER_BATCH):
                    chunk = slice(start, start + _ROWS_PER_BATCH)
                    yield rows[chunk].append_column(
                        "place", _assign_cells(unit_vecs[chunk], space_pivots, radius)
                    )

    df = nodes.select("node", "copies", "space", "embedding")
    assigned = materialize(
        df.mapInArrow(
            assign_batches, f"{df.schema.toDDL()}, place {_CELL_ASSIGNMENT_TYPE}"
        ),
        "seats",
    )
    cell = F.struct("space", "pivot", "part").alias("cell")
    lower_replica_cells = F.when(
        F.col("side") == LEFT, F.col("place.lower_visits")
    ).otherwise(F.array())
    assignments = assigned.select("*", F.inline("place.seats")).withColumn(
        "lower_visits", lower_replica_cells
    )
    return assignments.select(
        cell, "node", "side", "copies", "embedding", "place.home", "lower_visits"
    )


def _assign_cells(unit_vecs: np.ndarray, pivots: np.ndarray, radius: float) -> pa.Array:
    """Return each vector's `home` cell, the lower-numbered cells it is replicated to, and its join assignments."""
    cosines = unit_vecs @ pivots.T
    cells = np.arange(len(pivots))
    home_cell = cosines.argmax(axis=1)[:, None]
    distances = _cosine_to_euclidean(cosines)
    is_home = cells == home_cell
    # The distance to the boundary is the difference of the two cosines divided by the distance between the pivots.
    pivot_distances = _cosine_to_euclidean(pivots[home_cell[:, 0]] @ pivots.T)
    is_replica = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= radius / 2 * pivot_distances + _TOLERANCE
    ) & ~is_home
    in_core = is_home & (distances <= radius / 2 - _TOLERANCE)
    on_rim = is_home & ~in_core
    near_core = (on_rim | is_replica) & (distances <= 1.5 * radius + _TOLERANCE)
    masks, parts, sides = zip(
        (on_rim, _WITHIN_RIM, BOTH),
        (on_rim, _RIM_AND_VISITORS, LEFT),
        (is_replica, _RIM_AND_VISITORS, RIGHT),
        (in_core, _AROUND_CORE, LEFT),
        (near_core, _AROUND_CORE, RIGHT),
    )
    rows, pivot, role = np.nonzero(np.stack(masks, axis=2))
    assignments = pa.StructArray.from_arrays(
        [pivot, np.take(parts, role), np.take(sides, role)], ["pivot", "part", "side"]
    )
    is_lower_replica = is_replica & (cells < home_cell)
    lower_replica_cells = pack_lists(
        np.nonzero(is_lower_replica)[1],
        lengths_to_offsets(is_lower_replica.sum(axis=1)),
    )
    fields = [
        home_cell[:, 0],
        lower_replica_cells,
        pack_lists(
            assignments, lengths_to_offsets(np.bincount(rows, minlength=len(unit_vecs)))
        ),
    ]
    return pa.StructArray.from_arrays(fields, ["home", "lower_visits", "seats"])


def _link_within_cores(assignments: DataFrame) -> DataFrame:
    members = assignments.where(
        (F.col("cell.part") == _AROUND_CORE) & (F.col("side") == LEFT)
    )
    cores = members.groupBy("cell").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return join_lookup(members, cores, ["cell"]).select("node", "root", link_count)


def _compare_tile_vectors(tile: pa.RecordBatch, min_cosine: float) -> pa.Table:
    """Return each linked node's union-find root and the number of rows it links to within this tile."""
    nodes, sides, copies, home_cells = (
        tile[name].to_numpy() for name in ("node", "side", "copies", "home")
    )
    replica_cells, replica_offsets = unpack_lists(tile["lower_visits"])
    skip_keys = offsets_to_row_indices(replica_offsets) << 32 | replica_cells
    matrix, norms = _to_scaled_matrix(tile["embedding"])
    all_left = np.flatnonzero(sides != RIGHT)
    all_right = np.flatnonzero(sides != LEFT)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for start in range(0, len(all_left), _ROWS_PER_BATCH):
        left = all_left[start : start + _ROWS_PER_BATCH]
        right = all_right[start:] if sides[0] == BOTH else all_right
        is_match = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        src, dst = np.nonzero(np.triu(is_match, 1) if sides[0] == BOTH else is_match)
        should_count = ~np.isin(left[src] << 32 | home_cells[right[dst]], skip_keys)
        src = left[src[should_count]]
        dst = right[dst[should_count]]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = union_components(roots, src, dst)
    has_links = link_counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": nodes[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
