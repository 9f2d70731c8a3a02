"""One k-means iteration on one block of keyword bags. Only assignments and partial sums are shuffled, never the block.

A block gets a keyword's centroid weights in one of three ways. Weights of *common* keywords are broadcast. Sums for
*linked* keywords (all others that occur in multiple blocks) are aggregated in a table. The remaining keywords are
local to the block, so their weights are computed from its previous assignments.
"""

import hashlib
import io
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from feedloom.operators.chat_lines import KEYWORD

# Pickle this module by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS_TYPE = "array<struct<word: bigint, cluster: bigint, amount: decimal(38, 0)>>"
STEP_SCHEMA = f"block int, placed binary, reported {SUMS_TYPE}, linked {SUMS_TYPE}"

# Sentinel keyword ids in `reported`: the squared sums of the block's local keywords, and a hash of its assignments.
SQUARES, FINGERPRINT = -1, -2

_AMOUNT_TYPE = pa.decimal128(38, 0)


class Block(NamedTuple):
    """A sparse bag-by-keyword matrix in coordinate format.

    `owners` (bag indices), `words` (keyword indices), `weights` and `masses` have one value per entry. `common` and
    `links` map each keyword to its id as a common or linked keyword, or -1 if it has none.
    """

    bags: np.ndarray
    owners: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    masses: np.ndarray
    common: np.ndarray
    links: np.ndarray


def serialize_block(entries: pa.Table, common_keywords: pa.Array) -> bytes:
    """Serialize a block's entries, sorted by bag so that assignments stay valid if the block is recomputed."""
    entries = entries.sort_by("bag")
    bags, bag_indices = np.unique(entries["bag"].to_numpy(), return_inverse=True)
    encoded = entries[KEYWORD].combine_chunks().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    link_ids = np.empty(len(encoded.dictionary), np.int64)
    link_ids[word_indices] = entries["link"].fill_null(-1).to_numpy()
    common_ids = (
        pc.index_in(encoded.dictionary, common_keywords).fill_null(-1).to_numpy()
    )
    weights = entries["weight"].to_numpy().astype(np.int32)
    buffer = io.BytesIO()
    np.savez(
        buffer,
        bags,
        bag_indices.astype(np.int32),
        word_indices,
        weights,
        entries["mass"].to_numpy(),
        common_ids,
        link_ids,
    )
    return buffer.getvalue()


def deserialize_block(serialized: pa.BinaryScalar) -> Block:
    return Block(*np.load(io.BytesIO(serialized.as_py())).values())


def decode_assignments(encoded: pa.BinaryScalar, num_clusters: int) -> np.ndarray:
    """Decode each bag's cluster id, which is -1 if the bag shares no keyword with any centroid."""
    return np.frombuffer(encoded.as_py(), np.min_scalar_type(-num_clusters)).astype(
        np.int64
    )


def nearest(
    bag_indices: np.ndarray,
    word_indices: np.ndarray,
    weights: np.ndarray,
    centroids: np.ndarray,
    num_bags: int,
) -> np.ndarray:
    """Assign each bag to the centroid with the largest dot product, or -1 if all are 0. Ties go to the lowest id."""
    bag_indices = bag_indices.astype(np.intp)
    word_indices = word_indices.astype(np.intp)
    weights = weights.astype(float)
    assignments = np.full(num_bags, -1)
    best_scores = np.zeros(num_bags)
    for cluster, centroid in enumerate(centroids):
        scores = np.bincount(bag_indices, weights * centroid[word_indices], num_bags)
        assignments[scores > best_scores], best_scores = cluster, np.maximum(
            best_scores, scores
        )
    return assignments


def sum_of_squares(masses: np.ndarray) -> int:
    """Return the exact sum of squared masses, which may exceed 64 bits."""
    return sum(int(mass) ** 2 for mass in masses[masses > 0].tolist())


def step(
    row: pa.RecordBatch, common_centroids: np.ndarray, scales: np.ndarray
) -> pa.RecordBatch:
    """Reassign one block's bags to their nearest centroids. Sums for common keywords are reported as deltas."""
    block = deserialize_block(row["packed"][0])
    num_clusters = len(scales)
    is_common = block.common >= 0
    is_linked = block.links >= 0
    old_assignments = (
        decode_assignments(row["placed"][0], num_clusters)
        if row["placed"][0].is_valid
        else np.full(len(block.bags), -1)
    )
    old_sums = _compute_cluster_sums(block, old_assignments, num_clusters)
    sums = old_sums.copy()
    if row["linked"][0].is_valid:
        link_ids, cluster_ids, amounts = (
            field.cast(pa.int64()).to_numpy()
            for field in row["linked"].flatten().flatten()
        )
        order = block.links.argsort()
        sums[cluster_ids, order[block.links.searchsorted(link_ids, sorter=order)]] = (
            amounts
        )
    centroids = np.ceil(sums * scales[:, None])
    centroids[:, is_common] = common_centroids[:, block.common[is_common]]
    assignments = nearest(
        block.owners, block.words, block.weights, centroids, len(block.bags)
    )

    new_sums = _compute_cluster_sums(block, assignments, num_clusters)
    encoded = assignments.astype(np.min_scalar_type(-num_clusters)).tobytes()
    squared_norms = [
        sum_of_squares(local_sums)
        for local_sums in new_sums[:, ~is_common & ~is_linked]
    ]
    reported = [
        _nonzero_cells((new_sums - old_sums)[:, is_common], block.common[is_common]),
        _build_cells(
            [SQUARES] * num_clusters,
            range(num_clusters),
            pa.array(squared_norms, _AMOUNT_TYPE),
        ),
        _build_cells(
            [FINGERPRINT],
            [0],
            pa.array(
                [int.from_bytes(hashlib.sha256(assignments ^ block.bags).digest()[:7])]
            ),
        ),
    ]
    cell_arrays = (
        pa.concat_arrays(reported),
        _nonzero_cells(new_sums[:, is_linked], block.links[is_linked]),
    )
    columns = [
        row["block"],
        pa.array([encoded]),
        *(pa.ListArray.from_arrays([0, len(cells)], cells) for cells in cell_arrays),
    ]
    return pa.record_batch(columns, ["block", "placed", "reported", "linked"])


def _compute_cluster_sums(
    block: Block, assignments: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Sum the block's masses by cluster and keyword. Unassigned bags go to an extra last row, which is dropped."""
    sums = np.zeros((num_clusters + 1, len(block.common)), np.int64)
    np.add.at(
        sums.reshape(-1),
        assignments[block.owners] * len(block.common) + block.words,
        block.masses,
    )
    return sums[:-1]


def _nonzero_cells(sums: np.ndarray, word_ids: np.ndarray) -> pa.Array:
    cluster_ids, word_indices = sums.nonzero()
    return _build_cells(
        word_ids[word_indices], cluster_ids, pa.array(sums[cluster_ids, word_indices])
    )


def _build_cells(
    word_ids: np.ndarray | list,
    cluster_ids: np.ndarray | list | range,
    amounts: pa.Array,
) -> pa.Array:
    fields = [
        pa.array(word_ids, pa.int64()),
        pa.array(cluster_ids, pa.int64()),
        amounts.cast(_AMOUNT_TYPE),
    ]
    return pa.StructArray.from_arrays(fields, ["word", "cluster", "amount"])
