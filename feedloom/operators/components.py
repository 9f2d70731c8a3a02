"""Connected components by iterative graph contraction.

In each step, every node is labelled with the lowest-hash node it is known to be connected to, and nodes with the same
label are merged. The hashes change from step to step, so regardless of the shape of the graph, a constant fraction of
its nodes is eliminated each time and a chain of n nodes takes about log n steps. This follows Bögeholz, Brand and
Todor, "In-database connected component analysis" (2020), except that each task looks beyond direct neighbours, to
all nodes reachable through its local edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import join_lookup
from feedloom.scratch import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges: DataFrame, links_held_at_once: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return `node` and `component` for every node connected to another node by `edges` (two integer columns).

    A component's id is the id of one of its nodes; which one is unspecified.
    """
    src, dst = (F.col(name).cast("bigint") for name in edges.columns)
    remaining_edges = _normalize_edges(
        edges.select(src.alias("one"), dst.alias("other"))
    )
    labels_by_step: list[DataFrame] = []
    while not remaining_edges.isEmpty():
        labels = materialize(
            _propose_labels(remaining_edges, len(labels_by_step), links_held_at_once),
            "labels",
        )
        labels_by_step.append(labels)
        remaining_edges = _normalize_edges(
            _relabel(_relabel(remaining_edges, "one", labels), "other", labels)
        )
    if not labels_by_step:
        return remaining_edges.toDF("node", "component")
    # Resolve labels in reverse step order, so that the largest table is joined only once.
    components = labels_by_step.pop()
    for labels in reversed(labels_by_step):
        components = materialize(_relabel(labels, "label", components), "components")
    return components.select("node", F.col("label").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("one") != F.col("other"))
    ordered = without_self_loops.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return materialize(ordered.distinct(), "links")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("new_label")
    )
    joined = join_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )


def _propose_labels(edges: DataFrame, step: int, links_held_at_once: int) -> DataFrame:
    """Propose labels from each partition's local edges, so a high-degree node's edges need not be co-located."""

    def label_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        src, dst, src_hash, dst_hash = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([src, dst]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate([src_hash, dst_hash])[first_indices])
        # Union-find over nodes numbered in hash order: each points to a lower one until only roots are left.
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes[hash_order], "label": nodes[hash_order][parent]}
        )

    def label_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= links_held_at_once:
                yield label_local_components(buffer)
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield label_local_components(buffer)

    hashed_edges = edges.select(
        "one",
        "other",
        *(
            F.xxhash64(F.lit(step), name).alias(f"{name}_hash")
            for name in edges.columns
        ),
    )
    candidate_labels = hashed_edges.mapInArrow(
        label_in_chunks, "node bigint, label bigint"
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("label", F.xxhash64(F.lit(step), "label")).alias("label")
    )
